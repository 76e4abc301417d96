"""Percentages rounded to one decimal place."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    lit,
    transform,
    when,
)


def percent(count: Column, total: Column) -> Column:
    """Return 100 * count / total, rounded half up to one decimal place, or null if `total` is 0.

    Rounding uses integer arithmetic because a floating-point quotient can fall just below
    the midpoint.
    """
    divisor = when(total > 0, total * 2)
    tenths = call_function("div", count.cast("long") * 2000 + total, divisor)
    return tenths / 10


def array_total(counts: Column | str) -> Column:
    """Sum an array of counts."""
    return aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)


def distribution_text(counts: Column | str, total: Column) -> Column:
    """Format counts as pipe-delimited percentages of `total`, e.g. '66.7|33.3|0.0'."""
    shares = transform(counts, lambda count: percent(count, total).cast("string"))
    return array_join(shares, "|")
