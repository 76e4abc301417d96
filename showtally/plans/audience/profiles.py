"""Assign viewers to gender and age segments.

Age is calculated as of the viewing date, and a user may have several profile rows, so one viewer
can belong to several segments. To avoid computing an age for every play, each profile row is split
into one or two *spans*: date ranges within the window in which its age group is constant. Every
span includes the start or end of the window, so a viewer's first and last dates are enough to
determine whether they watched during it.
"""

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    equal_null,
    expr,
    get,
    isnotnull,
    lit,
    struct,
    when,
)

from showtally.functions.bits import bit_mask, or_all
from showtally.functions.demographics import (
    AGE_GROUPS,
    UNKNOWN_GENDER,
    age_decade,
    age_group,
    decade_entry_date,
)
from showtally.functions.text import look_up
from showtally.operators.joins import aggregate_by_key
from showtally.plans.audience.window import ReportWindow

GENDERS = ("F", "M")

# The report's twelve demographic cells as (gender, decade), ordered by bit position in a cell mask.
DEMOGRAPHIC_CELLS = tuple(product(GENDERS, AGE_GROUPS))
# The next bit marks a known gender and age that has no cell, such as gender 'f'.
OTHER_KNOWN_BIT = len(DEMOGRAPHIC_CELLS)

Segmenter = Callable[[Column, Column], Column]
"""Maps a gender and an age decade to a segment. Both are null for users without a profile."""


def labelled_segment(gender: Column, decade: Column) -> Column:
    """A `Segmenter` that returns a struct of the report's `gender` and `age_group` labels."""
    return struct(gender.alias("gender"), age_group(decade).alias("age_group"))


def cell_mask(gender: Column, decade: Column) -> Column:
    """A `Segmenter` that returns a bitmask: a `DEMOGRAPHIC_CELLS` bit, `OTHER_KNOWN_BIT`, or 0."""
    gender_offsets = {
        name: index * len(AGE_GROUPS) for index, name in enumerate(GENDERS)
    }
    cell_index = look_up(gender, gender_offsets) + (decade / 10).cast("int") - 1
    bit_position = coalesce(cell_index, lit(OTHER_KNOWN_BIT))
    return when(
        (gender != UNKNOWN_GENDER) & decade.isNotNull(), bit_mask(bit_position)
    ).otherwise(0)


def cell_labels(cell_index: Column | str) -> list[Column]:
    """Return the `gender` and `age_group` labels for an index into `DEMOGRAPHIC_CELLS`."""
    return [
        get(lit([gender for gender, _ in DEMOGRAPHIC_CELLS]), cell_index).alias(
            "gender"
        ),
        get(
            lit([AGE_GROUPS[decade] for _, decade in DEMOGRAPHIC_CELLS]), cell_index
        ).alias("age_group"),
    ]


def attach_segments(
    viewers: DataFrame, profiles: DataFrame, window: ReportWindow, segmenter: Segmenter
) -> DataFrame:
    """Add the distinct `segments` that each row's user belonged to at viewing time.

    `viewers` must have `user_no`, and a `first_date` and `last_date` inside the window. Rows are
    neither dropped nor duplicated, so row counts remain viewer counts.
    """
    spans = _collect_spans_per_user(_build_segment_spans(profiles, window, segmenter))
    segments = coalesce(_overlapping_segments(), array(_default_segment(segmenter)))
    return (
        viewers.join(spans, "user_no", "left")
        .withColumn("segments", segments)
        .drop("spans")
    )


def attach_segment_mask(
    viewers: DataFrame,
    profiles: DataFrame,
    window: ReportWindow,
    segmenter: Segmenter = cell_mask,
) -> DataFrame:
    """Add `mask` and `has_profile`. Like `attach_segments`, but for a bitmask segmenter.

    Nearly all spans cover the full window and are aggregated into one bitmask per user. Individual
    spans are kept only for the few users who change age group.
    """
    spans = _build_segment_spans(profiles, window, segmenter)
    is_full_window = equal_null("until", lit(window.as_of))
    user_masks = spans.groupBy("user_no").agg(
        bit_or(when(is_full_window, col("segment")).otherwise(0)).alias("steady")
    )
    full_window_mask = coalesce("steady", _default_segment(segmenter))
    partial_window_mask = coalesce(or_all(_overlapping_segments()), lit(0))
    return (
        viewers.join(user_masks, "user_no", "left")
        .join(_collect_spans_per_user(spans.filter(~is_full_window)), "user_no", "left")
        .withColumn("mask", full_window_mask.bitwiseOR(partial_window_mask))
        .withColumn("has_profile", isnotnull("steady"))
        .drop("steady", "spans")
    )


def _default_segment(segmenter: Segmenter) -> Column:
    return segmenter(lit(None).cast("string"), lit(None).cast("int"))


def _build_segment_spans(
    profiles: DataFrame, window: ReportWindow, segmenter: Segmenter
) -> DataFrame:
    """Split each profile row into one or two (`user_no`, `segment`, `until`, `since`) spans.

    A span runs either from the window start to `until`, or from `since` to the window end.
    """
    birth = col("birth")
    profiles_with_age = profiles.select(
        "user_no",
        birth,
        coalesce("gender", lit(UNKNOWN_GENDER)).alias("gender"),
        age_decade(birth, window.start).alias("at_start"),
        age_decade(birth, window.as_of).alias("at_end"),
        lit(window.as_of).alias("as_of"),
    )
    explode_spans_sql = """inline(if(
        at_start <=> at_end,
        array(named_struct('decade', at_end, 'until', as_of, 'since', date(NULL))),
        array(
            named_struct('decade', at_start, 'until', turn - 1, 'since', date(NULL)),
            named_struct('decade', at_end, 'until', date(NULL), 'since', turn)
        )
    ))"""
    segment = segmenter(col("gender"), col("decade")).alias("segment")
    return (
        profiles_with_age.withColumn("turn", decade_entry_date(birth, col("at_end")))
        .selectExpr("user_no", "gender", explode_spans_sql)
        .select("user_no", segment, "until", "since")
    )


def _collect_spans_per_user(spans: DataFrame) -> DataFrame:
    """Collect each user's `spans` across all their profile rows, merged to one per segment."""
    merge_spans_sql = """if(size(spans) = 1, spans, transform(
        array_distinct(spans.segment),
        own -> named_struct(
            'segment', own,
            'until', array_max(filter(spans, s -> s.segment = own).until),
            'since', array_min(filter(spans, s -> s.segment = own).since)
        )
    )) AS spans"""
    distinct_spans = collect_set(struct("segment", "until", "since")).alias("spans")
    return aggregate_by_key(spans, ["user_no"], distinct_spans).selectExpr(
        "user_no", merge_spans_sql
    )


def _overlapping_segments() -> Column:
    return expr(
        "filter(spans, s -> first_date <= s.until OR last_date >= s.since).segment"
    )
