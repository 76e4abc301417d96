"""Sketch-based estimates for metrics that are queried too often to compute exactly each time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
)

from showtally.functions.bits import BitSet
from showtally.functions.text import trim
from showtally.operators.joins import aggregate_by_key
from showtally.plans.audience.plays import aggregate_title_viewers
from showtally.plans.audience.window import ReportWindow
from showtally.sources.store import Partitioning, Partitions, Store

SKETCH_TABLE = "daily_sketches"

# 2^13 HyperLogLog registers: at most 8 KiB per sketch, with a standard error of about 1.2%.
SKETCH_PRECISION = 13
# The quantile rank error is at most 1/10,000 of a title's viewer count.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def user_sketch() -> Column:
    """Aggregate the group's distinct users into a mergeable HyperLogLog `sketch`."""
    return hll_sketch_agg("user_no", SKETCH_PRECISION).alias("sketch")


def estimated_users() -> Column:
    """Merge the group's sketches and estimate the distinct user count as `approx_uv`."""
    return hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_uv")


def store_daily_sketches(
    plays: DataFrame, window: ReportWindow, store: Store
) -> DataFrame:
    """Write one sketch per title and date, and return the full table.

    Only the date partitions in `window` are overwritten.
    """
    sketches = plays.groupBy("title", "local_date").agg(user_sketch())
    draft = store.draft()
    draft.replace_partitions(
        SKETCH_TABLE,
        sketches,
        Partitions(Partitioning.by_date("local_date"), window.dates),
    )
    return draft.publish().read(SKETCH_TABLE)


def estimate_trailing_viewers(
    sketches: DataFrame, last_window: ReportWindow, num_windows: int
) -> DataFrame:
    """Estimate `approx_uv` per title for `num_windows` daily rolling windows up to `last_window`."""
    first_window = last_window.shifted(1 - num_windows)
    first_report = greatest("local_date", lit(first_window.as_of)).alias("first_report")
    last_report = least(
        date_add("local_date", last_window.days), lit(last_window.as_of)
    )
    # Most days fall in every window. Pre-aggregate them to avoid merging them once per window.
    return (
        sketches.filter(
            col("local_date").between(first_window.start, last_window.as_of)
        )
        .groupBy("title", first_report, last_report.alias("last_report"))
        .agg(hll_union_agg("sketch").alias("sketch"))
        .withColumn(
            "day", explode(expr("sequence(0, datediff(last_report, first_report))"))
        )
        .groupBy(date_add("first_report", "day").alias("as_of"), "title")
        .agg(estimated_users())
    )


def catalog_reach(plays: DataFrame, items: DataFrame) -> DataFrame:
    """Count each site's watched titles and estimate its unique viewers, joining on trimmed title."""
    trimmed_title = trim("title").alias("trimmed")
    audiences = aggregate_by_key(
        plays.groupBy("title").agg(user_sketch()).select(trimmed_title, "sketch"),
        ["trimmed"],
        count("*").alias("spellings"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return (
        items.select("site_id", trimmed_title)
        .distinct()
        .join(audiences, "trimmed", "left")
        .groupBy("site_id")
        .agg(
            coalesce(F.sum("spellings"), lit(0)).alias("matched_titles"),
            estimated_users(),
        )
    )


def estimate_viewing_quantiles(
    plays: DataFrame, window: ReportWindow, min_viewers: int
) -> DataFrame:
    """Estimate `QUANTILES` of hours per viewer for each title with at least `min_viewers` viewers."""
    hour_bitset = BitSet("hours", window.size * 24)
    hour_index = window.day_index("local_date") * 24 + col("local_hour")
    quantiles = percentile_approx(
        hour_bitset.count().cast("long"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        aggregate_title_viewers(
            plays.withColumn("hour", hour_index), *hour_bitset.gather(col("hour"))
        )
        .groupBy("title")
        .agg(count("*").alias("total_uv"), quantiles.alias("quantiles"))
        .filter(col("total_uv") >= min_viewers)
        .withColumns(
            {name: get("quantiles", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )
