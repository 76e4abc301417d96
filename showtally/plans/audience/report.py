"""Per-title audience report: size, reach, demographic shares, hour and weekday distributions.

The report contains 44 exact distinct counts per title, all computed in one scan of the log.
Plays are aggregated to one row per title and viewer, with bitmasks for hours, weekdays and
demographic cells, so each distinct count reduces to a sum.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    transform,
    try_divide,
    weekday,
)

from showtally.functions.bits import bit_mask, count_per_bit
from showtally.functions.demographics import SIZE_BANDS, size_band
from showtally.functions.shares import array_total, distribution_text, percent
from showtally.functions.text import or_empty
from showtally.operators.lineage import materialize
from showtally.operators.ordering import number_rows, compute_rank_counts
from showtally.plans.audience.edits import apply_report_edits
from showtally.plans.audience.plays import (
    build_audience_bitmaps,
    aggregate_title_viewers,
    count_unique_viewers,
)
from showtally.plans.audience.profiles import DEMOGRAPHIC_CELLS, attach_segment_mask
from showtally.plans.audience.titles import get_title_metadata
from showtally.plans.audience.window import ReportWindow
from showtally.sources.csv_files import read_exported_csv, write_csv
from showtally.sources.store import Store

# Shares are suppressed below 30 viewers. By default, a title needs 10,000 to be published.
SHARE_FLOOR = 30
PUBLISHING_FLOOR = 10_000

EXPORT_NAME = "audience_report"
SHARE_COLUMNS = tuple(
    f"{gender.lower()}{decade}" for gender, decade in DEMOGRAPHIC_CELLS
)
REPORT_COLUMNS = {
    "title": "string",
    "genre": "string",
    "sub_genres": "string",
    "band": "string",
    "reach": "int",
    "branded": "int",
    **dict.fromkeys(SHARE_COLUMNS, "double"),
    "cast_info": "string",
    "hour_dist": "string",
    "dow_dist": "string",
}


def _hour_mask() -> Column:
    return bit_or(bit_mask(col("local_hour"))).alias("hours")


def _weekday_mask() -> Column:
    return bit_or(bit_mask(weekday("local_date"))).alias("weekdays")


def _hour_counts() -> Column:
    return count_per_bit("hours", 24).alias("hour_uv")


def _weekday_counts() -> Column:
    return count_per_bit("weekdays", 7).alias("dow_uv")


def cell_counts() -> list[Column]:
    """Return `total_uv`, `known_uv` and `cell_uv` aggregates for viewers with a cell `mask`."""
    return [
        count("*").alias("total_uv"),
        count_if(col("mask") != 0).alias("known_uv"),
        count_per_bit("mask", len(DEMOGRAPHIC_CELLS)).alias("cell_uv"),
    ]


def rank_titles(plays: DataFrame) -> DataFrame:
    """Rank watched titles by `total_uv` descending, returning the rank as `position`."""
    totals = count_unique_viewers(build_audience_bitmaps(plays), "title")
    return number_rows(totals, [desc("total_uv"), "title"])


def count_hourly_viewers(plays: DataFrame) -> DataFrame:
    """Count each title's distinct users in each of the 24 local hours, as `hour_uv`."""
    return (
        aggregate_title_viewers(plays, _hour_mask())
        .groupBy("title")
        .agg(_hour_counts())
    )


def count_weekday_viewers(plays: DataFrame) -> DataFrame:
    """Count each title's distinct users per weekday, starting with Monday, as `dow_uv`."""
    return (
        aggregate_title_viewers(plays, _weekday_mask())
        .groupBy("title")
        .agg(_weekday_counts())
    )


def with_distribution(titles: DataFrame, prefix: str) -> DataFrame:
    """Replace the `<prefix>_uv` counts with `<prefix>_uv_sum` and `<prefix>_dist`.

    The denominator is the sum of the counts, not the title's unique viewers, so shares sum to 100.
    """
    counts_col = f"{prefix}_uv"
    total_col = f"{prefix}_uv_sum"
    return (
        titles.withColumn(total_col, array_total(counts_col))
        .withColumn(f"{prefix}_dist", distribution_text(counts_col, col(total_col)))
        .drop(counts_col)
    )


def with_shares(titles: DataFrame, floor: int = SHARE_FLOOR) -> DataFrame:
    """Convert the `cell_counts` aggregates into the twelve demographic shares.

    Only titles with at least `floor` viewers and a nonzero `known_uv` are kept. Viewers of
    unknown gender or age count in the denominator, and a viewer with a birthday in the window
    may count twice, so the shares may not sum to 100.
    """
    shares = transform("cell_uv", lambda uv: percent(uv, col("total_uv")))
    return (
        titles.filter((col("total_uv") >= floor) & (col("known_uv") > 0))
        .withColumn("shares", shares)
        .withColumns(
            {name: get("shares", index) for index, name in enumerate(SHARE_COLUMNS)}
        )
        .drop("known_uv", "cell_uv", "shares")
    )


def demographic_shares(
    plays: DataFrame,
    profiles: DataFrame,
    window: ReportWindow,
    floor: int = SHARE_FLOOR,
) -> DataFrame:
    """Return `title`, `total_uv` and the shares `f10` to `m60` for each reportable title."""
    viewers = attach_segment_mask(aggregate_title_viewers(plays), profiles, window)
    return with_shares(viewers.groupBy("title").agg(*cell_counts()), floor)


def compute_reach_percentiles(
    titles: DataFrame, output_col: str = "reach"
) -> DataFrame:
    """Compute the percentile rank (0 to 100) of each `total_uv`; 0 if there is only one title."""
    other_count = col("below") + col("at") + col("above") - 1
    percentile = F.round(try_divide("below", other_count) * 100)
    score = coalesce(percentile.cast("int"), lit(0))
    return compute_rank_counts(titles, "total_uv").select(
        "total_uv", score.alias(output_col)
    )


def title_reach(
    titles: DataFrame,
    publishing_floor: int = PUBLISHING_FLOOR,
    bands: Mapping[int, str] = SIZE_BANDS,
) -> DataFrame:
    """Compute each title's `band`, `reach` and `published_reach` (among publishable titles)."""
    audience_sizes = materialize(titles.select("title", "total_uv"))
    published = audience_sizes.filter(col("total_uv") >= publishing_floor)
    band = size_band(col("total_uv"), bands).alias("band")
    return (
        audience_sizes.join(compute_reach_percentiles(audience_sizes), "total_uv")
        .join(
            compute_reach_percentiles(published, "published_reach"), "total_uv", "left"
        )
        .select("title", "total_uv", band, "reach", "published_reach")
    )


def audience_report(
    plays: DataFrame,
    profiles: DataFrame,
    content: DataFrame,
    window: ReportWindow,
    floor: int = PUBLISHING_FLOOR,
    bands: Mapping[int, str] = SIZE_BANDS,
    edited: DataFrame | None = None,
) -> DataFrame:
    """Build the report from the window's titled plays, sorted by unique viewers descending.

    A title gets one row per metadata variant, all with the same metrics. `branded` defaults to 0
    for editors to fill in, unless it is carried over from an earlier report passed as `edited`.
    """
    viewers = aggregate_title_viewers(plays, _hour_mask(), _weekday_mask())
    counts = (
        attach_segment_mask(viewers, profiles, window)
        .groupBy("title")
        .agg(*cell_counts(), _hour_counts(), _weekday_counts())
    )
    metrics = materialize(
        with_distribution(with_distribution(with_shares(counts, floor), "hour"), "dow")
    )
    label_columns = {
        "genre": or_empty("genre"),
        "band": size_band(col("total_uv"), bands),
        "branded": lit(0),
    }
    report_df = (
        metrics.join(compute_reach_percentiles(metrics), "total_uv")
        .join(get_title_metadata(content), "title")
        .withColumns(label_columns)
    )
    if edited is not None:
        report_df = apply_report_edits(materialize(report_df), edited)
    sorted_df = report_df.orderBy(
        desc("total_uv"), "title", "genre", "sub_genres", "cast_info"
    )
    return sorted_df.select(*REPORT_COLUMNS)


def export_report(report_df: DataFrame, store: Store) -> str:
    """Publish the report as CSV, replacing the previous export, and return its directory."""
    draft = store.draft()
    export_dir = draft.export(EXPORT_NAME, lambda path: write_csv(report_df, path))
    draft.publish()
    return export_dir


def read_report(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an exported CSV report using the report schema."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in REPORT_COLUMNS.items()
    )
    return read_exported_csv(spark, export_dir, schema)
