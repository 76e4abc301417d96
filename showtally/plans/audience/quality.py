"""Data quality metrics for log rows that are excluded from the report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from showtally.functions.dates import is_hour_stamp
from showtally.operators import bitmaps
from showtally.operators.joins import filter_possible_matches, aggregate_by_key
from showtally.operators.lineage import materialize_as_parquet
from showtally.plans.audience.plays import (
    is_play_type,
    is_started,
    is_in_window,
    source_work_code,
    get_redirect_targets,
    resolve_codes,
)
from showtally.plans.audience.titles import is_work, get_titled_works
from showtally.plans.audience.window import ReportWindow

_CODE_COLUMNS = ("media_code", "own_code")


def _is_false_or_null(condition: Column) -> Column:
    return ~coalesce(condition, lit(False))


def _get_titled_codes(content: DataFrame, name: str) -> DataFrame:
    """Return the distinct codes that map to a title, as column `name`, with `titled` set to true."""
    codes = get_titled_works(content).select(col("media_code").alias(name))
    return aggregate_by_key(codes, [name], lit(True).alias("titled"))


def build_log_funnel(
    log: DataFrame, redirects: DataFrame, content: DataFrame, window: ReportWindow
) -> DataFrame:
    """Count log rows by media type and outcome: the first failed rule, or how the title resolved.

    The log is pre-aggregated by code, so only those counts are joined to the lookups. Both lookups
    have one row per code, so every log row is counted exactly once.
    """
    redirect_flags = aggregate_by_key(
        get_redirect_targets(redirects).join(
            _get_titled_codes(content, "target"), "target", "left"
        ),
        ["media_code"],
        bool_or(isnotnull("target")).alias("moves"),
        bool_or(isnull("target")).alias("keeps_own"),
        bool_or("titled").alias("target_titled"),
    )
    has_title = expr("target_titled OR (titled AND coalesce(keeps_own, true))")
    rejection_reason = (
        when(~is_hour_stamp("utc_time"), "bad_stamp")
        .when(~is_in_window(window), "outside_window")
        .when(_is_false_or_null(is_play_type()), "other_type")
        .when(_is_false_or_null(is_started()), "not_started")
        .when(isnull("user_no"), "no_user")
    )
    lookup_outcome = when(_is_false_or_null(has_title), "no_title").when(
        col("moves"), "redirected"
    )
    code_cols = [
        when(isnull("stopped"), col(name)).alias(name) for name in _CODE_COLUMNS
    ]
    return (
        log.select("*", source_work_code(), rejection_reason.alias("stopped"))
        .groupBy("media_type", "stopped", *code_cols)
        .count()
        .join(redirect_flags, "media_code", "left")
        .join(_get_titled_codes(content, "own_code"), "own_code", "left")
        .groupBy(
            "media_type",
            coalesce("stopped", lookup_outcome, lit("direct")).alias("outcome"),
        )
        .agg(F.sum("count").alias("row_count"))
    )


def find_uncatalogued_codes(
    plays: DataFrame, redirects: DataFrame, content: DataFrame
) -> DataFrame:
    """Find codes that qualified plays resolve to but that have no title, with the likely reason.

    Only distinct codes are joined to the lookups. Potentially unmatched plays are then filtered
    without a shuffle and aggregated into user bitmaps, which avoids the skew of sending all plays
    of a popular code to one task.
    """
    targets = get_redirect_targets(redirects)
    # A null target and a target equal to the play's `own_code` give the same code; count it once.
    untitled_codes = materialize_as_parquet(
        resolve_codes(plays.select(*_CODE_COLUMNS).distinct(), redirects)
        .filter("code IS NOT NULL")
        .join(_get_titled_codes(content, "code"), "code", "left_anti")
        .select(*_CODE_COLUMNS, "code")
        .distinct()
    )
    # Use a struct as a null-safe join key: null fields compare as equal inside a struct.
    join_key = struct(*_CODE_COLUMNS).alias("played")
    unmatched_counts = (
        filter_possible_matches(plays, untitled_codes, _CODE_COLUMNS)
        .groupBy(*_CODE_COLUMNS, bitmaps.word_index("user_no"))
        .agg(
            count("*").alias("play_rows"),
            bit_or(bitmaps.member_bit("user_no")).alias("bits"),
        )
        .select(join_key, "word", "play_rows", "bits")
        .join(untitled_codes.select(join_key, "code"), "played")
        .groupBy("code", "word")
        .agg(F.sum("play_rows").alias("play_rows"), bit_or("bits").alias("bits"))
        .groupBy(col("code").alias("media_code"))
        .agg(F.sum("play_rows").alias("play_rows"), bitmaps.member_count().alias("uv"))
    )
    work_counts = content.groupBy("media_code").agg(
        count_if(is_work()).alias("work_rows")
    )
    redirect_counts = targets.groupBy("media_code").agg(
        count("target").alias("targets")
    )
    reason = (
        when(col("work_rows") > 0, "no_title")
        .when(isnotnull("work_rows"), "other_type")
        .when(col("targets") > 0, "needs_second_hop")
        .otherwise("unknown")
    )
    return (
        unmatched_counts.join(work_counts, "media_code", "left")
        .join(redirect_counts, "media_code", "left")
        .select("media_code", reason.alias("reason"), "play_rows", "uv")
    )
