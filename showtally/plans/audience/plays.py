"""Derive plays, views and viewers from log rows. All audience metrics build on these.

* A *play* is a qualifying log row: a signed-in user started an episode, movie or channel.
* A *view* is a distinct title, user, local date and local hour.
* A *viewer* is a distinct title and user.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    try_element_at,
    when,
)

from showtally.functions import dates
from showtally.operators import bitmaps
from showtally.operators.joins import join_lookup
from showtally.operators.lineage import materialize_as_parquet
from showtally.plans.audience.titles import get_code_titles
from showtally.plans.audience.window import ReportWindow

# The media types that count as viewing, and the log type whose count indicates playback started.
PLAY_TYPES = ("EPISODE", "MOVIE", "CHANNEL")
VIEWING_LOG_TYPE = "01"


def is_play_type() -> Column:
    """Return whether a log row's media type is one of `PLAY_TYPES`."""
    return col("media_type").isin(*PLAY_TYPES)


def is_started() -> Column:
    """Return whether a log row records any viewing, or null if its viewing count is missing."""
    return try_element_at("log_type_cnt", lit(VIEWING_LOG_TYPE)) > 0


def is_in_window(
    window: ReportWindow, offset_hours: int = dates.UTC_OFFSET_HOURS
) -> Column:
    """Return whether a valid timestamp falls in the window.

    Compares the raw string so that the predicate can be pushed down to the scan.
    """
    start_inclusive = dates.first_stamp(window.start, offset_hours)
    end_exclusive = dates.first_stamp(window.as_of + timedelta(days=1), offset_hours)
    utc_time = col("utc_time")
    return (utc_time >= start_inclusive) & (utc_time < end_exclusive)


def source_work_code() -> Column:
    """Return a play's work code before redirects. Episodes and channels roll up to their parent."""
    return expr("if(media_type = 'MOVIE', media_code, related_media_code) AS own_code")


def filter_qualified_plays(
    log: DataFrame,
    window: ReportWindow | None = None,
    offset_hours: int = dates.UTC_OFFSET_HOURS,
) -> DataFrame:
    """Return plays with their `epoch_hour` and local time, optionally restricted to `window`."""
    plays = log.filter(is_play_type() & isnotnull("user_no") & is_started())
    if window is None:
        valid_plays = plays.filter(dates.is_hour_stamp("utc_time"))
        plays_with_time = valid_plays.withColumns(
            _time_columns(dates.epoch_hour("utc_time"), offset_hours)
        )
    else:
        # Joining to the small hour dimension is cheaper than validating and parsing each timestamp.
        hour_dim = broadcast(
            _build_hour_dimension(log.sparkSession, window, offset_hours)
        )
        plays_with_time = plays.filter(is_in_window(window, offset_hours)).join(
            hour_dim, "utc_time"
        )
    return plays_with_time.select(
        "user_no",
        "media_code",
        source_work_code(),
        "epoch_hour",
        "local_date",
        "local_hour",
        "loaded_at",
    )


def _time_columns(epoch_hour: Column, offset_hours: int) -> dict[str, Column]:
    return {
        "epoch_hour": epoch_hour,
        "local_date": dates.local_date(epoch_hour, offset_hours),
        "local_hour": dates.local_hour(epoch_hour, offset_hours),
    }


def _build_hour_dimension(
    spark: SparkSession, window: ReportWindow, offset_hours: int
) -> DataFrame:
    """Build one timestamped row per hour of the window: 24 per day, regardless of log size."""
    first_hour = dates.first_hour(window.start, offset_hours)
    epoch_hour = col("id").cast("int")
    return spark.range(
        first_hour, first_hour + 24 * window.size, numPartitions=1
    ).withColumns(
        {
            "utc_time": dates.hour_stamp(epoch_hour),
            **_time_columns(epoch_hour, offset_hours),
        }
    )


def get_redirect_targets(redirects: DataFrame) -> DataFrame:
    """Return distinct (`media_code`, `target`) pairs. A null target means the play's `own_code`."""
    targets = redirects.selectExpr(
        "media_code_from AS media_code", "media_code_to AS target"
    )
    return targets.distinct()


def resolve_codes(plays: DataFrame, redirects: DataFrame) -> DataFrame:
    """Add each play's `code`. Redirects match the raw code and are followed for one hop only."""
    redirected = join_lookup(
        plays, get_redirect_targets(redirects), "media_code", "left"
    )
    return redirected.withColumn("code", coalesce("target", "own_code"))


def attach_titles(
    plays: DataFrame, redirects: DataFrame, content: DataFrame
) -> DataFrame:
    """Join each play to every `title` it resolves to, dropping unmatched plays.

    Duplicates are kept so that each metric pays only for the deduplication it needs.
    """
    titled_plays = join_lookup(
        resolve_codes(plays, redirects), get_code_titles(content), "code", "inner"
    )
    return titled_plays.drop("code", "target", "media_code", "own_code")


def deduplicate_views(plays: DataFrame) -> DataFrame:
    """Deduplicate titled plays to one row per view."""
    return plays.select("title", "user_no", "local_date", "local_hour").distinct()


def date_span() -> list[Column]:
    """Return aggregate expressions for the `first_date` and `last_date` of a group of plays."""
    return [
        F.min("local_date").alias("first_date"),
        F.max("local_date").alias("last_date"),
    ]


def aggregate_title_viewers(plays: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per viewer, with their `date_span` and any additional aggregates.

    The shuffle key is (title, user), so neither a popular title nor a very active account
    creates a hot key.
    """
    return plays.groupBy("title", "user_no").agg(*date_span(), *aggregates)


def aggregate_viewers_by_window(
    plays: DataFrame, windows: Sequence[ReportWindow]
) -> list[DataFrame]:
    """Compute `aggregate_title_viewers` per window in one pass. `plays` must cover all windows."""
    date_spans = []
    for index, window in enumerate(windows):
        date_in_window = when(
            col("local_date").between(window.start, window.as_of), col("local_date")
        )
        span = struct(
            F.min(date_in_window).alias("first_date"),
            F.max(date_in_window).alias("last_date"),
        )
        date_spans.append(span.alias(f"span_{index}"))
    viewers = materialize_as_parquet(plays.groupBy("title", "user_no").agg(*date_spans))
    title_col, user_col, *span_cols = viewers.columns
    return [
        viewers.select(title_col, user_col, f"{span_col}.*").dropna()
        for span_col in span_cols
    ]


def build_audience_bitmaps(plays: DataFrame) -> DataFrame:
    """Build a bitmap of each title's users, in the `showtally.operators.bitmaps` format."""
    return bitmaps.build_bitmaps(plays, ["title"], "user_no")


def count_unique_viewers(audiences: DataFrame, *keys: str) -> DataFrame:
    """Count the users in each audience bitmap as `total_uv`."""
    return audiences.groupBy(*keys).agg(bitmaps.member_count().alias("total_uv"))
