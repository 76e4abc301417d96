"""Daily and weekly audience trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    desc,
    expr,
    get,
    lit,
)

from showtally.functions import dates
from showtally.functions.bits import BitSet
from showtally.functions.shares import array_total
from showtally.plans.audience.plays import aggregate_title_viewers
from showtally.plans.audience.window import ReportWindow
from showtally.sources.store import Partitioning, Partitions, Store

TRAILING_TABLE = "trailing_viewers"

# Local hour of the daily run that produces the first report for the previous day.
DAILY_RUN_HOUR = 5


def aggregate_viewer_active_days(
    plays: DataFrame, window: ReportWindow
) -> tuple[DataFrame, BitSet]:
    """Return one row per title and viewer, and the bitset of their active days in the window."""
    active_days = BitSet("days", window.size)
    return (
        aggregate_title_viewers(
            plays, *active_days.gather(window.day_index("local_date"))
        ),
        active_days,
    )


def cumulative_reach(plays: DataFrame, window: ReportWindow, floor: int) -> DataFrame:
    """Count daily, new and cumulative viewers for every date in the window.

    Only titles with at least `floor` viewers are included.
    """
    viewers, active_days = aggregate_viewer_active_days(plays, window)
    first_day = col("first_day")

    def count_per_day(predicate) -> Column:
        return array(*[count_if(predicate(day)) for day in range(window.size)])

    return (
        viewers.withColumn("first_day", window.day_index("first_date"))
        .groupBy("title")
        .agg(
            count("*").alias("total_uv"),
            count_per_day(lambda day: active_days.has_any(day, day)).alias("daily"),
            count_per_day(lambda day: first_day == day).alias("new"),
        )
        .filter(col("total_uv") >= floor)
        .selectExpr("title", "new", "posexplode(daily) AS (day, daily_uv)")
        .select(
            "title",
            date_add(lit(window.start), "day").alias("local_date"),
            "daily_uv",
            get("new", "day").alias("new_uv"),
            array_total(F.slice("new", 1, col("day") + 1)).alias("cumulative_uv"),
        )
    )


def compute_viewing_frequency(plays: DataFrame, window: ReportWindow) -> DataFrame:
    """Count each title's viewers with exactly N and at least N active days."""
    viewers, active_days = aggregate_viewer_active_days(plays, window)
    frequency_window = Window.partitionBy("title").orderBy(desc("active_days"))
    return (
        viewers.groupBy("title", active_days.count().alias("active_days"))
        .agg(count("*").alias("uv"))
        .withColumn("at_least_uv", F.sum("uv").over(frequency_window))
    )


def compute_weekly_retention(plays: DataFrame) -> DataFrame:
    """Compute weekly retention per title, with cohorts defined by the week of first viewing."""
    weeks_later = expr("int(datediff(week, cohort_week) div 7) AS weeks_later")
    # Every cohort member is active in the first week, so the maximum count is the cohort size.
    cohort_size = F.max("uv").over(Window.partitionBy("title", "cohort_week"))
    return (
        plays.select("title", "user_no", dates.week_start("local_date").alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_no", "title"))
        )
        .groupBy("title", "cohort_week", weeks_later)
        .agg(count("*").alias("uv"))
        .withColumn("cohort_uv", cohort_size)
        .withColumn("retention", col("uv") / col("cohort_uv"))
    )


def count_trailing_viewers(
    plays: DataFrame, last_window: ReportWindow, report_dates: int
) -> DataFrame:
    """Compute `total_uv` and `uv_change` per title for `report_dates` daily sliding windows.

    The series ends at `last_window`. `plays` must match `last_window.widened(report_dates)`.
    Each play is shuffled once, regardless of how many windows contain it.
    """
    viewers, active_days = aggregate_viewer_active_days(
        plays, last_window.widened(report_dates)
    )
    # Window 0 ends the day before the first report date, and serves only as its baseline.
    counts = [
        count_if(active_days.has_any(day, day + last_window.days))
        for day in range(report_dates + 1)
    ]
    baseline_date = lit(last_window.shifted(-report_dates).as_of)
    return (
        viewers.groupBy("title")
        .agg(array(*counts).alias("counts"))
        .selectExpr("title", "counts", "posexplode(counts) AS (day, total_uv)")
        .filter("day > 0 AND total_uv > 0")
        .select(
            date_add(baseline_date, "day").alias("as_of"),
            "title",
            "total_uv",
            expr("total_uv - counts[day - 1] AS uv_change"),
        )
    )


def backfill_trailing_viewers(
    plays: DataFrame, last_window: ReportWindow, report_dates: int, store: Store
) -> DataFrame:
    """Overwrite only the requested `as_of` partitions of `trailing_viewers`; return the table."""
    partition_dates = ReportWindow(last_window.as_of, report_dates - 1).dates
    draft = store.draft()
    draft.replace_partitions(
        TRAILING_TABLE,
        count_trailing_viewers(plays, last_window, report_dates),
        Partitions(Partitioning.by_date("as_of"), partition_dates),
    )
    return draft.publish().read(TRAILING_TABLE)


def compute_late_row_restatement(
    plays: DataFrame, run_hour: int = DAILY_RUN_HOUR
) -> DataFrame:
    """Find (title, date) pairs whose viewer count increased after the next morning's run.

    `settled_at` is the load time at which the count reached its final value.
    """
    cutoff = dates.local_instant("local_date", 24 + run_hour)
    return (
        plays.groupBy("title", "local_date", "user_no")
        .agg(F.min("loaded_at").alias("known_at"))
        .groupBy("title", "local_date")
        .agg(
            count_if(col("known_at") <= cutoff).alias("first_uv"),
            count("*").alias("final_uv"),
            F.max("known_at").alias("settled_at"),
        )
        .filter("final_uv > first_uv")
    )
