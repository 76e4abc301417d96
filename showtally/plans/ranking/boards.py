"""Ranking reports: segment leaderboards, rank changes between pushes, and data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    expr,
    isnull,
    lit,
    nullif,
    when,
)

from showtally.functions.bits import bit_mask
from showtally.operators.lineage import materialize_as_parquet
from showtally.operators.ordering import number_rows
from showtally.plans.ranking.records import (
    AGE_LABELS,
    ALL_AGES,
    ALL_GENDERS,
    GENDER_LABELS,
    RANKING,
    RANKS_PER_SEGMENT,
)
from showtally.plans.sync.diff import ITEM_KEY, SyncPlan
from showtally.plans.sync.pushes import (
    get_accepted_pushes,
    get_latest_pushes,
    join_push_rows,
)


def build_leaderboard(
    items: DataFrame,
    gender: str = GENDER_LABELS[ALL_GENDERS],
    age: str = AGE_LABELS[ALL_AGES],
) -> DataFrame:
    """Return each site's items with the given labels, numbered consecutively in rank order."""
    output_cols = ["slug", "rank_no", "title", "genre"]
    segment_items = items.filter((col("gender") == gender) & (col("age") == age))
    order_by = [asc_nulls_last("rank_no"), "slug"]
    numbered = number_rows(
        segment_items.select("site_id", *output_cols), order_by, ["site_id"]
    )
    return numbered.select("site_id", col("position").cast("int"), *output_cols)


def compute_rank_changes(pushes: DataFrame, rows: DataFrame) -> DataFrame:
    """Compare each title's rank per segment between a site's two latest accepted pushes."""
    latest_pushes = materialize_as_parquet(
        get_latest_pushes(get_accepted_pushes(RANKING, pushes, rows), 2)
    )

    def best_rank(recency: int) -> Column:
        return F.min(when(col("recency") == recency, col("rank_no")))

    movement = (
        when(isnull("previous_rank"), "new")
        .when(isnull("rank_no"), "out")
        .when(expr("rank_no < previous_rank"), "up")
        .when(expr("rank_no > previous_rank"), "down")
        .otherwise("same")
    )
    return (
        RANKING.entries(join_push_rows(latest_pushes, rows))
        .groupBy("site_id", "gender", "age", "title")
        .agg(best_rank(1).alias("rank_no"), best_rank(2).alias("previous_rank"))
        .withColumn("movement", movement)
    )


def find_inherited_genres(plan: SyncPlan, items: DataFrame) -> DataFrame:
    """Find slots that would keep a stale genre because their new title in the plan has none."""
    without_genre = plan.keys.filter("record IS NOT NULL AND record.genre IS NULL")
    return (
        without_genre.join(items.filter("genre <> ''"), ITEM_KEY)
        .filter(~equal_null("record.title", "title"))
        .selectExpr(*ITEM_KEY, "record.title", "title AS previous_title", "genre")
    )


def find_slot_gaps(pushes: DataFrame, rows: DataFrame) -> DataFrame:
    """Report the completeness of all 21 segments in each site's latest file, accepted or not."""
    latest_pushes = materialize_as_parquet(
        get_latest_pushes(pushes).select("push_id", "site_id")
    )
    in_range = col("rank_no").between(1, RANKS_PER_SEGMENT)
    segment_stats = (
        RANKING.entries(join_push_rows(latest_pushes, rows))
        .groupBy("site_id", "gender", "age")
        .agg(
            bit_or(when(in_range, bit_mask(col("rank_no") - 1))).alias("ranks"),
            count_if(~in_range).alias("out_of_range"),
            (count("*") - count_distinct("title")).alias("repeated_titles"),
        )
    )
    # Adding 1 flips the trailing ones and the lowest zero, so the number of flipped bits is the
    # first missing rank.
    first_gap = nullif(
        expr("bit_count(ranks ^ (ranks + 1))"), lit(RANKS_PER_SEGMENT + 1)
    )
    return (
        latest_pushes.withColumn("gender", explode(lit(list(GENDER_LABELS.values()))))
        .withColumn("age", explode(lit(list(AGE_LABELS.values()))))
        .join(segment_stats, ["site_id", "gender", "age"], "left")
        .fillna(0)
        .select(
            "site_id",
            "gender",
            "age",
            bit_count("ranks").alias("filled"),
            first_gap.alias("first_gap"),
            "out_of_range",
            "repeated_titles",
        )
    )
