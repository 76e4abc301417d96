import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from showtally.operators.joins import (
    join_lookup,
    filter_possible_matches,
    aggregate_by_key,
)
from showtally.plans.catalog.records import LINEUP
from showtally.plans.sync.pushes import join_push_rows
from tests.support import to_multiset, get_executed_plan, create_df, create_session

# Lower Spark's size thresholds so that small test inputs are planned like large tables.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def test_hot_key_uses_skew_join_when_joined_to_its_own_aggregate(spark):
    ids = create_session(spark, SKEW_JOIN_CONF).range(0, 40_000, numPartitions=8)
    skewed_df = ids.selectExpr("id", "if(id % 20 = 0, id, -1) AS key")
    joined_df = skewed_df.join(
        aggregate_by_key(skewed_df, ["key"], F.min("id").alias("least")), "key"
    )
    assert "SortMergeJoin(skew=true)" in get_executed_plan(
        joined_df.selectExpr("sum(id - least)")
    )


def test_large_file_is_cleaned_and_numbered_across_partitions(spark):
    session = create_session(spark, SKEW_JOIN_CONF)
    column_exprs = [f"string(id) AS {name}" for name in LINEUP.layout.columns]
    skewed_df = session.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 50 = 0, id % 999, 7) AS push_id", "id AS line_no", *column_exprs
    )
    pushes = session.range(999).selectExpr("id AS push_id")
    records = LINEUP.records(join_push_rows(pushes, skewed_df))
    partition_stats = records.groupBy(spark_partition_id()).agg(
        F.count("*"), F.max("sort_order")
    )
    assert "SortMergeJoin(skew=true)" in get_executed_plan(partition_stats)
    assert max(count for _, count, _ in partition_stats.collect()) < 50_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_is_broadcast_only_when_measured_size_is_within_limit(spark, how):
    session = create_session(spark, SKEW_JOIN_CONF)
    df = session.range(200).selectExpr("id", "nullif(id % 4, 3) AS key")
    lookup_df = create_df(
        session, "key long, value string", [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    )
    shuffle_join, broadcast_join = (
        join_lookup(df, lookup_df, "key", how, limit) for limit in (10, 10_000)
    )
    assert "SortMergeJoin" in get_executed_plan(
        shuffle_join
    ) and "hashpartitioning" not in get_executed_plan(broadcast_join)
    assert (
        to_multiset(shuffle_join)
        == to_multiset(broadcast_join)
        == to_multiset(df.join(lookup_df, "key", how))
    )


def test_filters_to_possible_matches_without_shuffle(spark):
    keys_df = spark.range(0, 300_000, 100)
    filtered_df = filter_possible_matches(spark.range(300_000), keys_df, ["id"])
    assert "hashpartitioning(id" not in get_executed_plan(filtered_df)
    assert (
        to_multiset(keys_df) <= to_multiset(filtered_df) and filtered_df.count() < 3100
    )
