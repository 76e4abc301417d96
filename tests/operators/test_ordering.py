from collections import Counter
from random import Random

from pyspark.sql.functions import col, desc

from showtally.operators.ordering import (
    number_lines,
    number_rows,
    compute_rank_counts,
    top_n_per_group,
)
from tests.support import to_multiset, get_executed_plan, create_df, create_session

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def test_row_numbers_are_consecutive_across_partitions_for_skewed_and_null_groups(
    spark,
):
    rng = Random(1)
    rows = [(rng.choice(["hot"] * 8 + ["rare", None]), key) for key in range(600)]
    expected = Counter()
    for group in ("hot", "rare", None):
        keys = sorted((key for name, key in rows if name == group), reverse=True)
        expected.update(
            (group, key, row_number, len(keys))
            for row_number, key in enumerate(keys, 1)
        )

    df = create_df(
        create_session(spark, NO_COALESCE_CONF), "name string, key int", rows
    )
    assert (
        to_multiset(number_rows(df, [desc("key")], ["name"], size_name="size"))
        == expected
    )
    assert to_multiset(number_rows(df, ["key"])) == Counter(
        (*row, row[1] + 1) for row in rows
    )


def test_lines_are_renumbered_consecutively_across_blocks(spark):
    line_numbers = sorted(Random(2).sample(range(-50, 400), 90))
    df = create_df(
        spark, "file int, line long", [(1, line) for line in line_numbers] + [(2, 399)]
    )
    expected = [
        (1, line, row_number) for row_number, line in enumerate(line_numbers, 1)
    ] + [(2, 399, 1)]
    assert to_multiset(
        number_lines(df, "file", "line", "place", block_size=16)
    ) == Counter(expected)


def test_rank_counts_group_tied_values(spark):
    df = create_df(spark, "uv long", [(40,), (50,), (50,), (60,)])
    actual = to_multiset(compute_rank_counts(df, "uv"), "uv", "below", "at", "above")
    assert actual == Counter([(40, 0, 1, 3), (50, 1, 2, 1), (60, 3, 1, 0)])


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).withColumn("odd", col("id") % 2), ["odd"], [desc("id")], 2
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)
    assert to_multiset(top_df) == Counter(
        [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)]
    )
