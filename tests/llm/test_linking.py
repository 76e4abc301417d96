from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
from pyspark.sql import Window
from pyspark.sql.functions import count, count_distinct

from showtally.llm.buckets import distinct_buckets, bucket_members_with_size
from showtally.llm.linking import (
    compare_in_portions,
    compare_in_tiles,
    find_connected_components,
    find_cross_group_pairs,
)
from showtally.operators.lineage import (
    _active_scopes,
    scratch_released,
    materialize_as_parquet,
)
from tests.llm.corpus import components
from tests.support import to_multiset, create_df


def _find_groups(members_df, verify):
    return find_connected_components(
        members_df,
        verify,
        lambda remaining_df: verify(find_cross_group_pairs(remaining_df)),
    )


def test_finds_keys_shared_by_distinct_nodes_within_and_across_partitions(spark):
    def compute_keys(batch):
        nodes = np.unique(batch["id"].to_numpy() % 100).astype(np.uint64)
        keys = np.where(nodes < 3, 7, np.where(nodes % 80 == 10, 8, nodes << 50))
        return keys, nodes

    members_df = bucket_members_with_size(
        spark.range(200, numPartitions=4), compute_keys, 200
    )
    assert set(to_multiset(members_df, "key", "node")) == {
        (7, 0),
        (7, 1),
        (7, 2),
        (8, 10),
        (8, 90),
    }


def test_components_include_edges_between_non_pivot_nodes(spark):
    rng = Random(8)
    buckets = [rng.sample(range(600), size) for size in (2, 2, 3, 9, 40, 300)]
    rows = [(key, node, 0.0) for key, nodes in enumerate(buckets) for node in nodes]
    roots_df = _find_groups(
        create_df(spark, "key long, node long, weight double", rows),
        lambda pairs_df: pairs_df.filter("abs(source - target) = 7"),
    )
    edges = [
        (a, b)
        for nodes in buckets
        for a, b in combinations(nodes, 2)
        if abs(a - b) == 7
    ]
    root_by_node = dict(roots_df.collect())
    assert components(range(600), root_by_node.items()) == components(range(600), edges)
    assert root_by_node.keys().isdisjoint(root_by_node.values())


def test_comparison_count_is_linear_for_large_group_with_unmatched_pivot(spark):
    comparison_counts = []

    def verify(pairs_df):
        pairs_df = materialize_as_parquet(pairs_df)
        comparison_counts.append(pairs_df.count())
        return pairs_df.filter("source > 0 AND target > 0")

    members_df = spark.range(5000).selectExpr(
        "0L AS key", "id AS node", "-double(id) AS weight"
    )
    roots_df = _find_groups(members_df, verify)
    assert tuple(roots_df.agg(count("*"), count_distinct("root")).first()) == (4998, 1)
    assert sum(comparison_counts) <= 3 * 5000


def test_distinct_buckets_deduplicates_splits_at_gaps_and_preserves_hot_buckets(spark):
    def generate_keys(batch):
        nodes = batch["node"].to_numpy()
        levels = np.select([nodes == 5000, nodes == 9000, nodes == 9001], [4, 9, 11], 0)
        duplicate_indices = np.flatnonzero(np.isin(nodes, [1, 5000, 9000, 9001]))
        for key in range(1, 30):
            yield np.full(
                len(duplicate_indices), key << 59, np.uint64
            ), duplicate_indices, levels
        hot_key_indices = np.flatnonzero((nodes < 6000) | (nodes == 9001))
        yield np.full(
            len(hot_key_indices), 2**64 - 1, np.uint64
        ), hot_key_indices, levels
        yield nodes.astype(np.uint64) << 30, np.arange(len(nodes)), levels

    nodes_df = spark.range(10_000, numPartitions=3).toDF("node")
    buckets = defaultdict(list)
    for key, nodes in distinct_buckets(
        nodes_df, generate_keys, 20_000, 4, 1 << 20
    ).collect():
        buckets[key] += nodes
    assert sorted(map(sorted, buckets.values())) == [
        [*range(6000), 9001],
        [1, 5000],
        [9000, 9001],
    ]


def _make_numbered_texts(spark):
    def have_same_last_digit(texts, left, right):
        digits = np.array([text[-1] for text in texts.to_pylist()])
        return digits[left] == digits[right]

    return (
        spark.range(300).selectExpr("id AS node", "string(id) AS text"),
        have_same_last_digit,
    )


def test_pair_in_multiple_large_buckets_is_compared_once(spark):
    schema = "key long, node long, root long, major long, size long, outsiders long"
    rows = [
        (key, node, node * (node >= 200), 0, 203, 3)
        for key in range(6)
        for node in range(203)
    ]
    edges_df = compare_in_tiles(
        create_df(spark, schema, rows), *_make_numbered_texts(spark)
    )
    assert to_multiset(edges_df, "source", "target") == Counter(
        (source, target)
        for source in (200, 201, 202)
        for target in range(source % 10, 200, 10)
    )


def test_batched_comparison_does_not_drop_or_duplicate_pairs(spark):
    rows = [(node, node * node % 300, 1, 2) for node in range(300)]
    pairs_df = create_df(
        spark, "source long, target long, source_root long, target_root long", rows
    )
    edges_df = compare_in_portions(pairs_df, *_make_numbered_texts(spark), room=100)
    assert to_multiset(edges_df) == Counter(
        row for row in rows if row[0] % 10 == row[1] % 10
    )


def test_compares_all_pairs_in_hot_buckets_without_materializing_them(spark):
    def sum_is_multiple_of_500(texts, left, right):
        numbers = np.array(texts.to_pylist()).astype(int)
        return (numbers[left] + numbers[right]) % 500 == 0

    buckets = [range(1100), [0, *range(700, 1500)], [1500, 1501, 2499, 2500]]
    rows = [
        (key, node, node, nodes[0])
        for key, nodes in enumerate(buckets)
        for node in nodes
    ]
    members_df = create_df(spark, "key long, node long, root long, major long", rows)
    members_df = members_df.withColumn(
        "size", count("*").over(Window.partitionBy("key"))
    )
    texts_df = spark.range(3000).selectExpr("id AS node", "string(id) AS text")
    with scratch_released(spark):
        edges_df = compare_in_tiles(members_df, texts_df, sum_is_multiple_of_500)
        actual = to_multiset(edges_df, "target", "source")
        assert all(
            spark.read.parquet(path).count() <= len(rows)
            for path in _active_scopes.get()[0]
        )
    expected = {
        pair
        for nodes in buckets
        for pair in combinations(nodes, 2)
        if sum(pair) % 500 == 0
    }
    assert actual == Counter(expected)
    batched_edges_df = compare_in_tiles(
        members_df, texts_df, sum_is_multiple_of_500, room=3000
    )
    assert to_multiset(batched_edges_df, "target", "source") == actual
