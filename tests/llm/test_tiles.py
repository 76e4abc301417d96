from collections import Counter

import numpy as np
import pytest

from showtally.llm import linking
from tests.support import to_multiset, create_df

_MEMBERS_SCHEMA = "key long, node long, root long, major long"


def _create_texts_df(spark, count: int):
    return spark.range(count).selectExpr("id AS node", "string(id) AS text")


def test_small_buckets_sharing_a_component_are_not_replicated_to_many_tiles(spark):
    compared_nodes = spark.sparkContext.accumulator(0)

    def match_all(texts, left, right):
        compared_nodes.add(len(np.union1d(left, right)))
        return np.ones(len(left), bool)

    rows = [
        (key, node, node, 0)
        for key in range(1, 3001)
        for node in (0, 2 * key - 1, 2 * key)
    ]
    edges = linking.compare_in_tiles(
        create_df(spark, _MEMBERS_SCHEMA, rows),
        _create_texts_df(spark, 6001),
        match_all,
    )
    expected = [(node, 0) for node in range(1, 6001)]
    expected += [(node, node - 1) for node in range(2, 6001, 2)]
    assert to_multiset(edges, "source", "target") == Counter(expected)
    assert compared_nodes.value <= len(rows)


@pytest.mark.parametrize("room", [3000, 1500])
def test_each_pair_is_compared_once_when_large_bucket_is_split(spark, room):
    compared_pairs = spark.sparkContext.accumulator(0)

    def are_consecutive(texts, left, right):
        compared_pairs.add(len(left))
        numbers = texts.cast("int64").to_numpy()
        return numbers[left] == numbers[right] + 1

    members = create_df(
        spark, _MEMBERS_SCHEMA, [(0, node, node, 0) for node in range(1100)]
    )
    edges = linking.compare_in_tiles(
        members, _create_texts_df(spark, 1100), are_consecutive, room
    )
    assert to_multiset(edges, "source", "target") == Counter(
        (node, node - 1) for node in range(1, 1100)
    )
    assert compared_pairs.value == 1100 * 1099 // 2
