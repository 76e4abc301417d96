from collections import Counter
from itertools import permutations
from random import Random

import pytest

from showtally.operators.overlap import SetOverlaps
from tests.support import to_multiset, create_df


def _generate_sets() -> dict[int, set[int]]:
    """Generate random sets sharing two hot members, sets with only those two, and a disjoint set."""
    rng = Random(4)
    sets = {key: set(rng.sample(range(120), rng.randint(1, 30))) for key in range(25)}
    sets |= {25: set(), 26: set()}
    return {key: members | {-1, -2} for key, members in sets.items()} | {27: {500}}


SETS = _generate_sets()
INTERSECTION_SIZES = {
    (left, right): len(SETS[left] & SETS[right])
    for left, right in permutations(SETS, 2)
}

parametrize_max_sets = pytest.mark.parametrize("max_sets", [0, 4, 100])


def _build_overlaps(spark, max_sets: int) -> SetOverlaps:
    rows = [(key, member) for key, members in SETS.items() for member in members]
    return SetOverlaps(create_df(spark, "set_id long, member long", rows), max_sets)


def test_candidate_pairs_grow_linearly_when_one_member_is_in_every_set(spark):
    def count_candidates(num_sets: int) -> int:
        ids = spark.range(num_sets).selectExpr("id AS set_id", "1 AS weight")
        # Each set has a unique member, a member shared by all sets, and a hot member shared by ten.
        members = "explode(array(set_id, -1, -2 - set_id div 10)) AS member"
        return (
            SetOverlaps(ids.selectExpr("set_id", members), 4).contenders(3, ids).count()
        )

    assert count_candidates(1000) <= 2.05 * count_candidates(500) <= 2.05 * 500 * 8


@pytest.mark.parametrize("limit", [1, 3, 30])
@parametrize_max_sets
def test_top_overlaps_match_brute_force(spark, max_sets, limit):
    overlaps = _build_overlaps(spark, max_sets)
    weights = {key: [1.0, 0.5, 0.25][key % 3] for key in SETS}
    expected = Counter()
    for key in SETS:
        candidates = [other for other in SETS if INTERSECTION_SIZES.get((key, other))]
        ranked = sorted(
            candidates,
            key=lambda other: (-INTERSECTION_SIZES[key, other] * weights[other], other),
        )
        expected.update(
            (key, other, INTERSECTION_SIZES[key, other], rank)
            for rank, other in enumerate(ranked[:limit], 1)
        )

    top_df = overlaps.top(
        limit, create_df(spark, "set_id long, weight double", list(weights.items()))
    )
    assert to_multiset(top_df, "set_id", "other_id", "shared", "position") == expected
