from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from showtally.llm import queries
from showtally.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from showtally.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from showtally.llm.parity import sketch_sets
from showtally.llm.ragged import lengths_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    create_documents_df,
    apply_random_edits,
    generate_text,
    get_shingles,
)
from tests.support import assert_same_rows, to_multiset, run_sql


def _compute_reference_groups(texts: list, threshold: Fraction, width: int) -> Counter:
    shingle_sets = [get_shingles(text, width) for text in texts]
    edges = (
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and len(left & right) >= threshold * len(left | right)
    )
    groups = components(range(len(texts)), edges)
    return Counter(
        (i, len(shingle_sets[i]), min(group), len(group)) for i, group in groups.items()
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 4), Fraction(11, 20), Fraction(9, 10)]
)
def test_sets_at_threshold_pass_key_overlap_and_hamming_filters(threshold):
    rng = np.random.default_rng(5)
    for union_size in [*range(1, 200), 1023, 1366, 5000]:
        # A narrow hash range skews values into a few blocks, which is very rare with real hashes.
        hashes = rng.integers(
            1 << rng.choice([59, 64]).item(), size=union_size, dtype=np.uint64
        )
        diff_size = int(union_size * (1 - threshold))
        n_right_only = rng.choice([0, diff_size // 2])
        sets = [
            np.sort(hashes[n_right_only:]),
            np.sort(np.append(hashes[:n_right_only], hashes[diff_size:])),
        ]
        sketches = sketch_sets(
            np.concatenate(sets), lengths_to_offsets(list(map(len, sets))), threshold
        )
        left, right = np.flatnonzero(sketches.band == sketches.band[:2].max())
        shared_keys = np.intersect1d(
            *(sketches.keys[sketches.key_entry == entry] for entry in (left, right))
        )
        assert len(shared_keys) > sketches.spare[[left, right]].max()
        bits = np.split(sketches.bits.view(np.uint64), sketches.bit_offsets[1:])
        assert np.bitwise_count(bits[left] ^ bits[right]).sum() <= diff_size


@pytest.mark.parametrize(("threshold", "width"), [("0.75", 5), ("0.6", 2)])
def test_groups_match_brute_force(spark, threshold, width):
    rng = Random(6)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "a a a a a", "é", "É"]
    for size in (8, 20, 36, 68, 140, 300):
        text = generate_text(rng, size)
        texts += [
            apply_random_edits(rng, text, rng.randint(1, 1 + size // 16))
            for _ in range(14)
        ]
        texts += [text.rsplit(" ", (size - 4) // 4 + delta)[0] for delta in (0, 1)]
        for _ in range(8):
            texts.append(text)
            text = apply_random_edits(rng, text, 1 + size // 60)
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, list(enumerate(texts))), float(threshold), width
    )
    assert to_multiset(groups_df) == _compute_reference_groups(
        texts, Fraction(threshold), width
    )


def test_hot_buckets_from_shared_passage_preserve_groups(spark):
    rng = Random(7)
    passage = generate_text(rng, 100)
    texts = [f"{passage} {generate_text(rng, rng.randint(13, 26))}" for _ in range(250)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:20]]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, list(enumerate(texts)))
    )
    assert to_multiset(groups_df) == _compute_reference_groups(texts, Fraction(3, 4), 5)


def test_groups_match_reference_sql(spark, medium_dir):
    expected = run_sql(NEAR_DUPLICATE_GROUPS_SQL, medium_dir)
    assert_same_rows(queries.near_duplicate_groups(spark, medium_dir), expected)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    a, b, c, d = (generate_text(Random(seed), 60) for seed in range(4))
    expected = [
        (3, f"{a} more"),
        (7, b),
        (7, c),
        (None, d),
        (8, None),
        (9, None),
        (10, ""),
    ]
    duplicates = [(5, a), (None, a), (7, b), (8, None)]
    assert to_multiset(
        drop_near_duplicates(create_documents_df(spark, duplicates + expected)),
        "doc_id",
        "text",
    ) == Counter(expected)
