from collections import Counter
from random import Random
from threading import get_ident

import numpy as np
import pyarrow as pa
import pytest

from showtally.llm import edit_distance as distances
from showtally.llm import linking, simhash
from tests.llm.corpus import edit_distance, apply_random_edits, generate_text
from tests.support import to_multiset, create_df


def _record_calls(monkeypatch, module, name: str) -> list[tuple]:
    """Record a function's call arguments from this thread only, since tests run concurrently."""
    calls = []
    thread_id = get_ident()
    original = getattr(module, name)

    def spy(*args):
        if get_ident() == thread_id:
            calls.append(args)
        return original(*args)

    monkeypatch.setattr(module, name, spy)
    return calls


def test_prefilter_skips_edit_distance_for_unrelated_lines(monkeypatch):
    call_logs = [
        _record_calls(monkeypatch, distances, name)
        for name in ("_fill_band", "_reach_the_end")
    ]
    rng = Random(34)
    lines = [generate_text(rng, 200)[:400] for _ in range(80)]
    left, right = np.triu_indices(len(lines), 1)
    assert not distances.within_edit_distance(
        lines, left, right, np.full(len(left), 40)
    ).any()
    assert (
        sum(len(limits) for calls in call_logs for *_, limits in calls)
        <= len(left) // 100
    )


@pytest.mark.parametrize("copies", [1, 3100])
def test_edit_distance_limit_is_exact_for_small_and_large_batches(copies):
    rng = Random(35)
    lines = [generate_text(rng, size) for size in (3, 10, 30)]
    pairs = [(line, f"{apply_random_edits(rng, line, 2)}##") for line in lines]
    pairs += [
        ("", "ab"),
        ("abcdefghij", "ab#def#hij"),
        ("a" * 257, "a" * 259),
        ("é\0b", "b\0é"),
    ]
    texts = [text for pair in pairs for text in pair]
    exact_distances = np.repeat([edit_distance(*pair) for pair in pairs], copies)
    left = np.repeat(np.arange(0, len(texts), 2), copies)
    assert distances.within_edit_distance(texts, left, left + 1, exact_distances).all()
    assert not distances.within_edit_distance(
        texts, left + 1, left, exact_distances - 1
    ).any()
    assert distances.within_edit_distance(texts, left, left, exact_distances).all()


def test_minhash_applies_only_assigned_hash_functions_to_each_part(monkeypatch):
    minhash_calls = _record_calls(monkeypatch, simhash, "_elected")
    layout = simhash.layouts_for(0.9)[2].split(80)[-1]
    line = generate_text(Random(36), 200)[: 30 * layout.parts - layout.gram + 1]
    simhash.block_keys_for_layouts(pa.array([line]), [layout])
    n_hashes = sum(
        features.size * len(multipliers) for features, multipliers in minhash_calls
    )
    assert n_hashes == 30 * len(layout.blocks) * layout.voters


@pytest.mark.parametrize("shape", [(1, 1), (3, 9000), (900, 30), (5000, 30)])
def test_minhash_returns_minimum_per_hash_function(shape):
    rng = np.random.default_rng(37)
    features = rng.integers(2**32, size=shape, dtype=np.uint32)
    multipliers = rng.integers(2**32, size=23, dtype=np.uint32) | 1
    expected = [
        (features * multiplier).min(axis=1).tolist() for multiplier in multipliers
    ]
    assert simhash._elected(features, multipliers).tolist() == expected


def test_block_keys_are_independent_of_other_lines_in_batch():
    rng = Random(38)
    lines = [
        generate_text(rng, 900)[:size]
        for size in (2, 3, 36, 39, 64, 109, 128, 255, 1400, 2000)
    ]
    keys, offsets = simhash.block_keys(pa.array(lines), 0.9)
    unbatched_keys = [
        simhash.block_keys(pa.array([line]), 0.9)[0].tolist() for line in lines
    ]
    assert [
        line_keys.tolist() for line_keys in np.split(keys, offsets[1:-1])
    ] == unbatched_keys


def test_merge_buckets_selects_hub_by_highest_weight_then_node_id(spark):
    min_long, max_long = -(2**63), 2**63 - 1
    rows = [
        (1, [min_long, max_long]),
        (2, [min_long, 5]),
        (3, [max_long - 2, max_long - 1]),
    ]
    members_df = linking.merge_buckets(
        create_df(spark, "key long, nodes array<long>", rows)
    )
    expected = [(min_long, min_long, 2), (min_long, max_long, -1), (min_long, 5, -1)]
    expected += [(max_long - 1, max_long - 1, 1), (max_long - 1, max_long - 2, -1)]
    assert to_multiset(members_df, "key", "node", "weight") == Counter(expected)
