import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from showtally.llm.edit_distance import within_edit_distance
from showtally.llm.lines import drop_duplicate_lines, normalise
from showtally.llm.ragged import lengths_to_offsets
from showtally.llm.simhash import (
    block_keys,
    block_keys_for_layouts,
    layouts_for,
    majority_bits,
)
from tests.llm.corpus import (
    components,
    create_documents_df,
    edit_distance,
    apply_random_edits,
    generate_text,
)
from tests.support import to_multiset

_SHORT_TEXTS = st.text("ab\0é\U0001f600", max_size=12)


def _check_within_edits(
    left: list[str], right: list[str], limits: np.ndarray
) -> np.ndarray:
    return within_edit_distance(
        [*left, *right], *np.split(np.arange(2 * len(left)), 2), limits
    )


def _get_key_sets(lines: list[str], similarity: float = 0.9) -> list[set]:
    keys, offsets = block_keys(pa.array(lines), similarity)
    return [set(line_keys) for line_keys in np.split(keys, offsets[1:-1])]


def _add_typos(rng: Random, line: str, interval: int, kind: str = "scattered") -> str:
    # Inject synthetic typos: one edit per `interval` characters.
    n_edits, chars = len(line) // interval, list(line)
    evenly_spaced = range(interval // 2, n_edits * interval, interval)
    for i in evenly_spaced if kind == "even" else rng.sample(range(len(line)), n_edits):
        digit = rng.choice("0123456789")
        chars[i] = (
            rng.choice([digit, "", digit + line[i]]) if kind == "shifting" else digit
        )
    return "".join(chars)


@settings(deadline=None)
@given(st.lists(st.tuples(_SHORT_TEXTS, _SHORT_TEXTS, st.integers(0, 9)), min_size=1))
def test_bounded_edit_distance_matches_reference(pairs):
    left, right, limits = zip(*pairs)
    expected = [edit_distance(a, b) <= limit for a, b, limit in pairs]
    assert _check_within_edits(left, right, np.array(limits)).tolist() == expected


def test_edit_distance_limit_is_exact_for_very_long_lines():
    line = generate_text(Random(9), 100_000)
    edited = "#".join(line[i : i + 1999] for i in range(0, len(line), 2000)) + "#"
    limits = edited.count("#") + np.array([-1, 0])
    assert _check_within_edits([line] * 2, [edited] * 2, limits).tolist() == [
        False,
        True,
    ]


@settings(deadline=None)
@given(st.lists(st.text(" \t\r.,-_aB1É漢", max_size=8)))
def test_normalises_case_punctuation_and_whitespace(lines):
    expected = [re.sub("[^a-z0-9é漢]+", " ", line.lower()).strip() for line in lines]
    assert normalise(pa.array(lines, pa.string())).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=40), max_size=8))
def test_majority_bits_requires_strict_majority(hash_groups):
    offsets = lengths_to_offsets(list(map(len, hash_groups)))
    hashes = np.array([value for group in hash_groups for value in group], np.uint64)
    expected = [
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in group) > len(group)
        )
        for group in hash_groups
    ]
    assert majority_bits(hashes, offsets[:-1], np.diff(offsets)).tolist() == expected


@pytest.mark.parametrize("voters", [1, 4, 7, 10])
def test_batched_majority_bits_matches_per_line_results(voters):
    hashes = np.random.default_rng(30).integers(
        2**64, size=(3 * voters, 5), dtype=np.uint64
    )
    ranges = np.arange(3) * voters, np.full(3, voters)
    expected = [majority_bits(column, *ranges).tolist() for column in hashes.T]
    assert majority_bits(hashes, *ranges).T.tolist() == expected


def test_edit_distance_limit_is_exact_for_mixed_length_lines():
    rng = Random(31)
    lines = [generate_text(rng, size) for size in (3, 8, 20, 45, 90)]
    targets = [
        _add_typos(rng, line, interval, "shifting")
        for interval in (3, 10)
        for line in lines
    ]
    targets += [line[len(line) // 3 :] for line in lines] + lines[::-1]
    distances = np.array(list(map(edit_distance, lines * 4, targets)))
    for sides in (lines * 4, targets), (targets, lines * 4):
        assert (
            _check_within_edits(*sides, distances).all()
            and not _check_within_edits(*sides, distances - 1).any()
        )


def test_blocking_has_high_recall_and_few_collisions():
    rng = Random(10)
    lines = [
        generate_text(rng, rng.choice([8, 15, 30, 60, 120, 400])) for _ in range(1500)
    ]
    variants = [
        apply_random_edits(rng, line, rng.randint(1, 1 + line.count(" ") // 14))
        for line in lines
    ]
    limits = np.array([max(map(len, pair)) // 10 for pair in zip(lines, variants)])
    is_similar = _check_within_edits(lines, variants, limits)
    keys = _get_key_sets(lines)
    shares_key = np.array(
        [bool(left & right) for left, right in zip(keys, _get_key_sets(variants))]
    )
    assert is_similar.sum() > 1000 and shares_key[is_similar].mean() >= 0.9
    assert sum(map(len, keys)) - len(set().union(*keys)) < 30


@pytest.mark.parametrize("kind", ["scattered", "even", "shifting"])
@pytest.mark.parametrize(("similarity", "every"), [(0.8, 5), (0.9, 10), (0.95, 20)])
def test_blocking_recall_at_similarity_threshold(kind, similarity, every):
    rng = Random(25)
    lines = [generate_text(rng, size) for size in (4, 8, 15, 22, 40, 80, 150, 400) * 40]
    variants = [_add_typos(rng, line, every, kind) for line in lines]
    pairs = zip(_get_key_sets(lines, similarity), _get_key_sets(variants, similarity))
    assert np.mean([bool(left & right) for left, right in pairs]) >= 0.97


@pytest.mark.parametrize("repeats", [10, 20, 200])
def test_blocking_recall_for_repetitive_lines_with_typos(repeats):
    rng = Random(28)
    lines = [
        " ".join([generate_text(rng, size)] * repeats) for size in (2, 3, 5, 8) * 25
    ]
    variants = [_add_typos(rng, line, 10) for line in lines]
    pairs = zip(_get_key_sets(lines), _get_key_sets(variants))
    assert np.mean([bool(left & right) for left, right in pairs]) >= 0.97


def test_drops_near_duplicates_of_repetitive_and_very_long_lines(spark):
    lines = [
        "a" * 500,
        "home news sport " * 20,
        f"{generate_text(Random(29), 9000)} " * 100,
    ]
    rows = [
        (1, "\n".join(lines)),
        (2, "\n".join(f"{line[:99]}7{line[100:]}" for line in lines)),
    ]
    deduped_df = drop_duplicate_lines(create_documents_df(spark, rows), count_as="lost")
    assert to_multiset(deduped_df, "doc_id", "lost") == Counter([(1, 0), (2, 3)])


def test_splitting_layouts_preserves_block_keys():
    lines = [generate_text(Random(26), size) for size in (1, 4, 15, 40, 150, 400, 2500)]
    sublayouts = [
        sublayout for layout in layouts_for(0.9) for sublayout in layout.split(50)
    ]
    keys, line_indices = block_keys_for_layouts(pa.array(lines), sublayouts)
    assert [set(keys[line_indices == i]) for i in range(len(lines))] == _get_key_sets(
        lines
    )


def test_deduplication_of_lines_with_typos_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("showtally.llm.lines._SMALLEST_PASS", 12_000)
    rng = Random(27)
    lines = [generate_text(rng, size) for size in (5, 15, 40, 120) * 10]
    lines += [
        _add_typos(rng, line, interval) for interval in (12, 20) for line in lines
    ]
    pairs = np.array(list(combinations(range(len(lines)), 2)))
    limits = np.array(list(map(len, lines)))[pairs].max(axis=1) // 10
    groups = components(
        range(len(lines)), pairs[within_edit_distance(lines, *pairs.T, limits)].tolist()
    )
    deduped_df = drop_duplicate_lines(
        create_documents_df(spark, list(enumerate(lines)))
    )
    assert to_multiset(deduped_df, "doc_id", "text") == Counter(
        (i, line if i == min(groups[i]) else "") for i, line in enumerate(lines)
    )


def test_keeps_first_line_of_each_connected_component(spark):
    rng, lines = Random(11), []
    for size in (3, 9, 12, 14, 20, 70):
        line = generate_text(rng, size)
        for _ in range(10):
            lines += [line, apply_random_edits(rng, line, 2)]
            line = line[:5] + rng.choice("xyz") + line[6:] + rng.choice(["", "s"])
    template = generate_text(rng, 30)
    lines += [apply_random_edits(rng, template, rng.randint(1, 5)) for _ in range(400)]
    lines = [line for line in rng.sample(lines, len(lines)) if line]
    keys = _get_key_sets(lines)
    pairs = combinations(range(len(lines)), 2)
    pairs = np.array(
        [(i, j) for i, j in pairs if lines[i] == lines[j] or keys[i] & keys[j]]
    )
    limits = np.array(list(map(len, lines)))[pairs].max(axis=1) // 10
    edges = pairs[within_edit_distance(lines, *pairs.T, limits)].tolist()
    groups = components(range(len(lines)), edges)
    line_ranges = {
        start: range(start, min(start + 7, len(lines)))
        for start in range(0, len(lines), 7)
    }
    rows = [
        (doc_id, "\n".join(lines[idx] for idx in indices))
        for doc_id, indices in line_ranges.items()
    ]
    assert set(
        to_multiset(
            drop_duplicate_lines(create_documents_df(spark, rows)), "doc_id", "text"
        )
    ) == {
        (doc_id, "\n".join(lines[idx] for idx in indices if idx == min(groups[idx])))
        for doc_id, indices in line_ranges.items()
    }


def test_drops_near_duplicates_throughout_long_document(spark):
    rng = Random(24)
    lines = [generate_text(rng, 15) for _ in range(2500)]
    variants = [f"{line}s" for line in lines]
    variants_with_keys = zip(variants, _get_key_sets(lines), _get_key_sets(variants))
    unmatched_variants = [
        variant for variant, left, right in variants_with_keys if not left & right
    ]
    assert len(unmatched_variants) <= 2
    rows = [(1, "\n\n".join(lines)), (2, "\n".join(variants))]
    actual = to_multiset(
        drop_duplicate_lines(create_documents_df(spark, rows)), "doc_id", "text"
    )
    assert actual == Counter([rows[0], (2, "\n".join(unmatched_variants))])


def test_line_deduplication_matches_hand_computed_example(spark):
    notice = "Subscribe to our weekly newsletter for more stories like this one"
    rows = [
        (None, f"{notice}\nunnamed"),
        (1, f"Menu\n\n---\n{notice}.\nMENU!\n---\n"),
        (2, f"{notice.replace('weekly', 'weakly')}\r\nown words\n\n menu"),
        (3, "menu"),
        (4, "twice"),
        (4, "twice"),
        (4, "same id"),
        (5, None),
        (6, "loop\n" * 30_000 + "end"),
    ]
    deduped_df = drop_duplicate_lines(create_documents_df(spark, rows), count_as="lost")
    assert to_multiset(deduped_df, "doc_id", "text", "lost") == Counter(
        [
            (None, "unnamed", 1),
            (1, f"Menu\n\n---\n{notice}.\n---\n", 1),
            (2, "own words\n", 2),
            (3, "", 1),
            (4, "twice", 0),
            (4, "same id", 0),
            (5, None, 0),
            (6, "loop\nend", 29_999),
        ]
    )
