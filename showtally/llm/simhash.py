"""SimHash fingerprints of lines, split into blocks that serve as join keys.

A line's features are its character n-grams. Each is tagged with the part of the line it falls in
and its occurrence index there, so a repeated phrase is weighted by its total length. Each of a
block's 64 bits is a majority vote over the corresponding bit of the feature hashes (Charikar,
2002).

If every feature contributed to every block, a small edit would flip bits throughout the
fingerprint. Each block therefore samples features into a few MinHash slots. A slot is assigned to
one part and selects the feature there that minimizes the slot's hash function. If two lines share
a fraction s of their features, a slot selects the same one in both with probability s / (2 - s).

An edit affects at most n features, so s is at least 1 - n * (1 - similarity) wherever the edits
occur. The n-gram size, slot count and block count are derived from the similarity threshold, so
that even a worst-case pair has only about a `MISS_PROBABILITY` chance of matching on no block. This
estimate ignores features that insertions and deletions shift into another part. The false negative
rate drops sharply for more similar pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from showtally.llm.ragged import (
    lengths_to_offsets,
    run_offsets,
    run_starts,
    concat_ranges,
)
from showtally.llm.texts import GOLDEN_RATIO_64, mix, to_list

MISS_PROBABILITY = 0.01

# Use as many slots per block as still give a typical pair at the threshold this match probability.
_BLOCK_MATCH_PROBABILITY = 1 / 60
_MAX_VOTERS = 12
_MAX_NGRAM_SIZE = 8

# (min length, exclusive max length, max fraction of n-grams affected by edits, max parts).
# Long lines need longer n-grams and more parts, since they share short n-grams by chance.
_LENGTH_CLASSES = (
    (0, 40, 0.2, 2),
    (40, 110, 0.3, 4),
    (110, 400, 0.4, 8),
    (400, 1500, 0.5, 10),
    (1500, 10_000, 0.6, 10),
    (10_000, 2**31, 0.8, 10),
)
_KEYS_PER_BATCH = 8000
_CELLS_PER_BATCH = 1_000_000
_RANKS_PER_BATCH = 130_000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Raising an odd number to this power gives its multiplicative inverse modulo 2**32.
_MODULAR_INVERSE_EXPONENT = np.uint32(2**30 - 1)


@dataclass(frozen=True)
class Layout:
    """Parameters for a range of fingerprint `blocks` on lines of length `shortest` to `longest`."""

    shortest: int
    longest: int
    gram: int
    parts: int
    voters: int
    blocks: range

    def split(self, max_blocks: int) -> list["Layout"]:
        """Split into layouts of roughly equal size, each with at most `max_blocks` blocks."""
        size = ceil(len(self.blocks) / ceil(len(self.blocks) / max_blocks))
        starts = range(0, len(self.blocks), size)
        return [
            replace(self, blocks=self.blocks[start : start + size]) for start in starts
        ]


def layouts_for(similarity: float) -> list[Layout]:
    """Build one layout per length class. Ranges overlap so that similar lines share a layout."""
    layouts, edit_rate = [], 1 - similarity
    for min_length, length_limit, max_affected, max_parts in _LENGTH_CLASSES:
        ngram_size = max(
            (n for n in range(1, _MAX_NGRAM_SIZE + 1) if n * edit_rate <= max_affected),
            default=1,
        )
        n_parts = max(n for n in range(1, max_parts + 1) if n * edit_rate <= 1)
        typical_prob, worst_prob = (
            s / (2 - s) for s in (similarity**ngram_size, 1 - ngram_size * edit_rate)
        )
        n_slots = max(
            n
            for n in range(1, _MAX_VOTERS + 1)
            if typical_prob**n >= _BLOCK_MATCH_PROBABILITY
        )
        n_blocks = ceil(
            log(MISS_PROBABILITY) / log(max(1 - worst_prob**n_slots, MISS_PROBABILITY))
        )
        length_bounds = max(floor(min_length * similarity), n_parts), length_limit - 1
        layouts.append(
            Layout(*length_bounds, ngram_size, n_parts, n_slots, range(n_blocks))
        )
    return layouts


def block_keys(lines: pa.Array, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Return all block keys grouped by line, and the per-line offsets."""
    keys, line_indices = block_keys_for_layouts(lines, layouts_for(similarity))
    counts = np.bincount(line_indices, minlength=len(lines))
    return keys[np.argsort(line_indices, kind="stable")], lengths_to_offsets(counts)


def block_keys_for_layouts(
    lines: pa.Array, layouts: list[Layout]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block keys for the given layouts, and the line index of each key."""
    lengths = pc.utf8_length(lines).to_numpy().astype(np.int64)
    keys = [np.zeros(0, np.uint64)]
    line_indices = [np.zeros(0, np.int64)]
    for layout in layouts:
        salts, slot_parts, multipliers = _assign_hash_slots(layout)
        for indices in _batch_by_length(lengths, layout):
            min_hashes = np.empty((len(salts), len(indices)), np.uint32)
            for part, features in enumerate(
                _iter_feature_hashes(lines.take(indices), lengths[indices], layout)
            ):
                min_hashes[slot_parts == part] = _elected(
                    features, multipliers[slot_parts == part]
                )
            step = (_KEYS_PER_BATCH // len(indices) + 1) * layout.voters
            for start in range(0, len(salts), step):
                slot_hashes = min_hashes[start : start + step].astype(np.uint64)
                slot_hashes *= salts[start : start + step, None] | 1
                starts = np.arange(0, len(slot_hashes), layout.voters)
                sizes = np.full(len(starts), layout.voters)
                keys.append(
                    majority_bits(slot_hashes, starts, sizes).ravel() * GOLDEN_RATIO_64
                )
            line_indices.append(np.tile(indices, len(layout.blocks)))
    return np.concatenate(keys), np.concatenate(line_indices)


def _assign_hash_slots(layout: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each slot's salt, part and hash multiplier. A multiplier is used once per part."""
    slots = np.arange(layout.blocks.stop * layout.voters)
    salts = mix((slots + (layout.longest << 32)).view(np.uint64))
    slot_parts = (salts % np.uint64(layout.parts)).astype(np.int64)
    index_in_part = (
        np.cumsum(slot_parts[:, None] == np.arange(layout.parts), axis=0)[
            slots, slot_parts
        ]
        - 1
    )
    selected = slice(layout.blocks.start * layout.voters, None)
    return (
        salts[selected],
        slot_parts[selected],
        (salts[index_in_part[selected]] >> 32).astype(np.uint32) | 1,
    )


def _batch_by_length(lengths: np.ndarray, layout: Layout) -> Iterator[np.ndarray]:
    """Batch the layout's line indices by length to limit padding and fit each part in cache."""
    indices = np.flatnonzero((lengths >= layout.shortest) & (lengths <= layout.longest))
    indices = indices[np.argsort(lengths[indices])]
    cumulative_cells = np.cumsum(
        lengths[indices] + len(layout.blocks) * layout.voters // 2
    )
    bounds = run_offsets(
        cumulative_cells // _CELLS_PER_BATCH, np.frexp(lengths[indices])[1]
    )
    return (indices[start:end] for start, end in zip(bounds, bounds[1:]))


def _iter_feature_hashes(
    lines: pa.Array, lengths: np.ndarray, layout: Layout
) -> Iterator[np.ndarray]:
    """Yield each part's feature hashes, one row per line, padding rows with their first hash."""
    separator = "\0" * (layout.gram - 1)
    ngram_counts = lengths + len(separator)
    bounds = ngram_counts * np.arange(layout.parts + 1)[:, None] // layout.parts
    part_sizes = np.diff(bounds, axis=0)
    width = int(part_sizes.max()) + len(separator)
    joined = separator.join(["", *to_list(lines), "\0" * width])
    windows = sliding_window_view(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), width
    )
    row_starts = np.arange(len(lines)) * width
    for starts, sizes in zip(
        lengths_to_offsets(ngram_counts)[:-1] + bounds[:-1], part_sizes
    ):
        hashes = _ngram_hashes(windows[starts].ravel(), layout.gram)
        padding = concat_ranges(row_starts + sizes, width - sizes)
        hashes[padding] = np.iinfo(np.uint32).max
        hashes.reshape(-1, width).sort()
        is_first = run_starts(hashes)
        is_first[row_starts] = is_first[padding] = True
        duplicate_indices = np.flatnonzero(~is_first)
        run_lengths = np.diff(
            run_offsets(duplicate_indices - np.arange(len(duplicate_indices)))
        )
        hashes[duplicate_indices] += concat_ranges(1, run_lengths).astype(np.uint32)
        _mix_hashes(_mix_hashes(hashes))
        hashes[padding] = np.repeat(hashes[row_starts], width - sizes)
        yield hashes.reshape(-1, width)[:, : sizes.max()]


def _ngram_hashes(code_points: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position. The last `ngram_size - 1` are incomplete."""
    hashes = _mix_hashes(code_points.copy())
    for offset in range(1, ngram_size):
        hashes[:-offset] += code_points[offset:]
        _mix_hashes(hashes)
    return hashes


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> 15
    return hashes


def _elected(features: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute one part's MinHash values, indexed by hash function and line.

    Hashes are updated in place by the next multiplier times the previous one's modular inverse.
    """
    # The min reduction is fastest when the longer axis is contiguous in memory.
    axis = 1 if features.shape[0] > features.shape[1] else 2
    features = np.ascontiguousarray(features.T if axis == 1 else features)
    step = max(_RANKS_PER_BATCH // features.size, 1)
    factors = multipliers.copy()
    factors[step:] *= multipliers[:-step] ** _MODULAR_INVERSE_EXPONENT
    hashes = np.repeat(features[None], min(step, len(factors)), axis=0)
    min_hashes = np.empty((len(factors), hashes.shape[3 - axis]), np.uint32)
    for start in range(0, len(factors), step):
        hashes = hashes[: len(factors) - start]
        hashes *= factors[start : start + step, None, None]
        np.minimum.reduce(hashes, axis=axis, out=min_hashes[start : start + step])
    return min_hashes


def majority_bits(
    hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """For each range of 64-bit hashes, return the bits that are set in more than half of them.

    `count_masks[n]` marks the bits set in more than n hashes so far. It is updated only while the
    remaining hashes could still produce a majority. Columns of `hashes` are counted independently.
    """
    bits = np.zeros((len(sizes), *hashes.shape[1:]), np.uint64)
    for size in set(sizes.tolist()) - {0}:
        size_mask = sizes == size
        half = size // 2
        count_masks = {}
        for i, positions in enumerate(starts[size_mask] + np.arange(size)[:, None]):
            current_hashes = hashes.take(positions, axis=0)
            for count in reversed(range(max(half + i + 1 - size, 0), min(i, half) + 1)):
                exceeds_count = (
                    count_masks[count - 1] & current_hashes if count else current_hashes
                )
                if count == i:
                    count_masks[count] = exceeds_count
                else:
                    count_masks[count] |= exceeds_count
        bits[size_mask] = count_masks[half]
    return bits
