"""Vectorized bounded Levenshtein distance for pairs of texts.

Spark's `levenshtein` takes n * n steps even with a threshold, so this module uses two algorithms
from Ukkonen ("Algorithms for approximate string matching", 1985). Banded dynamic programming has
very cheap steps and exits early for unrelated texts. Diagonal transition takes about n + d * d
costlier steps for d edits, so it is tried first on long texts in case they are similar. Before
either, an n-gram count filter prunes most pairs that exceed their limit, with no false negatives.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from showtally.llm.ragged import lengths_to_offsets, run_offsets

_UNREACHED = -(1 << 30)
_COMPARISONS_PER_BATCH = 1 << 18
_BAND_CELLS_PER_BATCH = 1 << 16
_STEPS_PER_CHECK = 32
_PAIRS_PER_BATCH = 256
_COUNT_BATCH_SIZE = 1 << 16

_NGRAM_SIZE = 3
_MAX_COUNTER_BITS = 10
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Above this edit limit, try diagonal transition first, with limit // _CLOSE_PAIR_DIVISOR edits.
_WIDE_BAND = 255
_CLOSE_PAIR_DIVISOR = 8

# Up to this many cells, per-step overhead makes the banded algorithm the slower of the two.
_SMALL_BAND_CELLS = 3000


def within_edit_distance(
    texts: Sequence[str], left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Check whether each pair of texts, indexed by `left` and `right`, is within its edit limit."""
    lengths = np.fromiter(map(len, texts), np.int32)
    starts = lengths_to_offsets(lengths + 1)
    codes = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le"), np.int32).copy()
    codes[starts[1:] - 1] = -1

    is_match = np.maximum(lengths[left], lengths[right]) <= limits
    is_candidate = np.abs(lengths[left] - lengths[right]) <= limits
    pairs = np.array([left, right])
    is_candidate[is_candidate] = (
        _edit_distance_lower_bound(codes, starts, pairs[:, is_candidate])
        <= limits[is_candidate]
    )
    reduced_limits = limits // _CLOSE_PAIR_DIVISOR
    has_wide_band = is_candidate & ~is_match & (limits > _WIDE_BAND)
    for batch in _batch_by_limit(
        has_wide_band, 2 * reduced_limits, _COMPARISONS_PER_BATCH
    ):
        text_ids = pairs[:, batch]
        is_match[batch] = _reach_the_end(
            codes, starts[text_ids], lengths[text_ids], reduced_limits[batch]
        )
    for batch in _batch_by_limit(
        is_candidate & ~is_match, limits, _BAND_CELLS_PER_BATCH
    ):
        text_ids = pairs[:, batch]
        algorithm = (
            _reach_the_end if limits[batch].sum() <= _SMALL_BAND_CELLS else _fill_band
        )
        is_match[batch] = algorithm(
            codes, starts[text_ids], lengths[text_ids], limits[batch]
        )
    return is_match


def _edit_distance_lower_bound(
    codes: np.ndarray, starts: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute a lower bound on each pair's edit distance from the n-grams its texts do not share.

    One edit removes at most n n-grams and adds at most n (Ukkonen, 1992). Hash collisions and
    saturating counters can only make two texts look more similar, so the bound still holds.
    """
    hash_bits = min((len(codes) // len(starts)).bit_length() + 2, _MAX_COUNTER_BITS)
    counts = np.empty((len(starts) - 1, 1 << hash_bits), np.uint8)
    batch_offsets = run_offsets(
        np.cumsum(np.diff(starts) + counts.shape[1]) // _COUNT_BATCH_SIZE
    )
    for lo, hi in zip(batch_offsets, batch_offsets[1:]):
        offsets = starts[lo : hi + 1]
        counts[lo:hi] = _count_ngrams(
            codes[offsets[0] : offsets[-1]], np.diff(offsets), hash_bits
        )
    totals = counts.sum(axis=1, dtype=np.int32)
    overlap = np.empty(pairs.shape[1], np.int32)
    for start in range(0, len(overlap), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        overlap[batch] = np.minimum(*counts.take(pairs[:, batch], axis=0)).sum(
            axis=1, dtype=np.int32
        )
    return -((overlap - totals[pairs].max(axis=0)) // _NGRAM_SIZE)


def _count_ngrams(codes: np.ndarray, sizes: np.ndarray, hash_bits: int) -> np.ndarray:
    """Count each text's n-grams in 2**hash_bits buckets, skipping those with an end sentinel."""
    hashes = codes.view(np.uint32) * _HASH_MULTIPLIER
    for offset in range(1, _NGRAM_SIZE):
        hashes[:-offset] += codes[offset:].view(np.uint32)
        hashes *= _HASH_MULTIPLIER
    buckets = np.repeat(np.arange(len(sizes)) << hash_bits, sizes)
    buckets += hashes >> 32 - hash_bits
    discard_bucket = len(sizes) << hash_bits
    buckets[(np.cumsum(sizes)[:, None] - 1 - np.arange(_NGRAM_SIZE)).clip(0)] = (
        discard_bucket
    )
    counts = np.bincount(buckets)[:discard_bucket]
    return np.minimum(counts, np.iinfo(np.uint8).max, out=counts).reshape(
        len(sizes), -1
    )


def _batch_by_limit(
    mask: np.ndarray, limits: np.ndarray, batch_cells: int
) -> Iterator[np.ndarray]:
    indices = np.flatnonzero(mask)
    indices = indices[np.argsort(limits[indices])]
    bounds = run_offsets(
        np.cumsum(limits[indices] + 8) // batch_cells, np.frexp(limits[indices] + 8)[1]
    )
    return (indices[start:end] for start, end in zip(bounds, bounds[1:]))


def _fill_band(
    codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, limits: np.ndarray
):
    """Check each pair against its edit limit using banded dynamic programming.

    `band` holds the running edit count per diagonal and pair. Even and odd diagonals alternate.
    Both texts are treated as padded at each end with the same sentinel, which preserves their
    distance. The count on the target diagonal never decreases, so a pair is rejected as soon as
    that count exceeds its limit.
    """

    def get_code_points(side: int, positions: np.ndarray) -> np.ndarray:
        return codes.take(
            starts[side, active] + positions.clip(-1, sizes[side, active])
        )

    half_width = int(limits.max()) // 2 + 1
    length_diff = sizes[1] - sizes[0]
    origins = (limits - length_diff) // 2
    targets = origins + length_diff
    dtype = np.min_scalar_type(4 * half_width + _STEPS_PER_CHECK + 2)
    band = np.abs(np.arange(2 * half_width)[:, None] - origins).astype(dtype)
    is_match, active, steps_done = (
        np.zeros(len(limits), bool),
        np.arange(len(limits)),
        0,
    )
    while len(active):
        offsets = np.arange(_STEPS_PER_CHECK + half_width)[:, None]
        left_reversed = get_code_points(0, steps_done + _STEPS_PER_CHECK - 1 - offsets)
        right_codes = get_code_points(1, steps_done + offsets - origins[active])
        even, odd = band[::2].copy(), band[1::2].copy()
        for step in range(_STEPS_PER_CHECK):
            left_window = left_reversed[_STEPS_PER_CHECK - 1 - step :][:half_width]
            even += (left_window != right_codes[step : step + half_width]).view(
                np.uint8
            )
            indel_cost = odd + 1
            np.minimum(even, indel_cost, out=even)
            np.minimum(even[1:], indel_cost[:-1], out=even[1:])
            odd += (left_window != right_codes[step + 1 : step + 1 + half_width]).view(
                np.uint8
            )
            indel_cost = even + 1
            np.minimum(odd, indel_cost, out=odd)
            np.minimum(odd[:-1], indel_cost[1:], out=odd[:-1])
        band[::2], band[1::2], steps_done = even, odd, steps_done + _STEPS_PER_CHECK
        is_match[active] = (
            band[targets[active], np.arange(len(active))] <= limits[active]
        )
        still_active = is_match[active] & (
            steps_done - targets[active] // 2 < sizes[0, active]
        )
        active, band = active[still_active], band.compress(still_active, axis=1)
    return is_match


def _reach_the_end(
    codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, limits: np.ndarray
):
    """Check each pair against its edit limit using the diagonal transition algorithm.

    `frontier` holds, per pair and diagonal, the furthest left-text position reachable with the
    current edit count. Past the end of either text, it is safely clamped to that text's sentinel.
    """
    is_match = np.zeros(len(limits), bool)
    active = np.arange(len(limits))
    starts = starts[:, :, None]
    sizes = sizes[:, :, None]
    targets = sizes[1] - sizes[0]
    frontier = np.zeros((len(active), 1), np.int32)
    edits = 0
    while len(active):
        half_width = frontier.shape[1] // 2
        diagonal = np.arange(-half_width, half_width + 1, dtype=np.int32)
        left_size = sizes[0, active]
        np.minimum(
            frontier, np.minimum(left_size, sizes[1, active] - diagonal), out=frontier
        )
        left_pos = starts[0, active] + frontier
        right_pos = starts[1, active] + (frontier + diagonal)
        frontier += _common_prefix_lengths(
            codes, left_pos.ravel(), right_pos.ravel()
        ).reshape(frontier.shape)
        target_pos = np.take_along_axis(
            frontier, targets[active].clip(-half_width, half_width) + half_width, axis=1
        )
        is_match[active] = (
            (target_pos == left_size) & (np.abs(targets[active]) <= half_width)
        ).ravel()

        still_active = ~is_match[active] & (edits < limits[active])
        active, edits = active[still_active], edits + 1
        padded = np.full((len(active), 2 * half_width + 5), _UNREACHED, np.int32)
        padded[:, 2:-2] = frontier[still_active]
        # Prune diagonals from which no pair can reach its target with its remaining edits.
        max_diagonal = (limits[active] - edits + np.abs(targets[active, 0])).max(
            initial=0
        )
        if num_pruned := max(half_width + 1 - max_diagonal, 0):
            padded = padded[:, num_pruned:-num_pruned]
        frontier = np.maximum(
            padded[:, :-2], np.maximum(padded[:, 1:-1], padded[:, 2:]) + 1
        )
    return is_match


def _common_prefix_lengths(
    codes: np.ndarray, left_pos: np.ndarray, right_pos: np.ndarray
):
    """Return the common prefix length at each pair of positions, comparing in growing strides.

    Lengths are in code points. The end-of-text sentinel matches nothing, including itself.
    """
    lengths = np.zeros(len(left_pos), np.int32)
    left_codes = codes.take(left_pos)
    active = np.flatnonzero((left_codes == codes.take(right_pos)) & (left_codes >= 0))
    stride = 1
    while len(active):
        stride = min(4 * stride, _COMPARISONS_PER_BATCH // len(active) + 1)
        offsets = lengths[active, None] + np.arange(stride)
        left_codes = codes.take(left_pos[active, None] + offsets, mode="clip")
        matches = (
            left_codes == codes.take(right_pos[active, None] + offsets, mode="clip")
        ) & (left_codes >= 0)
        all_match = matches.all(axis=1)
        lengths[active] += np.where(all_match, stride, matches.argmin(axis=1))
        active = active[all_match]
    return lengths
