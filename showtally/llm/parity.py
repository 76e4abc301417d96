"""Parity sketches and candidate join keys for set similarity joins.

Each element's hash flips one bit of a sketch. Common elements cancel when two sketches are XORed,
so their Hamming distance is at most the size of the sets' symmetric difference. Sets at Jaccard
similarity t differ in at most k = (1 - t) / (1 + t) * (|A| + |B|) elements, which affect at most k
of the sketch's one-byte blocks: by the pigeonhole principle, one of any k + 1 blocks is identical.

Single bytes collide too often, so a block's join key is the XOR of the full hashes assigned to it.
Sketches are comparable within a size band, whose upper bound is a power of two. A set is sketched
in its primary band, and also in the next band if that band could contain a similar set.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from showtally.llm.ragged import lengths_to_offsets, segment_ids, run_offsets, take
from showtally.llm.texts import mix

BAND_BITS = 5
_LOWEST_BAND = 4


@dataclass(frozen=True)
class Sketches:
    """Parity sketches with one entry per set and band. An empty set has one entry and no keys.

    `spare` is the number of keys that prefix filtering can drop from an entry, provided all entries
    use the same key order. The remaining k + 1 include the first key that two similar sets share.
    """

    set_number: np.ndarray
    band: np.ndarray
    at_home: np.ndarray
    spare: np.ndarray
    bits: np.ndarray
    bit_offsets: np.ndarray
    keys: np.ndarray
    key_entry: np.ndarray


def sketch_sets(
    hashes: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> Sketches:
    """Build parity sketches for sets given as distinct hashes in ascending order."""
    sizes = np.diff(offsets)
    max_match_sizes = sizes * threshold.denominator // threshold.numerator
    next_band_set_ids = np.flatnonzero(_size_band(max_match_sizes) > _size_band(sizes))
    set_ids = np.append(np.arange(len(sizes)), next_band_set_ids)
    is_primary = np.arange(len(set_ids)) < len(sizes)
    bands = _size_band(sizes[set_ids]) + ~is_primary
    capped_match_sizes = np.minimum(max_match_sizes[set_ids], 1 << bands)
    required_key_counts = (
        _max_symmetric_difference(sizes[set_ids] + capped_match_sizes, threshold) + 1
    )

    # Allocate enough blocks, aligned to 64 bits, for the band's largest set to fill well over k + 1.
    widths = (_max_symmetric_difference(2 << bands, threshold) * 7 // 5 // 8 + 4) * 8
    block_offsets = lengths_to_offsets(widths)
    elements, element_offsets = take(hashes, offsets, set_ids)
    entry_ids = segment_ids(element_offsets)
    block_ids = block_offsets[entry_ids] + (
        (elements >> 32).view(np.int64) * widths[entry_ids] >> 32
    )
    runs = run_offsets(block_ids)[:-1]
    bits = np.zeros(block_offsets[-1], np.uint8)
    bits[block_ids[runs]] = np.bitwise_xor.reduceat(
        1 << (elements.astype(np.uint8) & 7), runs
    )

    # Empty blocks get no key. Two sets that match only on empty blocks both have too few non-empty
    # ones. This is very rare, so all such sets in a band share one fallback join key.
    nonempty_counts = np.bincount(entry_ids[runs], minlength=len(set_ids))
    sparse_ids = np.flatnonzero(
        (0 < nonempty_counts) & (nonempty_counts < required_key_counts)
    )
    key_entry_ids = np.append(entry_ids[runs], sparse_ids)
    block_hashes = np.append(
        np.bitwise_xor.reduceat(elements, runs), np.zeros(len(sparse_ids), np.uint64)
    )
    keys = mix(block_hashes) << BAND_BITS | bands[key_entry_ids].view(np.uint64)
    spare_counts = np.maximum(nonempty_counts - required_key_counts, 0)
    return Sketches(
        set_ids,
        bands,
        is_primary,
        spare_counts,
        bits.view(np.int64),
        block_offsets // 8,
        keys,
        key_entry_ids,
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(np.maximum(sizes, 1 << _LOWEST_BAND))).astype(np.int64)


def _max_symmetric_difference(size_sums: np.ndarray, threshold: Fraction) -> np.ndarray:
    ratio = (1 - threshold) / (1 + threshold)
    return size_sums * ratio.numerator // ratio.denominator
