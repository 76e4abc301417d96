"""Cutting the texts of an Arrow batch into words and shingles, inside a task."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from showtally.llm.ragged import (
    lengths_to_offsets,
    run_starts,
    concat_ranges,
    segment_sums,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """The words of several texts: each text's `codes` are positions in `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """From all the words in order, and the offset of each text among them."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """The 64-bit hash of every word."""
        return hash_strings(self.distinct)[self.codes]


def to_list(strings: pa.Array) -> list:
    """Python strings or bytes, several times faster than `to_pylist`."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> Words:
    """The runs of anything but ASCII white space, with A-Z in lower case."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = pieces.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    return Words.of(
        words.filter(filled),
        lengths_to_offsets(segment_sums(filled, pieces.offsets.to_numpy())),
    )


def fold(word: str) -> str:
    """The word without case in any script, and without punctuation at its edges.

    A word of nothing but punctuation stays whole, as it may be an operator of a formula.
    """
    # Folding alone would tell a dotless i from its own upper case.
    word = word.upper().casefold()
    if word.isalnum():
        return word
    marks = "".join(each for each in set(word) if unicodedata.category(each)[0] == "P")
    return word.strip(marks) or word


def split_folded_words(texts: pa.Array) -> Words:
    """The same words as those of `split_words`, each in the form that `fold` gives it."""
    words = split_words(texts)
    folded = pa.array(
        map(fold, to_list(words.distinct)), pa.string()
    ).dictionary_encode()
    return Words(
        folded.dictionary, folded.indices.to_numpy()[words.codes], words.offsets
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_list(strings.cast(pa.binary()))), np.uint64
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def shingle_hashes(
    texts: pa.Array, width: int, split: Callable[[pa.Array], Words] = split_words
) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's runs of `width` words, in order, and their offsets.

    A text with fewer words has all of them as its one shingle, and a text without words has none.
    """
    words = split(texts)
    lengths = np.diff(words.offsets)
    padded = lengths_to_offsets(np.maximum(lengths, width))
    hashes = np.zeros(padded[-1] + width, np.uint64)
    hashes[concat_ranges(padded[:-1], lengths)] = words.hashes()
    chained = np.zeros(padded[-1], np.uint64)
    for place in range(width):
        chained *= GOLDEN_RATIO_64
        chained += hashes[place : place + len(chained)]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return mix(chained[concat_ranges(padded[:-1], counts)]), lengths_to_offsets(counts)


def shingle_hash_sets(
    texts: pa.Array, width: int, split: Callable[[pa.Array], Words] = split_words
) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, and their offsets."""
    hashes, offsets = shingle_hashes(texts, width, split)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    fresh = run_starts(hashes)
    fresh[offsets[offsets < len(hashes)]] = True
    return hashes[fresh], lengths_to_offsets(segment_sums(fresh, offsets))


def shingle_set(text: str, width: int) -> set[tuple[bytes, ...]]:
    """The shingles themselves, for checks that must not depend on a hash."""
    return _shingles_from_words(text.encode().lower().split(), width)


def folded_shingle_set(text: str, width: int) -> set[tuple[str, ...]]:
    """The `shingle_set` of the folded words."""
    return _shingles_from_words(
        [fold(word.decode()) for word in text.encode().split()], width
    )


def _shingles_from_words(words: list, width: int) -> set[tuple]:
    return set(zip(*(words[place:] for place in range(min(width, len(words))))))
