"""A Bloom filter for 64-bit keys, built with Spark and probed in vectorized batches by tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from showtally.llm.documents import map_slices
from showtally.llm.texts import mix

# Cap the filter at 2 ** 27 bits (16 MiB). Beyond that, more keys only raise the false positive rate.
MAX_LOG_BITS = 27
_BITS_PER_KEY = 128
_PROBES = mix(np.arange(8, dtype=np.uint64)) | 1


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of 2 ** `log_bits` bits, stored as 64-bit words."""

    words: np.ndarray
    log_bits: int

    @classmethod
    def of(cls, keys_df: DataFrame, key_count: int) -> "BloomFilter":
        """Build a filter from the `key` column, collecting only the bitset words to the driver."""
        log_bits = min(((key_count + 1) * _BITS_PER_KEY).bit_length(), MAX_LOG_BITS)

        def compute_word_masks(batch: pa.RecordBatch) -> tuple:
            bit_indices = (
                batch["key"].to_numpy().view(np.uint64)[:, None] * _PROBES
                >> 64 - log_bits
            )
            return (bit_indices >> 6).ravel(), (1 << (bit_indices & 63)).ravel().view(
                np.int64
            )

        masks_df = map_slices(keys_df, compute_word_masks, "word long, bits long")
        nonzero_words = (
            masks_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        )
        words = np.zeros(1 << log_bits - 6, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words, log_bits)

    def positions_of_members(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of matching keys, with rare false positives and no false negatives."""
        candidate_indices = np.flatnonzero(self._is_set(keys * _PROBES[0]))
        for multiplier in _PROBES[1:]:
            candidate_indices = candidate_indices[
                self._is_set(keys[candidate_indices] * multiplier)
            ]
        return candidate_indices

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = (hashes >> 64 - self.log_bits).view(np.int64)
        return self.words[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1
