"""Find the 64-bit keys shared by multiple nodes in a very large key set, using one shuffle.

Nearly all join keys in a similarity join are unique. They are therefore shuffled in packed form,
one row per slice and shard, and only the shared keys are expanded into rows.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from showtally.llm.documents import SLICE_BYTES, map_slices
from showtally.llm.ragged import (
    as_binary,
    as_lists,
    from_binary,
    run_offsets,
    segment_sums,
    take,
)
from showtally.llm.texts import mix
from showtally.operators.joins import aggregate_by_key
from showtally.operators.lineage import materialize_as_parquet

KEYS_PER_SHARD = 1_000_000

# A packed entry is one uint64: the key's high bits, a hot-key flag, a level and a page offset.
LEVELS = 64
_PAGE_BITS = 12
_PAGE_OFFSET_MASK = np.uint64((1 << _PAGE_BITS) - 1)
_HOT_KEY_FLAG = np.uint64(LEVELS << _PAGE_BITS)
_KEY_SHIFT = int(_HOT_KEY_FLAG).bit_length()
_HOT_KEY_THRESHOLD = 8
_PREFILTER_CELLS = 1 << 20

KeyExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
LevelledKeyExtractor = Callable[
    [pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]
]


def shard_count(spark: SparkSession, key_count: int) -> int:
    """Return a shard count that fits each shard in task memory and keeps all cores busy."""
    return max(
        key_count // KEYS_PER_SHARD + 1, 2 * spark.sparkContext.defaultParallelism
    )


def assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition keys into shards, so that sorted keys are also sorted by shard."""
    return ((keys >> 32) * np.uint64(n_shards) >> 32).astype(
        np.min_scalar_type(n_shards)
    )


def bucket_members_with_size(
    df: DataFrame,
    extract_keys: KeyExtractor,
    key_count: int,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return `bucket_members` with an added `bucket_size` column."""
    members = bucket_members(df, extract_keys, key_count, slice_bytes)
    return members.join(
        aggregate_by_key(members, ["key"], count("*").alias("bucket_size")), "key"
    )


def bucket_members(
    df: DataFrame,
    extract_keys: KeyExtractor,
    key_count: int,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return materialised (`key`, `node`) rows for every key shared by two or more nodes.

    `extract_keys` returns a slice's distinct (key, node) pairs as two unsigned arrays, about
    `key_count` pairs across all slices. A key that repeats within a slice is known to be shared:
    one of its entries goes to the key's shard and the rest are salted across shards, so a hot key
    causes no skew. As a result, an entry of a duplicated node may be listed and counted twice.
    """
    n_shards = shard_count(df.sparkSession, key_count)

    def pack_by_shard(batch: pa.RecordBatch) -> tuple:
        keys, nodes = extract_keys(batch)
        shard_ids = assign_shards(keys, n_shards)
        is_shared = _flag_duplicate_keys(keys)
        overflow = np.flatnonzero(is_shared)[pd.Index(keys[is_shared]).duplicated()]
        shard_ids[overflow] = assign_shards(
            mix(keys[overflow] ^ nodes[overflow]), n_shards
        )
        order = np.argsort(shard_ids, kind="stable")
        offsets = run_offsets(shard_ids[order])
        payloads = (
            as_binary(column[order], offsets) for column in (keys, nodes, is_shared)
        )
        return shard_ids[order[offsets[:-1]]], *payloads

    def find_shared_keys(table: pa.Table) -> pa.Table:
        dtypes = {"key": np.int64, "node": np.int64, "shared": bool}
        columns = {
            name: from_binary(table[name], dtype)[0] for name, dtype in dtypes.items()
        }
        shared = _filter_shared_entries(pd.DataFrame(columns, copy=False))
        shared = _filter_shared_entries(
            shared.groupby(["key", "node"], as_index=False, sort=False).any()
        )
        return pa.table({"key": shared["key"], "node": shared["node"]})

    schema = "shard long, key binary, node binary, shared binary"
    packed = map_slices(df, pack_by_shard, schema, slice_bytes)
    return materialize_as_parquet(
        packed.groupBy("shard").applyInArrow(find_shared_keys, "key long, node long")
    )


def distinct_buckets(
    df: DataFrame,
    extract_keys: LevelledKeyExtractor,
    key_count: int,
    max_level_gap: int,
    slice_bytes: int,
) -> DataFrame:
    """Return `key` and `nodes` for each set of rows sharing a key, shuffling 8 bytes per entry.

    Each row has a unique `node` id, and adjacent rows should have consecutive ids. `extract_keys`
    yields one or more chunks, each holding keys, the row index of each key, and each row's level
    (below `LEVELS`). Rows more than `max_level_gap` levels apart need not be compared, so buckets
    are split at such gaps. Keys are compared on 45 bits, so collisions add rare false positives.

    Near-duplicates share many keys, so buckets are keyed by a hash of their members and
    deduplicated. A key that is frequent within a page would cause skew, so its bucket is split
    over several rows with the same `key`.
    """
    n_shards = shard_count(df.sparkSession, key_count)
    shard_bounds = (np.arange(n_shards, dtype=np.uint64) << 32) // np.uint64(
        n_shards
    ) << 32

    def pack_page(page: int, batch: pa.RecordBatch) -> tuple[pa.Array, ...]:
        page_offsets = batch["node"].to_numpy().view(np.uint64) & _PAGE_OFFSET_MASK
        chunks = [
            keys >> _KEY_SHIFT << _KEY_SHIFT
            | (np.uint64(levels) << _PAGE_BITS | page_offsets).take(row_indices)
            for keys, row_indices, levels in extract_keys(batch)
        ]
        entries, overflow = _split_hot_key_overflow(np.concatenate(chunks))
        offsets = [
            *np.searchsorted(entries, shard_bounds),
            len(entries),
            len(entries) + len(overflow),
        ]
        non_empty = np.diff(offsets) > 0
        shard_ids = np.append(
            np.arange(n_shards), assign_shards(mix(np.uint64([page])), n_shards)
        )[non_empty]
        payloads = as_binary(np.concatenate([entries, overflow]), np.unique(offsets))
        return pa.array(shard_ids), pa.array(np.full(len(shard_ids), page)), payloads

    def pack_by_shard(batch: pa.RecordBatch) -> list:
        pages = batch["node"].to_numpy() >> _PAGE_BITS
        bounds = run_offsets(pages)
        packed_pages = (
            pack_page(pages[start], batch[start:end])
            for start, end in zip(bounds, bounds[1:])
        )
        return [pa.concat_arrays(column) for column in zip(*packed_pages)]

    def build_buckets(table: pa.Table) -> pa.Table:
        entries, payload_offsets = from_binary(table["words"], np.uint64)
        candidates = _find_shared_key_candidates(entries)
        pages = table["page"].to_numpy()[
            np.searchsorted(payload_offsets, candidates, "right") - 1
        ]
        entries = entries[candidates]
        nodes = pages << _PAGE_BITS | (entries & _PAGE_OFFSET_MASK).view(np.int64)
        order = np.lexsort((nodes, entries >> _PAGE_BITS))
        entries, nodes = entries[order], nodes[order]
        key_offsets = run_offsets(entries >> _KEY_SHIFT)
        is_hot = np.repeat(
            segment_sums(entries & _HOT_KEY_FLAG, key_offsets) > 0, np.diff(key_offsets)
        )
        gaps = (
            np.diff(entries >> _PAGE_BITS, prepend=np.uint64(0)) > max_level_gap
        ) & ~is_hot
        offsets = run_offsets(entries >> _KEY_SHIFT, np.cumsum(gaps))
        is_hot = is_hot[offsets[:-1]]
        member_hashes = segment_sums(mix(nodes.view(np.uint64)), offsets)
        bucket_keys = np.where(
            is_hot, entries[offsets[:-1]] >> _KEY_SHIFT, member_hashes
        ).view(np.int64)
        shared = np.flatnonzero(is_hot | (np.diff(offsets) > 1))
        return pa.table(
            {
                "key": bucket_keys[shared],
                "nodes": as_lists(*take(nodes, offsets, shared)),
            }
        )

    packed = map_slices(
        df, pack_by_shard, "shard long, page long, words binary", slice_bytes
    )
    return (
        packed.groupBy("shard")
        .applyInArrow(build_buckets, "key long, nodes array<long>")
        .distinct()
    )


def _split_hot_key_overflow(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and split entries into the first few per key and the overflow. Flag hot keys in both."""
    entries.sort()
    hot_indices = np.flatnonzero(
        entries[_HOT_KEY_THRESHOLD:] ^ entries[:-_HOT_KEY_THRESHOLD] < _HOT_KEY_FLAG
    )
    if not len(hot_indices):
        return entries, entries[:0]
    overflow = hot_indices + _HOT_KEY_THRESHOLD
    entries[hot_indices] |= _HOT_KEY_FLAG
    return np.delete(entries, overflow), entries[overflow] | _HOT_KEY_FLAG


def _find_shared_key_candidates(entries: np.ndarray) -> np.ndarray:
    """Return the indices of entries with a duplicate or hot key, plus a few false positives."""
    keys = (entries >> _KEY_SHIFT).astype(np.uint32)
    sorted_keys = np.sort(keys)
    prefilter = np.zeros(_PREFILTER_CELLS, bool)
    for shared_keys in (
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]],
        keys[entries & _HOT_KEY_FLAG > 0],
    ):
        prefilter[shared_keys & _PREFILTER_CELLS - 1] = True
    return np.flatnonzero(prefilter.take(keys & _PREFILTER_CELLS - 1))


def _filter_shared_entries(entries: pd.DataFrame) -> pd.DataFrame:
    return entries[entries["shared"] | _flag_duplicate_keys(entries["key"].to_numpy())]


def _flag_duplicate_keys(keys: np.ndarray) -> np.ndarray:
    """Flag keys that occur more than once. Finding them by sorting keeps the hash set small."""
    sorted_keys = np.sort(keys)
    duplicates = np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    return pc.is_in(keys, pa.array(duplicates)).to_numpy(zero_copy_only=False)
