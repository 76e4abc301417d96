"""Compute the training-set counts of the n-grams ending at each token of a corpus.

The count table is as large as the corpus, so it is never collected or broadcast. Texts are
materialized once as blocks of tokens. For each order, a block sends its distinct n-grams and their
local counts to the shards that own them; each shard sums them and replies with only the counts, in
request order. A frequent n-gram therefore costs one entry per block, and nothing is pruned. N-grams
are identified by a 64-bit hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from showtally.llm.buckets import shard_count, assign_shards
from showtally.llm.documents import select_id_and_text, map_slices
from showtally.llm.ragged import (
    as_binary,
    from_binary,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    take,
)
from showtally.llm.texts import hash_strings, mix, split_words
from showtally.operators.lineage import measure, materialize_as_parquet

_BLOCK_BYTES = 8 << 20
_BLOCK_SCHEMA = (
    "role int, doc_ids array<long>, lengths array<long>, words binary, codes binary"
)
_REQUEST_SCHEMA = (
    "block long, role int, shard long, grams binary, small binary, large binary"
)
_REPLY_SCHEMA = "block long, shard long, small binary, large binary, retained boolean, distinct long"

# Sentinel hashes for the start-of-text and end-of-text tokens.
_START, _END = np.uint64(1), np.uint64(2)

# Nearly all counts fit in one byte. Counts at or above this marker are stored separately.
_LARGE_COUNT_MARKER = 255


class SplitRole(IntEnum):
    """A text's data split. Training texts are retained or held out ("deleted") to fit weights."""

    RETAINED = 0
    DELETED = 1
    UNSEEN = 2


@dataclass(frozen=True)
class CorpusTotals:
    """The number of texts and tokens that the n-gram counts were computed from."""

    texts: int
    tokens: int


@dataclass(frozen=True)
class CountedCorpus:
    """Token blocks joined with their n-gram counts, to be read with `token_counts`.

    `every_block` has counts from the full training set, and `deleted_blocks` has counts from the
    retained split only. `vocabulary` is the number of distinct training tokens.
    """

    every_block: DataFrame
    deleted_blocks: DataFrame
    training: CorpusTotals
    retained: CorpusTotals
    vocabulary: int


def count_corpus(docs: DataFrame, role: Column, order: int) -> CountedCorpus:
    """Count n-grams order by order, so that only one order's shuffle is on disk at a time."""
    labelled_docs = select_id_and_text(docs, role.alias("role"))
    blocks = map_slices(labelled_docs, _pack_blocks, _BLOCK_SCHEMA, _BLOCK_BYTES)
    blocks = materialize_as_parquet(
        blocks.withColumn("block", monotonically_increasing_id())
    )
    total_aggs = F.sum(size("lengths")), F.sum(
        expr("aggregate(lengths, 0L, (a, b) -> a + b)")
    )
    totals_by_role = np.zeros((len(SplitRole), 2), np.int64)
    for role_id, *totals in blocks.groupBy("role").agg(*total_aggs).collect():
        totals_by_role[role_id] = totals
    retained, training, overall = (
        CorpusTotals(*totals) for totals in totals_by_role.cumsum(axis=0).tolist()
    )

    num_shards = shard_count(docs.sparkSession, overall.tokens)
    replies = [
        materialize_as_parquet(_lookup_counts(blocks, n, num_shards))
        for n in range(1, order + 1)
    ]
    vocab_size = measure(replies[0], distinct=F.sum("distinct"))["distinct"] or 0
    replies = reduce(DataFrame.union, replies)
    sorted_replies = sort_array(
        collect_list(struct("length", "shard", "small", "large"))
    )

    def join_replies(selected_blocks: DataFrame, condition: str) -> DataFrame:
        block_replies = (
            replies.where(condition)
            .groupBy("block")
            .agg(sorted_replies.alias("replies"))
        )
        return selected_blocks.join(block_replies, "block")

    held_out = materialize_as_parquet(
        join_replies(blocks.where(col("role") == SplitRole.DELETED.value), "retained")
    )
    return CountedCorpus(
        join_replies(blocks, "NOT retained"), held_out, training, retained, vocab_size
    )


def token_counts(
    block: pa.StructScalar, totals: CorpusTotals, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each token's n-gram count and context count, for orders 1 through `order`."""
    replies = block["replies"].values
    counts, _ = _unpack_counts(replies.field("small"), replies.field("large"))
    text_starts = text_offsets(block)[:-1]
    context_counts = totals.tokens
    for ngrams in _iter_ngram_hashes(block, order):
        distinct, inverse = np.unique(ngrams, return_inverse=True)
        ngram_counts = counts[inverse]
        counts = counts[len(distinct) :]
        yield ngram_counts, np.broadcast_to(context_counts, len(ngram_counts))
        context_counts = np.roll(ngram_counts, 1)
        context_counts[text_starts] = totals.texts


def text_offsets(block: pa.StructScalar) -> np.ndarray:
    """Return the token offsets of the texts in the block."""
    return lengths_to_offsets(block["lengths"].values.to_numpy())


def _pack_blocks(batch: pa.RecordBatch) -> Iterator[list]:
    """Tokenize a batch into one block per role, byte-shuffling the codes for better compression."""
    blocks = []
    for role in batch["role"].unique().to_pylist():
        rows = batch.filter(pc.equal(batch["role"], role))
        words = split_words(rows["text"])
        hashes = np.append(hash_strings(words.distinct), _END).tobytes()
        codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
        byte_planes = codes.view(np.uint8).reshape(-1, 4).T.tobytes()
        compressed = pa.compress(byte_planes, "zstd", asbytes=True)
        blocks.append(
            (
                role,
                rows["doc_id"].tolist(),
                np.diff(words.offsets) + 1,
                hashes,
                compressed,
            )
        )
    return map(list, zip(*blocks))


def _iter_ngram_hashes(block: pa.StructScalar, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for orders 1 through `order`."""
    offsets = text_offsets(block)
    byte_planes = pa.decompress(block["codes"].as_buffer(), 4 * offsets[-1], "zstd")
    codes = np.frombuffer(byte_planes, np.uint8).reshape(4, -1).T.ravel().view(np.int32)
    ngrams = tokens = np.frombuffer(block["words"].as_py(), np.uint64)[codes]
    yield ngrams
    for _ in range(1, order):
        contexts = np.roll(ngrams, 1)
        contexts[offsets[:-1]] = _START
        ngrams = mix(contexts) + tokens
        yield ngrams


def _lookup_counts(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    def build_requests(batch: pa.RecordBatch) -> tuple:
        (block,) = batch.to_struct_array()
        *_, ngrams = _iter_ngram_hashes(block, order)
        ngrams, counts = np.unique(ngrams, return_counts=True)
        shard_ids = assign_shards(ngrams, num_shards)
        offsets = run_offsets(shard_ids)
        block_cols = (
            pa.repeat(block[name], len(offsets) - 1) for name in ("block", "role")
        )
        payload = as_binary(ngrams, offsets), *_pack_counts(counts, offsets)
        return *block_cols, shard_ids[offsets[:-1]], *payload

    requests = map_slices(
        blocks.drop("doc_ids"), build_requests, _REQUEST_SCHEMA, slice_bytes=1
    )
    replies = requests.groupBy("shard").applyInArrow(
        _answer_count_requests, _REPLY_SCHEMA
    )
    return replies.withColumn("length", lit(order))


def _answer_count_requests(requests: pa.Table) -> pa.Table:
    """Return training counts for every block, plus retained-split counts for held-out blocks."""
    ngrams, offsets = from_binary(requests["grams"], np.uint64)
    counts, _ = _unpack_counts(requests["small"], requests["large"])
    ngram_ids = pd.factorize(ngrams)[0]
    request_roles = requests["role"].to_numpy()
    ngram_roles = request_roles[segment_ids(offsets)]

    def build_replies(rows: np.ndarray, retained_only: bool) -> pa.Table:
        in_split = (
            ngram_roles == SplitRole.RETAINED
            if retained_only
            else ngram_roles != SplitRole.UNSEEN
        )
        totals = np.bincount(ngram_ids, counts * in_split).astype(np.int64)
        requested_ids, requested_offsets = take(ngram_ids, offsets, rows)
        distinct_counts = np.zeros(len(rows), np.int64)
        distinct_counts[:1] = 0 if retained_only else np.count_nonzero(totals)
        key_cols = requests.select(["block", "shard"]).take(rows).columns
        payload = _pack_counts(totals[requested_ids], requested_offsets)
        names = [field.split()[0] for field in _REPLY_SCHEMA.split(",")]
        return pa.table(
            [*key_cols, *payload, np.full(len(rows), retained_only), distinct_counts],
            names,
        )

    held_out_rows = np.flatnonzero(request_roles == SplitRole.DELETED)
    return pa.concat_tables(
        [
            build_replies(np.arange(len(request_roles)), False),
            build_replies(held_out_rows, True),
        ]
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    large_indices = np.flatnonzero(counts >= _LARGE_COUNT_MARKER)
    small_counts = np.minimum(counts, _LARGE_COUNT_MARKER).astype(np.uint8)
    return as_binary(small_counts, offsets), as_binary(
        counts[large_indices], np.searchsorted(large_indices, offsets)
    )


def _unpack_counts(
    small_counts: pa.Array, large_counts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    counts, offsets = from_binary(small_counts)
    counts = counts.astype(np.int64)
    counts[counts == _LARGE_COUNT_MARKER] = from_binary(large_counts, np.int64)[0]
    return counts, offsets
