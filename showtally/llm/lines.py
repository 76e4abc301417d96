"""Remove exact and near-duplicate lines across a corpus.

Texts are split on line feeds. Each line is normalised by lowercasing it and collapsing runs of
ASCII punctuation and whitespace to one space; lines that end up empty are never removed. Identical
normalised lines form one node, identified by a 64-bit digest. Two nodes are linked if their
fingerprints match in a block (see `simhash`) and their edit similarity, 1 - distance / longer
length, is at least `similarity`. Exact duplicates are always found and dissimilar lines are never
linked, but a pair at the threshold is missed with a small probability, documented in `simhash`.

The first occurrence in each connected component is kept, ordered by document id (nulls last), then
by text hash to break ties, then by line number.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from showtally.llm.buckets import LEVELS, distinct_buckets
from showtally.llm.documents import (
    SLICE_BYTES,
    document_sort_key,
    select_id_and_text,
    let,
    map_slices,
    deduplicate_by_row_key,
    row_key,
    unique_column_name,
)
from showtally.llm.edit_distance import within_edit_distance
from showtally.llm.linking import (
    compare_in_portions,
    compare_in_tiles,
    find_connected_components,
    merge_buckets,
    with_root,
)
from showtally.llm.ragged import as_binary, from_binary, segment_ids
from showtally.llm.simhash import Layout, block_keys_for_layouts, layouts_for
from showtally.llm.texts import hash_strings, to_list
from showtally.operators.joins import (
    broadcast_if_small,
    filter_possible_matches,
    aggregate_by_key,
    filter_definite_non_matches,
)
from showtally.operators.lineage import (
    measure,
    scratch_released,
    materialize_as_parquet,
    working_space,
)

_SLICE_BYTES = 1 << 20

# The block keys are larger in total than the text, so shuffle them in passes that reuse disk space.
_PASS_KEYS_PER_LINE = 42
_SMALLEST_PASS = 12_000_000
_KEYS_PER_SLICE = 1_000_000

# False-positive candidates can far outnumber the lines, so their texts are shuffled in chunks too.
_LINES_PER_PAIR_PER_BATCH = 4
_MIN_CHUNK_SIZE = 400_000

# Line lengths are binned so that similar lines are at most this many levels apart.
_LEVEL_REACH = 4

_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)


def normalise(lines: pa.Array) -> pa.Array:
    """Lowercase lines, collapse runs of non-alphanumeric ASCII to one space, and trim."""
    data, offsets = from_binary(pc.utf8_lower(lines))
    data = np.frombuffer(data.tobytes().translate(_NON_ALNUM_TO_SPACE), np.uint8)
    is_space = data == 0x20
    extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
    collapsed = as_binary(
        np.delete(data, extra_spaces), offsets - np.searchsorted(extra_spaces, offsets)
    )
    return pc.ascii_trim(collapsed.view(pa.string()), " ")


def drop_duplicate_lines(
    docs: DataFrame, similarity: float = 0.9, count_as: str | None = None
) -> DataFrame:
    """Remove duplicate lines from `text`, keeping first occurrences and all other columns.

    `count_as` names an optional output column for the number of lines removed. A text with no lines
    to remove, such as a null or empty one, is unchanged; one with every line removed becomes empty.
    Rows with the same id and text are deduplicated.
    """
    if not 0.5 < similarity <= 1:
        raise ValueError("similarity must be above 0.5 and at most 1")
    with working_space(docs.sparkSession):
        with scratch_released(docs.sparkSession):
            occurrences, texts = _split_into_lines(docs)
            members = materialize_as_parquet(
                _build_bucket_members(texts.drop("digest"), similarity), lasting=True
            )
            texts = materialize_as_parquet(
                filter_possible_matches(texts, members, ["node"]), lasting=True
            )
            occurrences = materialize_as_parquet(occurrences, lasting=True)
        roots = _key_roots_by_digest(
            _find_component_roots(members, texts.select("node", "text"), similarity),
            texts,
        )
        duplicates = materialize_as_parquet(
            _find_duplicate_lines(occurrences.where("node IS NOT NULL"), roots),
            lasting=True,
        )
        row_counts = occurrences.where("line_no = 0").groupBy("row_key").count()
        docs = deduplicate_by_row_key(
            docs, materialize_as_parquet(row_counts.where("count > 1"), lasting=True)
        )

    temp_col = unique_column_name(docs, "surplus")
    duplicates = broadcast_if_small(
        duplicates.select(struct("row_key", "line_nos").alias(temp_col))
    )
    line_nos = col(temp_col)["line_nos"]
    updates = {
        "text": when(line_nos.isNull(), col("text")).otherwise(_remove_lines(line_nos))
    }
    if count_as:
        updates[count_as] = coalesce(array_size(line_nos), lit(0)).cast("long")
    joined = docs.join(duplicates, row_key() == col(temp_col)["row_key"], "left")
    return joined.withColumns(updates).drop(temp_col)


def _split_into_lines(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize and return the `_line_occurrences` (without text) and the `_distinct_lines`."""
    with scratch_released(docs.sparkSession):
        occurrences = materialize_as_parquet(_line_occurrences(docs))
        texts = materialize_as_parquet(_distinct_lines(occurrences), lasting=True)
        return (
            materialize_as_parquet(occurrences.drop("length", "text"), lasting=True),
            texts,
        )


def _line_occurrences(docs: DataFrame) -> DataFrame:
    """Explode documents into one row per line.

    The normalised `text` and its `length` are only set on a node's first row in each slice.
    """

    def explode_lines(batch: pa.RecordBatch) -> tuple:
        lines_by_doc = pc.split_pattern(batch["text"], "\n")
        offsets = lines_by_doc.offsets.to_numpy()
        doc_indices = segment_ids(offsets)
        lines = normalise(lines_by_doc.flatten()).dictionary_encode()
        codes = lines.indices.to_numpy()
        is_blank = pc.binary_length(lines.dictionary).to_numpy() == 0
        digests = hash_strings(lines.dictionary)
        texts = lines.dictionary.take(
            pa.array(codes, mask=pd.Index(codes).duplicated())
        )
        return (
            batch["doc_id"].take(doc_indices),
            batch["row_key"].take(doc_indices),
            np.arange(len(doc_indices)) - offsets[doc_indices],
            pa.array(digests.view(np.int64)[codes], mask=is_blank[codes]),
            pc.utf8_length(texts),
            texts,
        )

    schema = (
        "doc_id long, row_key long, line_no int, node long, length int, text string"
    )
    return map_slices(
        select_id_and_text(docs, row_key()), explode_lines, schema, _SLICE_BYTES
    )


def _distinct_lines(occurrences: DataFrame) -> DataFrame:
    """Return each distinct line's `digest`, `length` and `text`, with an increasing `node` id.

    Only possible duplicates are shuffled. Lines of similar length get nearby ids.
    """
    texts = occurrences.where("length > 0").selectExpr(
        "node AS digest", "length", "text"
    )
    duplicate_digests = materialize_as_parquet(
        texts.groupBy("digest").count().where("count > 1")
    )
    deduplicated = filter_possible_matches(
        texts, duplicate_digests, ["digest"]
    ).dropDuplicates(["digest"])
    lines = filter_definite_non_matches(texts, duplicate_digests, ["digest"]).union(
        deduplicated
    )
    return lines.sortWithinPartitions("length").withColumn(
        "node", monotonically_increasing_id()
    )


def _key_roots_by_digest(roots: DataFrame, texts: DataFrame) -> DataFrame:
    for id_col in ("node", "root"):
        digests = texts.select(col("node").alias(id_col), "digest")
        roots = (
            roots.join(digests, id_col).withColumn(id_col, col("digest")).drop("digest")
        )
    return materialize_as_parquet(roots)


def _plan_passes(texts: DataFrame, layouts: list[Layout]) -> list[dict[Layout, int]]:
    """Distribute all blocks across shuffle passes, each mapping its sublayouts to key counts."""
    count_exprs = (
        count_if(col("length").between(layout.shortest, layout.longest))
        for layout in layouts
    )
    line_counts = measure(texts, counts=array(*count_exprs))["counts"]
    max_keys = max(_PASS_KEYS_PER_LINE * sum(line_counts), _SMALLEST_PASS)
    passes = [{}]
    for layout, line_count in zip(layouts, line_counts):
        for sublayout in layout.split(max_keys // max(line_count, 1)):
            key_count = line_count * len(sublayout.blocks)
            if sum(passes[-1].values()) + key_count > max_keys:
                passes.append({})
            passes[-1][sublayout] = key_count
    return passes


def _length_levels(
    lengths: np.ndarray, min_length: int, similarity: float
) -> np.ndarray:
    # The epsilon allows for rounding, both here and in the maximum edit distance.
    step = (1e-4 - log(similarity)) / _LEVEL_REACH
    return (np.log(lengths / min_length) // step).clip(0, LEVELS - 1)


def _build_buckets(
    texts: DataFrame, key_counts: dict[Layout, int], similarity: float
) -> DataFrame:
    """Build the `distinct_buckets` for one pass, split where length alone rules out a match."""

    def iter_block_keys(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        for layout in key_counts:
            levels = _length_levels(
                batch["length"].to_numpy(), layout.shortest, similarity
            )
            yield *block_keys_for_layouts(batch["text"], [layout]), levels

    length_range = min(layout.shortest for layout in key_counts), max(
        layout.longest for layout in key_counts
    )
    texts = texts.where(col("length").between(*length_range))
    bytes_per_key = min(
        (layout.shortest + 8) / len(layout.blocks) for layout in key_counts
    )
    slice_bytes = min(int(_KEYS_PER_SLICE * bytes_per_key), SLICE_BYTES)
    return distinct_buckets(
        texts, iter_block_keys, sum(key_counts.values()), _LEVEL_REACH, slice_bytes
    )


def _build_bucket_members(texts: DataFrame, similarity: float) -> DataFrame:
    """Build the buckets for all passes and return their members after `merge_buckets`."""
    passes = _plan_passes(texts, layouts_for(similarity))
    buckets = reduce(
        DataFrame.union,
        [
            materialize_as_parquet(_build_buckets(texts, key_counts, similarity))
            for key_counts in passes
        ],
    )
    return merge_buckets(materialize_as_parquet(buckets.distinct()))


def _find_component_roots(
    members: DataFrame, texts: DataFrame, similarity: float
) -> DataFrame:
    compare_kwargs = {"texts": texts, "are_linked": partial(_are_similar, similarity)}
    chunk_size = max(texts.count() // _LINES_PER_PAIR_PER_BATCH, _MIN_CHUNK_SIZE)
    verify = partial(compare_in_portions, room=chunk_size, **compare_kwargs)
    verify_open = partial(compare_in_tiles, room=2 * chunk_size, **compare_kwargs)
    # A line that shares only one bucket with its pivot is rarely in a large near-duplicate cluster.
    initial_members = members.where(size("buckets") > 1)
    return find_connected_components(
        members, verify, verify_open, first=initial_members
    )


def _are_similar(
    similarity: float, lines: pa.Array, left: np.ndarray, right: np.ndarray
):
    lengths = pc.utf8_length(lines).to_numpy()
    max_edits = np.round(
        np.maximum(lengths[left], lengths[right]) * (1 - similarity), 6
    )
    return within_edit_distance(to_list(lines), left, right, max_edits.astype(np.int64))


def _find_duplicate_lines(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the `row_key` and the `line_nos` to remove for each document with duplicate lines."""
    repeated_nodes = lines.groupBy("node").count().where("count > 1").select("node")
    duplicate_nodes = repeated_nodes.union(roots.select(explode(array("node", "root"))))
    sort_key = struct(document_sort_key(), "line_no")
    lines = materialize_as_parquet(
        with_root(filter_possible_matches(lines, duplicate_nodes, ["node"]), roots)
    )
    first_occurrences = aggregate_by_key(
        lines, ["root"], F.min(sort_key).alias("first")
    )
    duplicates = lines.join(first_occurrences, "root").where(sort_key != col("first"))
    return duplicates.groupBy("row_key").agg(collect_set("line_no").alias("line_nos"))


def _remove_lines(line_nos: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return let(split("text", "\n"), join_remaining)
