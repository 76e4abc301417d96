"""Exact Jaccard similarity self-join on word shingles, using parity sketches (see `parity`).

Texts are split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its
distinct sequences of `shingle_size` words, or a single shingle of all its words if it has fewer.
A text that is null or has no words has an empty set and matches nothing.

Documents with identical sets share one node, identified by a 64-bit digest, so exact duplicates
add no join cost. Nodes that share a blocking key are candidates. The Hamming distance between their
sketches prunes most false positives, and the remaining pairs are verified on the actual shingles.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    expr,
    floor,
    get,
    greatest,
    lit,
    log,
    pmod,
    row_number,
)

from showtally.llm.buckets import bucket_members_with_size
from showtally.llm.documents import (
    WORD_SLICE_BYTES,
    document_sort_key,
    select_id_and_text,
    map_slices,
    deduplicate_by_row_key,
    row_key,
    join_texts,
    sanitized_text,
    exclude_documents,
)
from showtally.llm.linking import (
    join_endpoints,
    compare_texts,
    find_connected_components,
    find_cross_group_pairs,
    with_root,
)
from showtally.llm.parity import BAND_BITS, Sketches, sketch_sets
from showtally.llm.ragged import as_lists, segment_ids, segment_sums
from showtally.llm.texts import mix, shingle_hash_sets, shingle_set, to_list
from showtally.operators.joins import filter_possible_matches, aggregate_by_key
from showtally.operators.lineage import measure, materialize_as_parquet, working_space


@dataclass(frozen=True)
class _JaccardSimilarity:
    threshold: Fraction
    width: int

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Sketches]:
        """Return the node ids, sizes and sketches of the texts' shingle sets."""
        hashes, offsets = shingle_hash_sets(texts, self.width)
        nodes = mix(segment_sums(hashes, offsets))
        return nodes, np.diff(offsets), sketch_sets(hashes, offsets, self.threshold)

    def links(self, texts: pa.Array, left: np.ndarray, right: np.ndarray) -> list[bool]:
        """Check whether each pair's exact Jaccard similarity meets the threshold."""
        texts, is_match = to_list(texts), []
        for pair in zip(left, right):
            left_set, right_set = (
                shingle_set(texts[index], self.width) for index in pair
            )
            overlap = len(left_set & right_set)
            is_match.append(
                overlap >= self.threshold * (len(left_set) + len(right_set) - overlap)
            )
        return is_match


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, shingle_size: int = 5
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for every row.

    Rows are linked if their Jaccard similarity is at least `threshold`. `component_id` is the
    smallest id in the connected component. Rows with null or duplicate ids are treated like any
    other, and `component_id` is null only if every id in the component is null.
    """
    return _assign_components(docs, threshold, shingle_size).selectExpr(
        "doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "group_size AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_size: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns.

    Null ids sort last, and ties are broken by a hash of the text. Rows with the same id and text
    are deduplicated.
    """
    rows = _assign_components(docs, threshold, shingle_size).withColumn(
        "stays", expr("row_key = first.row_key")
    )
    duplicates = materialize_as_parquet(
        rows.groupBy("row_key", "stays").count().where("count > 1 OR NOT stays")
    )
    return deduplicate_by_row_key(
        exclude_documents(docs, duplicates.where("NOT stays")),
        duplicates.where("stays"),
    )


def _assign_components(
    docs: DataFrame, threshold: float, shingle_size: int
) -> DataFrame:
    """Return each row's `doc_id`, `row_key` and `n_shingles` with its component's size and `first` row."""
    if not 0.5 < threshold <= 1 or shingle_size < 1:
        raise ValueError(
            "threshold must be above 0.5 and at most 1, and width at least 1"
        )
    rule = _JaccardSimilarity(
        Fraction(threshold).limit_denominator(10_000), shingle_size
    )
    with working_space(docs.sparkSession):
        entries = materialize_as_parquet(_entries(docs, rule))
        roots = materialize_as_parquet(
            _find_component_roots(docs, entries, rule), lasting=True
        )
        doc_nodes = entries.where("at_home").select(
            "doc_id", "row_key", "n_shingles", "node"
        )
        doc_nodes = materialize_as_parquet(doc_nodes, lasting=True)
    rows = with_root(doc_nodes.where("n_shingles > 0"), roots)
    first_doc = F.min(document_sort_key()).alias("first")
    group_size = count("*").alias("group_size")
    singleton_cols = {"first": document_sort_key(), "group_size": lit(1)}
    nonempty_docs = rows.join(
        aggregate_by_key(rows, ["root"], first_doc, group_size), "root"
    ).drop("root")
    return nonempty_docs.unionByName(
        doc_nodes.where("n_shingles = 0").withColumns(singleton_cols)
    )


def _entries(docs: DataFrame, rule: _JaccardSimilarity) -> DataFrame:
    """Build one sketch row per document and band, omitting the numerous blocking keys."""

    def sketch_batch(batch: pa.RecordBatch) -> tuple:
        nodes, sizes, sketches = rule.sketch(batch["text"])
        row_indices = sketches.set_number
        return (
            batch["doc_id"].take(row_indices),
            batch["row_key"].take(row_indices),
            nodes[row_indices].view(np.int64),
            sizes[row_indices],
            sketches.band,
            sketches.at_home,
            np.bincount(sketches.key_entry, minlength=len(row_indices)),
            sketches.spare,
            as_lists(sketches.bits, sketches.bit_offsets),
        )

    schema = """doc_id long, row_key long, node long, n_shingles long, band long,
        at_home boolean, n_keys long, spare long, sketch array<long>"""
    return map_slices(
        select_id_and_text(docs, row_key()), sketch_batch, schema, WORD_SLICE_BYTES
    )


def _find_component_roots(
    docs: DataFrame, entries: DataFrame, rule: _JaccardSimilarity
) -> DataFrame:
    """Find the nodes' connected components, rereading sketches and texts only for candidates."""
    members = materialize_as_parquet(_build_bucket_members(docs, entries, rule))
    sketches = materialize_as_parquet(
        filter_possible_matches(entries, members, ["node"]).dropDuplicates(
            ["node", "band"]
        )
    )
    texts = join_texts(docs, sketches.where("at_home").select("row_key", "node"))
    texts = materialize_as_parquet(
        texts.select("node", "text").dropDuplicates(["node"])
    )
    sketches = sketches.select("node", "n_shingles", "band", "at_home", "sketch")
    verify = partial(_verify_pairs, rule, sketches, texts)
    refine = partial(_refine_buckets, rule, texts)
    positional_filter = "least(reach, seeker.reach) >= need + seeker.need"
    return find_connected_components(
        members,
        verify,
        lambda unresolved: verify(
            find_cross_group_pairs(unresolved, positional_filter)
        ),
        refine,
    )


def _build_bucket_members(
    docs: DataFrame, entries: DataFrame, rule: _JaccardSimilarity
) -> DataFrame:
    """Assign nodes to buckets, skipping each entry's most common keys, which come from boilerplate."""

    def extract_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        nodes, _, sketches = rule.sketch(batch["text"].unique())
        row_indices = sketches.set_number[sketches.key_entry]
        is_first_occurrence = ~pd.Index(nodes).duplicated()[row_indices]
        return (
            sketches.keys[is_first_occurrence],
            nodes[row_indices[is_first_occurrence]],
        )

    key_count = measure(entries, keys=F.sum("n_keys"))["keys"] or 0
    members = bucket_members_with_size(
        docs.select(sanitized_text()), extract_keys, key_count, WORD_SLICE_BYTES
    )
    node_stats = aggregate_by_key(
        entries,
        ["node"],
        F.min("band").alias("home"),
        expr("max(if(at_home, n_keys, 0)) AS home_keys"),
        expr("array(max(if(at_home, spare, 0)), max(if(at_home, 0, spare))) AS spare"),
    )
    band_offset = (pmod("key", lit(1 << BAND_BITS)) - col("home")).cast("int")
    log_size_sum = F.sum(log("bucket_size") * (1 - band_offset)).over(
        Window.partitionBy("node")
    )
    frequency_window = Window.partitionBy("node", band_offset).orderBy(
        desc("bucket_size"), "key"
    )
    ranked = members.join(node_stats, "node").select(
        "key",
        "node",
        (log_size_sum / col("home_keys")).alias("weight"),
        (dense_rank().over(frequency_window) > get("spare", band_offset)).alias(
            "needed"
        ),
    )
    return ranked.where("needed").drop("needed")


def _verify_pairs(
    rule: _JaccardSimilarity, sketches: DataFrame, texts: DataFrame, pairs: DataFrame
):
    max_ratio = (1 - rule.threshold) / (1 + rule.threshold)
    hamming_distance = expr("""aggregate(
        zip_with(left.sketch, right.sketch, (one, other) -> bit_count(one ^ other)),
        0L, (total, bits) -> total + bits)""")
    total_size = expr("left.n_shingles + right.n_shingles")
    candidates = (
        join_endpoints(pairs, sketches)
        .where("left.band = right.band AND (left.at_home OR right.at_home)")
        .where(
            hamming_distance * max_ratio.denominator <= total_size * max_ratio.numerator
        )
    )
    return compare_texts(candidates, texts, rule.links)


def _refine_buckets(
    rule: _JaccardSimilarity, texts: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Build single-shingle buckets for candidates left unresolved by the pivot comparisons.

    A document just below the threshold for a large group shares blocks with all of its members.
    With shingles ordered rarest first, the overlap of two sets is at most the `reach` (suffix
    length) from their first shared shingle. A match requires the sum of their `need` values,
    t / (1 + t) of each set's size, so this positional filter prunes such pairs (Xiao et al.,
    "Efficient similarity joins for near duplicate detection", 2008).
    """

    def explode_shingles(batch: pa.RecordBatch) -> tuple:
        hashes, offsets = shingle_hash_sets(batch["text"], rule.width)
        row_indices = segment_ids(offsets)
        return (
            hashes.view(np.int64),
            batch["node"].take(row_indices),
            np.diff(offsets)[row_indices],
        )

    unresolved = filter_possible_matches(texts, nodes, ["node"])
    schema = "key long, node long, size long"
    shingles = materialize_as_parquet(
        map_slices(unresolved, explode_shingles, schema, WORD_SLICE_BYTES)
    )
    agg_exprs = count("*").alias("holders"), F.min("size").alias("smallest")
    shared_shingles = shingles.join(
        aggregate_by_key(shingles, ["key"], *agg_exprs).where("holders > 1"), "key"
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("holders"), "key")
    overlap_ratio = rule.threshold / (1 + rule.threshold)
    min_match_size = greatest("smallest", floor(col("size") * float(rule.threshold)))
    max_overlap = (
        row_number().over(frequency_window).cast("long") * overlap_ratio.denominator
    )
    return (
        shared_shingles.withColumn("reach", max_overlap)
        .where(col("reach") >= (col("size") + min_match_size) * overlap_ratio.numerator)
        .select(
            "key",
            "node",
            "reach",
            (col("size") * overlap_ratio.numerator).alias("need"),
        )
    )
