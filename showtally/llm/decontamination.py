"""Find benchmark items in documents using size-partitioned MinHash containment search.

A document contains an item if it has at least `threshold` of the item's distinct word shingles.
Words are split on ASCII whitespace and compared ignoring case and leading or trailing punctuation
(see `texts.fold`). An item with no words never matches, and an item shorter than a shingle only
matches a document that consists of that item alone. Null texts are treated as empty.

A short item would rarely share its minimum hash with a long document. So, as in Zhu et al.,
"LSH Ensemble" (2016), items are partitioned by size, and for each partition a document is hashed
in windows as long as the partition's largest item. One hash function then gives a contained item
of q shingles and some window of w the same MinHash with probability at least t * q / (q + w - 1),
wherever the shingles occur. Each partition uses enough hash functions to keep the false-negative
rate below `miss_probability`, and every candidate is verified against the actual shingles.

The corpus is read once and not shuffled: only documents that pass a size-capped Bloom filter of
the items' MinHash values reach the join.
"""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    sort_array,
    struct,
    xxhash64,
)

from showtally.llm.bloom import BloomFilter
from showtally.llm.documents import (
    select_id_and_text,
    map_slices,
    row_key,
    sanitized_text,
    exclude_documents,
)
from showtally.llm.ragged import (
    as_lists,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from showtally.llm.texts import (
    folded_shingle_set,
    mix,
    shingle_hash_sets,
    shingle_hashes,
    split_folded_words,
    to_list,
)
from showtally.operators.joins import aggregate_by_key
from showtally.operators.lineage import measure, materialize_as_parquet, working_space

# Keep slices small so they stay in the CPU cache across the many hash functions.
_SLICE_BYTES = 1 << 20
_ITEMS_PER_BATCH = 1000


@dataclass(frozen=True)
class ContainmentRule:
    """The containment threshold, shingle width and maximum false-negative rate of a search."""

    threshold: float = 0.75
    width: int = 5
    miss_probability: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.width >= 1
            and 0 < self.miss_probability < 1
        ):
            raise ValueError(f"settings out of range: {self}")

    def hash_functions(self, window: int) -> np.ndarray:
        """Return odd hash multipliers for items with a shingle count in (window / 2, window]."""
        min_size = window // 2 + 1
        miss_per_hash = max(
            1 - self.threshold * min_size / (min_size + window - 1),
            self.miss_probability,
        )
        n_hashes = ceil(log(self.miss_probability) / log(miss_per_hash))
        return mix(np.arange(n_hashes, dtype=np.uint64) + np.uint64(window << 32)) | 1


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `matches` for every row, including duplicates.

    `benchmark` has `item_id` and `text` and is deduplicated on that pair. `matches` lists the
    `containment` and `item_id` of each matched item, highest containment first.
    """
    probes, matches = _find_matches(docs, benchmark, rule)
    sorted_matches = sort_array(
        collect_list(struct("containment", "item_id")), asc=False
    )
    matches_by_row = aggregate_by_key(
        matches, ["row_key"], sorted_matches.alias("matches")
    )
    return probes.join(matches_by_row, "row_key", "left").selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "coalesce(matches, array()) AS matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return the documents that contain no benchmark item, keeping all columns."""
    _, matches = _find_matches(docs, benchmark, rule)
    return exclude_documents(docs, matches)


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> tuple[DataFrame, ...]:
    """Return materialised probes for all rows, and matches (`row_key`, `item_id`, `containment`)."""
    items = benchmark.select("item_id", sanitized_text()).withColumn(
        "item", xxhash64("text")
    )
    with working_space(docs.sparkSession):
        texts = materialize_as_parquet(items.select("item", "text").distinct())
        index = materialize_as_parquet(_build_benchmark_index(texts, rule))
        stats = measure(index, keys=count("*"), windows=collect_set("window"))
        bloom_filter = BloomFilter.of(index.select("key"), stats["keys"])
        probes = materialize_as_parquet(
            _build_probes(docs, rule, stats["windows"], bloom_filter), lasting=True
        )
        candidate_docs = probes.filter("text IS NOT NULL")
        hits = candidate_docs.select("row_key", explode("keys").alias("key")).join(
            index, "key"
        )
        candidate_pairs = materialize_as_parquet(
            hits.select("row_key", "item").distinct()
        ).join(texts, "item")
        verified = _verify_candidates(
            candidate_pairs, candidate_docs.select("row_key", "text").distinct(), rule
        )
        matches = verified.join(items.select("item", "item_id").distinct(), "item")
        return probes, materialize_as_parquet(matches.drop("item"), lasting=True)


def _build_benchmark_index(texts: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return one row per item and MinHash value. `window` identifies the item's size partition."""

    def compute_signatures(batch: pa.RecordBatch) -> tuple:
        hashes, offsets = shingle_hash_sets(
            batch["text"], rule.width, split_folded_words
        )
        rows = np.flatnonzero(np.diff(offsets))
        windows = [1 << int(size - 1).bit_length() for size in np.diff(offsets)[rows]]
        shingle_sets = (hashes[offsets[row] : offsets[row + 1], None] for row in rows)
        keys = [
            (shingles * rule.hash_functions(window)).min(axis=0).view(np.int64)
            for shingles, window in zip(shingle_sets, windows)
        ]
        return batch["item"].take(rows), windows, keys

    signatures = map_slices(
        texts,
        compute_signatures,
        "item long, window long, keys array<long>",
        _SLICE_BYTES,
    )
    return signatures.select("item", "window", explode("keys").alias("key"))


def _build_probes(
    docs: DataFrame,
    rule: ContainmentRule,
    windows: list[int],
    bloom_filter: BloomFilter,
):
    """Return each row's window MinHashes that pass the Bloom filter, and its text if any do."""

    def probe(batch: pa.RecordBatch) -> tuple:
        hashes, offsets = shingle_hashes(batch["text"], rule.width, split_folded_words)
        keys = [np.zeros(0, np.uint64)]
        key_rows = [np.zeros(0, np.int64)]
        for window in windows:
            counts = -(-np.diff(offsets) // window)
            row_indices = segment_ids(lengths_to_offsets(counts))
            starts = offsets[row_indices] + window * concat_ranges(0, counts)
            for multiplier in rule.hash_functions(window):
                minhashes = np.minimum.reduceat(hashes * multiplier, starts)
                hits = bloom_filter.positions_of_members(minhashes)
                keys.append(minhashes[hits])
                key_rows.append(row_indices[hits])
        keys = np.concatenate(keys).view(np.int64)
        key_rows = np.concatenate(key_rows)
        counts = np.bincount(key_rows, minlength=len(batch))
        texts = batch["text"].take(pa.array(np.arange(len(batch)), mask=counts == 0))
        keys_by_row = as_lists(keys[np.argsort(key_rows)], lengths_to_offsets(counts))
        return batch["doc_id"], batch["row_key"], texts, keys_by_row

    schema = "doc_id long, row_key long, text string, keys array<long>"
    return map_slices(select_id_and_text(docs, row_key()), probe, schema, _SLICE_BYTES)


def _verify_candidates(
    candidate_pairs: DataFrame, candidate_docs: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Filter pairs by exact containment, shingling a document once per `_ITEMS_PER_BATCH` items."""

    def measure_containment(batch: pa.RecordBatch) -> tuple:
        scores = []
        for text, item_texts in zip(to_list(batch["text"]), batch["item_texts"]):
            doc_shingles = folded_shingle_set(text, rule.width)
            item_sets = (
                folded_shingle_set(item, rule.width) for item in item_texts.as_py()
            )
            scores += [len(item & doc_shingles) / len(item) for item in item_sets]
        row_indices = batch["items"].value_parent_indices()
        return batch["row_key"].take(row_indices), batch["items"].flatten(), scores

    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("item"))
    item_batches = (
        candidate_pairs.withColumn("check", floor(row_number / _ITEMS_PER_BATCH))
        .groupBy("row_key", "check")
        .agg(collect_list(struct("item", "text")).alias("all"))
        .selectExpr("row_key", "all.item AS items", "all.text AS item_texts")
    )
    schema = "row_key long, item long, containment double"
    scored = map_slices(
        item_batches.join(candidate_docs, "row_key"), measure_containment, schema
    )
    return scored.filter(col("containment") >= rule.threshold)
