"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts seen in its training texts. A byte is predicted from
the longest known preceding context. If it never followed that context, the model adds an escape
cost and backs off to the next shorter one. Counts are frozen during scoring, and a text is assigned
to the language that encodes it in the fewest bits. Escapes use method C with full exclusion
(Moffat, "Implementing the PPM data compression scheme", 1990).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod

from showtally.llm.documents import (
    select_id_and_text,
    map_slices,
    row_key,
    sanitized_text,
)
from showtally.llm.frequent import most_frequent
from showtally.llm.ragged import from_binary, segment_sums

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_ORDER = 6

# Pads the context before the start of a text. This byte never occurs in UTF-8.
_START_PADDING_BYTE = 0xFF


class _Level:
    """Counts for contexts of one length. An n-gram packs a context and its next byte in an integer.

    Each array ends with a 0 sentinel, so an unknown n-gram or context (index -1) looks up as 0.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        lower_level: "_Level | None",
        order: int,
    ):
        context_ids, contexts = pd.factorize(ngrams >> 8)
        self.mask = _ngram_mask(order)
        self.grams = pd.Index(ngrams)
        self.contexts = pd.Index(contexts)
        self.counts = np.append(counts, 0)
        self.totals = np.bincount(context_ids, counts, len(contexts) + 1)
        self.followers = np.bincount(context_ids, None, len(contexts) + 1)
        lower_level_counts = (
            lower_level.count(ngrams) if lower_level else np.zeros(len(ngrams))
        )
        self.excluded_totals = np.bincount(
            context_ids, lower_level_counts, len(contexts) + 1
        )

    def count(self, ngrams: np.ndarray) -> np.ndarray:
        return self.counts[self.grams.get_indexer(ngrams & self.mask)]

    def context(self, ngrams: np.ndarray) -> np.ndarray:
        return self.contexts.get_indexer((ngrams & self.mask) >> 8)


class ContextTree:
    """Frozen n-gram counts for one language, built from a table of `order`, `gram` and `count`."""

    def __init__(self, nodes: pd.DataFrame, order: int):
        self._levels = []
        level = None
        for length in range(order + 1):
            rows = nodes[nodes["order"] == length]
            level = _Level(
                rows["gram"].to_numpy(), rows["count"].to_numpy(), level, length
            )
            self._levels.append(level)

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_total = excluded_bytes = 0
        for level in reversed(self._levels):
            context = level.context(ngrams[pending])
            count = level.count(ngrams[pending])
            total = level.totals[context] - excluded_total
            # If no bytes remain in a context after exclusion, its escape probability is 1.
            escapes = np.maximum(level.followers[context] - excluded_bytes, 1)
            bits[pending] += np.log2(
                (total + escapes) / np.where(count > 0, count, escapes)
            )
            pending = pending[count == 0]
            escaped = context[count == 0]
            excluded_total = level.excluded_totals[escaped]
            excluded_bytes = level.followers[escaped]
        bits[pending] += np.log2(256 - excluded_bytes)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, with contexts of up to `order` bytes."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with one row per language and one column per text."""
        ngrams, offsets = _extract_ngrams(texts, self.order)
        codes, distinct = pd.factorize(ngrams, size_hint=1 << 16)
        trees = self.trees.values()
        return np.array(
            [
                segment_sums(tree.code_lengths(distinct)[codes], offsets)
                for tree in trees
            ]
        )


def train(
    docs: DataFrame,
    order: int = 4,
    rows_per_language: int = 5000,
    max_nodes: int = 1_000_000,
) -> LanguageModel:
    """Train a model on `text` and `lang`, ignoring rows in which either is null.

    Languages with more than `rows_per_language` rows are downsampled by hash to about that many.
    Each language keeps its most frequent tree nodes, up to an equal share of `max_nodes`, which
    bounds the size of the model sent to the tasks.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    labelled = docs.select(
        col("lang").cast("string"), sanitized_text(), row_key()
    ).dropna()
    lang_counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    with_counts = labelled.join(
        broadcast(docs.sparkSession.createDataFrame(lang_counts)), "lang"
    )
    sample = with_counts.where(pmod("row_key", "count") < rows_per_language).select(
        "lang", "text"
    )

    schema = "lang string, order int, gram long, count long"
    partial_counts = map_slices(
        sample, lambda batch: _count_ngrams(batch, order).columns, schema
    )
    counts = partial_counts.groupBy("lang", "order", "gram").agg(
        F.sum("count").alias("count")
    )
    nodes = most_frequent(counts, max_nodes // max(len(lang_counts), 1), within="lang")
    by_language = nodes.toArrow().to_pandas().groupby("lang")
    return LanguageModel(
        {lang: ContextTree(rows, order) for lang, rows in by_language}, order
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `lang_pred`, `score` and `bits_per_byte`.

    Each row is scored independently on its full text. The score is the language's posterior
    probability under a uniform prior, and ties are broken alphabetically. Texts that are null or
    have no letters get `und` with a score of 0, as do all texts if the model has no languages.
    """
    languages = np.array(list(model.trees) or [UNDETERMINED])

    def predict(batch: pa.RecordBatch) -> tuple:
        texts = batch["text"]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_scorable = has_letter & bool(model.trees)
        bits = model.code_lengths(texts) if model.trees else np.zeros((1, len(texts)))
        min_bits = bits.min(axis=0)
        return (
            batch["doc_id"],
            np.where(is_scorable, languages[bits.argmin(axis=0)], UNDETERMINED),
            is_scorable / np.exp2(min_bits - bits).sum(axis=0),
            pa.array(
                min_bits / np.maximum(pc.binary_length(texts), 1), mask=~is_scorable
            ),
        )

    schema = "doc_id long, lang_pred string, score double, bits_per_byte double"
    return map_slices(select_id_and_text(docs), predict, schema)


def _ngram_mask(order: int) -> int:
    return (1 << 8 * (order + 1)) - 1


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte with its `order` preceding bytes, and return the n-grams and text offsets."""
    shifted_bytes, offsets = from_binary(texts)
    starts = offsets[offsets < len(shifted_bytes)]
    ngrams = np.zeros((len(shifted_bytes), 8), np.uint8)
    for lag in range(order + 1):
        ngrams[:, lag] = shifted_bytes
        shifted_bytes = np.roll(shifted_bytes, 1)
        shifted_bytes[starts] = _START_PADDING_BYTE
    return ngrams.view("<i8").ravel(), offsets


def _count_ngrams(batch: pa.RecordBatch, order: int) -> pa.RecordBatch:
    """Count the batch's n-grams per language, for every context length up to `order`."""
    count_batches = []
    for lang in batch["lang"].unique():
        ngrams, _ = _extract_ngrams(
            batch["text"].filter(pc.equal(batch["lang"], lang)), order
        )
        counts = None
        for length in range(order, -1, -1):
            codes, ngrams = pd.factorize(
                ngrams & _ngram_mask(length), size_hint=1 << 16
            )
            counts = np.bincount(codes, counts).astype(np.int64)
            columns = [
                pa.repeat(lang, len(ngrams)),
                np.full(len(ngrams), length),
                ngrams,
                counts,
            ]
            count_batches.append(
                pa.record_batch(columns, names=["lang", "order", "gram", "count"])
            )
    return pa.concat_batches(count_batches)
