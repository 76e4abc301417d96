"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. Starting
from the uniform distribution over the training vocabulary plus one unknown token, each order
interpolates its maximum-likelihood estimate with the lower-order model:

    p[n] = weight * count(context, token) / count(context) + (1 - weight) * p[n - 1]

The weight depends on the order and on the context's frequency bucket, and is 0 for an unseen
context. To fit the weights, a fraction of the training texts is held out ("deleted") from the
counts, and expectation-maximisation (EM) maximises the held-out likelihood, lowest order first.
Scoring then uses the counts from the full training set.
"""

from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when, xxhash64

from showtally.llm.documents import map_slices, sanitized_text
from showtally.llm.ngram_counts import (
    CountedCorpus,
    SplitRole,
    count_corpus,
    text_offsets,
    token_counts,
)
from showtally.llm.ragged import segment_sums
from showtally.operators.lineage import shuffles_released

BUCKETS = 64
_EM_STEPS = 500
_CELLS_PER_DOUBLING = 8


def score_documents(
    docs: DataFrame,
    training: Column | None = None,
    order: int = 3,
    deleted: Column | None = None,
) -> DataFrame:
    """Score every row with a model trained on the rows matching `training` (default: all rows).

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score`
    (log10 probability under add-one unigrams), `score` (log10 probability) and `perplexity`.

    `deleted` selects the held-out training rows used to fit the weights. It defaults to a 10%
    sample by text hash, so duplicates of a held-out text cannot leak into the retained split. A
    null text is treated as empty and has only its end token. Duplicate rows are each counted and
    scored. If there are no training rows, every token is unknown and all scores are 0.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    training = lit(True) if training is None else training
    deleted = xxhash64(sanitized_text()) % 10 == 0 if deleted is None else deleted
    role = when(training & deleted, SplitRole.DELETED.value).when(
        training, SplitRole.RETAINED.value
    )
    with shuffles_released(docs.sparkSession):
        corpus = count_corpus(docs, role.otherwise(SplitRole.UNSEEN.value), order)
        weights = fit_weights(corpus, order)
    totals = corpus.training
    vocab_size = corpus.vocabulary

    def score_block(batch: pa.RecordBatch) -> tuple:
        (block,) = batch.to_struct_array()
        offsets = text_offsets(block)
        counts = list(token_counts(block, totals, order))
        unigram_counts = counts[0][0]
        return (
            block["doc_ids"].values,
            np.diff(offsets),
            segment_sums(unigram_counts > 0, offsets),
            np.full(len(offsets) - 1, totals.tokens),
            segment_sums(
                np.log10((unigram_counts + 1) / (totals.tokens + vocab_size + 1)),
                offsets,
            ),
            segment_sums(np.log10(_interpolate(counts, weights, vocab_size)), offsets),
        )

    schema = """doc_id long, n_tokens long, n_known long, train_tokens long,
        base_score double, score double"""
    scored = map_slices(corpus.every_block, score_block, schema, slice_bytes=1)
    return scored.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def fit_weights(corpus: CountedCorpus, order: int) -> list[np.ndarray]:
    """Fit the mixture weight of each frequency bucket, for orders 1 through `order`."""
    weights = []
    for _ in range(order):
        weights.append(_maximise_likelihood(_held_out_counts(corpus, tuple(weights))))
    return weights


def frequency_bucket(context_counts: np.ndarray) -> np.ndarray:
    """Map context counts to log2-scale buckets, with bucket 0 for unseen contexts."""
    return np.frexp(context_counts)[1]


def _interpolate(
    counts: Iterable[tuple], weights: Iterable[np.ndarray], vocab_size: int
):
    probability = 1 / (vocab_size + 1)
    for (ngram_counts, context_counts), bucket_weights in zip(counts, weights):
        weight = bucket_weights[frequency_bucket(context_counts)]
        probability = (
            weight * ngram_counts / np.maximum(context_counts, 1)
            + (1 - weight) * probability
        )
    return probability


def _held_out_counts(
    corpus: CountedCorpus, lower_weights: tuple[np.ndarray, ...]
) -> pd.DataFrame:
    """Build a histogram of held-out tokens by frequency bucket and likelihood ratio.

    The ratio is the next order's estimate divided by the lower-order mixture's. The likelihood
    depends on a token only through these two values. Ratios are binned into cells about 10% wide,
    each represented by its mean, so the table stays small for any corpus.
    """
    totals = corpus.retained
    vocab_size = corpus.vocabulary

    def build_histogram(batch: pa.RecordBatch) -> list:
        (block,) = batch.to_struct_array()
        *lower_counts, (ngram_counts, context_counts) = token_counts(
            block, totals, len(lower_weights) + 1
        )
        ratio = (
            ngram_counts
            / np.maximum(context_counts, 1)
            / _interpolate(lower_counts, lower_weights, vocab_size)
        )
        ratio_bin = np.rint(
            _CELLS_PER_DOUBLING * np.log2(ratio.clip(2.0**-20, 2.0**20))
        )
        histogram = (
            pd.Series(ratio)
            .groupby([frequency_bucket(context_counts), ratio_bin])
            .agg(["size", "sum"])
        )
        return [column for _, column in histogram.reset_index().items()]

    schema = "bucket int, cell double, tokens long, ratios double"
    block_histograms = map_slices(
        corpus.deleted_blocks, build_histogram, schema, slice_bytes=1
    ).where("bucket > 0")
    histogram = block_histograms.groupBy("bucket", "cell").agg(
        F.sum("tokens").alias("tokens"),
        (F.sum("ratios") / F.sum("tokens")).alias("ratio"),
    )
    return histogram.toArrow().to_pandas().sort_values(["bucket", "cell"])


def _maximise_likelihood(histogram: pd.DataFrame) -> np.ndarray:
    """Estimate each bucket's mixture weight with EM.

    One pseudocount, split between the two components, keeps each fitted weight strictly between 0
    and 1. Buckets with no held-out tokens are interpolated from their neighbours.
    """
    bucket, tokens, ratio = (
        histogram[name].to_numpy() for name in ("bucket", "tokens", "ratio")
    )
    bucket_totals = np.bincount(bucket, tokens, BUCKETS)
    weights = np.full(BUCKETS, 0.5)
    for _ in range(_EM_STEPS):
        weighted_ratio = weights[bucket] * ratio
        expected_counts = np.bincount(
            bucket,
            tokens * weighted_ratio / (weighted_ratio + 1 - weights[bucket]),
            BUCKETS,
        )
        weights = (expected_counts + 0.5) / (bucket_totals + 1)
    if bucket_totals.any():
        weights = np.interp(
            np.arange(BUCKETS),
            np.flatnonzero(bucket_totals),
            weights[bucket_totals > 0],
        )
    weights[0] = 0
    return weights
