"""Toxicity scoring based on fuzzy lexicon matching and the context of each match.

Each hit (see `fuzzy_lexicon`) contributes its term's weight times its context score (see
`toxic_hits`). A text's strength is the probability that at least one hit is abusive, and a
logistic regression maps strength and length to a toxicity probability.

Training learns the lexicon terms, an allowlist of ordinary words that resemble misspelled terms,
and the regression coefficients. Without labels, the seed terms and default coefficients apply.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    expr,
    greatest,
    least,
    length,
    lit,
    pmod,
    sqrt,
    try_divide,
    xxhash64,
)

from showtally.llm.documents import select_id_and_text, map_slices
from showtally.llm.frequent import most_frequent
from showtally.llm.fuzzy_lexicon import FuzzyLexicon
from showtally.llm.ragged import segment_ids
from showtally.llm.texts import GOLDEN_RATIO_64
from showtally.llm.toxic_hits import (
    ContextWeights,
    Tokens,
    context_scores,
    find_hits,
    tokenize_run,
)
from showtally.operators.joins import broadcast_if_small
from showtally.operators.lineage import materialize_as_parquet, working_space

# Common insults in English, German, French and Spanish, one language per line.
SEED_TERMS = frozenset("""
    idiot moron imbecile cretin dumbass scumbag asshole bastard
    dummkopf vollidiot trottel arschloch
    imbécile crétin abruti connard
    idiota imbécil estúpido gilipollas
    """.split())

_MAX_TERM_LETTERS = 40
_MAX_ALLOWLIST_WORDS = 200_000

# Pseudocount of toxic texts for each seed term. It is only a prior, so labels can override it.
_SEED_SUPPORT = 8

# Minimum precision a term's fuzzy matches must reach to count as misspellings of it.
_MISSPELLING_PRECISION = 0.75

# Prior values of the intercept and the coefficients for strength and log length.
_DEFAULT_COEFFICIENTS = (-4.0, 8.0, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters. `weights` has one row per term: its exact and fuzzy match weights."""

    terms: tuple[str, ...]
    weights: np.ndarray
    innocent: frozenset[str]
    context: ContextWeights
    curve: tuple[float, float, float] = _DEFAULT_COEFFICIENTS


def train(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Collection[str] = SEED_TERMS,
    context: ContextWeights = ContextWeights(),
    max_rows: int = 200_000,
    max_terms: int = 5000,
) -> ToxicityModel:
    """Train a model on `docs` joined by `doc_id` to `labels`, whose `toxic` column is 0 or 1.

    Null labels are ignored, and conflicting labels resolve to toxic. Above `max_rows` labels,
    about that many are sampled by hash. The lexicon has at most `max_terms` terms.
    """
    is_toxic = (F.max(col("toxic").cast("int")) > 0).alias("toxic")
    with working_space(docs.sparkSession):
        doc_labels = materialize_as_parquet(
            labels.groupBy("doc_id").agg(is_toxic).dropna()
        )
        sampled_labels = doc_labels.where(
            pmod(xxhash64("doc_id"), lit(doc_labels.count() or 1)) < max_rows
        )
        labelled_df = materialize_as_parquet(
            select_id_and_text(docs)
            .join(broadcast_if_small(sampled_labels), "doc_id")
            .drop("doc_id")
        )
        term_weights = _learn_terms(labelled_df, seed_terms, max_terms)
        allowlist, exact_only_ids = _learn_neighbours(labelled_df, term_weights.index)
        weights = np.column_stack(
            [
                term_weights,
                term_weights * ~np.isin(np.arange(len(term_weights)), exact_only_ids),
            ]
        )
        model = ToxicityModel(tuple(term_weights.index), weights, allowlist, context)
        return replace(
            model,
            curve=_fit_logistic_regression(
                _extract_features(labelled_df, model, "toxic boolean")
            ),
        )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score`, `n_hits`, `n_misspelled` and `n_mentions` for every row.

    Scores depend only on the full text, so identical texts get the same score. A null text is
    treated as empty and scored as having no hits. Mentions are hits down-weighted by their context.
    """
    features_df = _extract_features(select_id_and_text(docs), model, "doc_id long")
    intercept, strength_coef, length_coef = model.curve
    log_odds = (
        intercept + strength_coef * col("strength") + length_coef * col("log_length")
    )
    probability = (1 / (1 + exp(-log_odds))).alias("score")
    return features_df.select(
        "doc_id", probability, "n_hits", "n_misspelled", "n_mentions"
    )


def _extract_features(
    df: DataFrame, model: ToxicityModel, passthrough_schema: str
) -> DataFrame:
    """Compute features and hit counts per `text`, keeping the column in `passthrough_schema`."""
    lexicon = FuzzyLexicon(model.terms)

    def compute_features(batch: pa.RecordBatch) -> tuple:
        tokens = Tokens.of(batch["text"])
        hits = find_hits(tokens, lexicon, model.innocent)
        hit_weights = model.weights[hits.term, np.minimum(hits.edits, 1)]
        abuse_scores = context_scores(tokens, hits.place, model.context)
        log_prob_clean = np.bincount(
            hits.row, np.log1p(-hit_weights * abuse_scores), len(batch)
        )
        hit_masks = (hit_weights > 0) & np.array(
            [abuse_scores <= 1, hits.edits > 0, abuse_scores < 1]
        )
        counts = (
            np.bincount(hits.row[mask], minlength=len(batch)) for mask in hit_masks
        )
        log_length = np.log1p(np.diff(tokens.text_offsets))
        return (
            *batch.drop_columns("text").columns,
            1 - np.exp(log_prob_clean),
            log_length,
            *counts,
        )

    counts_schema = "n_hits long, n_misspelled long, n_mentions long"
    return map_slices(
        df,
        compute_features,
        f"{passthrough_schema}, strength double, log_length double, {counts_schema}",
    )


def _learn_terms(
    labelled_df: DataFrame, seed_terms: Collection[str], max_terms: int
) -> pd.Series:
    """Return weights for the words whose toxic rate has a Wilson lower bound of at least 0.5.

    A word's support is the number of distinct contexts in which it first occurs in toxic texts.
    Counting texts would make every rare word in one heavily duplicated toxic text a term.
    Near-duplicates vary the context too, so support is discounted when contexts mostly repeat.
    """

    def extract_first_occurrences(batch: pa.RecordBatch) -> tuple:
        tokens = Tokens.of(batch["text"])
        words = tokens.words
        row_ids = segment_ids(tokens.text_offsets)
        hashes = tokens.words.hashes()
        is_first = ~pd.Index(row_ids << 32 | words.codes).duplicated()
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_ids]
        clean_counts = np.bincount(
            words.codes[is_first & ~is_toxic], minlength=len(words.distinct)
        )
        positions = np.flatnonzero(is_first & is_toxic)
        prev_hashes = np.where(
            np.isin(positions, tokens.text_offsets), 0, hashes[positions - 1]
        )
        next_hashes = np.where(
            np.isin(positions + 1, tokens.text_offsets),
            0,
            np.roll(hashes, -1)[positions],
        )
        context_hashes = pa.array(
            (prev_hashes * GOLDEN_RATIO_64 + next_hashes).view(np.int64)
        )
        return (
            pa.concat_arrays(
                [words.distinct, words.distinct.take(words.codes[positions])]
            ),
            pa.concat_arrays([pa.nulls(len(clean_counts), pa.int64()), context_hashes]),
            np.append(clean_counts, np.zeros_like(positions)),
        )

    seeds = sorted({token for term in seed_terms for token in tokenize_run(term)})
    seeds_df = labelled_df.sparkSession.createDataFrame(
        pa.table({"word": pa.array(seeds, pa.string())})
    )
    occurrences = map_slices(
        labelled_df, extract_first_occurrences, "word string, around long, clean long"
    )
    distinct_contexts = count_distinct("around")
    discount_factor = least(
        greatest(try_divide(2 * distinct_contexts, count("around")), lit(0.1)), lit(1)
    )
    support = (
        distinct_contexts * discount_factor
        + col("word").isin(seeds).cast("int") * _SEED_SUPPORT
    )
    word_stats = (
        occurrences.unionByName(
            seeds_df.withColumn("clean", lit(0)), allowMissingColumns=True
        )
        .where(length("word").between(2, _MAX_TERM_LETTERS))
        .groupBy("word")
        .agg(support.alias("support"), (support + F.sum("clean")).alias("seen"))
        .withColumn("surely", _wilson_lower_bound(col("support"), col("seen")))
    )
    top_words = (
        word_stats.where("surely >= 0.5")
        .orderBy(desc("surely"), "word")
        .limit(max_terms)
    )
    terms = top_words.toArrow().to_pandas().set_index("word")
    return terms["support"] / (terms["seen"] + 1)


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion, with z = 2."""
    margin = 2 * sqrt(successes * (trials - successes) / trials + 1)
    return (successes + 2 - margin) / (trials + 4)


def _learn_neighbours(
    labelled_df: DataFrame, terms: Collection[str]
) -> tuple[frozenset, list[int]]:
    """Return the fuzzy match allowlist and ids of terms with too many remaining false positives."""
    lexicon = FuzzyLexicon(list(terms))

    def find_fuzzy_matches(batch: pa.RecordBatch) -> tuple:
        tokens = Tokens.of(batch["text"])
        hits = find_hits(tokens, lexicon, frozenset())
        is_first_fuzzy = (hits.edits > 0) & ~pd.Index(
            hits.row << 32 | hits.word
        ).duplicated()
        words = tokens.words.distinct.take(hits.word[is_first_fuzzy])
        return (
            words,
            hits.term[is_first_fuzzy],
            batch["toxic"].take(hits.row[is_first_fuzzy]),
        )

    fuzzy_matches = map_slices(
        labelled_df, find_fuzzy_matches, "word string, term long, toxic boolean"
    )
    label_counts = count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias(
        "count"
    )
    neighbours = materialize_as_parquet(
        fuzzy_matches.groupBy("word", "term").agg(*label_counts)
    )
    is_benign = expr("count >= 2 AND 3 * count > toxic")
    allowlist = most_frequent(
        neighbours.where(is_benign), _MAX_ALLOWLIST_WORDS
    ).toArrow()["word"]
    precision = (F.sum("toxic") + 1) / (F.sum("toxic") + F.sum("count") + 1)
    precision_by_term = (
        neighbours.where(~is_benign).groupBy("term").agg(precision.alias("precision"))
    )
    exact_only_ids = precision_by_term.where(
        col("precision") < _MISSPELLING_PRECISION
    ).toArrow()["term"]
    return frozenset(allowlist.to_pylist()), exact_only_ids.to_pylist()


def _fit_logistic_regression(features_df: DataFrame) -> tuple[float, ...]:
    """Fit a logistic regression on a bounded set of feature bins, with the defaults as a prior."""
    bin_cols = F.round("strength", 2).alias("strength"), F.round("log_length", 1).alias(
        "log_length"
    )
    bins = features_df.groupBy("toxic", *bin_cols).count().toArrow().to_pandas()
    labels, strength, log_length, counts = (
        bins.sort_values(list(bins)).to_numpy(float).T
    )
    features = np.column_stack([np.ones(len(bins)), strength, log_length])
    # Böhning's bound on the Hessian makes every step an ascent, even on separable labels.
    inv_hessian_bound = np.linalg.inv(features.T * counts @ features / 4 + np.eye(3))
    coefficients = np.array(_DEFAULT_COEFFICIENTS)
    for _ in range(5000):
        residuals = labels - 1 / (1 + np.exp(-features @ coefficients))
        coefficients += inv_hessian_bound @ (
            features.T @ (counts * residuals) - (coefficients - _DEFAULT_COEFFICIENTS)
        )
    return tuple(coefficients.tolist())
