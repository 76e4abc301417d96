from collections import Counter
from math import log10
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from showtally.llm import queries
from showtally.llm.language_model import fit_weights, score_documents
from showtally.llm.ngram_counts import SplitRole, count_corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, split


class ReferenceNgramModel:
    """Dictionary-based interpolated n-gram model with integer start and end tokens."""

    def __init__(self, texts: list, order: int, vocab_size: int | None = None):
        self.order = order
        ngrams = (ngram for text in texts for ngram in self.steps(text))
        self.grams = Counter(
            ngram[start:] for ngram in ngrams for start in range(order)
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.grams.elements())
        self.vocabulary = vocab_size or sum(len(ngram) == 1 for ngram in self.grams)

    def steps(self, text: str | None) -> list[tuple]:
        tokens = (0,) * (self.order - 1) + (*split(text), 1)
        return [tokens[i : i + self.order] for i in range(len(tokens) - self.order + 1)]

    def probability(self, ngram: tuple, weights: list) -> float:
        probability = 1 / (self.vocabulary + 1)
        for length, bucket_weights in enumerate(weights, 1):
            if context_count := self.contexts[ngram[-length:-1]]:
                weight = bucket_weights[context_count.bit_length()]
                probability += weight * (
                    self.grams[ngram[-length:]] / context_count - probability
                )
        return probability

    def score(self, text: str | None, weights: list) -> float:
        return sum(
            log10(self.probability(ngram, weights)) for ngram in self.steps(text)
        )


def _generate_texts() -> list:
    """Mix fixed phrases with common and rare words so every n-gram order has training signal."""
    rng = Random(18)
    phrases = ["to be or not", "or to go", "be quiet", "The end", *["the"] * 9]

    def sample_fragment() -> str:
        return rng.choice(phrases) if rng.random() < 0.7 else f"w{rng.randrange(900)}"

    return [
        *EDGE_CASE_TEXTS,
        *(" ".join(sample_fragment() for _ in range(30)) for _ in range(150)),
        *EDGE_CASE_TEXTS,
    ]


TEXTS = _generate_texts()
ROLE_EXPR = "doc_id % 3"


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, order):
    docs_df = create_documents_df(spark, list(enumerate(TEXTS))).coalesce(2)
    weights = fit_weights(count_corpus(docs_df, expr(ROLE_EXPR), order), order)
    training_texts = TEXTS[SplitRole.RETAINED :: 3] + TEXTS[SplitRole.DELETED :: 3]
    model = ReferenceNgramModel(training_texts, order)
    total_tokens = model.contexts[()]
    rows = score_documents(
        docs_df, expr(ROLE_EXPR) != 2, order, deleted=expr(ROLE_EXPR) == 1
    ).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        counts = [model.grams[ngram[-1:]] for ngram in model.steps(TEXTS[row.doc_id])]
        base_score = sum(
            log10((count + 1) / (total_tokens + model.vocabulary + 1))
            for count in counts
        )
        assert row[1:4] == (len(counts), np.count_nonzero(counts), total_tokens)
        assert row[4:6] == pytest.approx(
            (base_score, model.score(TEXTS[row.doc_id], weights))
        )

    unigrams = [ngram for ngram in model.grams if len(ngram) == 1] + [(b"unknown",)]
    probability_mass = sum(
        model.probability((0, b"to", b"be", *unigram), weights) for unigram in unigrams
    )
    assert probability_mass == pytest.approx(1)


def test_fitted_weights_maximize_deleted_split_likelihood(spark):
    corpus = count_corpus(
        create_documents_df(spark, list(enumerate(TEXTS))).coalesce(2),
        expr(ROLE_EXPR),
        3,
    )
    weights = fit_weights(corpus, 3)
    model = ReferenceNgramModel(TEXTS[SplitRole.RETAINED :: 3], 3, corpus.vocabulary)

    def log_likelihood(*weights_by_order: np.ndarray) -> float:
        return sum(
            model.score(text, weights_by_order)
            for text in TEXTS[SplitRole.DELETED :: 3]
        )

    for order, fitted in enumerate(weights):
        alternatives = (fitted * 0.8, 1 - (1 - fitted) * 0.8, np.full_like(fitted, 0.3))
        fitted_score = log_likelihood(*weights[:order], fitted)
        assert all(
            fitted_score > log_likelihood(*weights[:order], alternative)
            for alternative in alternatives
        )
    assert weights[1][9] > weights[1][1] + 0.1


def test_outperforms_add_one_unigram_baseline_on_held_out_documents(spark, medium_dir):
    rows = queries.language_model_scores(spark, medium_dir).toPandas()
    held_out = rows[rows.held_out]
    training = rows[~rows.held_out]
    assert held_out.score.sum() > held_out.base_score.sum()
    assert held_out.n_known.sum() < held_out.n_tokens.sum()
    assert (
        set(rows.train_tokens) == {training.n_tokens.sum()} == {training.n_known.sum()}
    )


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    (row,) = score_documents(
        create_documents_df(spark, [(1, "a b")]), lit(False)
    ).collect()
    assert tuple(row) == (1, 3, 0, 0, 0, 0, 1)
