from collections import Counter, defaultdict
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from showtally.llm import language, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, write_corpus
from tests.support import to_multiset

TRAINING_ROWS = [
    (0, "the cat sat on the mat, and the rat ate that", "en"),
    (1, "then there were three", "en"),
    (2, "die katze saß auf der matte und aß die ratte", "de"),
    (3, None, "de"),
    (4, "unlabelled", None),
]


def _compute_reference_code_length(
    training_texts: list[str], text: str, order: int
) -> float:
    def get_padded_ngrams(sample: str) -> list[tuple[bytes, int]]:
        data = b"\xff" * order + sample.encode()
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    next_byte_counts = defaultdict(Counter)
    for context, byte in (
        ngram for sample in training_texts for ngram in get_padded_ngrams(sample)
    ):
        for backoff in range(order + 1):
            next_byte_counts[context[backoff:]][byte] += 1
    bits = 0.0
    for context, byte in get_padded_ngrams(text):
        excluded = set()
        for backoff in range(order + 1):
            counts = {
                k: n
                for k, n in next_byte_counts[context[backoff:]].items()
                if k not in excluded
            }
            if counts:
                bits -= log2(
                    counts.get(byte, len(counts)) / (sum(counts.values()) + len(counts))
                )
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_ppm(spark, order):
    model = language.train(create_documents_df(spark, TRAINING_ROWS), order)
    texts = ["the rat sat", "", "die maße", *filter(None, EDGE_CASE_TEXTS), ""]
    for lang, lengths in zip(
        model.trees, model.code_lengths(pa.array(texts)), strict=True
    ):
        training_texts = [
            text for _, text, label in TRAINING_ROWS if text and label == lang
        ]
        assert lengths == pytest.approx(
            [
                _compute_reference_code_length(training_texts, text, order)
                for text in texts
            ]
        )


def test_pruned_tree_probabilities_sum_to_one(spark):
    tree = language.train(
        create_documents_df(spark, TRAINING_ROWS), order=3, max_nodes=80
    ).trees["en"]
    for context in (b" th", b"the", b"zzz", b"xat"):
        ngrams = int.from_bytes(context) << 8 | np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    labels_df = queries.read_table(spark, medium_dir).select("doc_id", "lang")
    rows = (
        queries.predicted_languages(spark, medium_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    held_out = rows[rows.held_out]
    assert len(held_out) > 300 and (held_out.lang == held_out.lang_pred).mean() > 0.99
    assert rows.score.between(0, 1).all()


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    model = language.train(create_documents_df(spark, TRAINING_ROWS))
    texts = [None, "", "12 ?!", "the cat " * 500 + "die katze " * 5000]
    predictions_df = language.identify_language(
        create_documents_df(spark, list(enumerate(texts))), model
    )
    expected = {(0, "und", 0), (1, "und", 0), (2, "und", 0), (3, "de", 1)}
    assert set(to_multiset(predictions_df, "doc_id", "lang_pred", "score")) == expected


def test_breaks_language_ties_alphabetically(spark):
    docs_df = create_documents_df(spark, [(1, "same", "b"), (2, "same", "a")])
    assert set(
        to_multiset(
            language.identify_language(docs_df, language.train(docs_df)),
            "lang_pred",
            "score",
        )
    ) == {("a", 0.5)}


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[(1, "abc", "seen"), (2, "xyz", "secret")]
    )
    predictions_df = queries.predicted_languages(spark, corpus_dir)
    assert set(to_multiset(predictions_df, "held_out", "lang_pred")) == {
        (False, "seen"),
        (True, "seen"),
    }
