"""Tests for toxicity scoring. All insults and misspellings are synthetic test data."""

from random import Random
from zlib import crc32

from hypothesis import given, settings
from hypothesis import strategies as st

from showtally.llm import queries, toxicity
from showtally.llm.fuzzy_lexicon import FuzzyLexicon, max_edit_distance
from tests.llm.corpus import (
    SCHEMAS,
    create_documents_df,
    edit_distance,
    apply_random_edits,
    generate_text,
    write_corpus,
)
from tests.support import to_multiset, create_df

_WORDS = st.lists(st.text("ab", max_size=11) | st.text("abcé", max_size=6), max_size=12)


@settings(max_examples=300, deadline=None)
@given(terms=_WORDS.map(lambda terms: sorted(set(terms))), words=_WORDS)
def test_fuzzy_lexicon_matches_nearest_term(terms, words):
    lexicon = FuzzyLexicon(terms)
    for word in words:
        distances = [
            (edit_distance(word, term, swaps=True), index)
            for index, term in enumerate(terms)
        ]
        candidates = [
            (edits, index)
            for edits, index in distances
            if edits <= max_edit_distance(terms[index])
        ]
        assert lexicon.match(word) == min(candidates, default=None)


def _classify_toxicity(spark, model, texts) -> dict:
    scores = toxicity.score(create_documents_df(spark, list(enumerate(texts))), model)
    return {
        list(texts)[row.doc_id]: row.score >= queries.TOXICITY_THRESHOLD
        for row in scores.collect()
    }


def test_flags_misspelled_abuse_but_not_quotations(spark):
    model = toxicity.train(
        create_documents_df(spark, []), create_df(spark, SCHEMAS["labels"], [])
    )
    expected = {
        "What an idiot.": True,
        "such an 1d10t": True,
        "IDIOOOOOT!!!": True,
        "total idoit,really": True,
        "an imbecille": True,
        "I said you are a moron": True,
        'a 5" nail, moron': True,
        'he said "hello"\nmoron "bye"': True,
        f"{generate_text(Random(16), 50_000)} moron": True,
        'The novel "The Idiot" is long.': False,
        "Her sign read “you idiot”, sadly.": False,
        "> you moron\nPlease stay polite.": False,
        "The word moron was coined in 1910.": False,
        "A perfectly friendly remark.": False,
        "": False,
        None: False,
    }
    assert _classify_toxicity(spark, model, expected) == expected


def test_training_learns_toxic_terms_and_benign_matches_but_ignores_duplicates(spark):
    rng = Random(17)

    def add_context(word: str) -> str:
        return f"{generate_text(rng, 20)} {word} {generate_text(rng, 20)[4:]}"

    toxic = [add_context("zorblax") for _ in range(30)] + [
        add_context("zorblax near teapot")
    ] * 40
    clean = [
        add_context(word) for word in ("idiom", "cretin", "plain") for _ in range(100)
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    model = toxicity.train(
        create_documents_df(spark, list(enumerate(toxic + clean))),
        create_df(
            spark, SCHEMAS["labels"], [*labels, (0, None), (1, 0), (None, 1), (-5, 1)]
        ),
    )
    positives = {"zorblax": True, "zorbalx": True, "idiott": True}
    negatives = dict.fromkeys(["idiom", "cretin", "teapot", '"zorblax"'], False)
    expected = {
        add_context(word): is_toxic
        for word, is_toxic in (positives | negatives).items()
    }
    assert _classify_toxicity(spark, model, expected) == expected


def test_benign_words_in_toxic_near_duplicates_are_not_learned_as_terms(spark):
    rng = Random(23)
    benign_words = [
        f"plain{consonant}{vowel}" for consonant in "bcdfgh" for vowel in "aeiou"
    ]
    base_text = " ".join([*benign_words, "zorblax"])
    toxic = [apply_random_edits(rng, base_text, 2) for _ in range(200)]
    toxic += [f"{generate_text(rng, 5)} zorblax" for _ in range(30)]
    texts = list(enumerate(toxic + benign_words * 2))
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id, _ in texts]
    model = toxicity.train(
        create_documents_df(spark, texts), create_df(spark, SCHEMAS["labels"], labels)
    )
    assert set(model.terms) & {*benign_words, "zorblax"} == {"zorblax"}


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels = dict(
        to_multiset(
            queries.read_table(spark, medium_dir, "labels"), "doc_id", "toxic"
        ).keys()
    )
    scores = queries.toxicity_scores(spark, medium_dir).toArrow()
    held_out_rows = [
        row for row in scores.to_pylist() if row["held_out"] and row["doc_id"] in labels
    ]
    assert sum(
        row["predicted"] == labels[row["doc_id"]] for row in held_out_rows
    ) >= 0.92 * len(held_out_rows)

    flipped_labels_dir = write_corpus(
        tmp_path,
        documents=queries.read_table(spark, medium_dir)
        .select("doc_id", "text")
        .collect(),
        labels=[
            (doc_id, label ^ (crc32(b"%d" % doc_id) % 3 == 1))
            for doc_id, label in labels.items()
        ],
    )
    assert to_multiset(
        queries.toxicity_scores(spark, flipped_labels_dir)
    ) == to_multiset(scores)
