"""Test token counting, encoding and decoding against the `tokenizers` reference library."""

import json
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from showtally.llm import encoding, queries
from showtally.llm.bpe import (
    Vocabulary,
    byte_alphabet,
    split_with_leading_whitespace,
    tokenizer_file,
)
from showtally.llm.ragged import take
from showtally.llm.token_counts import count_tokens, single_token_pretokens
from showtally.llm.transducer import Transducer, compile_transducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    vocabulary_and_library,
)
from tests.support import to_multiset, create_df

parametrize_vocabularies = pytest.mark.parametrize(
    "name", [queries.COUNTING_VOCABULARY, queries.ENCODING_VOCABULARY]
)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    generate_text(Random(2), 3000),
    generate_text(Random(3), 3000).replace(" ", ""),
    "a" * 20_001 + " " * 300 + "=" * 999,
]
_TEXT_FRAGMENTS = [
    *" \n\t\r\u00a0\u0085\u2009'sdlAΣİé\u0301à1.<|",
    "<|endoftext|>",
    "'ll",
    "  ",
    "the",
]


@parametrize_vocabularies
@settings(max_examples=400, deadline=None)
@given(
    text=st.lists(
        st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=3), max_size=30
    ).map("".join)
)
def test_per_word_bpe_ids_match_reference(name, text):
    vocabulary, tokenizer = vocabulary_and_library(name)
    words = split_with_leading_whitespace(pa.array([text]))
    ids, _ = take(*vocabulary.encode_words(words.distinct.to_pylist()), words.codes)
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@parametrize_vocabularies
def test_token_counts_match_reference(spark, name):
    vocabulary, tokenizer = vocabulary_and_library(name)
    counts = count_tokens(
        create_documents_df(spark, list(enumerate(TEXTS))), vocabulary
    )
    assert set(to_multiset(counts)) == {
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "").ids))
        for doc_id, text in enumerate(TEXTS)
    }


def _write_modified_file(tmp_path, **overrides):
    spec = json.loads(
        tokenizer_file(queries.COUNTING_VOCABULARY).read_text(encoding="utf-8")
    )
    for section, values in overrides.items():
        spec[section] |= values
    path = tmp_path / "vocabulary.json"
    path.write_text(json.dumps(spec | {"added_tokens": []}))
    return path


def test_single_token_fast_path_excludes_tokens_unreachable_by_merges(spark, tmp_path):
    tokens = [*byte_alphabet(), "bc", "ab", "abc"]
    model = {"vocab": dict(zip(tokens, range(259))), "merges": ["b c", "a b", "ab c"]}
    vocabulary = Vocabulary(_write_modified_file(tmp_path, model=model))
    assert single_token_pretokens(vocabulary) == set(tokens) - {"abc"}
    assert (
        count_tokens(create_documents_df(spark, [(1, "abc")]), vocabulary)
        .first()
        .n_tokens
        == 2
    )


@pytest.mark.parametrize(
    "change", [{"model": {"dropout": 0.1}}, {"pre_tokenizer": {"use_regex": False}}]
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change):
    with pytest.raises(ValueError):
        Vocabulary(_write_modified_file(tmp_path, **change))


@parametrize_vocabularies
@pytest.mark.parametrize("max_words", [0, 10_000])
def test_round_trip_matches_reference_for_any_lexicon_size(spark, name, max_words):
    vocabulary, tokenizer = vocabulary_and_library(name)
    docs = create_documents_df(spark, list(enumerate(TEXTS))).coalesce(2)
    lexicon = encoding.compile_lexicon(docs, vocabulary, max_words)
    assert (Transducer(lexicon.removeprefix("file:")).arc_count > 0) == (max_words > 0)
    rows = encoding.round_trip(docs, vocabulary, lexicon).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = tokenizer.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row[1:] == (
            len(ids),
            ids,
            tokenizer.decode(ids, skip_special_tokens=False),
        )


def test_byte_level_ids_decode_to_original_text(spark):
    vocabulary, tokenizer = vocabulary_and_library(queries.COUNTING_VOCABULARY)
    docs = create_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS))).coalesce(1)
    encoded = encoding.encode(
        docs, vocabulary, encoding.compile_lexicon(docs, vocabulary)
    )
    assert dict(encoding.decode(encoded, vocabulary).collect()) == {
        doc_id: text or "" for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    invalid_df = create_df(
        spark, "doc_id long, ids array<int>", [(1, None), (2, [None, 127, -1, 99_999])]
    )
    assert dict(encoding.decode(invalid_df, vocabulary).collect()) == {
        1: "",
        2: tokenizer.decode([127]),
    }


def test_queries_match_reference_on_sample_documents(spark, small_dir):
    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    texts = dict(
        queries.read_table(spark, small_dir).select("doc_id", "text").collect()
    )
    _, counting_tokenizer = vocabulary_and_library(queries.COUNTING_VOCABULARY)
    expected_counts = {
        doc_id: len(counting_tokenizer.encode(text).ids)
        for doc_id, text in texts.items()
    }
    actual_counts = to_multiset(
        queries.token_counts(spark, small_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert set(actual_counts) == {
        (doc_id, count, count > 512) for doc_id, count in expected_counts.items()
    }

    _, encoding_tokenizer = vocabulary_and_library(queries.ENCODING_VOCABULARY)
    expected_ids = {
        doc_id: encoding_tokenizer.encode(text).ids for doc_id, text in texts.items()
    }
    assert set(to_multiset(queries.encoding_digests(spark, small_dir))) == {
        (
            doc_id,
            len(ids),
            digest(" ".join(map(str, ids))),
            digest(encoding_tokenizer.decode(ids, False)),
        )
        for doc_id, ids in expected_ids.items()
    }


def _build_transducer(tmp_path, entries: dict[str, list[int]]) -> Transducer:
    path = tmp_path / "lexicon"
    path.write_bytes(compile_transducer(entries.items()))
    return Transducer(str(path))


def test_transducer_accepts_exactly_the_compiled_words(tmp_path):
    rng = Random(4)
    words = ["".join(rng.choices("abé", k=rng.randrange(6))) for _ in range(400)]
    entries = {word: rng.choices(range(3), k=rng.randrange(4)) for word in words[:150]}
    is_known, ids, offsets = _build_transducer(tmp_path, entries).look_up(
        pa.array(words)
    )
    assert is_known.tolist() == [word in entries for word in words]
    outputs = [word_ids.tolist() for word_ids in np.split(ids, offsets[1:-1])]
    assert outputs == [entries[word] for word in words if word in entries]


def test_transducer_stores_shared_suffix_once(tmp_path):
    stems = {"walk": 1, "talk": 2, "jump": 3}
    suffixes = {"": [], "ing": [7], "ed": [8]}
    entries = {
        stem + suffix: [stems[stem], *suffixes[suffix]]
        for stem in stems
        for suffix in suffixes
    }
    assert _build_transducer(tmp_path, entries).arc_count == len(
        "w t alk jump $ ing ed $".replace(" ", "")
    )
