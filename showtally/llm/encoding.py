"""BPE encoding and decoding, with a precompiled lexicon of frequent words to speed up encoding.

The lexicon is a transducer that maps a word to its token ids without normalisation or BPE merges.
All other words go through exact BPE, so the ids never depend on the contents of the lexicon.

Each row is encoded independently, without truncation. Null text is treated as empty and yields no
ids. No special tokens are added, but a special token's string in the text is encoded as that token.
"""

from collections.abc import Callable
from posixpath import basename

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from showtally.llm.bpe import Vocabulary, byte_alphabet, split_with_leading_whitespace
from showtally.llm.documents import (
    WORD_SLICE_BYTES,
    select_id_and_text,
    map_slices,
    sanitized_text,
)
from showtally.llm.frequent import most_frequent
from showtally.llm.ragged import as_lists, lengths_to_offsets, segment_sums, take
from showtally.llm.texts import to_list
from showtally.llm.transducer import MAX_WORD_BYTES, Transducer, compile_transducer
from showtally.operators.batches import BATCH_BYTES
from showtally.operators.lineage import new_scratch_path, working_space
from showtally.sources.files import HadoopPath

_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids array<int>"


def compile_lexicon(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int = 100_000
) -> str:
    """Compile the corpus's most frequent words into a lexicon and return its shared storage path.

    Only these words and their ids are collected to the driver. The file can be reused to encode
    any corpus with the same vocabulary.
    """

    def count_words(batch: pa.RecordBatch) -> tuple:
        words = split_with_leading_whitespace(batch["text"])
        return words.distinct, np.bincount(words.codes)

    def add_token_ids(batch: pa.RecordBatch) -> tuple:
        return batch["word"], as_lists(*vocabulary.encode_words(to_list(batch["word"])))

    texts = docs.select(sanitized_text())
    partial_counts = map_slices(
        texts, count_words, "word string, count long", BATCH_BYTES
    )
    short_words = partial_counts.filter(octet_length("word") <= MAX_WORD_BYTES)
    counts = (
        short_words.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
    )
    with working_space(docs.sparkSession):
        top_words = most_frequent(counts, max_words).select("word")
        entries = map_slices(
            top_words, add_token_ids, "word string, ids array<long>"
        ).toArrow()
    content = compile_transducer(
        zip(entries["word"].to_pylist(), entries["ids"].to_pylist())
    )
    path = new_scratch_path(docs.sparkSession, "lexicon")
    HadoopPath(docs.sparkSession, path).create(content)
    return path


def encode(docs: DataFrame, vocabulary: Vocabulary, lexicon_path: str) -> DataFrame:
    """Encode each row using a compiled lexicon, returning `doc_id`, `n_tokens` and `ids`."""
    encoder = _make_encoder(docs.sparkSession, vocabulary, lexicon_path)
    return map_slices(
        select_id_and_text(docs), encoder, _ENCODED_SCHEMA, WORD_SLICE_BYTES
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids`, including special tokens, returning `doc_id` and `decoded`.

    Null and unknown ids are skipped, and a null list is treated as empty. If the vocabulary has no
    decoder, the raw token strings are joined with spaces.
    """
    decoder = _make_decoder(vocabulary)
    return map_slices(
        encoded.select(col("doc_id").cast("long"), col("ids").cast("array<long>")),
        lambda batch: (batch["doc_id"], decoder(batch["ids"])),
        "doc_id long, decoded string",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary, lexicon_path: str) -> DataFrame:
    """Return the columns of both `encode` and `decode` in a single pass over the texts."""
    encoder = _make_encoder(docs.sparkSession, vocabulary, lexicon_path)
    decoder = _make_decoder(vocabulary)

    def encode_and_decode(batch: pa.RecordBatch) -> tuple:
        doc_id, n_tokens, ids = encoder(batch)
        return doc_id, n_tokens, ids, decoder(ids)

    return map_slices(
        select_id_and_text(docs),
        encode_and_decode,
        f"{_ENCODED_SCHEMA}, decoded string",
        WORD_SLICE_BYTES,
    )


def _make_encoder(
    spark: SparkSession, vocabulary: Vocabulary, lexicon_path: str
) -> Callable:
    # Spark distributes the file to every executor, including replacements for lost executors.
    spark.sparkContext.addFile(lexicon_path)

    def encode_batch(batch: pa.RecordBatch) -> tuple:
        words = split_with_leading_whitespace(batch["text"])
        found, ids, offsets = Transducer(
            SparkFiles.get(basename(lexicon_path))
        ).look_up(words.distinct)
        bpe_ids, bpe_offsets = vocabulary.encode_words(
            to_list(words.distinct.filter(~found))
        )
        ids = np.concatenate([ids, bpe_ids], dtype=np.int32)
        offsets = np.append(offsets, offsets[-1] + bpe_offsets[1:])
        entry_indices = (
            np.where(found, np.cumsum(found), found.sum() + np.cumsum(~found)) - 1
        )
        ids, word_offsets = take(ids, offsets, entry_indices[words.codes])
        text_offsets = word_offsets[words.offsets]
        return batch["doc_id"], np.diff(text_offsets), as_lists(ids, text_offsets)

    return encode_batch


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.ListArray], pa.Array]:
    alphabet = byte_alphabet()
    is_byte_level = vocabulary.decodes_to_bytes
    token_bytes = [None] * (max(vocabulary.ids.values()) + 2)
    for token, token_id in vocabulary.ids.items():
        is_byte_token = is_byte_level and alphabet.keys() >= set(token)
        token_bytes[token_id] = (
            bytes(map(alphabet.get, token)) if is_byte_token else token.encode()
        )
    token_bytes, unknown_id = pa.array(token_bytes, pa.binary()), len(token_bytes) - 1

    def decode_batch(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = token_bytes.take(
            np.where((0 <= ids) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if tokens.null_count:
            offsets = lengths_to_offsets(
                segment_sums(tokens.is_valid().to_numpy(zero_copy_only=False), offsets)
            )
        texts = pc.binary_join(
            as_lists(tokens.drop_null(), offsets), b"" if is_byte_level else b" "
        )
        if not is_byte_level:
            return texts.view(pa.string())
        return pa.array([text.decode(errors="replace") for text in to_list(texts)])

    return decode_batch
