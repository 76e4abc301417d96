"""Token counting with a fast path for pre-tokens that encode to a single token.

A vocabulary entry does not always encode to one token, because BPE may apply different merges.
Every entry is therefore encoded once before the job runs. Pre-tokens verified to produce a single
token count as 1, and only the rest go through BPE merging. Per-document id lists are never built.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from showtally.llm.bpe import Vocabulary, split_with_leading_whitespace
from showtally.llm.documents import select_id_and_text, map_slices
from showtally.llm.ragged import segment_sums
from showtally.llm.texts import to_list

# Larger slices re-tokenize fewer words, and counting needs little memory per input byte.
_SLICE_BYTES = 8 << 20


def single_token_pretokens(vocabulary: Vocabulary) -> frozenset[str]:
    """Return the pre-tokens, in the byte-level alphabet, that encode to exactly one token."""
    suffix = vocabulary.word_end
    candidates = [
        token.removesuffix(suffix)
        for token in vocabulary.ids.keys() - vocabulary.special_ids.keys() - {suffix}
        if token.endswith(suffix)
    ]
    _, offsets = vocabulary.merge(candidates)
    return frozenset(
        pretoken
        for pretoken, n_tokens in zip(candidates, np.diff(offsets))
        if n_tokens == 1
    )


def count_tokens(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row's full text, without a shuffle.

    Null text is treated as empty and counts as 0. No special tokens are added, but any that appear
    literally in the text count as one token each. Duplicate rows are counted separately.
    """
    single_tokens = single_token_pretokens(vocabulary)

    def count_batch_tokens(batch: pa.RecordBatch) -> tuple:
        words = split_with_leading_whitespace(batch["text"])
        pretokens, offsets = vocabulary.pre_tokenize(to_list(words.distinct))
        merge_indices = [
            i for i, pretoken in enumerate(pretokens) if pretoken not in single_tokens
        ]
        tokens_per_pretoken = np.ones(len(pretokens), np.int64)
        tokens_per_pretoken[merge_indices] = np.diff(
            vocabulary.merge([pretokens[i] for i in merge_indices])[1]
        )
        tokens_per_word = segment_sums(tokens_per_pretoken, offsets)
        tokens_per_text = segment_sums(tokens_per_word[words.codes], words.offsets)
        return batch["doc_id"], pc.binary_length(batch["text"]), tokens_per_text

    schema = "doc_id long, n_bytes long, n_tokens long"
    return map_slices(
        select_id_and_text(docs_df), count_batch_tokens, schema, _SLICE_BYTES
    )
