"""Exact byte-level BPE encoding with a vocabulary in the `tokenizers` JSON format.

Only normalisation and pre-tokenisation are delegated to that library, so that they use its Unicode
tables. Texts are first split into words, and each distinct word in a slice is encoded once.
"""

import heapq
import json
import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from showtally.llm.ragged import (
    as_binary,
    from_binary,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from showtally.llm.texts import Words, to_list

# Pre-tokens up to this length use the vectorised merge, whose cost is quadratic in the length.
_SHORT_WORD_SYMBOLS = 48
_WORDS_PER_BATCH = 4096

# Non-ASCII whitespace code points.
_MULTIBYTE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in _MULTIBYTE_SPACES
]

# A supported vocabulary must produce the same pre-tokens for this text whole and word by word.
_SPLIT_PROBE_TEXT = "It's 1 2,  a b.\n\n c:\r\nd \t(e) é \u00a0 f "


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def split_with_leading_whitespace(texts: pa.Array) -> Words:
    """Split texts into words that keep their leading whitespace. No pre-token spans two words."""
    data, offsets = from_binary(texts)
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = data[after_multibyte - 2].astype(int) << 8 | data[after_multibyte - 1]
    is_boundary[after_multibyte[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return Words.of(
        as_binary(data, bounds).view(pa.string()), np.searchsorted(bounds, offsets)
    )


def byte_alphabet() -> dict[str, int]:
    """Map each character of the byte-level alphabet to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(256 + i): byte for i, byte in enumerate(unprintable)}
    return {chr(byte): byte for byte in printable} | remapped


class Vocabulary:
    """Tokens and merges from a tokenizer file. Truncation and padding settings are ignored."""

    def __init__(self, path: str | Path):
        source = Path(path).read_text(encoding="utf-8")
        spec = json.loads(source)
        tokenizer = Tokenizer.from_str(source)
        model = spec["model"]
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.word_end = model.get("end_of_word_suffix") or ""
        self.decodes_to_bytes = spec["decoder"] is not None
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._require_supported(spec)

        ids = self.ids = model["vocab"] | self.special_ids
        self._inner_ids, self._last_ids = np.zeros((2, 512), np.int64)
        for char in byte_alphabet():
            self._inner_ids[ord(char)] = ids[char]
            self._last_ids[ord(char)] = ids[char + self.word_end]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        self._merged = np.array([ids[left + right] for left, right in merges], np.int64)

    def _require_supported(self, spec: dict) -> None:
        model = spec["model"]
        options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        if model["type"] != "BPE" or any(map(model.get, options)):
            raise ValueError(f"the model must be BPE without {', '.join(options)}")
        if "ByteLevel" not in json.dumps(spec["pre_tokenizer"]):
            raise ValueError("the pre-tokenizer must be byte-level")
        if self.decodes_to_bytes and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError("the decoder must be byte-level or absent")
        for token in spec["added_tokens"]:
            if any(map(token.get, flags)) or re.search(r"\s", token["content"]):
                raise ValueError(
                    f"added token {token['content']!r} is not a plain string"
                )
        words = split_with_leading_whitespace(pa.array([_SPLIT_PROBE_TEXT]))
        word_pre_tokens, _ = self.pre_tokenize(
            to_list(words.distinct.take(words.codes))
        )
        if word_pre_tokens != self.pre_tokenize([_SPLIT_PROBE_TEXT])[0]:
            raise ValueError(
                "the pre-tokenizer joins a word with the white space after it"
            )

    def pre_tokenize(self, words: Sequence[str]) -> tuple[list[str | int], np.ndarray]:
        """Return the pre-tokens in the byte-level alphabet, and each word's offset into them.

        Special tokens are matched before normalisation and returned as ids.
        """
        normalize = self._normalizer.normalize_str if self._normalizer else str
        split = self._pre_tokenizer.pre_tokenize_str
        pre_tokens, offsets = [], [0]
        for word in words:
            for part in self._special.split(word):
                if part in self.special_ids:
                    pre_tokens.append(self.special_ids[part])
                else:
                    pre_tokens += [token for token, _ in split(normalize(part))]
            offsets.append(len(pre_tokens))
        return pre_tokens, np.array(offsets)

    def merge(self, pre_tokens: Sequence[str | int]) -> tuple[np.ndarray, np.ndarray]:
        """Apply the BPE merges and return the token ids, and each pre-token's offset into them.

        The pair with the lowest rank is merged first. Ties go to the leftmost pair.
        """
        special_indices = [
            i for i, token in enumerate(pre_tokens) if isinstance(token, int)
        ]
        strings = ["!" if isinstance(token, int) else token for token in pre_tokens]
        lengths = np.fromiter(map(len, strings), np.int64)
        offsets = lengths_to_offsets(lengths)
        code_points = np.frombuffer("".join(strings).encode("utf-16-le"), np.uint16)
        symbols = self._inner_ids[code_points]
        symbols[offsets[1:] - 1] = self._last_ids[code_points[offsets[1:] - 1]]
        symbols[offsets[special_indices]] = [pre_tokens[i] for i in special_indices]

        is_short = lengths <= _SHORT_WORD_SYMBOLS
        self._merge_side_by_side(symbols, offsets[:-1][is_short], lengths[is_short])
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            symbols[start:end] = self._merge_by_heap(symbols[start:end].tolist())
        is_token = symbols >= 0
        return symbols[is_token], lengths_to_offsets(
            np.bincount(segment_ids(offsets)[is_token], None, len(pre_tokens))
        )

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the words, and each word's offset into them."""
        ids, lengths = [], []
        for start in range(0, len(words) + 1, _WORDS_PER_BATCH):
            pre_tokens, word_offsets = self.pre_tokenize(
                words[start : start + _WORDS_PER_BATCH]
            )
            merged, offsets = self.merge(pre_tokens)
            ids.append(merged)
            lengths.append(np.diff(offsets[word_offsets]))
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _merge_side_by_side(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ):
        """Merge in place, one pair per pre-token per vectorised pass. Removed symbols become -1."""
        positions = concat_ranges(starts, lengths)
        no_rank = len(self._pairs)
        while len(positions):
            current = symbols[positions]
            offsets = lengths_to_offsets(lengths)
            ranks = self._pairs.get_indexer(current << 32 | np.roll(current, -1))
            ranks[ranks < 0] = ranks[offsets[1:] - 1] = no_rank
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            can_merge = best >> 32 < no_rank
            rank, left = np.divmod(best[can_merge], 1 << 32)
            symbols[positions[left]], symbols[positions[left + 1]] = (
                self._merged[rank],
                -1,
            )
            is_active = np.repeat(can_merge, lengths)
            is_active[left + 1] = False
            positions = positions[is_active]
            lengths = lengths[can_merge] - 1

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long pre-token in O(n log n). Removed symbols become -1."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 2))
        heap = []

        def pair_at(pos: int) -> int:
            in_bounds = 0 <= pos and next_pos[pos] < end
            return symbols[pos] << 32 | symbols[next_pos[pos]] if in_bounds else -1

        def push_candidate(pos: int) -> None:
            if (pair := pair_at(pos)) in self._pairs:
                heapq.heappush(heap, (self._pairs.get_loc(pair), pos, pair))

        for pos in range(end):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            if pair_at(pos) == pair:
                right = next_pos[pos]
                symbols[pos], symbols[right] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols
