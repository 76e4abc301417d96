"""Find toxicity lexicon hits in a batch of texts and score each as abuse or quotation by context."""

import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from showtally.llm.fuzzy_lexicon import FuzzyLexicon
from showtally.llm.ragged import lengths_to_offsets, take
from showtally.llm.texts import Words, split_words, to_list

QUOTATION_MARKS = '"“”„«»'

# Cue words for reported speech, mentions and second-person address in English, German, French
# and Spanish.
REPORTING_WORDS = frozenset("""
    said says wrote writes quoted quote reported called word words term slur insult
    sagte schrieb zitiert nannte wort begriff beleidigung
    dit écrit cité traité mot terme insulte
    dijo escribió citó llamó palabra término insulto
    """.split())
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dir dein tu toi vous tú eres usted".split()
)

# Digits and symbols commonly substituted for letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
_TOKEN_PATTERN = re.compile(rf"[$]?[^\W_]+(?:[@$*]+[^\W_]+)*|[{QUOTATION_MARKS}>]")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")


@dataclass(frozen=True)
class ContextWeights:
    """Multipliers that down-weight hits in quotations or reported speech.

    A hit is quoted if it is between quotation marks on its line, or the line starts with `>`. It is
    reported if a reporting word is within `window` tokens on that line. An unquoted second-person
    word in the same window overrides both, and the hit is scored as abuse.
    """

    window: int = 5
    quoted: float = 0.2
    reported: float = 0.4


@dataclass(frozen=True)
class Tokens:
    """Normalized words and quotation marks for a batch of texts, with `words` grouped by line."""

    words: Words
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize the texts, processing each distinct whitespace-delimited word only once."""
        lines = pc.split_pattern(texts, "\n")
        raw_words = split_words(lines.flatten())
        token_lists = [tokenize_run(word) for word in to_list(raw_words.distinct)]
        flat_tokens = pa.array(
            [token for tokens in token_lists for token in tokens], pa.string()
        )
        encoded = Words.of(flat_tokens, lengths_to_offsets(list(map(len, token_lists))))
        codes, word_offsets = take(encoded.codes, encoded.offsets, raw_words.codes)
        words = Words(encoded.distinct, codes, word_offsets[raw_words.offsets])
        return cls(words, words.offsets[lines.offsets.to_numpy()])

    def places_of(self, targets: frozenset[str] | str) -> np.ndarray:
        """Return the positions of tokens that appear in `targets`."""
        is_target = pc.is_in(self.words.distinct, pa.array(list(targets)))
        return np.flatnonzero(
            is_target.to_numpy(zero_copy_only=False)[self.words.codes]
        )

    def line_around(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the line containing each position."""
        next_line = np.searchsorted(self.words.offsets, positions, "right")
        return self.words.offsets[next_line - 1], self.words.offsets[next_line]


@dataclass(frozen=True)
class Hits:
    """Parallel arrays of each hit's text row, token position, word code, term and edit distance."""

    row: np.ndarray
    place: np.ndarray
    word: np.ndarray
    term: np.ndarray
    edits: np.ndarray


def tokenize_run(word: str) -> list[str]:
    """Split a whitespace-delimited word into lowercase tokens and quote markers.

    Applies NFKC normalization, limits repeated characters to two and decodes leetspeak.
    """
    word = _REPEATED_CHAR_PATTERN.sub(
        r"\1\1", unicodedata.normalize("NFKC", word).lower()
    )
    if word.isalpha():
        return [word]
    tokens = _TOKEN_PATTERN.findall(word)
    return [
        token if token.isdigit() else token.translate(_LEETSPEAK_TABLE)
        for token in tokens
    ]


def find_hits(tokens: Tokens, lexicon: FuzzyLexicon, allowlist: frozenset[str]) -> Hits:
    """Find all tokens that fuzzy-match a lexicon term and are not in `allowlist`."""
    edit_distances, term_ids = np.full((2, len(tokens.words.distinct)), -1)
    for code, word in enumerate(to_list(tokens.words.distinct)):
        if (match := lexicon.match(word)) and word not in allowlist:
            edit_distances[code], term_ids[code] = match
    positions = np.flatnonzero((term_ids >= 0)[tokens.words.codes])
    word = tokens.words.codes[positions]
    row_indices = np.searchsorted(tokens.text_offsets, positions, "right") - 1
    return Hits(row_indices, positions, word, term_ids[word], edit_distances[word])


def context_scores(
    tokens: Tokens, hit_positions: np.ndarray, weights: ContextWeights
) -> np.ndarray:
    """Score each hit's context, from 0 for a harmless mention to 1 for abuse."""
    quotes = tokens.places_of(QUOTATION_MARKS)
    blockquotes = tokens.places_of(">")

    def is_quoted(positions: np.ndarray) -> np.ndarray:
        start, end = tokens.line_around(positions)
        opened = _count_in_ranges(quotes, start, positions) % 2 == 1
        closed = _count_in_ranges(quotes, positions, end) > 0
        return opened & closed | np.isin(start, blockquotes)

    start, end = tokens.line_around(hit_positions)
    window_bounds = np.maximum(hit_positions - weights.window, start), np.minimum(
        hit_positions + weights.window + 1, end
    )
    second_person = tokens.places_of(SECOND_PERSON_WORDS)
    is_direct_address = (
        _count_in_ranges(second_person[~is_quoted(second_person)], *window_bounds) > 0
    )
    is_reported = (
        _count_in_ranges(tokens.places_of(REPORTING_WORDS), *window_bounds) > 0
    )
    discounted_scores = (
        weights.quoted ** is_quoted(hit_positions) * weights.reported**is_reported
    )
    return np.where(is_direct_address, 1.0, discounted_scores)


def _count_in_ranges(
    positions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    return np.searchsorted(positions, ends) - np.searchsorted(positions, starts)
