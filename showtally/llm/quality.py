"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

A word is a run of anything but ASCII white space, and a line counts if it has a word. Every row
is judged by itself, so nothing is shuffled and repeated rows get the same verdict. A null text is
an empty one: all its counts and ratios are 0. The work is O(n log n) in the length of a text.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from showtally.llm.documents import let, sanitized_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# The commonest function words of English, German, French and Spanish, one language to a line.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this are from or an have not
    der die das und ist zu den von mit nicht sich des auf für im dem ein eine als auch
    le la les de et un une du en que qui dans est pour au par sur avec pas il
    el los las y del se por con no una su para es al lo como
    """.split())

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_stop_words",
    "n_upper_words",
)
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "upper_word_ratio": ("n_upper_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """A text passes if `measure`, one of `COUNTS` or `RATIOS`, is within both bounds."""

    name: str
    measure: str
    at_least: float = -inf
    at_most: float = inf

    def __post_init__(self):
        if self.measure not in (*COUNTS, *RATIOS):
            raise ValueError(
                f"rule {self.name} names an unknown measure: {self.measure}"
            )

    def fails(self, counts: Column) -> Column:
        """Whether a text with this struct of counts breaks the rule."""
        if self.measure in RATIOS:
            part, whole = RATIOS[self.measure]
            value = counts[part] / greatest(counts[whole], lit(1))
        else:
            value = counts[self.measure]
        return ~value.between(self.at_least, self.at_most)


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repetitive", "repeat_word_ratio", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "mean_word_length", at_least=2.5, at_most=12),
    QualityRule("many_symbols", "symbol_ratio", at_most=0.1),
    QualityRule("few_stop_words", "stop_word_ratio", at_least=0.04),
    QualityRule("shouting", "upper_word_ratio", at_most=0.4),
    QualityRule("duplicate_lines", "dup_line_ratio", at_most=0.4),
    QualityRule("short_lines", "words_per_line", at_least=3),
)


def evaluate_rules(
    text: Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """A struct of the text's `counts` and the names of its `failed_rules`."""

    def judge(counts: Column) -> Column:
        names = array(*(when(rule.fails(counts), rule.name) for rule in rules))
        failed = array_compact(names.cast("array<string>"))
        return struct(counts.alias("counts"), failed.alias("failed_rules"))

    return let(_compute_counts(text, stop_words), judge)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """`doc_id`, the `COUNTS`, `failed_rules` and `kept` of every document."""
    judged = docs.select(
        "doc_id", evaluate_rules(sanitized_text(), rules, stop_words).alias("verdict")
    )
    kept = size("verdict.failed_rules") == 0
    return judged.select(
        "doc_id", "verdict.counts.*", "verdict.failed_rules", kept.alias("kept")
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The documents that break no rule, with all their columns."""
    return docs.filter(
        size(evaluate_rules(sanitized_text(), rules, stop_words)["failed_rules"]) == 0
    )


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    def is_stop_word(word: Column) -> Column:
        return lower(rtrim(word, lit(".,;:!?"))).isin(sorted(stop_words))

    def is_upper(word: Column) -> Column:
        return word.rlike(r"\A\p{Lu}{2}\P{Ll}*+\z")

    def count(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_word_trigrams(words), _count_repeated_trigram_words),
            "n_lines": size(lines),
            "n_stop_words": size(F.filter(words, is_stop_word)),
            "n_upper_words": size(F.filter(words, is_upper)),
        }
        return struct(*(counts[name].cast("long").alias(name) for name in COUNTS))

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(struct(words.alias("words"), lines.alias("lines")), count)


def _word_trigrams(words: Column) -> Column:
    firsts = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return transform(
        firsts, lambda word, i: concat_ws(" ", word, words[i + 1], words[i + 2])
    )


def _count_repeated_trigram_words(windows: Column) -> Column:
    """Sorting brings equal windows together; most texts have none and are spared it."""

    def covered(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            before, after = (get(ordered, i + step)["window"] for step in (-1, 1))
            return (entry["window"] == before) | (entry["window"] == after)

        starts = F.filter(ordered, has_twin)["start"]
        places = transform(starts, lambda start: array(start, start + 1, start + 2))
        return size(array_distinct(flatten(places)))

    def with_start(window: Column, i: Column) -> Column:
        return struct(window.alias("window"), i.alias("start"))

    repeats = size(array_distinct(windows)) < size(windows)
    ordered = sort_array(transform(windows, with_start))
    return when(repeats, let(ordered, covered)).otherwise(0)
