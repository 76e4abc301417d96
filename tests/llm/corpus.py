"""Synthetic test corpora and naive reference implementations of the operators."""

from collections.abc import Hashable, Iterable, Sequence
from functools import cache
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from showtally.llm.bpe import Vocabulary, tokenizer_file
from tests.support import create_arrow_table, create_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  two\u00a0three\x1cfour\u2028",
    "\n\nÉcole İstanbul ΟΔΟΣ e\u0301 ǅ \U0001f600\U0001f600 漢字かな\x00 \u0301x\r\n",
    "a a a a a a a",
    "it's we'LL 'd ''s 12345 ½ <|endoftext|>x <|startoftext|> <|ENDOFTEXT|>  \u00a0 \u3000 y  ",
    '#*$%&|<> \\ "',
]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "row_key",
    "Row_Key_",
    "node",
    "surplus",
    "removed",
    "count",
    "role",
    "a.b",
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def words(rng: Random, count: int) -> list[str]:
    """Generate `count` synthetic words, with a stop word at every sixth position."""
    synthetic_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)
    )
    return [
        word if i % 6 else rng.choice(["the", "of"])
        for i, word in enumerate(synthetic_words)
    ]


def generate_text(rng: Random, count: int) -> str:
    """Generate a line of `count` synthetic words."""
    return " ".join(words(rng, count))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply `num_edits` random word substitutions, deletions or insertions to the text."""
    tokens = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        num_removed, num_added = rng.choice([(1, 1), (1, 0), (0, 1)])
        tokens[index : index + num_removed] = words(rng, 2)[1 : 1 + num_added]
    return " ".join(tokens)


def create_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from `(doc_id, text)` or `(doc_id, text, lang)` tuples."""
    return create_df(spark, SCHEMAS["documents"], rows)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Prepend the `CONFLICTING_COLUMN_NAMES` columns, each with its own name as its value."""
    return docs.select(
        *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES), "*"
    )


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        arrow_table = create_arrow_table(
            StructType.fromDDL(schema), tables.get(name, [])
        )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def split(text: str | None) -> list[bytes]:
    """Tokenize the text on ASCII whitespace, lowercasing only A-Z."""
    return (text or "").encode().lower().split()


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    """Return the set of `width`-word shingles. A shorter, non-empty text yields one shingle."""
    tokens = split(text)
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    } - {()}


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def edit_distance(one: str, other: str, swaps: bool = False) -> int:
    """Compute the Levenshtein distance using the full dynamic programming table.

    With `swaps`, transposing adjacent characters counts as one edit (optimal string alignment).
    """
    table = [list(range(len(other) + 1))]
    for i, char in enumerate(one, 1):
        table.append([i])
        for j, other_char in enumerate(other, 1):
            costs = [
                table[-2][j] + 1,
                table[-1][j - 1] + 1,
                table[-2][j - 1] + (char != other_char),
            ]
            if (
                swaps
                and i > 1
                and j > 1
                and (one[i - 2], char) == (other_char, other[j - 2])
            ):
                costs.append(table[-3][j - 2] + 1)
            table[-1].append(min(costs))
    return table[-1][-1]


@cache
def vocabulary_and_library(name: str) -> tuple[Vocabulary, Tokenizer]:
    """Load a public tokenizer file as both a `Vocabulary` and the reference `Tokenizer`."""
    path = tokenizer_file(name)
    return Vocabulary(path), Tokenizer.from_file(str(path))
