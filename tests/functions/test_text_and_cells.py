import sys
import unicodedata
from datetime import date

import pytest
from pyspark.sql.functions import lit

from showtally.functions import cells, text
from tests.support import evaluate_expression

CASES = [
    (text.blank_to_null, {" a b\t": "a b", " \n": None, None: None}),
    (
        text.is_blank,
        {None: True, "\N{NO-BREAK SPACE}": True, "\N{ZERO WIDTH SPACE}": False},
    ),
    (text.fold, {"\N{ZERO WIDTH NO-BREAK SPACE} Poster_URL ": "poster_url", None: ""}),
    (
        cells.as_bool,
        {" YES ": True, "1": True, "y": True, "2": False, "": False, None: False},
    ),
    (
        cells.strict_int,
        {
            " 012 ": 12,
            "12화": None,
            "-1": None,
            "+1": None,
            "１２": None,
            "2147483648": None,
        },
    ),
    (
        cells.leading_int,
        {"3위": 3, " 2.9": 2, "-3": -3, "+4": 4, "abc": 0, "9" * 11: 0, None: 0},
    ),
    (
        cells.strict_date,
        {
            " 2024-02-29": date(2024, 2, 29),
            "2026-02-29": None,
            "2026-5-1": None,
            "2026": None,
        },
    ),
    (
        cells.month_label,
        {"2026-05-11": "5월", "07월": "07월", "2026-13-45": "", None: ""},
    ),
]


@pytest.mark.parametrize(
    ("function", "expected"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_parses_cell_values(spark, function, expected):
    assert evaluate_expression(spark, function("x"), list(expected)) == list(
        expected.values()
    )


def test_whitespace_matches_unicode_separators_ascii_whitespace_and_bom():
    characters = map(chr, range(sys.maxunicode + 1))
    separators = {
        char for char in characters if unicodedata.category(char).startswith("Z")
    }
    assert set(text.WHITESPACE) == separators | set(
        "\t\n\v\f\r\N{ZERO WIDTH NO-BREAK SPACE}"
    )


def test_split_list_treats_separators_as_literals(spark):
    actual = evaluate_expression(
        spark, text.split_list("x", "^|]"), [" a ||b, c^d]", "|", None]
    )
    assert actual == [["a", "b, c", "d"], [], None]


def test_join_non_empty_skips_null_and_empty_strings(spark):
    joined = text.join_non_empty(" · ", "x", lit("b"))
    assert evaluate_expression(spark, joined, ["a", "", None, " "]) == [
        "a · b",
        "b",
        "b",
        "  · b",
    ]


def test_decode_preserves_unknown_codes(spark):
    assert evaluate_expression(
        spark, text.decode("x", {"t": "One"}), ["t", "T", None]
    ) == ["One", "T", None]
