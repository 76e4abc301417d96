import csv
import json
from collections import Counter
from random import Random

import pytest

from showtally.sources.csv_files import (
    CsvFiles,
    CsvLayout,
    MalformedFileError,
    MissingColumnsError,
    read_csv_files,
    read_exported_csv,
    write_csv,
)
from showtally.sources.json_maps import read_json_map, write_json_map
from tests.awkward_tables import BOM, TITLES
from tests.plain_csv import parse_reference_rows, compute_reference_shape
from tests.support import to_multiset, create_df

CSV_LAYOUT = CsvLayout(
    ("title", "cast_names", "note"), ("title", "cast"), {"cast_names": "cast"}
)
EDGE_CASE_VALUES = [
    *TITLES,
    " ",
    '"',
    '""',
    "\\",
    '\\"',
    "a\r\nb",
    "a\rb",
    "\n",
    "007",
    '\0"\0',
]


def test_each_file_is_parsed_using_its_own_header(spark, tmp_path):
    extra_columns = ",".join(f"extra{index}" for index in range(40))
    files = {
        "a.csv": f'{BOM}" Title ",CAST,memo\r\n\r\n"x, ""y""",Ann,1\r\n short\r\n',
        "b.csv": 'note,cast,title\n"two\nlines",,back\\slash\n',
        "wide.csv": f"{extra_columns},cast,title\n{',' * 40}Bo,far\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    df = read_csv_files(spark, str(tmp_path), CSV_LAYOUT)
    assert set(to_multiset(df, "row_no", *CSV_LAYOUT.columns)) == {
        (1, 'x, "y"', "Ann", ""),
        (2, " short", "", ""),
        (1, "back\\slash", "", "two\nlines"),
        (1, "far", "Bo", ""),
    }


def test_splits_on_mixed_line_endings_and_preserves_quoted_newlines(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'title,cast\r\n"a\r\nb",1\nc,2\r\n\r\n\nd\re,"3\\"\r\nf"g,4'
    )
    df = read_csv_files(spark, str(tmp_path), CSV_LAYOUT).orderBy("row_no")
    expected = [("a\r\nb", "1"), ("c", "2"), ("d\re", "3\\"), ('f"g', "4")]
    assert list(to_multiset(df, "title", "cast_names")) == expected


def test_csv_parser_matches_reference_on_fuzzed_input(spark):
    # Generate synthetic, deliberately malformed file contents.
    rng = Random(1)
    tokens = [*'ab ,,,\n\n\r"\\가', "\r\n", ',"x,\r\n""y",', '\n""\n', BOM]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(600)]
    large_body = '"' + 'long ""cell""\n' * 50_000 + '",z\n' + "x,y\n" * 20_000
    texts = [
        None,
        *bodies,
        *(f"title,note,title\n{body}" for body in [*bodies, large_body]),
    ]
    parsed = CsvFiles(create_df(spark, "id int, text string", list(enumerate(texts))))
    assert to_multiset(parsed.shapes()) == Counter(
        (file_id, *compute_reference_shape(text)) for file_id, text in enumerate(texts)
    )
    assert to_multiset(
        parsed.rows(CSV_LAYOUT).filter("id > 600"), "id", "row_no", "title", "note"
    ) == Counter(
        (file_id, row_no, *[*row, ""][:2])
        for file_id, text in enumerate(texts[601:], 601)
        for row_no, row in enumerate((parse_reference_rows(text) or [])[1:], 1)
    )


def test_unterminated_quote_raises_malformed_file_error(spark, tmp_path):
    (tmp_path / "cut.csv").write_text('title,cast\na,"b\nc,d\n')
    with pytest.raises(MalformedFileError, match="cut.csv"):
        read_csv_files(spark, str(tmp_path), CSV_LAYOUT)


def test_missing_columns_error_reports_missing_and_actual_columns(spark, tmp_path):
    (tmp_path / "good.csv").write_text("title,cast\na,b\n")
    (tmp_path / "bad.csv").write_text("Name, Cast\n")
    with pytest.raises(MissingColumnsError, match="bad.csv") as exc_info:
        read_csv_files(spark, str(tmp_path), CSV_LAYOUT)
    assert (exc_info.value.missing, exc_info.value.actual) == (
        ["title"],
        ["name", "cast"],
    )


def test_exported_csv_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    schema = "first string, share double, last string"
    output_dir = tmp_path / "export"
    rows = [(cell, 6.3, cell) for cell in EDGE_CASE_VALUES]
    write_csv(create_df(spark, schema, rows), str(output_dir))
    assert to_multiset(read_exported_csv(spark, str(output_dir), schema)) == Counter(
        rows
    )

    actual_values = []
    for path in output_dir.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            actual_values += [row["last"] for row in csv.DictReader(file)]
    assert sorted(actual_values) == sorted(EDGE_CASE_VALUES)


def test_json_map_preserves_nulls_and_writes_each_key_once(spark, tmp_path):
    entries = {
        key: [None, "", "주소"][index % 3] for index, key in enumerate(EDGE_CASE_VALUES)
    }
    output_dir = tmp_path / "cache"
    df = create_df(spark, "name string, url string", list(entries.items()))
    write_json_map(df, str(output_dir), "name", "url", entries_per_document=5)
    assert to_multiset(read_json_map(spark, str(output_dir), "name", "url")) == Counter(
        entries.items()
    )

    texts = [path.read_text(encoding="utf-8") for path in output_dir.glob("part-*")]
    assert len(texts) > 1 and "주소" in "".join(texts)
    assert Counter(
        item for text in texts for item in json.loads(text).items()
    ) == to_multiset(df)


def test_reads_handwritten_json_and_rejects_truncated_json(spark, tmp_path):
    path = tmp_path / "cache.json"
    assert read_json_map(spark, str(path), "name", "url").isEmpty()
    path.write_text(BOM + json.dumps({"a": None, "b": "u"}, indent=2), encoding="utf-8")
    assert set(to_multiset(read_json_map(spark, str(path), "name", "url"))) == {
        ("a", None),
        ("b", "u"),
    }
    # Deliberately write a truncated JSON document.
    path.write_text('{"a": null, "b": ')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_json_map(spark, str(path), "name", "url").collect()
