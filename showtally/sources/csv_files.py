"""Read and write spreadsheet-style CSV: a header row, and quotes doubled inside quoted cells.

Hand-edited files bypass Spark's CSV reader, which assumes the same header and line ending for all
files. It can also lose rows after an unbalanced quote, which a sync would then treat as deletions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    nullifzero,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from showtally.functions.text import fold, or_empty
from showtally.operators.lineage import materialize

MISSING = "missing"
MALFORMED = "malformed"
READABLE = "readable"

_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# All repetitions are possessive, so matching takes linear time and constant stack space.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_FILE_PATTERN = rf"\A(?:{_CELL_PATTERN}(?:,|\r?\n))*+{_CELL_PATTERN}\z"
_NEXT_ROW_PATTERN = rf"\G({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+)(?:\r?\n|\z)"
_NEXT_CELL_PATTERN = rf"\G({_CELL_PATTERN}),"


class MissingColumnsError(ValueError):
    """Raised when a file is missing required columns."""

    def __init__(self, source: str, missing: Sequence[str], actual: Sequence[str]):
        super().__init__(
            f"{source} lacks the columns {list(missing)}; it has {list(actual)}"
        )
        self.missing = list(missing)
        self.actual = list(actual)


class MalformedFileError(ValueError):
    """Raised when a quoted cell is unterminated or has characters after its closing quote."""


@dataclass(frozen=True)
class CsvLayout:
    """The columns to read from a type of CSV file, and its required header names.

    `headings` maps a column name to its expected header name where the two differ.
    """

    columns: Sequence[str]
    required: Sequence[str]
    headings: Mapping[str, str] = field(default_factory=dict)

    def missing_from(self, header: Column | str) -> Column:
        """Return the required names missing from a header array, or all of them if it is null."""
        header_names = coalesce(transform(header, fold), array())
        return array_except(array(*map(lit, self.required)), header_names)

    def places_in(
        self, header_names: Column | str, match_column_names: bool = True
    ) -> Column:
        """Return each column's first 0-based index in the normalized header, or -1 if absent.

        With `match_column_names`, fall back to the column name if its expected header is absent.
        """

        def find_position(column: str) -> Column:
            position = array_position(header_names, self.headings.get(column, column))
            if not match_column_names or column not in self.headings:
                return position
            return coalesce(nullifzero(position), array_position(header_names, column))

        return transform(
            array(*map(find_position, self.columns)), lambda pos: (pos - 1).cast("int")
        )


class CsvFiles:
    """Parser for whole CSV files held in a `text` column. The other columns identify each file.

    A leading byte order mark is dropped. LF and CRLF both end a row, and empty lines are skipped.
    A cell that starts with a quote extends to its closing quote, with line breaks preserved.
    Everything else is literal. Rows may have any number of cells.
    """

    def __init__(self, texts: DataFrame):
        self._keys = texts.drop("text").columns
        text = regexp_replace("text", r"\A\x{FEFF}", "")
        state = when(text.isNull(), MISSING).when(text.rlike(_FILE_PATTERN), READABLE)
        lines = array_remove(regexp_extract_all(text, lit(_NEXT_ROW_PATTERN), 1), "")
        self._split = materialize(
            texts.withColumn("state", state.otherwise(MALFORMED))
            .withColumn("lines", when(col("state") == READABLE, lines))
            .withColumn("header", _parse_cells(get("lines", 0)))
            .withColumn("names", transform("header", fold))
            .drop("text")
        )

    def files(self) -> DataFrame:
        """Return each file's `state`, and its raw `header` if it is readable and has one."""
        return self._split.select(*self._keys, "state", "header")

    def rows(self, layout: CsvLayout, match_column_names: bool = True) -> DataFrame:
        """Return the rows of readable files, with a 1-based `row_no` and the layout's columns.

        Columns are resolved against each file's own header, trimmed and lowercased. Unknown
        columns and extra cells are ignored, and missing ones default to ''.
        """
        indexed_files = self._split.withColumn(
            "places", layout.places_in("names", match_column_names)
        )
        exploded_lines = posexplode("lines").alias("row_no", "line")
        lines = indexed_files.select(*self._keys, "places", exploded_lines).filter(
            "row_no > 0"
        )
        cells = [
            or_empty(get("cells", get("places", index))).alias(column)
            for index, column in enumerate(layout.columns)
        ]
        # Only row splitting needs a single task per file; rebalance to parse cells in parallel.
        parsed_rows = lines.hint("rebalance").withColumn(
            "cells", _parse_cells(col("line"))
        )
        return materialize(
            parsed_rows.select(*self._keys, col("row_no").cast("long"), *cells)
        )

    def shapes(self) -> DataFrame:
        """Return each file's `state` and, if readable, its column, row and ragged row counts."""
        column_count = coalesce(array_size("header"), lit(0))
        counts = {
            "column_count": column_count,
            "row_count": greatest(size("lines") - 1, lit(0)).cast("long"),
            "ragged_rows": size(
                F.filter("lines", lambda line: size(_parse_cells(line)) != column_count)
            ).cast("long"),
        }
        is_readable = col("state") == READABLE
        metrics = (
            when(is_readable, count).alias(name) for name, count in counts.items()
        )
        return self._split.select(*self._keys, "state", *metrics)


def _parse_cells(line: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unescaped = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.startswith('"'), unescaped).otherwise(cell)

    raw_cells = regexp_extract_all(concat(line, lit(",")), lit(_NEXT_CELL_PATTERN), 1)
    return transform(raw_cells, unquote)


def read_whole_text_files(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read each non-empty file as a (`file`, `text`) row, replacing invalid UTF-8 with U+FFFD."""
    files = spark.read.format("binaryFile").options(**options).load(path)
    return files.selectExpr("path AS file", "make_valid_utf8(string(content)) AS text")


def read_csv_files(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read hand-edited CSV files with `CsvFiles.rows`, including each row's source `file`.

    Raises `MalformedFileError` or `MissingColumnsError` for the first invalid file.
    """
    csv_files = CsvFiles(read_whole_text_files(spark, path))
    invalid_file = (
        csv_files.files()
        .withColumn("missing", layout.missing_from("header"))
        .filter((size("missing") > 0) | (col("state") == MALFORMED))
        .withColumn("header", transform("header", fold))
        .orderBy("file")
        .first()
    )
    if invalid_file and invalid_file.state == MALFORMED:
        raise MalformedFileError(
            f"{invalid_file.file} has a quoted cell that does not end properly"
        )
    if invalid_file:
        raise MissingColumnsError(
            invalid_file.file, invalid_file.missing, invalid_file.header or []
        )
    return csv_files.rows(layout)


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with headers. Sort order is preserved across files in name order."""
    df.write.options(header=True, emptyValue="", **_CSV_OPTIONS).csv(path)


def read_exported_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read `write_csv` output, assuming it had no nulls. A malformed record fails the job."""
    reader = spark.read.schema(schema).options(
        header=True, multiLine=True, **_CSV_OPTIONS
    )
    return reader.option("mode", "FAILFAST").csv(path).fillna("")
