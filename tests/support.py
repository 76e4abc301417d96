"""Test helpers for building input data and comparing results against SQL."""

from collections import Counter
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from threading import get_ident

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from showtally.sources.schemas import TABLES


def create_arrow_table(schema: StructType, rows: Sequence[dict | tuple]) -> pa.Table:
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: str, rows: Sequence[dict | tuple]
) -> DataFrame:
    """Create a DataFrame, where `schema` is an input table name or a DDL string."""
    spark_schema = TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(spark_schema, rows))


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Sequence, data_type="string"
) -> list:
    """Evaluate the expression over a column `x` containing the given values."""
    df = create_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def write_tables(folder: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the Parquet files in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def to_multiset(data: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, with floats rounded to nine decimal places."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return Counter(map(_normalize_value, rows))


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return round(value, 9) if isinstance(value, float) else value


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that the column names and rows match, ignoring order."""
    table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert sorted(table.column_names) == sorted(expected.column_names)
    actual_rows = to_multiset(table)
    expected_rows = to_multiset(expected, *table.column_names)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not extra and not missing, f"surplus: {extra[:3]}\nlacking: {missing[:3]}"


def create_session(spark: SparkSession, config: dict) -> SparkSession:
    """Create a separate Spark session with the given config overrides."""
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(key, value)
    return session


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def record_input_sizes(monkeypatch, module, function_name: str) -> list[int]:
    """Patch a function to append its first argument's row count to the returned list.

    Only calls from the current thread are recorded.
    """
    row_counts = []
    original = getattr(module, function_name)
    thread_id = get_ident()

    def spy(df: DataFrame, *args):
        if get_ident() == thread_id:
            row_counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(module, function_name, spy)
    return row_counts


def make_march_timestamp(day: int, hour: int = 0) -> datetime:
    """Build a UTC timestamp from a day in March 2026 and an hour offset."""
    return datetime(2026, 3, day, tzinfo=UTC) + timedelta(hours=hour)


def make_play_row(
    user_no: int | None,
    code: str,
    event_time: datetime,
    delay_hours: float = 1,
    **cells,
) -> dict:
    """Build a watch log row for a movie played at `event_time` and loaded `delay_hours` later."""
    return {
        "utc_time": f"{event_time:%Y-%m-%d-%H}",
        "user_no": user_no,
        "media_type": "MOVIE",
        "media_code": code,
        "log_type_cnt": {"01": 1},
        "loaded_at": event_time + timedelta(hours=delay_hours),
        **cells,
    }


def movie(code: str, title: str | None = None, **cells) -> dict:
    """Build a content row for a movie. The title defaults to the media code."""
    return {
        "media_code": code,
        "media_type": "MOVIE",
        "item_title": code if title is None else title,
        **cells,
    }


def make_push_row(push_id: int, site_id: int, day: int, **cells) -> dict:
    """Build a push row with the required lineup and ranking headers."""
    return {
        "push_id": push_id,
        "site_id": site_id,
        "pushed_at": make_march_timestamp(day),
        "lineup_header": ["status", "title", "genre", "poster_url"],
        "ranking_header": ["gender", "age", "rank", "title", "main_genre"],
        **cells,
    }


def lines(push_id: int, *rows: dict | str) -> list[dict]:
    """Build the rows of one pushed file. A string is shorthand for a row with only a title."""
    records = [{"title": row} if isinstance(row, str) else row for row in rows]
    return [
        {"push_id": push_id, "line_no": 3 * index, **row}
        for index, row in enumerate(records, 1)
    ]
