"""Read and write key-value tables as JSON documents, each one object with string or null values."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    explode,
    from_json,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from showtally.functions.json_text import STRICT_JSON
from showtally.functions.text import trim
from showtally.sources.files import HadoopPath
from showtally.sources.tables import create_empty_df

ENTRIES_PER_DOCUMENT = 10_000


def write_json_map(
    entries: DataFrame,
    path: str,
    key_column: str,
    value_column: str,
    entries_per_document: int = ENTRIES_PER_DOCUMENT,
) -> None:
    """Write one UTF-8 document per file, with nulls included and non-ASCII characters unescaped.

    Keys must be unique. They are hash-partitioned across as many documents as the table needs.
    """
    num_documents = max(1, math.ceil(entries.count() / entries_per_document))
    entry_map = map_from_entries(
        sort_array(collect_list(struct(key_column, value_column)))
    )
    (
        entries.groupBy(pmod(xxhash64(key_column), lit(num_documents)))
        .agg(to_json(entry_map).alias("document"))
        .select("document")
        .write.option("maxRecordsPerFile", 1)
        .text(path)
    )


def read_json_map(
    spark: SparkSession, path: str, key_column: str, value_column: str
) -> DataFrame:
    """Read key-value rows from a JSON file or directory. A missing path returns no rows.

    A malformed document fails the job, because treating it as empty would permanently lose its
    entries on the next write.
    """
    if not HadoopPath(spark, path).exists():
        return create_empty_df(spark, f"{key_column} string, {value_column} string")
    parsed = from_json(
        trim("value"), "map<string,string>", {**STRICT_JSON, "mode": "FAILFAST"}
    )
    return spark.read.text(path, wholetext=True).select(
        explode(parsed).alias(key_column, value_column)
    )
