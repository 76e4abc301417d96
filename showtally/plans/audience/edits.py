"""Merge manual edits from an exported report into the next report.

Editors set `branded` to 1, and write `name:role` or `name:role:description` in `cast_info`. Edits
are matched by exact title, and roles by exact name, so they never apply to another spelling.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    concat_ws,
    explode,
    get,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    split,
    struct,
    transform,
    try_element_at,
)

from showtally.functions.text import trim
from showtally.sources.csv_files import CsvLayout, read_csv_files

_EDITED_COLUMNS = ("title", "branded", "cast_info")


def read_edited_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the edited columns of a CSV export. `line_no` orders the rows by file, then by line."""
    df = read_csv_files(spark, path, CsvLayout(_EDITED_COLUMNS, _EDITED_COLUMNS))
    return df.select(struct("file", "row_no").alias("line_no"), *_EDITED_COLUMNS)


def apply_report_edits(report: DataFrame, edited_report: DataFrame) -> DataFrame:
    """Apply the `branded` flags and `cast_info` roles from `edited_report` to `report`.

    A title is branded if any of its rows is flagged. If a name has several roles, the last one
    is used. Roles for names no longer in the cast are dropped.
    """
    branded_titles = (
        edited_report.filter(trim("branded") == "1").select("title").distinct()
    )
    current_cast = report.select(
        "title", explode(transform(_split_cast_info(), trim)).alias("name")
    )
    roles = (
        _extract_edited_roles(edited_report)
        .join(current_cast, ["title", "name"], "left_semi")
        .groupBy("title")
        .agg(map_from_entries(collect_list(struct("name", "role"))).alias("roles"))
    )

    def append_role(cast_entry: Column) -> Column:
        return concat_ws(":", cast_entry, try_element_at("roles", trim(cast_entry)))

    return (
        report.join(branded_titles.withColumn("flag", lit(1)), "title", "left")
        .join(roles, "title", "left")
        .withColumn("branded", coalesce("flag", lit(0)))
        .withColumn(
            "cast_info", array_join(transform(_split_cast_info(), append_role), ",")
        )
        .select(report.columns)
    )


def _split_cast_info() -> Column:
    return split("cast_info", ",")


def _extract_edited_roles(edited_report: DataFrame) -> DataFrame:
    name, role = (trim(get(split("entry", ":", 2), index)) for index in (0, 1))
    return (
        edited_report.select(
            "title", "line_no", posexplode(_split_cast_info()).alias("place", "entry")
        )
        .filter((name != "") & (role != ""))
        .groupBy("title", name.alias("name"))
        .agg(max_by(role, struct("line_no", "place")).alias("role"))
    )
