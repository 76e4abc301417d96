"""Change history of each catalog entry across a site's accepted pushes.

`history` is the output of `get_accepted_history` for the lineup feed. It numbers each site's
pushes, so adjacent pushes and runs of consecutive pushes can be derived from `push_no`, and the
whole history is processed in one pass instead of push by push.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    equal_null,
    expr,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    when,
)

from showtally.functions.text import trim
from showtally.operators.lineage import materialize
from showtally.plans.catalog.records import LINEUP
from showtally.plans.sync.diff import ITEM_KEY
from showtally.plans.sync.pushes import join_push_rows


def _push_order_window(*extra_keys: str) -> WindowSpec:
    return Window.partitionBy(*ITEM_KEY, *extra_keys).orderBy("push_no")


def _consecutive_run_id(*extra_keys: str) -> Column:
    """Return a gaps-and-islands group ID shared by an entry's rows in consecutive pushes."""
    return col("push_no") - row_number().over(_push_order_window(*extra_keys))


def _is_in_adjacent_push(offset: int) -> Column:
    """Return whether the entry is also in the previous (-1) or next (1) accepted push."""
    return equal_null(
        lead("push_no", offset).over(_push_order_window()), col("push_no") + offset
    )


def replay_pushes(history: DataFrame, lineup_rows: DataFrame) -> DataFrame:
    """Rebuild the collections from scratch, as if every accepted push were synced in order.

    Only sticky fields are forward-filled from earlier pushes, starting at `since_push_id`: an
    entry that was removed and re-added loses its earlier values.
    """
    last_non_null_values = [
        max_by(name, when(isnotnull(name), col("push_no"))).alias(name)
        for name in LINEUP.sticky
    ]
    entry_runs = (
        LINEUP.entries(join_push_rows(history, lineup_rows))
        .withColumn("run", _consecutive_run_id())
        .groupBy(*ITEM_KEY, "run")
        .agg(
            F.max("push_no").alias("push_no"),
            min_by("push_id", "push_no").alias("since_push_id"),
            *last_non_null_values,
        )
    )
    latest_records = LINEUP.records(
        join_push_rows(history.filter("push_no = last_push_no"), lineup_rows)
    )
    return (
        latest_records.drop(*LINEUP.sticky)
        .join(entry_runs, [*ITEM_KEY, "push_no"])
        .select(*ITEM_KEY, "since_push_id", *LINEUP.fields.names)
    )


def build_status_periods(history: DataFrame, lineup_rows: DataFrame) -> DataFrame:
    """Build each entry's status periods (SCD Type 2). An open period has a null `valid_to`."""
    period_ends = history.selectExpr(
        "site_id", "push_no - 1 AS final_push_no", "pushed_at AS valid_to"
    )
    return (
        LINEUP.entries(join_push_rows(history, lineup_rows))
        .withColumn("run", _consecutive_run_id("status"))
        .groupBy(*ITEM_KEY, "status", "run")
        .agg(
            min_by("push_id", "push_no").alias("first_push_id"),
            max_by("title", "push_no").alias("title"),
            F.min("pushed_at").alias("valid_from"),
            F.max("push_no").alias("final_push_no"),
            count("*").alias("push_count"),
        )
        .join(period_ends, ["site_id", "final_push_no"], "left")
        .select(
            *ITEM_KEY,
            "first_push_id",
            "status",
            "title",
            "valid_from",
            "valid_to",
            "push_count",
        )
    )


def detect_field_changes(history: DataFrame, lineup_rows: DataFrame) -> DataFrame:
    """Return field changes for entries in consecutive pushes, with old and new values as strings."""
    field_names = LINEUP.fields.names
    field_values = array(*[expr(f"string({name})") for name in field_names])
    return (
        LINEUP.records(join_push_rows(history, lineup_rows))
        .select(*ITEM_KEY, "push_id", "push_no", field_values.alias("new"))
        .withColumns(
            {
                "old": lag("new").over(_push_order_window()),
                "kept": _is_in_adjacent_push(-1),
            }
        )
        .filter("kept")
        .selectExpr("*", "posexplode(new) AS (field, new_value)")
        .select(
            "site_id",
            "push_id",
            "slug",
            get(lit(field_names), "field").alias("field_name"),
            get("old", "field").alias("old_value"),
            "new_value",
        )
        .filter(~equal_null("old_value", "new_value"))
    )


def detect_key_changes(history: DataFrame, lineup_rows: DataFrame) -> DataFrame:
    """Match the slugs removed by a push to the slugs it added with the same trimmed title."""
    added_or_dropped = materialize(
        LINEUP.entries(join_push_rows(history, lineup_rows))
        .select(
            *ITEM_KEY,
            "push_id",
            "push_no",
            "has_code",
            trim("title").alias("title"),
            (~_is_in_adjacent_push(-1) & expr("push_no > 1")).alias("added"),
            (~_is_in_adjacent_push(1) & expr("push_no < last_push_no")).alias(
                "dropped_next"
            ),
        )
        .filter("added OR dropped_next")
    )
    dropped_entries = added_or_dropped.filter("dropped_next").selectExpr(
        "site_id",
        "push_no + 1 AS push_no",
        "title",
        "slug AS old_slug",
        "has_code AS had_code",
    )
    cause = (
        when(col("has_code") == col("had_code"), "changed_code")
        .when(col("has_code"), "gained_code")
        .otherwise("lost_code")
    )
    return (
        added_or_dropped.filter("added")
        .withColumnRenamed("slug", "new_slug")
        .join(dropped_entries, ["site_id", "push_no", "title"])
        .select(
            "site_id", "push_id", "old_slug", "new_slug", "title", cause.alias("cause")
        )
    )
