"""Data quality checks for lineup files and drift detection for manually edited collections."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    equal_null,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from showtally.functions.text import is_blank
from showtally.operators.joins import aggregate_by_key
from showtally.plans.catalog.records import LINEUP
from showtally.plans.sync.diff import ITEM_KEY, SyncPlan, build_accepted_records

BLOCKING_ISSUES = ("duplicate_slug", "unknown_status")


def find_quality_issues(lineup_rows: DataFrame) -> DataFrame:
    """Return one row per lineup line and `issue`, covering blocking errors and silent data loss."""
    slug_counts = aggregate_by_key(
        LINEUP.entries(lineup_rows), ["push_id", "slug"], count("*").alias("copies")
    )
    non_blank_flags = {
        f"typed_{col_name}": ~is_blank(col_name)
        for col_name in ("poster_url", "premiere", "episodes")
    }
    issue_conditions = {
        "duplicate_slug": isnotnull("copies"),
        "unknown_status": ~LINEUP.has_known_labels(),
        "no_code": ~col("has_code"),
        "poster_dropped": expr("typed_poster_url AND poster IS NULL"),
        "premiere_dropped": expr("typed_premiere AND premiere_month = ''"),
        "episodes_dropped": expr("typed_episodes AND episodes IS NULL"),
    }
    issues = array(
        *[when(condition, issue) for issue, condition in issue_conditions.items()]
    )
    entry_issues = (
        LINEUP.entries(lineup_rows.withColumns(non_blank_flags))
        .join(slug_counts.filter("copies > 1"), ["push_id", "slug"], "left")
        .select("push_id", "line_no", explode(issues).alias("issue"))
        .dropna(subset="issue")
    )
    blank_title_issues = lineup_rows.filter(is_blank("title")).select(
        "push_id", "line_no", lit("blank_title")
    )
    return entry_issues.union(blank_title_issues).withColumn(
        "blocking", col("issue").isin(*BLOCKING_ISSUES)
    )


def _field_name_if_changed(field: str) -> Column:
    """Return the field name if a forced sync would change the item's value, otherwise null."""
    is_changed = ~equal_null(f"source.{field}", f"item.{field}")
    if field in LINEUP.sticky:
        is_changed &= isnotnull(f"source.{field}")
    return when(is_changed, field)


def detect_drift(plan: SyncPlan, lineup_rows: DataFrame, items: DataFrame) -> DataFrame:
    """Return manually edited, removed or added items that the sync plan does not reconcile."""
    field_diffs = (
        build_accepted_records(LINEUP, plan.sites, lineup_rows)
        .alias("source")
        .join(items.alias("item"), ITEM_KEY)
        .select(
            *ITEM_KEY,
            "item_id",
            concat_ws(
                ",", *map(_field_name_if_changed, sorted(LINEUP.fields.names))
            ).alias("edited_fields"),
        )
    )
    drift_type = (
        when(col("action") == "stray", "stray")
        .when(isnull("item_id"), "missing")
        .when(col("edited_fields") != "", "edited")
    )
    return (
        plan.actions()
        .filter(col("action").isin("stray", "unchanged"))
        .join(field_diffs, [*ITEM_KEY, "item_id"], "left")
        .select(*ITEM_KEY, drift_type.alias("drift"), "edited_fields")
        .dropna(subset="drift")
        .fillna("", "edited_fields")
    )
