"""Catalog queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from showtally.operators.joins import join_skewed
from showtally.plans.catalog import audit, display, history
from showtally.plans.catalog.records import LINEUP
from showtally.plans.sync import pushes
from showtally.plans.sync.queries import plan_feed_sync
from showtally.sources.store import Store
from showtally.sources.tables import Tables

REPLAYED_TABLE = "replayed_items"


def _load_stamped_rows(tables: Tables) -> DataFrame:
    """Load all lineup rows with their push's `updated_at`, or '' if the push is unknown."""
    push_timestamps = tables["feed_pushes"].select("push_id", pushes.data_stamp())
    return join_skewed(
        tables["lineup_rows"], push_timestamps, "push_id", "left"
    ).fillna("", "updated_at")


def _load_history_and_rows(tables: Tables) -> tuple[DataFrame, DataFrame]:
    lineup_rows = tables["lineup_rows"]
    return (
        pushes.get_accepted_history(LINEUP, tables["feed_pushes"], lineup_rows),
        lineup_rows,
    )


def push_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `updated_at` value that each push applies to its records."""
    return pushes.parse_push_settings(Tables(spark, data_dir)["feed_pushes"])


def catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lineup row's stable key and its position in the file."""
    records = LINEUP.records(Tables(spark, data_dir)["lineup_rows"])
    return records.select("push_id", "line_no", "slug", "has_code", "sort_order")


def catalog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each lineup row into a keyed record with 24 typed fields."""
    records = LINEUP.records(_load_stamped_rows(Tables(spark, data_dir)))
    return records.select("push_id", "line_no", "slug", *LINEUP.fields.names)


def catalog_row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog record's row hash, as stored in the sync state."""
    records = LINEUP.hashed_records(_load_stamped_rows(Tables(spark, data_dir)))
    return records.select("push_id", "line_no", "slug", "row_hash")


def catalog_push_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each pushed lineup is safe to sync."""
    tables = Tables(spark, data_dir)
    validation_results = pushes.validate_pushes(
        LINEUP, tables["feed_pushes"], tables["lineup_rows"]
    )
    return validation_results.drop("pushed_at", "updated_at")


def lineup_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineup lines that block a sync or cause silent data loss."""
    return audit.find_quality_issues(Tables(spark, data_dir)["lineup_rows"])


def catalog_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manual edits that an incremental sync would leave in place."""
    tables = Tables(spark, data_dir)
    return audit.detect_drift(
        plan_feed_sync(LINEUP, tables), tables["lineup_rows"], tables["catalog_target"]
    )


def catalog_push_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and store every site's catalog from its accepted pushes alone."""
    draft = Store.at(spark, output).draft()
    draft.replace(
        REPLAYED_TABLE,
        history.replay_pushes(*_load_history_and_rows(Tables(spark, data_dir))),
    )
    return draft.publish().read(REPLAYED_TABLE)


def catalog_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each entry was coming soon or on air."""
    return history.build_status_periods(
        *_load_history_and_rows(Tables(spark, data_dir))
    )


def catalog_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that each accepted push made to existing entries."""
    return history.detect_field_changes(
        *_load_history_and_rows(Tables(spark, data_dir))
    )


def catalog_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries whose key changed, which a sync applies as a delete and an insert."""
    return history.detect_key_changes(*_load_history_and_rows(Tables(spark, data_dir)))


def coming_soon_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's coming-soon titles, grouped by premiere month in display order."""
    return display.group_coming_soon_by_month(Tables(spark, data_dir)["catalog_target"])
