"""Maintain the portrait cache, which maps `person_name` to `image_url`.

An entry is *resolved* if its URL is neither null nor ''. Resolved entries are never looked
up again, unresolved ones are retried whenever they are needed, and nothing is evicted.
"""

import logging
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
)

from showtally.functions.text import fold, or_empty
from showtally.operators.joins import aggregate_by_key
from showtally.operators.lineage import materialize, materialize_with_metrics
from showtally.operators.lookup import CallLimits, Lookup
from showtally.plans.cast.names import get_on_air_cast
from showtally.plans.cast.search import Resolver, make_live_resolver, request_url
from showtally.sources.json_maps import read_json_map, write_json_map
from showtally.sources.store import Partitioning, Partitions, Store

CACHE_EXPORT = "image_cache"
LOOKUP_RESULTS_TABLE = "answers"
LOOKUP_RESULTS_SCHEMA = "person_name string, image_url string, failed boolean"

logger = logging.getLogger(__name__)


def is_resolved(url_col: str = "image_url") -> Column:
    """Return whether an entry has a portrait URL. The result is never null."""
    return or_empty(url_col) != ""


def filter_pending_names(names: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the rows of `names` that have no resolved cache entry."""
    return names.join(
        cache.filter(is_resolved()).select("person_name"), "person_name", "left_anti"
    )


def build_lookup_requests(names: DataFrame, cache: DataFrame) -> DataFrame:
    """Build the `request_url` for each pending name, with the `reason` it is pending."""
    reason = coalesce("reason", lit("absent")).alias("reason")
    return (
        names.join(cache.withColumn("reason", lit("unresolved")), "person_name", "left")
        .filter(~is_resolved())
        .select(
            "person_name", reason, request_url(col("person_name")).alias("request_url")
        )
    )


def find_unused_entries(cache: DataFrame, names: DataFrame) -> DataFrame:
    """Return cache entries with no match in `names`. These accumulate as nothing is evicted.

    `likely_name` is the first name in sort order that differs from the entry only in case or
    surrounding whitespace.
    """
    normalized_name = fold("person_name").alias("folded")
    likely_names = aggregate_by_key(
        names.select(normalized_name, "person_name"),
        ["folded"],
        F.min("person_name").alias("likely_name"),
    )
    return (
        cache.join(names, "person_name", "left_anti")
        .select("person_name", is_resolved().alias("resolved"), normalized_name)
        .join(likely_names, "folded", "left")
        .drop("folded")
    )


def refresh_entries(
    required_names: DataFrame, cache: DataFrame, resolver: Resolver
) -> DataFrame:
    """Return every cached or required name with its refreshed `image_url` and its `old_url`.

    The flags `needed`, `cached`, `looked_up` and `failed` record the status of each name.
    """
    entries = materialize(
        cache.selectExpr("person_name", "image_url AS old_url", "true AS cached")
        .join(
            required_names.selectExpr("person_name", "true AS needed"),
            "person_name",
            "full",
        )
        .fillna(False)
        .withColumn("looked_up", col("needed") & ~is_resolved("old_url"))
    )
    lookup_results = resolver(entries.filter("looked_up").select("person_name"))
    return (
        entries.join(lookup_results, "person_name", "left")
        .withColumn("image_url", expr("if(looked_up, image_url, old_url)"))
        .fillna(False)
    )


def coverage_counts() -> dict[str, Column]:
    """Return aggregates over `refresh_entries` that measure coverage before and after a refresh."""
    return {
        "needed": count_if("needed"),
        "pending": count_if("looked_up"),
        "cached_before": count_if("cached"),
        "resolved_before": count_if(is_resolved("old_url")),
        "cached_after": count("*"),
        "resolved_after": count_if(is_resolved()),
        "failed_lookups": count_if("failed"),
    }


def save_cache(cache: DataFrame, store: Store) -> str:
    """Publish the cache as JSON objects mapping names to URLs, and return the output directory."""
    draft = store.draft()
    export_dir = draft.export(
        CACHE_EXPORT,
        lambda path: write_json_map(cache, path, "person_name", "image_url"),
    )
    draft.publish()
    return export_dir


def merge_caches(*caches: DataFrame) -> DataFrame:
    """Union the caches and deduplicate by name, preferring resolved entries."""
    entries = reduce(
        DataFrame.union, [cache.select("person_name", "image_url") for cache in caches]
    )
    return entries.groupBy("person_name").agg(F.max("image_url").alias("image_url"))


def load_cache(spark: SparkSession, *paths: str) -> DataFrame:
    """Load and merge JSON caches. A missing cache is treated as empty."""
    return merge_caches(
        *[read_json_map(spark, path, "person_name", "image_url") for path in paths]
    )


def load_saved_cache(store: Store, initial_cache: DataFrame) -> DataFrame:
    """Load the latest cache from the store, or return `initial_cache` if none has been saved."""
    version = store.current()
    if CACHE_EXPORT not in version:
        return initial_cache
    return load_cache(store.spark, *version.paths(CACHE_EXPORT))


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh: the `refresh_entries` rows, `coverage_counts` and cache directory."""

    entries: DataFrame
    counts: dict[str, int]
    folder: str


def refresh_cache(
    lineup: DataFrame,
    report: DataFrame,
    cache: DataFrame,
    resolver: Resolver,
    store: Store,
) -> RefreshResult:
    """Run one lookup per on-air cast member without a portrait, and save the merged cache."""
    entries, counts = materialize_with_metrics(
        refresh_entries(get_on_air_cast(lineup, report), cache, resolver),
        **coverage_counts(),
    )
    logger.info("portraits: %s", counts)
    return RefreshResult(entries, counts, save_cache(entries, store))


def backfill_portraits(
    names: DataFrame,
    cache: DataFrame,
    lookup: Lookup,
    store: Store,
    limits: CallLimits = CallLimits(),
    save_every_seconds: float = 600,
) -> DataFrame:
    """Look up all pending names within the rate limit, and return all stored lookup results.

    This can take days at a real service's rate limit, so names are processed in batches and each
    batch's results are appended. A resumed run skips names whose portrait is already stored.
    """
    pending_names, counts = materialize_with_metrics(
        filter_pending_names(
            filter_pending_names(names, cache), read_lookup_results(store)
        ),
        names=count("*"),
    )
    estimated_seconds = counts["names"] * limits.seconds / limits.calls
    num_batches = math.ceil(estimated_seconds / save_every_seconds)
    partitioning = Partitioning.by_hash("person_name", max(num_batches, 1))
    staging = Store.at(store.spark).draft()
    staging.replace("names", pending_names, partitioning)
    resolver = make_live_resolver(lookup, limits)
    for batch_index in range(num_batches):
        draft = store.draft()
        batch_names = staging.preview().read(
            "names", only=Partitions(partitioning, [batch_index])
        )
        lookup_results = materialize(resolver(batch_names))
        draft.append(
            LOOKUP_RESULTS_TABLE,
            lookup_results.withColumn("version", lit(draft.base.number + 1)),
        )
        draft.publish()
        logger.info(
            "portrait backfill: saved instalment %d of %d", batch_index + 1, num_batches
        )
    return read_lookup_results(store)


def read_lookup_results(store: Store) -> DataFrame:
    """Return the latest lookup result stored by a backfill for each name."""
    lookup_results = store.read(
        LOOKUP_RESULTS_TABLE, f"{LOOKUP_RESULTS_SCHEMA}, version int"
    )
    latest = max_by(struct("image_url", "failed"), expr("nvl(version, 0)")).alias(
        "latest"
    )
    return (
        lookup_results.groupBy("person_name")
        .agg(latest)
        .select("person_name", "latest.*")
    )
