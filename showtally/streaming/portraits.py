"""Incrementally update the portrait cache from streaming lineup rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from showtally.operators.lineage import materialize
from showtally.operators.merge import replace_keys
from showtally.plans.audience.titles import explode_cast_names
from showtally.plans.cast.cache import filter_pending_names
from showtally.plans.cast.names import filter_on_air
from showtally.plans.cast.search import Resolver
from showtally.sources.store import Draft, Partitioning, Store
from showtally.streaming.runner import start_stream

CACHE_TABLE = "portraits"


def stream_portraits(
    lineup: DataFrame,
    initial_cache: DataFrame,
    resolve: Resolver,
    store: Store,
    every: str | None = None,
    buckets: int = 8,
) -> StreamingQuery:
    """Look up missing portraits for incoming on-air cast members and upsert them into the cache.

    A new store is seeded from `initial_cache`. Only buckets with lookup results are rewritten.
    """
    by_name = Partitioning.by_hash("person_name", buckets)

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        pending_names = filter_pending_names(
            batch_df.distinct(), draft.base.read(CACHE_TABLE)
        )
        lookup_results = materialize(
            resolve(pending_names).select("person_name", "image_url")
        )
        affected_partitions = by_name.touched_by(lookup_results)
        if affected_partitions.values:
            cached_portraits = draft.base.read(CACHE_TABLE, only=affected_partitions)
            merged = replace_keys(cached_portraits, lookup_results, ["person_name"])
            draft.replace_partitions(CACHE_TABLE, merged, affected_partitions)

    initial_draft = store.draft()
    if CACHE_TABLE not in initial_draft.base:
        initial_draft.replace(CACHE_TABLE, initial_cache)
        initial_draft.publish()
    return start_stream(
        filter_on_air(lineup).select(explode_cast_names("cast_names")),
        store,
        process_batch,
        every,
    )
