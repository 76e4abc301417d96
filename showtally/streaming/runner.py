"""Stream files from a landing directory and apply each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from showtally.operators.lineage import scratch_released
from showtally.sources.schemas import TABLES
from showtally.sources.store import Draft, Store

FILES_PER_BATCH = 1000

BatchHandler = Callable[[DataFrame, Draft], None]
"""Callback that stages the writes for one micro-batch in a draft."""


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from `landing_dir`, oldest first, using the input table's schema."""
    reader = spark.readStream.schema(TABLES[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(landing_dir)


def start_stream(
    stream_df: DataFrame,
    store: Store,
    process_batch: BatchHandler,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    `every` is the trigger interval. If omitted, the query processes all available data and stops.

    The batch ID is committed atomically with the batch's writes, so a batch replayed after a
    restart is skipped. The checkpoint lives inside the store so that both always belong to the
    same stream. Intermediate results are cleaned up after each batch.
    """

    def apply_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        draft = store.draft()
        if batch_id <= draft.notes.get("batch_id", -1):
            return
        with scratch_released(store.spark):
            process_batch(batch_df, draft)
        draft.notes["batch_id"] = batch_id
        draft.publish()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(apply_batch_once)
        .option("checkpointLocation", f"{store.root}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
