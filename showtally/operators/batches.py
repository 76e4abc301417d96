"""Size settings for the Arrow batches sent to Python workers."""

from pyspark.sql import DataFrame

# Spark's default 64 MiB batch is held in several copies, off-heap and in every Python worker.
BATCH_BYTES = 2 << 20

_SMALL_BUFFER_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES,
    # Vectored reads retain an off-heap buffer the size of a column chunk in each I/O thread.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def with_small_batches(df: DataFrame) -> DataFrame:
    """Configure the session for small buffers, keeping explicit settings, and return `df` as is."""
    conf = df.sparkSession.conf
    for key, value in _SMALL_BUFFER_CONF.items():
        if (
            conf.get(key, None) is None
            and conf.get(f"spark.hadoop.{key}", None) is None
        ):
            conf.set(key, value)
    return df
