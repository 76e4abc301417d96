"""Materialization of intermediate results on shared storage, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from showtally.sources.files import HadoopPath

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# The directories that each active `scratch_released` scope will delete, innermost scope first.
_active_scopes: ContextVar[tuple[list[str], ...]] = ContextVar(
    "open_blocks", default=()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's directory under `spark.checkpoint.dir`, setting it if needed.

    The setting is optional only in local mode, where all tasks share the same disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="showtally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` so that it can be read repeatedly without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    if scopes := _active_scopes.get():
        scopes[0].append(df._jdf.logicalPlan().rdd().getCheckpointFile().get())
    return df


def materialize_as_parquet(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    This costs a little more than `materialize`, but gives Spark accurate size statistics.
    Use it for the smaller side of later joins: it is broadcast if it turns out small, without
    the other side being shuffled first. Also use it for iterative joins, where a checkpoint would
    propagate a size estimate that is squared on every iteration.

    A `lasting` table outlives the enclosing `scratch_released` scope, so it can be returned as a
    result. It is cleaned up by the parent scope instead, if there is one.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "staged")
    if scopes := _active_scopes.get()[1 if lasting else 0 :]:
        scopes[0].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_released(spark: SparkSession) -> Iterator[None]:
    """On exit, delete what `materialize` and `materialize_as_parquet` wrote within this scope."""
    scratch_paths = []
    token = _active_scopes.set((scratch_paths, *_active_scopes.get()))
    try:
        yield
    finally:
        _active_scopes.reset(token)
        for path in scratch_paths:
            HadoopPath(spark, path).remove()


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Within this scope, have Spark delete each query's shuffle files as soon as it finishes.

    Spark otherwise keeps them until garbage collection finds them unused. A job that materializes
    every step never rereads them, so it only needs enough disk space for its largest step.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


@contextmanager
def working_space(spark: SparkSession) -> Iterator[None]:
    """Clean up both the shuffle files and the intermediate tables created within this scope."""
    with shuffles_released(spark), scratch_released(spark):
        yield


def measure(df: DataFrame, **aggregates: Column) -> dict:
    """Compute aggregates over all rows and return their values by name.

    An Observation would avoid this small job, but it is delivered as a listener event, which a
    busy cluster may drop; the caller would then block forever.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.agg(*agg_exprs).first().asDict()


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint `df` and return it along with the values of `aggregates`."""
    df = materialize(df)
    return df, measure(df, **aggregates)
