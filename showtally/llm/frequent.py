"""Approximate top-k selection from a count table, without a global sort or collect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, floor, lit, log2

from showtally.operators.lineage import materialize_as_parquet

_LEVELS_PER_DOUBLING = 16


def most_frequent(
    counts: DataFrame, limit: int, within: str | None = None
) -> DataFrame:
    """Return at most `limit` rows with the highest `count`, per value of `within` if given.

    `within` should be a low-cardinality column. The cutoff comes from a log-scale histogram of
    about a thousand bins, each about 4% wide, and rows in the same bin are kept or dropped together.
    """
    count_bin = floor(log2("count") * _LEVELS_PER_DOUBLING)
    group_key = col(within) if within else lit("")
    counts = materialize_as_parquet(
        counts.withColumns({"_group": group_key, "_level": count_bin})
    )
    window = Window.partitionBy("_group").orderBy(desc("_level"))
    histogram = counts.groupBy("_group", "_level").count()
    top_bins = histogram.withColumn("count", F.sum("count").over(window)).filter(
        f"count <= {limit}"
    )
    top_rows = counts.join(broadcast(top_bins), ["_group", "_level"], "left_semi")
    return top_rows.drop("_group", "_level")
