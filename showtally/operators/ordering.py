"""Row numbering and ranking, without sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from showtally.operators.joins import aggregate_by_key
from showtally.operators.lineage import materialize

LINES_PER_BLOCK = 1 << 14


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    name: str = "position",
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    Spark also applies the limit on the map side, so each task emits at most `limit` rows per
    group, regardless of the group's size.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(name, row_number).filter(col(name) <= limit)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "position",
    size_name: str | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, and optionally add the group's size.

    The rows are range-partitioned, so a large group spans many tasks. The window processes only
    one count per group and partition, to compute each partition's starting offset.
    """
    sorted_df = df.repartitionByRange(*partition_by, *order_by).sortWithinPartitions(
        *partition_by, *order_by
    )
    index_cols = {
        "_block": spark_partition_id(),
        "_index": monotonically_increasing_id(),
    }
    # Range bounds are resampled on every evaluation, so checkpoint to keep both reads consistent.
    indexed_df = materialize(sorted_df.withColumns(index_cols))
    indexed_df = indexed_df.withColumn("_piece", struct(*partition_by, "_block"))

    group_window = Window.partitionBy(*[f"_piece.{column}" for column in partition_by])
    cumulative_count = F.sum("_rows").over(group_window.orderBy("_piece._block"))
    offsets = (
        indexed_df.groupBy("_piece")
        .agg(count("*").alias("_rows"), F.max("_index").alias("_last"))
        .withColumns(
            {
                "_shift": cumulative_count - col("_last"),
                "_size": F.sum("_rows").over(group_window),
            }
        )
    )
    row_number = (col("_index") + col("_shift")).alias(name)
    size_cols = [col("_size").alias(size_name)] if size_name else []
    return indexed_df.join(offsets, "_piece").select(
        *df.columns, row_number, *size_cols
    )


def number_lines(
    df: DataFrame,
    file_col: str,
    line_col: str,
    name: str,
    block_size: int = LINES_PER_BLOCK,
) -> DataFrame:
    """Number each file's rows consecutively from 1, by their distinct integer line numbers.

    Line numbers already split a file into bounded blocks, so unlike `number_rows` this
    needs no sampling and stays lazy.
    """
    bucketed_df = df.withColumn(
        "_block", call_function("div", col(line_col), lit(block_size))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(file_col).orderBy("_block")
    )
    offsets = (
        bucketed_df.groupBy(file_col, "_block")
        .count()
        .select(file_col, "_block", (cumulative_count - col("count")).alias("_offset"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(file_col, "_block").orderBy(line_col)
    )
    return (
        bucketed_df.withColumn(name, block_row_number)
        .join(offsets, [file_col, "_block"])
        .withColumn(name, (col(name) + col("_offset")).cast("int"))
        .drop("_block", "_offset")
    )


def compute_rank_counts(
    df: DataFrame, count_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows `below`, `at` and `above` each distinct value of `count_col`.

    Join the result back to derive ranks with ties. The window processes only distinct counts, and
    counts that sum to n have fewer than sqrt(2n) + 1 distinct values.
    """
    group_window = Window.partitionBy(*partition_by)
    cumulative_count = F.sum("at").over(group_window.orderBy(count_col))
    return aggregate_by_key(
        df, [*partition_by, count_col], count("*").alias("at")
    ).withColumns(
        {
            "below": cumulative_count - col("at"),
            "above": F.sum("at").over(group_window) - cumulative_count,
        }
    )
