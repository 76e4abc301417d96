"""Paths and connected components over (`source`, `target`) edges, in logarithmic iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from showtally.operators.joins import aggregate_by_key
from showtally.operators.lineage import measure, materialize_as_parquet


def resolve_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Resolve each source to its terminal node, given at most one outgoing edge per source.

    Replaces `target` with the last node on the path from `source` and adds the path length as
    `hops`. Both are null for a path that enters a cycle. Other columns are preserved.

    Pointer jumping doubles the distance covered on each iteration. If an iteration resolves no new
    path, the rest never terminate, because a longer finite path would have a suffix of that length.
    """
    paths = materialize_as_parquet(
        edges.withColumns({"hops": lit(1).cast("long"), "ended": lit(False)})
    )
    prev_ended_count = 0
    while True:
        successors = paths.selectExpr(
            "source AS target", "struct(target, hops, ended) AS onward"
        )
        extended_paths = paths.join(successors, "target", "left").withColumns(
            {
                "target": coalesce("onward.target", "target"),
                "hops": col("hops") + coalesce("onward.hops", lit(0)),
                "ended": coalesce("onward.ended", lit(True)),
            }
        )
        paths = materialize_as_parquet(extended_paths.drop("onward"))
        counts = measure(paths, ended=count_if("ended"), walks=count("*"))
        if counts["ended"] in (prev_ended_count, counts["walks"]):
            break
        prev_ended_count = counts["ended"]
    result_cols = {name: when(col("ended"), col(name)) for name in ("target", "hops")}
    return paths.withColumns(result_cols).drop("ended")


def component_roots(edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for each non-root node, where `root` is its component's minimum.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the edge count, until each component
    is a star. A node's neighbours are reduced by an aggregate, never collected into a list.
    """
    oriented_edges = edges.filter("source <> target").selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    current_edges = materialize_as_parquet(oriented_edges.distinct())
    while True:
        current_edges = materialize_as_parquet(_small_star(_large_star(current_edges)))
        if current_edges.filter("moved").isEmpty():
            return current_edges.selectExpr("high AS node", "low AS root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = aggregate_by_key(
        edges, ["high"], F.min("low").alias("least")
    ).withColumnRenamed("high", "low")
    return edges.join(min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = aggregate_by_key(edges, ["high"], F.min("low").alias("least"))
    updated_edges = edges.join(min_neighbours, "high").selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low <> least AS moved",
    )
    return updated_edges.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
