"""Resolve redirect chains and group media codes into families (connected components)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode

from showtally.operators.graph import component_roots, resolve_terminal_nodes
from showtally.operators.joins import aggregate_by_key
from showtally.plans.audience.titles import get_code_titles, is_work


def _build_redirect_edges(redirects: DataFrame) -> DataFrame:
    return redirects.selectExpr(
        "media_code_from AS source", "media_code_to AS target"
    ).dropna()


def compute_redirect_closure(redirects: DataFrame) -> DataFrame:
    """Resolve each redirected code to its final code, following the minimum target at each hop."""
    next_hops = (
        _build_redirect_edges(redirects)
        .distinct()
        .groupBy("source")
        .agg(F.min("target").alias("target"), count("*").alias("target_count"))
    )
    return resolve_terminal_nodes(next_hops).selectExpr(
        "source AS media_code_from",
        "target_count",
        "target AS final_code",
        "int(hops) AS hops",
        "target IS NULL AS endless",
    )


def find_code_families(redirects: DataFrame, content: DataFrame) -> DataFrame:
    """Assign each code a `family`: the minimum code connected by redirects or shared titles."""
    code_titles = get_code_titles(content)
    # Link each code to its title's minimum code to connect them without generating all pairs.
    min_codes = aggregate_by_key(code_titles, ["title"], F.min("code").alias("target"))
    title_edges = code_titles.join(min_codes, "title").selectExpr(
        "code AS source", "target"
    )
    roots = component_roots(_build_redirect_edges(redirects).union(title_edges))

    codes = (
        redirects.select(
            explode(array("media_code_from", "media_code_to")).alias("node")
        )
        .union(content.filter(is_work()).select("media_code"))
        .dropna()
        .distinct()
    )
    family_sizes = aggregate_by_key(
        roots, ["root"], (count("*") + 1).alias("family_size")
    )
    return (
        codes.join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .join(family_sizes, "root", "left")
        .fillna(1, "family_size")
        .selectExpr("node AS media_code", "root AS family", "family_size")
    )
