"""Media code queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from showtally.plans.codes import links
from showtally.sources.tables import Tables


def redirect_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every redirect to its final code, exposing chains and cycles."""
    return links.compute_redirect_closure(Tables(spark, data_dir)["code_redirect"])


def code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes that are transitively connected by redirects or shared titles."""
    tables = Tables(spark, data_dir)
    return links.find_code_families(tables["code_redirect"], tables["content_meta"])
