"""Audience overlap between titles."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from showtally.operators.lineage import materialize, materialize_as_parquet
from showtally.operators.ordering import number_rows
from showtally.operators.overlap import SetOverlaps


@dataclass(frozen=True)
class Audiences:
    """Audiences of the titles that meet a minimum viewer count, keyed by compact surrogate ids.

    `titles` has `set_id`, `title` and `total_uv`. Ids start at 1 and follow title order, so ids
    and titles break ties the same way. `memberships` has `set_id`, `member` and the title's
    `total_uv`.
    """

    titles: DataFrame
    memberships: DataFrame

    @classmethod
    def of(cls, plays: DataFrame, floor: int) -> "Audiences":
        """Build audiences from titled plays, keeping titles with at least `floor` unique viewers."""
        viewers = materialize(plays.selectExpr("title", "user_no AS member").distinct())
        viewer_counts = viewers.groupBy("title").agg(count("*").alias("total_uv"))
        eligible_titles = viewer_counts.filter(col("total_uv") >= floor)
        titles = materialize_as_parquet(
            number_rows(eligible_titles, ["title"], name="set_id")
        )
        return cls(titles, viewers.join(titles, "title").drop("title"))

    def with_titles(self, pairs: DataFrame) -> DataFrame:
        """Add `title`, `total_uv`, `other_title` and `other_uv` to pairs of ids."""
        other_titles = self.titles.selectExpr(
            "set_id AS other_id", "title AS other_title", "total_uv AS other_uv"
        )
        return pairs.join(self.titles, "set_id").join(other_titles, "other_id")


def _jaccard(shared_uv: Column) -> Column:
    return shared_uv / (col("total_uv") + col("other_uv") - shared_uv)


def compute_top_overlaps(audiences: Audiences, limit: int = 10) -> DataFrame:
    """For each title, return the top `limit` other titles by exact shared viewer count."""
    overlaps = SetOverlaps(audiences.memberships)
    pairs = overlaps.top(limit, audiences.titles.withColumn("weight", lit(1)))
    return audiences.with_titles(pairs).select(
        "title",
        "other_title",
        "position",
        col("shared").alias("shared_uv"),
        _jaccard(col("shared")).alias("jaccard"),
    )
