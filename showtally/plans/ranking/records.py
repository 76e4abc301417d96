"""Parse the raw rows of a ranking file into records keyed by slot (gender, age and rank)."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count_distinct, lower, lpad, when

from showtally.functions.cells import leading_int
from showtally.functions.text import (
    decode,
    is_blank,
    join_non_empty,
    default_if_empty,
    or_empty,
)
from showtally.plans.sync.feed import Feed
from showtally.sources.csv_files import CsvLayout
from showtally.sources.schemas import RANKING_COLUMNS, RANKING_FIELDS

# Gender and age codes used in ranking files, mapped to the sites' display labels.
ALL_GENDERS = "MF"
ALL_AGES = ""
GENDER_LABELS = {ALL_GENDERS: "남녀 전체", "M": "남성", "F": "여성"}
AGE_LABELS = {
    ALL_AGES: "전체 연령",
    "10": "10대",
    "20": "20대",
    "30": "30대",
    "40": "40대",
    "50": "50대",
    "60": "60대+",
}
GENRE_SEPARATOR = " · "

SEGMENTS = tuple(product(GENDER_LABELS, AGE_LABELS))
RANKS_PER_SEGMENT = 50


def slot_key(gender: Column, age: Column, rank: Column) -> Column:
    """Build a key such as 'mf-all-01' from a gender code, an age code and a rank."""
    return concat_ws(
        "-",
        when(gender.isin(*GENDER_LABELS), lower(gender)).otherwise("x"),
        default_if_empty(age, "all"),
        when(rank.between(0, 9), lpad(rank, 2, "0")).otherwise(rank.cast("string")),
    )


class RankingFeed(Feed):
    """Feed definition for rankings. A slot's key stays the same when its title changes."""

    name = "ranking"
    rows_table = "ranking_rows"
    target_table = "ranking_target"
    layout = CsvLayout(
        columns=RANKING_COLUMNS,
        required=("gender", "age", "rank", "title", "main_genre"),
        headings={"rank_text": "rank"},
    )
    fields = RANKING_FIELDS
    schema_version = "ranking-v2"
    sticky = ("genre",)
    retired = ("old_content",)

    def entries(self, rows: DataFrame) -> DataFrame:
        gender, age = _segment_codes()
        valid_rows = rows.filter(~is_blank("title") & (col("rank_text") != ""))
        return valid_rows.withColumn("rank_no", leading_int("rank_text")).withColumns(
            {
                "slug": slot_key(gender, age, col("rank_no")),
                "gender": decode(gender, GENDER_LABELS),
                "age": decode(age, AGE_LABELS),
                "genre": join_non_empty(GENRE_SEPARATOR, "main_genre", "sub_genre"),
            }
        )

    def has_known_labels(self) -> Column:
        is_known_gender = col("gender").isin(*GENDER_LABELS.values())
        return is_known_gender & col("age").isin(*AGE_LABELS.values())


RANKING = RankingFeed()


def _segment_codes() -> tuple[Column, Column]:
    return default_if_empty("gender", ALL_GENDERS), or_empty("age")


def count_segments_per_push(rows: DataFrame) -> DataFrame:
    """Count distinct segments per push as `segment_count`, including those in invalid rows."""
    return rows.groupBy("push_id").agg(
        count_distinct(*_segment_codes()).alias("segment_count")
    )
