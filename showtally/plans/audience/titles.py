"""Extract titles and their metadata from the content table.

The title string is the report's grouping key, so codes with the same title are merged. Titles
are compared exactly, without trimming, case folding or Unicode normalization.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
)

from showtally.functions.text import or_empty, split_list
from showtally.operators.joins import aggregate_by_key

# Content types that provide a title, and the delimiters for tag and cast name lists.
WORK_TYPES = ("PROGRAM", "MOVIE")
TAG_SEPARATORS = "/#|"
NAME_SEPARATORS = ",|"


def is_work() -> Column:
    """Return a predicate matching content rows that describe a whole program or movie."""
    return col("media_type").isin(*WORK_TYPES)


def get_titled_works(content: DataFrame) -> DataFrame:
    """Return works with a non-null `title`: `program_title`, falling back to `item_title`."""
    titled_content = content.withColumn(
        "title", coalesce("program_title", "item_title")
    )
    return titled_content.filter(is_work() & isnotnull("title"))


def get_code_titles(content: DataFrame) -> DataFrame:
    """Return distinct (`code`, `title`) pairs. A code may map to multiple titles."""
    return (
        get_titled_works(content).selectExpr("media_code AS code", "title").distinct()
    )


def get_title_metadata(content: DataFrame) -> DataFrame:
    """Return distinct (`title`, `genre`, `sub_genres`, `cast_info`) rows; titles may repeat."""
    return get_titled_works(content).select("title", *_metadata_columns()).distinct()


def _metadata_columns() -> list[Column]:
    return [
        col("genre"),
        or_empty("sub_genres").alias("sub_genres"),
        or_empty(array_join("casting", ", ")).alias("cast_info"),
    ]


def title_tags(content: DataFrame) -> DataFrame:
    """Extract distinct (`title`, `tag`) pairs from the delimited `sub_genres` string."""
    tag = explode(split_list("sub_genres", TAG_SEPARATORS)).alias("tag")
    return get_titled_works(content).select("title", tag).distinct()


def explode_cast_names(cast_text: Column | str) -> Column:
    """Explode a delimited cast list into one `person_name` row per name."""
    return explode(split_list(cast_text, NAME_SEPARATORS)).alias("person_name")


def extract_title_cast(content: DataFrame) -> DataFrame:
    """Extract distinct (`title`, `person_name`) pairs."""
    metadata = get_titled_works(content).select("title", *_metadata_columns())
    return metadata.select("title", explode_cast_names("cast_info")).distinct()


def find_title_conflicts(content: DataFrame) -> DataFrame:
    """Find titles with multiple codes, a shared code or multiple metadata variants."""
    works = get_titled_works(content).filter("media_code IS NOT NULL")
    shared_code_flags = aggregate_by_key(
        works, ["media_code"], (F.min("title") != F.max("title")).alias("shared")
    )
    codes = (
        works.select("media_code", "title")
        .distinct()
        .join(shared_code_flags, "media_code")
    )
    variants = get_title_metadata(content).select("title", lit(True).alias("variant"))
    return (
        codes.unionByName(variants, allowMissingColumns=True)
        .groupBy("title")
        .agg(
            count("media_code").alias("code_count"),
            count("variant").alias("variant_count"),
            count_if("shared").alias("shared_codes"),
        )
        .filter("code_count > 1 OR variant_count > 1 OR shared_codes > 0")
    )
