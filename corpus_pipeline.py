"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input columns, including extra ones. Empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from showtally.llm.bpe import Vocabulary, tokenizer_file
from showtally.llm.decontamination import drop_contaminated
from showtally.llm.documents import unique_column_name
from showtally.llm.encoding import compile_lexicon, round_trip
from showtally.llm.jaccard import drop_near_duplicates
from showtally.llm.lines import drop_duplicate_lines
from showtally.llm.quality import WORD_PATTERN, drop_low_quality
from showtally.llm.queries import ENCODING_VOCABULARY, read_table
from showtally.operators.lineage import scratch_released, materialize_as_parquet
from showtally.session import build_session

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier lines, and drop documents left with no words as a result.

    `n_chars` is recomputed when the text changes. Other rows, such as those without text, pass
    through unchanged, except that rows with the same id and text are deduplicated.
    """
    removed_count_col = unique_column_name(docs, "removed")
    is_changed = col(removed_count_col) > 0
    docs = drop_duplicate_lines(docs, count_as=removed_count_col).filter(
        ~is_changed | col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" in docs.columns:
        n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
        docs = docs.withColumn("n_chars", n_chars)
    return docs.drop(removed_count_col)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, token `ids` and `decoded` text per row. Null text has no ids."""
    vocabulary = Vocabulary(tokenizer_file(ENCODING_VOCABULARY))
    return round_trip(docs, vocabulary, compile_lexicon(docs, vocabulary))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[Stage] = STAGES
) -> DataFrame:
    """Apply the stages to `documents`, materializing each result in shared storage.

    A stage's temporary tables and the previous stage's output are deleted once its own output is
    written, so at most two versions of the corpus are stored at a time and only the last is kept.
    """
    if not stages:
        return read_table(spark, sf_dir)
    *upstream_stages, (_, stage_fn) = stages
    with scratch_released(spark):
        docs = run(spark, sf_dir, upstream_stages)
        return materialize_as_parquet(stage_fn(spark, docs, sf_dir), lasting=True)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)
