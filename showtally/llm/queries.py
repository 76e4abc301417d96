"""Queries that run each corpus operator with production settings on tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrays_overlap, col, lit, sha2

from showtally.llm import encoding, language, quality, toxicity
from showtally.llm.bpe import Vocabulary, tokenizer_file
from showtally.llm.decontamination import flag_contaminated
from showtally.llm.documents import in_fold
from showtally.llm.jaccard import find_near_duplicate_groups
from showtally.llm.language_model import score_documents
from showtally.llm.lines import drop_duplicate_lines
from showtally.llm.token_counts import count_tokens

COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "word_bpe_49k.json"
CONTEXT_TOKENS = 512
TOXICITY_THRESHOLD = 0.7


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `conversations` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, with flags for failing a base rule and passing all rules."""
    base_rules = lit([rule.name for rule in quality.BASE_RULES])
    quality_df = quality.assess_quality(read_table(spark, data_dir))
    quality_df = quality_df.withColumn(
        "base_failed", arrays_overlap("failed_rules", base_rules)
    )
    leading_cols = ["doc_id", *quality.COUNTS[:5], "base_failed", "kept"]
    return quality_df.select(
        *leading_cols,
        *(name for name in quality_df.columns if name not in leading_cols),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` third from training."""
    docs_df = read_table(spark, data_dir)
    held_out = in_fold(3, 1)
    predictions_df = language.identify_language(
        docs_df, language.train(docs_df.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), *predictions_df.columns[1:]
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    vocabulary = Vocabulary(tokenizer_file(COUNTING_VOCABULARY, tokenizer_dir))
    counts_df = count_tokens(read_table(spark, data_dir), vocabulary)
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard threshold 0.75 on 5-word shingles."""
    return find_near_duplicate_groups(read_table(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and count the lines removed per document."""
    docs_df = read_table(spark, data_dir).select("doc_id", "text")
    return drop_duplicate_lines(docs_df, count_as="n_removed_lines")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination, with the match count and highest-containment item."""
    docs_df = read_table(spark, data_dir)
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(docs_df, benchmark_df).selectExpr(
        "doc_id",
        "contaminated",
        "size(matches) AS n_items",
        "coalesce(get(matches, 0).containment, 0) AS containment",
        "get(matches, 0).item_id AS best_item",
    )


def encoding_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    docs_df = read_table(spark, data_dir)
    vocabulary = Vocabulary(tokenizer_file(ENCODING_VOCABULARY, tokenizer_dir))
    encoded_df = encoding.round_trip(
        docs_df, vocabulary, encoding.compile_lexicon(docs_df, vocabulary)
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the `held_out` third of labels from training."""
    docs_df = read_table(spark, data_dir)
    held_out = in_fold(3, 1)
    model = toxicity.train(
        docs_df, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored_df = toxicity.score(docs_df, model)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    detail_cols = scored_df.columns[2:]
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *detail_cols
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model.

    The `held_out` seventh of the documents is excluded from training.
    """
    held_out = in_fold(7, 2)
    scored_df = score_documents(read_table(spark, data_dir), training=~held_out)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), *scored_df.columns[1:]
    )
