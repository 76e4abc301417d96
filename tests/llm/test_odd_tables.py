"""Test that every query handles empty tables, nulls and duplicate rows."""

from collections import Counter
from random import Random

import pytest

from showtally.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

parametrize_queries = pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.predicted_languages,
        queries.token_counts,
        queries.near_duplicate_groups,
        queries.deduplicated_lines,
        queries.contaminated_documents,
        queries.encoding_digests,
        queries.toxicity_scores,
        queries.language_model_scores,
    ],
)


@parametrize_queries
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@parametrize_queries
def test_null_texts_return_one_row_per_document(spark, tmp_path, query):
    null_text_rows = [(1, None), (2, None)]
    corpus_dir = write_corpus(
        tmp_path, documents=null_text_rows, labels=[(1, 1)], benchmark=null_text_rows
    )
    assert sorted(row.doc_id for row in query(spark, corpus_dir).collect()) == [1, 2]


@parametrize_queries
def test_edge_cases_and_conflicting_columns_return_one_row_per_document(
    spark, tmp_path, query
):
    texts = [*EDGE_CASE_TEXTS, generate_text(Random(19), 150_000)]
    rows = [
        (doc_id, text, [None, "en", ""][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    rows += [(None, "no id", "en"), (None, None), (3, "another text"), rows[4]]
    corpus_dir = write_corpus(tmp_path, labels=[(3, 1), (3, 1), (4, None), (None, 0)])
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).coalesce(2)
    docs_df.write.mode("overwrite").parquet(f"{corpus_dir}/documents.parquet")
    expected = set(rows) if query is queries.deduplicated_lines else rows
    actual = query(spark, corpus_dir).collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in expected)
