from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from showtally.llm.__main__ import main
from showtally.llm.queries import ENCODING_VOCABULARY, read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    vocabulary_and_library,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = Random(20)
    first, second, third, footer, benchmark_text = (
        generate_text(rng, size) for size in (90, 80, 70, 12, 20)
    )
    rewrapped = "\n".join(
        " ".join(first.split()[start : start + 9]) for start in range(0, 90, 9)
    )
    texts = [
        f"{first}\n{footer}",
        f"{footer.title()}!\n{second}",
        f"{first}\n{footer}",
        rewrapped,
        f"{third} {benchmark_text}",
        "buy now " * 40,
        *EDGE_CASE_TEXTS,
    ]
    data_dir = write_corpus(
        tmp_path, documents=list(enumerate(texts)), benchmark=[(0, benchmark_text)]
    )
    _, tokenizer = vocabulary_and_library(ENCODING_VOCABULARY)
    assert dict(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "ids").collect()
    ) == {
        0: tokenizer.encode(texts[0]).ids,
        1: tokenizer.encode(second).ids,
    }


def test_run_deletes_intermediate_tables_and_keeps_input_and_result(spark, tmp_path):
    stage_inputs, existence_checks = [], []

    def any_file_exists(files):
        return any(Path(urlparse(file).path).exists() for file in files)

    def spy_stage(spark, docs, sf_dir):
        stage_inputs.append(docs.inputFiles())
        existence_checks.append(list(map(any_file_exists, stage_inputs[1:])))
        return docs

    data_dir = write_corpus(tmp_path, documents=[(1, "one"), (2, "two")])
    result = corpus_pipeline.run(spark, data_dir, [("watch", spy_stage)] * 4)
    assert existence_checks == [[], [True], [False, True], [False, False, True]]
    assert not any_file_exists(stage_inputs[-1])
    assert to_multiset(result) == to_multiset(read_table(spark, data_dir))


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_clean_documents_and_schema(spark, tmp_path, name):
    clean_rows = [
        (None, generate_text(Random(21), 60)),
        (50, generate_text(Random(22), 60), "en", "web", 1),
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), *clean_rows, (0, None)]
        )
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, write_corpus(tmp_path))
    assert result.dtypes == docs.dtypes
    assert set(to_multiset(result)) >= {
        (*CONFLICTING_COLUMN_NAMES, *row, *[None] * (5 - len(row)))
        for row in clean_rows
    }


def test_dedup_lines_updates_n_chars_and_drops_emptied_documents(spark, tmp_path):
    rows = [
        (1, "a\nb", None, None, 3),
        (2, "b\ncé", None, None, 4),
        (3, "a\n\nb"),
        (4, ""),
    ]
    result = corpus_pipeline.dedup_lines(
        spark, create_documents_df(spark, rows), str(tmp_path)
    )
    assert set(to_multiset(result, "doc_id", "n_chars")) == {(1, 3), (2, 2), (4, None)}


def test_cli_runs_query(spark, tmp_path, capsys):
    data_dir = write_corpus(tmp_path, documents=[(1, "too short")])
    main(["quality_verdicts", "--data", data_dir])
    assert "too_short" in capsys.readouterr().out
