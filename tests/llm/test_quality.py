from random import Random

import pytest

from showtally.llm import quality, queries
from showtally.llm.definitions import QUALITY_VERDICTS_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, to_multiset, get_executed_plan, run_sql


def test_counts_match_hand_computed_values(spark):
    text = "a b c d\n\n \n \na b c é\U0001f600#\nx\nx\nx\r"
    (row,) = quality.assess_quality(create_documents_df(spark, [(1, text)])).collect()
    assert row[1:6] == (11, 13, 1, 1, 6)


def test_verdicts_match_reference_sql(spark, medium_dir, tmp_path):
    edge_case_dir = write_corpus(
        tmp_path, documents=list(enumerate([*EDGE_CASE_TEXTS, "x y " * 50_000]))
    )
    for data_dir in (medium_dir, edge_case_dir):
        expected = run_sql(QUALITY_VERDICTS_SQL, data_dir)
        assert_same_rows(queries.quality_verdicts(spark, data_dir), expected)


def test_each_rule_flags_only_its_target_defect(spark):
    rng = Random(1)
    repeated_text = generate_text(rng, 15)
    texts = {
        (): f"{repeated_text} {generate_text(rng, 31)[4:].strip()} {repeated_text}",
        ("too_short",): generate_text(rng, 49),
        ("repetitive",): f"{generate_text(rng, 30)} " * 2,
        ("odd_word_length",): f"{generate_text(rng, 60)} {'x' * 900}",
        ("many_symbols",): f"{generate_text(rng, 60)} #######",
        ("few_stop_words",): " ".join(word for word in words(rng, 90) if len(word) > 3),
        ("shouting",): generate_text(rng, 60).upper(),
        ("duplicate_lines",): "\nmenu\n\nhome\n".join(
            generate_text(rng, 12)[4:] for _ in range(8)
        ),
        ("short_lines",): "\n".join(words(rng, 60)),
    }
    docs = create_documents_df(spark, list(enumerate(texts.values())))
    assert set(
        to_multiset(quality.assess_quality(docs), "doc_id", "failed_rules")
    ) == set(enumerate(texts))
    assert set(to_multiset(quality.drop_low_quality(docs), "doc_id")) == {(0,)}


def test_quality_rules_are_configurable(spark):
    docs = create_documents_df(spark, [(1, "ja ja nej"), (2, "the the the")])
    rules = [quality.QualityRule("foreign", "stop_word_ratio", at_least=0.5)]
    assert set(
        to_multiset(quality.drop_low_quality(docs, rules, {"ja"}), "doc_id")
    ) == {(1,)}
    assert quality.drop_low_quality(docs, []).count() == 2
    with pytest.raises(ValueError, match="unknown measure"):
        quality.QualityRule("typo", "n_wrods")


def test_verdicts_match_labels_for_documents_meeting_min_length(spark, medium_dir):
    labels = queries.read_table(spark, medium_dir, "labels")
    labeled_verdicts = queries.quality_verdicts(spark, medium_dir).join(
        labels, "doc_id"
    )
    assert set(
        to_multiset(labeled_verdicts.filter("n_words >= 50"), "quality", "kept")
    ) == {(0, False), (1, True)}


def test_plan_is_single_projection_that_splits_each_text_once(spark, small_dir):
    docs = queries.read_table(spark, small_dir)
    for df in (quality.assess_quality(docs), quality.drop_low_quality(docs)):
        plan = get_executed_plan(df)
        assert not any(
            node in plan for node in ("Exchange", "Generate", "Python", "Arrow")
        )
        assert plan.split("FileScan")[0].count("regexp_extract_all") <= 2
