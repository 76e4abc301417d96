"""Tests that compare approximate aggregations with exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length

from showtally.plans.audience import estimates, queries, similarity
from showtally.plans.definitions import get_definition_sql
from showtally.plans.ranking.queries import approx_segment_top_titles
from tests.support import to_multiset, create_df, run_sql

parametrize_datasets = pytest.mark.parametrize("folder", ["medium", "awkward"])


def _index_by_key(rows, *columns: str) -> dict:
    """Return a dict of the last column's values, keyed by a tuple of the other columns."""
    return {row[:-1]: row[-1] for row in to_multiset(rows, *columns)}


def _approx(exact: dict):
    return pytest.approx(exact, rel=0.05, abs=2)


@parametrize_datasets
def test_trailing_viewers_from_stored_sketches(spark, folders, folder):
    data_dir = folders[folder]
    exact = run_sql(get_definition_sql("trailing_viewers_backfill"), data_dir)
    estimated = _index_by_key(queries.approx_trailing_viewers(spark, data_dir))
    assert estimated == _approx(_index_by_key(exact, "as_of", "title", "total_uv"))


@parametrize_datasets
def test_catalog_reach(spark, folders, folder):
    data_dir = folders[folder]
    exact = _index_by_key(run_sql(get_definition_sql("catalog_reach"), data_dir))
    assert _index_by_key(queries.approx_catalog_reach(spark, data_dir)) == _approx(
        exact
    )


def test_sketches_stay_small_and_accurate_for_large_audiences(spark):
    daily_users = spark.range(600_000).selectExpr(
        "id % 7 AS day", "id div 2 AS user_no"
    )
    sketches = daily_users.groupBy("day").agg(estimates.user_sketch())
    max_size, user_count = sketches.agg(
        F.max(length("sketch")), estimates.estimated_users()
    ).first()
    assert max_size < 9000 and user_count == pytest.approx(300_000, rel=0.04)


@parametrize_datasets
def test_segment_top_titles(spark, folders, folder):
    data_dir = folders[folder]
    exact = _index_by_key(
        run_sql(get_definition_sql("segment_title_viewers"), data_dir)
    )
    exact_top = run_sql(get_definition_sql("segment_top_titles"), data_dir)
    approx_top = approx_segment_top_titles(spark, data_dir).toArrow()
    by_title = _index_by_key(approx_top, "gender", "age", "title", "approx_uv")
    assert by_title == _approx({key: exact[key] for key in by_title})
    by_rank = _index_by_key(approx_top, "gender", "age", "rank_no", "approx_uv")
    assert by_rank == _approx(
        _index_by_key(exact_top, "gender", "age", "rank_no", "uv")
    )


@parametrize_datasets
def test_viewing_quantiles(spark, folders, folder):
    data_dir = folders[folder]
    hours_by_title = {}
    views = to_multiset(
        run_sql(get_definition_sql("title_views"), data_dir), "title", "user_no"
    )
    for (title, _), count in views.items():
        hours_by_title.setdefault(title, []).append(count)
    rows = queries.approx_viewing_quantiles(spark, data_dir).collect()
    assert {row.title for row in rows} == {
        title for title in hours_by_title if len(hours_by_title[title]) >= 30
    }
    for row in rows:
        values = np.array(hours_by_title[row.title])
        assert row.total_uv == len(values)
        for name, probability in estimates.QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).mean() <= probability + 0.01
            assert (values <= row[name]).mean() >= probability - 0.01


@parametrize_datasets
def test_similar_audiences_have_high_recall_and_accurate_jaccard(
    spark, folders, folder
):
    data_dir = folders[folder]
    exact = _index_by_key(
        run_sql(get_definition_sql("title_pairs"), data_dir),
        "title",
        "other_title",
        "jaccard",
    )
    estimated = _index_by_key(queries.approx_similar_audiences(spark, data_dir))
    assert estimated == pytest.approx(
        {pair: exact[pair] for pair in estimated}, abs=0.045
    )
    expected_pairs = [
        pair for pair in exact if pair[0] < pair[1] and exact[pair] >= 0.15
    ]
    missed_scores = [exact[pair] for pair in expected_pairs if pair not in estimated]
    assert (
        expected_pairs
        and len(missed_scores) <= 0.04 * len(expected_pairs)
        and max(missed_scores, default=0) < 0.3
    )


def test_single_user_watching_every_title_creates_no_candidate_pairs(spark):
    user_no_expr = "if(id % 40 = 0, -1, id) AS user_no"
    plays = spark.range(500 * 40).selectExpr("string(id div 40) AS title", user_no_expr)
    assert similarity.find_candidate_pairs(
        similarity.build_minhash_sketches(plays, 30)
    ).isEmpty()


def test_min_viewer_threshold_is_exact_despite_bin_collisions(spark):
    users = spark.range(59 * 300).selectExpr("id AS user_no", "id % 59 < 30 AS enough")
    plays = users.withColumn("title", expr("concat(enough, user_no div 59)"))
    meets_threshold = similarity.build_minhash_sketches(plays, 30).select(
        col("title").startswith("true")
    )
    assert to_multiset(meets_threshold) == {(True,): 300}


def test_fixed_size_sketches_estimate_jaccard_for_large_audiences(spark):
    user_ranges = [
        ("a", 1, 40_000),
        ("b", 1, 38_000),
        ("c", 30_001, 40_000),
        ("d", 39_700, 90_000),
    ]
    plays = create_df(
        spark, "title string, first long, last long", user_ranges
    ).selectExpr("title", "explode(sequence(first, last)) AS user_no")
    estimated = _index_by_key(similarity.find_similar_audiences(plays, floor=30))
    assert estimated == pytest.approx(
        {("a", "b"): 0.95, ("a", "c"): 0.25, ("b", "c"): 0.2}, abs=0.04
    )
