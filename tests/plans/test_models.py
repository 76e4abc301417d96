"""Tests that evaluate models on held-out data against naive baselines."""

import numpy as np
import pytest
from pyspark.sql.functions import date_sub, explode, expr, lit, sequence

from showtally.plans.audience.overlap import Audiences
from showtally.plans.audience.queries import WINDOW, load_titled_plays
from showtally.plans.audience.report import SHARE_COLUMNS
from showtally.plans.definitions import get_definition_sql
from showtally.plans.models import forecast, queries, titles, viewers
from showtally.sources.tables import Tables
from tests.support import to_multiset, create_df, run_sql

OUTPUT_RANGES = {
    queries.viewer_gender_model: ("p_female", 0, 1),
    queries.viewer_age_model: ("predicted_age", 1, 99),
    queries.upcoming_audience_model: ("predicted_share", 0, 100),
    queries.title_audience_clusters: ("distance", 0, 400),
    queries.similar_titles_model: ("score", 0, 1),
    queries.daily_viewers_forecast: ("forecast_uv", 0, 100),
}


def _compute_relative_mae(
    predictions, label_column: str, prediction_column: str
) -> float:
    held_out = predictions[predictions.role == "test"]
    baseline_errors = (
        held_out[label_column]
        - predictions[predictions.role == "train"][label_column].mean()
    )
    return (
        held_out[label_column] - held_out[prediction_column]
    ).abs().mean() / baseline_errors.abs().mean()


@pytest.mark.parametrize("query", OUTPUT_RANGES)
def test_models_handle_edge_case_and_empty_inputs(spark, awkward_dir, empty_dir, query):
    column, min_value, max_value = OUTPUT_RANGES[query]
    values = query(spark, awkward_dir).toPandas()[column]
    assert len(values) and values.between(min_value, max_value).all()
    assert query(spark, empty_dir).isEmpty()


def test_gender_is_predicted_for_held_out_viewers(spark, medium_dir):
    predictions = queries.viewer_gender_model(spark, medium_dir).toPandas()
    users = (
        run_sql(get_definition_sql("title_views"), medium_dir)["user_no"]
        .unique()
        .to_pylist()
    )
    assert sorted(predictions.user_no) == sorted(users)
    held_out = predictions[predictions.role == "test"]
    female_scores, male_scores = (
        held_out[held_out.label == label].p_female.to_numpy() for label in "FM"
    )
    assert (female_scores[:, None] > male_scores).mean() > 0.8


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    tables = Tables(spark, small_dir)
    plays = load_titled_plays(tables, WINDOW)

    def predict(profiles) -> dict:
        predictions = viewers.predict_gender(plays, profiles, tables["content_meta"])
        return {row.user_no: row.p_female for row in predictions.collect()}

    profiles = tables["user_profile"]
    relabeled = profiles.withColumn("gender", expr("if(user_no % 5 = 0, 'M', gender)"))
    assert predict(relabeled) == pytest.approx(predict(profiles), abs=1e-6)


def test_age_is_predicted_for_held_out_viewers(spark, medium_dir):
    predictions = queries.viewer_age_model(spark, medium_dir).toPandas()
    assert _compute_relative_mae(predictions, "age", "predicted_age") < 0.8
    assert (predictions.age.isna() == (predictions.role == "unknown")).all()


def test_female_share_is_predicted_for_held_out_titles(spark, medium_dir):
    predictions = queries.upcoming_audience_model(spark, medium_dir).toPandas()
    assert _compute_relative_mae(predictions, "female_share", "predicted_share") < 0.85
    measured_titles = sorted(predictions[predictions.role != "unmeasured"].title)
    assert (
        sorted(predictions[predictions.role == "test"].title) == measured_titles[4::5]
    )


def test_clusters_are_compact_and_numbered_by_size(spark, medium_dir):
    shares = run_sql(get_definition_sql("demographic_shares"), medium_dir).to_pandas()
    clustered = shares.merge(
        queries.title_audience_clusters(spark, medium_dir).toPandas(), how="left"
    )
    points = clustered[list(SHARE_COLUMNS)]
    centroids = points.groupby(clustered.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)

    assert clustered.distance.to_numpy() == pytest.approx(
        distances[clustered.index, clustered.cluster_no]
    )
    assert (distances.argmin(axis=1) == clustered.cluster_no).mean() >= 0.95
    assert (clustered.distance**2).sum() < 0.6 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()
    sizes = np.bincount(clustered.cluster_no).tolist()
    assert len(sizes) == 6 and sizes == sorted(sizes, reverse=True)


def test_fewer_distinct_points_than_clusters(spark):
    schema = ", ".join(["title string", *(f"{name} double" for name in SHARE_COLUMNS)])
    rows = [
        (title, *[share] * 12) for title, share in [("a", 1.0), ("b", 8.0), ("c", 8.0)]
    ]
    clusters = titles.cluster_audiences(create_df(spark, schema, rows))
    assert set(to_multiset(clusters)) == {("a", 1, 0.0), ("b", 0, 0.0), ("c", 0, 0.0)}


def test_similar_titles_exceed_twice_the_mean_pairwise_jaccard(spark, medium_dir):
    pairs = run_sql(get_definition_sql("title_pairs"), medium_dir).to_pandas()
    similar_titles = (
        queries.similar_titles_model(spark, medium_dir)
        .toPandas()
        .merge(pairs, how="left")
    )
    title_count = pairs.title.nunique()
    assert len(similar_titles) == 5 * title_count
    assert similar_titles.jaccard.fillna(0).mean() > 2 * pairs.jaccard.sum() / (
        title_count * (title_count - 1)
    )


def test_title_without_shared_viewers_still_gets_similar_titles(spark):
    plays = create_df(
        spark, "title string, user_no long", [("a", 1), ("b", 2), ("c", 2)]
    )
    similar_titles = titles.find_similar_titles(Audiences.of(plays, floor=1)).where(
        "title <> 'c'"
    )
    expected = {("a", 1, "b", 0), ("a", 2, "c", 0), ("b", 1, "c", 1), ("b", 2, "a", 0)}
    assert set(to_multiset(similar_titles)) == expected


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, medium_dir):
    result = queries.daily_viewers_forecast(spark, medium_dir).toArrow()
    predictions = result.to_pandas()
    errors = (
        predictions[["forecast_uv", "week_before_uv"]]
        .sub(predictions.actual_uv, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_uv < 0.9 * errors.week_before_uv

    daily = (
        run_sql(get_definition_sql("cumulative_reach"), medium_dir)
        .to_pandas()
        .merge(predictions)
    )
    assert len(daily) and (daily.daily_uv == daily.actual_uv).all()

    history_window = WINDOW.shifted(-7)
    past_plays = load_titled_plays(Tables(spark, medium_dir), None).where(
        "local_date <= '2026-03-08'"
    )
    columns = "title", "local_date", "forecast_uv"
    assert to_multiset(
        forecast.forecast_daily_viewers(past_plays, history_window, 30), *columns
    ) == to_multiset(result, *columns)


def test_forecast_uses_views_before_title_window_but_ignores_old_outliers(spark):
    history_window = WINDOW.shifted(-7)

    def compute_mean_forecast(*earlier_ranges: tuple[int, int, int]) -> float:
        day_ranges = create_df(
            spark, "first int, last int, users int", [(0, 28, 40), *earlier_ranges]
        )
        days = day_ranges.withColumn("back", explode(sequence("first", "last")))
        plays = days.select(
            lit("a").alias("title"),
            date_sub(lit(history_window.as_of), "back").alias("local_date"),
            expr("explode(sequence(1L, users)) AS user_no"),
        )
        return (
            forecast.forecast_daily_viewers(plays, history_window, 30)
            .toPandas()
            .forecast_uv.mean()
        )

    assert compute_mean_forecast() == pytest.approx(40, rel=0.01)
    assert compute_mean_forecast((29, 50, 200)) < 30
    assert compute_mean_forecast((700_000, 700_000, 1)) == pytest.approx(40, rel=0.01)


def test_forecast_keeps_weekly_seasonality_and_ignores_prerelease_days():
    pattern = np.array([100, 100, 100, 300, 100, 100, 100.0])
    steady = np.tile(pattern, 4)
    released_late = np.concatenate([np.zeros(14), pattern, pattern])
    rapid_growth = np.concatenate([np.zeros(25), [1, 1e3, 1e7]])
    forecasts = forecast.forecast_week(
        np.array([steady, released_late, rapid_growth]), np.zeros(7)
    )
    assert forecasts[:2] == pytest.approx(np.array([pattern, pattern]), rel=0.05)
    assert np.isfinite(forecasts).all() and forecasts[2].max() <= 2e7
