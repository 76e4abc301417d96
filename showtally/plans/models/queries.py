"""Model queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from showtally.plans.audience.overlap import Audiences
from showtally.plans.audience.queries import (
    WINDOW,
    demographic_shares,
    load_titled_plays,
)
from showtally.plans.audience.report import SHARE_FLOOR
from showtally.plans.audience.window import ReportWindow
from showtally.plans.models import forecast, titles, viewers
from showtally.sources.tables import Tables


def viewer_gender_model(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Predict each viewer's probability of being female from their viewing habits."""
    tables = Tables(spark, data_dir)
    plays = load_titled_plays(tables, window)
    return viewers.predict_gender(plays, tables["user_profile"], tables["content_meta"])


def viewer_age_model(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Predict each viewer's age from their viewing habits."""
    tables = Tables(spark, data_dir)
    plays = load_titled_plays(tables, window)
    return viewers.predict_age(
        plays, tables["user_profile"], tables["content_meta"], window.as_of
    )


def title_audience_clusters(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Group the reportable titles into six clusters by audience demographics."""
    return titles.cluster_audiences(demographic_shares(spark, data_dir, window))


def upcoming_audience_model(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Predict the female audience share of every title, including unmeasured ones."""
    shares = demographic_shares(spark, data_dir, window)
    return titles.predict_female_share(shares, Tables(spark, data_dir)["content_meta"])


def similar_titles_model(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Find five similar titles for each title, as substitutes in an advertising plan."""
    plays = load_titled_plays(Tables(spark, data_dir), window)
    return titles.find_similar_titles(Audiences.of(plays, SHARE_FLOOR))


def daily_viewers_forecast(
    spark: SparkSession, data_dir: str, window: ReportWindow = WINDOW
) -> DataFrame:
    """Forecast daily viewers for the week ending on the as-of date, using all earlier history."""
    plays = load_titled_plays(Tables(spark, data_dir), None)
    return forecast.forecast_daily_viewers(
        plays, window.shifted(-forecast.DAYS_PER_WEEK), SHARE_FLOOR
    )
