"""Forecast each title's daily viewers for the next week.

Each title gets its own Poisson regression with an intercept, a trend and seven weekday effects,
fitted to its full history since its first view. Priors shrink the trend towards zero and the
weekday effects towards the service-wide ones, which stabilizes estimates for titles with few
viewers. Forecasts are capped at twice the title's peak daily count.

Sample weights decay with a three-week half-life. Days with unusually few viewers across the
service are also downweighted: log coverage is poor on those days, so a zero count is weak
evidence. Days with no views, such as those between an outlier timestamp and the real start of the
log, are excluded from the series.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    pandas_udf,
    posexplode,
    sqrt,
    struct,
    when,
)

from showtally.operators import bitmaps
from showtally.operators.lineage import materialize
from showtally.plans.audience.window import ReportWindow

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DAYS_PER_WEEK = 7
# Prior standard deviations on the log scale: intercept, weekly trend, and each weekday effect.
_PRIOR_SPREAD = np.array([10.0, 0.2, *[0.3] * DAYS_PER_WEEK])
_HALF_LIFE_DAYS = 21
# Clamp the trend feature this many weeks back, as an exponential trend does not hold over years.
_TREND_WEEKS = 13
_NEWTON_STEPS = 12
_CELLS_PER_BATCH = 1 << 20


def forecast_week(
    history: np.ndarray,
    weekday_prior: np.ndarray,
    days: np.ndarray | None = None,
    coverage: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Forecast days 0 to 6 for each row of daily counts in `history`.

    `days` holds the columns' negative day offsets in ascending order, ending at -1 by default.
    `weekday_prior[d % 7]` is the prior log effect for day d, and `coverage` weights each day.
    """
    days = np.arange(-history.shape[1], 0) if days is None else days
    all_days = np.append(days, np.arange(DAYS_PER_WEEK))
    trend = np.maximum(all_days / DAYS_PER_WEEK, -_TREND_WEEKS)
    design = np.column_stack(
        [np.ones(len(all_days)), trend, np.eye(DAYS_PER_WEEK)[all_days % DAYS_PER_WEEK]]
    )
    train_design = design[:-DAYS_PER_WEEK]
    is_released = (history * coverage).cumsum(axis=1) >= 0.5
    weights = is_released * coverage * 0.5 ** (-(days + 1) / _HALF_LIFE_DAYS)

    prior = np.tile([0.0, 0.0, *weekday_prior], (len(history), 1))
    prior[:, 0] = np.log(
        ((weights * history).sum(axis=1) + 0.5) / (weights.sum(axis=1) + 0.5)
    )
    precision = _PRIOR_SPREAD**-2
    coefs = prior.copy()
    for _ in range(_NEWTON_STEPS):
        expected = np.exp(coefs @ train_design.T)
        gradient = (weights * (history - expected)) @ train_design - precision * (
            coefs - prior
        )
        hessian = train_design.T @ (
            (weights * expected)[:, :, None] * train_design
        ) + np.diag(precision)
        step = np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0]
        coefs += step / np.maximum(1, np.abs(step).max(axis=1, keepdims=True))

    # Cap the forecast, as an exponential fitted to a few days of steep growth can overshoot.
    upper_bound = 2 * history.max(axis=1, keepdims=True)
    return np.minimum(np.exp(coefs @ design[-DAYS_PER_WEEK:].T), upper_bound)


def forecast_daily_viewers(
    plays: DataFrame, window: ReportWindow, min_viewers: int
) -> DataFrame:
    """Forecast the week after `window` for titles with at least `min_viewers` in that window.

    All `plays` up to the end of the window are training data, regardless of age. Plays in the
    following week only supply `actual_uv`, used with `week_before_uv` to evaluate `forecast_uv`.
    """
    day_offset = datediff("local_date", lit(window.as_of)) - 1
    # Count each in-window play under its own day, and under a null day for the window total.
    in_window = day_offset.between(-window.size, -1)
    day_keys = when(in_window, array(day_offset, lit(None))).otherwise(
        array(day_offset)
    )
    plays_by_day = plays.where(day_offset < DAYS_PER_WEEK).withColumn(
        "day", explode(day_keys)
    )
    viewer_bitmaps = bitmaps.build_bitmaps(plays_by_day, ["title", "day"], "user_no")
    counts = materialize(
        viewer_bitmaps.groupBy("title", "day").agg(bitmaps.member_count().alias("uv"))
    )
    eligible_titles = counts.where(
        col("day").isNull() & (col("uv") >= min_viewers)
    ).select("title")
    series = (
        counts.dropna()
        .join(eligible_titles, "title", "left_semi")
        .groupBy("title")
        .agg(map_from_entries(collect_list(struct("day", "uv"))).alias("daily"))
    )
    days, coverage, weekday_prior = _compute_service_baseline(counts.where("day < 0"))

    @pandas_udf("array<double>")
    def forecast_udf(title_days: pd.Series, title_counts: pd.Series) -> pd.Series:
        forecasts = []
        batch_size = _CELLS_PER_BATCH // len(days) + 1
        for start in range(0, len(title_days), batch_size):
            batch = list(
                zip(
                    title_days[start : start + batch_size],
                    title_counts[start : start + batch_size],
                )
            )
            history = np.zeros((len(batch), len(days)))
            for row, (offsets, uv) in zip(history, batch):
                row[np.searchsorted(days, offsets[offsets < 0])] = uv[offsets < 0]
            forecasts += list(forecast_week(history, weekday_prior, days, coverage))
        return pd.Series(forecasts)

    week_forecast = forecast_udf(map_keys("daily"), map_values("daily"))
    return series.select(
        "*", posexplode(week_forecast).alias("ahead", "forecast_uv")
    ).select(
        "title",
        date_add(lit(window.as_of), col("ahead") + 1).alias("local_date"),
        expr("coalesce(try_element_at(daily, ahead), 0) AS actual_uv"),
        expr(
            f"coalesce(try_element_at(daily, ahead - {DAYS_PER_WEEK}), 0) AS week_before_uv"
        ),
        "forecast_uv",
    )


def _compute_service_baseline(
    history: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the days with views, their coverage weights, and the last week's weekday effects.

    Collects one row per day, so driver memory is bounded by the date range, not the log size.
    """
    # Sum square roots so a single title's release-day spike does not skew the weekday effects.
    by_day = history.groupBy("day").agg((F.sum(sqrt("uv")) ** 2).alias("level"))
    levels = by_day.toArrow().to_pandas().set_index("day")["level"].sort_index()
    log_last_week = np.log(
        levels.reindex(range(-DAYS_PER_WEEK, 0), fill_value=0).to_numpy() + 0.5
    )
    coverage = np.minimum(levels.to_numpy() / (np.exp(log_last_week.mean()) / 4), 1)
    return levels.index.to_numpy(), coverage, log_last_week - log_last_week.mean()
