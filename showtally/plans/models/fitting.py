"""Fit a linear model on the rows with a non-null `target`, and score all rows with it.

`features` is a short numeric array. Scoring is a plain column expression over the fitted
weights. If the targets are all null or all equal, every row gets a constant prediction instead.
"""

from collections.abc import Callable

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, get, greatest, least, lit

from showtally.operators.lineage import materialize_with_metrics

# Just enough regularization to keep the fit defined when features are constant or collinear.
_L2_REG_PARAM = 1e-3


def predict_probability(df: DataFrame) -> DataFrame:
    """Add a `prediction` column with the probability that `target` is 1."""
    estimator = LogisticRegression(regParam=_L2_REG_PARAM, tol=1e-4)
    return _fit_and_score(df, estimator, lambda score: 1 / (1 + exp(-score)), 0.5)


def predict_amount(df: DataFrame, lower_bound: float, upper_bound: float) -> DataFrame:
    """Add a `prediction` column with the expected `target`, clipped to the given bounds."""
    estimator = LinearRegression(regParam=_L2_REG_PARAM, solver="normal")
    scored = _fit_and_score(
        df, estimator, lambda score: score, (lower_bound + upper_bound) / 2
    )
    clipped_prediction = least(
        greatest("prediction", lit(lower_bound)), lit(upper_bound)
    )
    return scored.withColumn("prediction", clipped_prediction)


def _fit_and_score(
    df: DataFrame,
    estimator: Estimator,
    inverse_link: Callable[[Column], Column],
    default_prediction: float,
) -> DataFrame:
    df, target_range = materialize_with_metrics(
        df, low=F.min("target"), high=F.max("target")
    )
    if target_range["low"] == target_range["high"]:
        constant = (
            default_prediction if target_range["low"] is None else target_range["low"]
        )
        return df.withColumn("prediction", lit(constant))

    training_data = df.filter("target IS NOT NULL").select(
        array_to_vector(col("features")).alias("features"), col("target").alias("label")
    )
    model = estimator.fit(training_data)
    weights = model.coefficients.toArray().tolist()
    terms = [get("features", index) * weight for index, weight in enumerate(weights)]
    return df.withColumn("prediction", inverse_link(sum(terms, lit(model.intercept))))
