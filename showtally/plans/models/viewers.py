"""Predict a viewer's gender and age from what they watch and when.

Profiles supply only the labels. The features are the titles, genres and hours of a user's views.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_or, col, count, explode, lit, sequence, when

from showtally.functions.bits import bit_mask, has_bit
from showtally.functions.demographics import age_years
from showtally.operators.lineage import materialize, materialize_with_metrics
from showtally.plans.audience.profiles import GENDERS
from showtally.plans.audience.titles import get_titled_works
from showtally.plans.models.encoding import (
    role,
    training_value,
    target_encode_traits,
    with_features,
)
from showtally.plans.models.fitting import predict_amount, predict_probability

YOUNGEST, OLDEST = 1, 99
# Smoothing: the effect of a trait is halved at this many labelled viewers.
SHRINKAGE = 10.0


def _get_consistent_profile_values(profiles: DataFrame, column: str) -> DataFrame:
    """Return each user's `column` value, or null if it is missing or differs in any of their rows."""
    is_consistent = (count(column) == count("*")) & (F.min(column) == F.max(column))
    return profiles.groupBy("user_no").agg(
        when(is_consistent, F.min(column)).alias(column)
    )


def _build_viewer_features(
    plays: DataFrame,
    content: DataFrame,
    labels: DataFrame,
    label_col: str,
    target: Column,
) -> DataFrame:
    """Build the label, `role`, training `target` and `features` for every user with a play."""
    viewers = materialize(
        plays.groupBy("user_no", "title")
        .agg(bit_or(bit_mask(col("local_hour"))).alias("hours"))
        .join(labels, "user_no", "left")
        .withColumn("role", role(label_col, "user_no", "unknown"))
        .withColumn("target", training_value(target))
    )
    users, train_metrics = materialize_with_metrics(
        viewers.groupBy("user_no", label_col, "role", "target").agg(
            bit_or("hours").alias("hours")
        ),
        mean=avg("target"),
    )
    title_traits = (
        get_titled_works(content)
        .selectExpr(
            "title",
            "stack(2, 'title', title, 'genre', nvl(genre, '')) AS (kind, trait)",
        )
        .distinct()
    )
    content_traits = viewers.join(title_traits, "title").select(
        "user_no", "target", "kind", "trait"
    )
    hour_traits = (
        users.withColumn("hour", explode(sequence(lit(0), lit(23))))
        .filter(has_bit("hours", col("hour")))
        .selectExpr("user_no", "target", "'hour'", "string(hour)")
    )
    kinds = ("title", "genre", "hour")
    encodings = target_encode_traits(
        content_traits.union(hour_traits),
        "user_no",
        kinds,
        train_metrics["mean"],
        SHRINKAGE,
    )
    return with_features(users, encodings, "user_no")


def predict_gender(
    plays: DataFrame, profiles: DataFrame, content: DataFrame
) -> DataFrame:
    """Return each viewer's known gender as `label`, their `role`, and the predicted `p_female`."""
    labels = _get_consistent_profile_values(profiles, "gender").filter(
        col("gender").isin(*GENDERS)
    )
    labels = labels.withColumnRenamed("gender", "label")
    users = _build_viewer_features(plays, content, labels, "label", col("label") == "F")
    predictions = predict_probability(users)
    return predictions.selectExpr("user_no", "label", "role", "prediction AS p_female")


def predict_age(
    plays: DataFrame, profiles: DataFrame, content: DataFrame, as_of: date
) -> DataFrame:
    """Return each viewer's `age` on `as_of` (if known and valid), `role` and `predicted_age`."""
    ages = _get_consistent_profile_values(profiles, "birth").select(
        "user_no", age_years("birth", lit(as_of)).alias("age")
    )
    labels = ages.filter(col("age").between(YOUNGEST, OLDEST))
    users = _build_viewer_features(plays, content, labels, "age", col("age"))
    predictions = predict_amount(users, YOUNGEST, OLDEST)
    return predictions.selectExpr(
        "user_no", "age", "role", "prediction AS predicted_age"
    )
