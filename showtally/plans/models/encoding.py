"""Target encoding of high-cardinality traits, such as titles or names, into numeric features.

A trait's *effect* is the mean target of its labelled subjects minus the global mean, shrunk
towards 0 for rare traits. Effects are computed in one aggregation and kept in a distributed
table, so no model needs a weight for each of the catalog's millions of values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    pmod,
    sqrt,
    try_divide,
    when,
)

from showtally.operators.lineage import materialize_as_parquet

TRAIN = "train"
TEST = "test"
HOLD_OUT_EVERY = 5


def role(label: Column | str, split_key: Column | str, unlabelled_role: str) -> Column:
    """Assign every fifth labelled subject by `split_key` to 'test' and the others to 'train'."""
    is_holdout = pmod(split_key, lit(HOLD_OUT_EVERY)) == 0
    return when(isnull(label), unlabelled_role).when(is_holdout, TEST).otherwise(TRAIN)


def training_value(value: Column) -> Column:
    """Return the value for training subjects and null otherwise, to prevent target leakage."""
    return when(col("role") == TRAIN, value.cast("double"))


def target_encode_traits(
    traits: DataFrame,
    subject_col: str,
    kinds: Sequence[str],
    global_mean: float | None,
    smoothing: float,
) -> DataFrame:
    """Compute one target-encoded score per subject and trait kind.

    `traits` has one row per occurrence of a `trait` of some `kind` for a subject, with the
    subject's training `target` or null. `global_mean` is the mean target of the training subjects.

    The encoding is leave-one-out: a row's own target is excluded from its effect. Otherwise rare
    traits would leak the label, and the final model would overfit to them.
    """
    trait_stats = materialize_as_parquet(
        traits.groupBy("kind", "trait").agg(
            F.sum("target").alias("total"), count("target").alias("known")
        )
    )
    loo_count = expr("known - int(target IS NOT NULL)")
    loo_sum = expr("coalesce(total, 0) - coalesce(target, 0)")
    effect = (loo_sum - loo_count * (global_mean or 0.0)) / (loo_count + smoothing)

    def aggregate_effects(kind: str) -> Column:
        # Divide the sum by sqrt(n): more traits add evidence, but they are correlated.
        kind_effect = when(col("kind") == kind, col("effect"))
        return try_divide(F.sum(kind_effect), sqrt(count(kind_effect))).alias(
            f"{kind}_score"
        )

    encoded_traits = traits.join(trait_stats, ["kind", "trait"]).withColumn(
        "effect", effect
    )
    return encoded_traits.groupBy(subject_col).agg(*map(aggregate_effects, kinds))


def with_features(
    subjects: DataFrame, scores: DataFrame, subject_col: str
) -> DataFrame:
    """Add the `target_encode_traits` scores as a `features` array, using 0 for a missing kind."""
    feature_values = [
        coalesce(name, lit(0.0)) for name in scores.columns if name != subject_col
    ]
    features = array(*feature_values).alias("features")
    return subjects.join(scores, subject_col, "left").select(
        *subjects.columns, features
    )
