"""Title models: audience clustering, title similarity and pre-release audience prediction."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    sequence,
    sqrt,
    zip_with,
)

from showtally.functions.text import or_empty
from showtally.operators.lineage import materialize, materialize_with_metrics
from showtally.operators.ordering import number_rows, top_n_per_group
from showtally.operators.overlap import SetOverlaps
from showtally.plans.audience.overlap import Audiences
from showtally.plans.audience.report import SHARE_COLUMNS
from showtally.plans.audience.titles import (
    extract_title_cast,
    title_tags,
    get_titled_works,
)
from showtally.plans.models.encoding import (
    role,
    training_value,
    target_encode_traits,
    with_features,
)
from showtally.plans.models.fitting import predict_amount

NUM_AUDIENCE_CLUSTERS = 6
# Smoothing: the effect of a genre, tag or cast member is halved at this many measured titles.
SHRINKAGE = 2.0


def cluster_audiences(
    shares: DataFrame, num_clusters: int = NUM_AUDIENCE_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Cluster titles with k-means on their twelve demographic shares.

    `cluster_no` is 0 for the largest cluster; `distance` is the Euclidean distance to the centroid.
    """
    points = materialize(shares.select("title", array(*SHARE_COLUMNS).alias("point")))
    # K-means needs at least two clusters and cannot produce more than there are distinct points.
    num_clusters = points.select("point").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return points.selectExpr("title", "0 AS cluster_no", "0D AS distance")
    vectors = points.withColumn("features", array_to_vector(col("point")))
    model = KMeans(k=num_clusters, seed=seed, predictionCol="cluster", tol=0.05).fit(
        vectors
    )
    assignments = model.transform(vectors)

    centroid = array(*[avg(get("point", axis)) for axis in range(len(SHARE_COLUMNS))])
    clusters = (
        assignments.groupBy("cluster")
        .agg(
            centroid.alias("mean"),
            count("*").alias("size"),
            F.min("title").alias("first"),
        )
        .orderBy(desc("size"), "first")
        .take(num_clusters)
    )
    cluster_no = (
        array_position(lit([row.cluster for row in clusters]), col("cluster")) - 1
    )
    assigned_centroid = get(lit([row.mean for row in clusters]), "cluster_no")
    squared_diffs = zip_with(
        "point", assigned_centroid, lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.withColumn("cluster_no", cluster_no.cast("int")).select(
        "title", "cluster_no", distance.alias("distance")
    )


def predict_female_share(shares: DataFrame, content: DataFrame) -> DataFrame:
    """Predict each title's female share (`predicted_share`) from only its genre, tags and cast."""
    first_share, *other_shares = [
        col(name) for name in SHARE_COLUMNS if name.startswith("f")
    ]
    labels = shares.select(
        "title", sum(other_shares, first_share).alias("female_share")
    )
    works = get_titled_works(content)
    titles, train_metrics = materialize_with_metrics(
        works.select("title")
        .distinct()
        .join(number_rows(labels, ["title"]), "title", "left")
        .withColumn("role", role("female_share", "position", "unmeasured"))
        .withColumn("target", training_value(col("female_share"))),
        mean=avg("target"),
    )
    traits = materialize(
        works.select(
            "title", or_empty("genre").alias("trait"), lit("genre").alias("kind")
        )
        .union(title_tags(content).withColumn("kind", lit("tag")))
        .union(extract_title_cast(content).withColumn("kind", lit("cast")))
        .distinct()
        .join(titles.select("title", "target"), "title")
    )
    encodings = target_encode_traits(
        traits, "title", ("genre", "tag", "cast"), train_metrics["mean"], SHRINKAGE
    )
    return predict_amount(with_features(titles, encodings, "title"), 0, 100).selectExpr(
        "title", "role", "female_share", "prediction AS predicted_share"
    )


def find_similar_titles(audiences: Audiences, limit: int = 5) -> DataFrame:
    """Find the `limit` most similar titles per title using item-based collaborative filtering.

    `score` is the cosine similarity of two titles' viewer vectors (Deshpande and Karypis,
    "Item-Based Top-N Recommendation Algorithms", 2004). This avoids the popularity bias of
    ranking by the raw count of shared viewers.
    """
    min_uv = audiences.titles.agg(F.min("total_uv")).first()[0] or 1
    weights = audiences.titles.withColumn("weight", sqrt(min_uv / col("total_uv")))
    neighbours = SetOverlaps(audiences.memberships).top(limit, weights)
    # Titles with no shared viewers tie at 0, so pad short lists with the first titles by name.
    padding_pairs = audiences.titles.select(
        "set_id", explode(sequence(lit(1), lit(limit + 1))), lit(0)
    )
    pairs = (
        neighbours.select("set_id", "other_id", "shared")
        .union(padding_pairs)
        .filter("set_id <> other_id")
        .groupBy("set_id", "other_id")
        .agg(F.max("shared").alias("shared"))
    )
    scored = audiences.with_titles(pairs).selectExpr(
        "title", "other_title", "shared / sqrt(double(total_uv) * other_uv) AS score"
    )
    ranked = top_n_per_group(scored, ["title"], [desc("score"), "other_title"], limit)
    return ranked.select("title", "position", "other_title", "score")
