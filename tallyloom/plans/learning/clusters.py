"""K-means clustering of learners by study behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.arrays import array_sum
from tallyloom.ml.encoding import Standardiser
from tallyloom.ml.training import repartition_deterministically
from tallyloom.sources.literals import create_small_table
from tallyloom.sources.workspace import materialize

FEATURE_COLUMNS = ("study_count", "study_days", "subject_count", "study_hours")
MAX_ITERATIONS = 100


def cluster_learners(features: DataFrame, k: int, seed: int) -> DataFrame:
    """Add each learner's k-means cluster and distance to its centroid, in standardised units.

    Learners with identical features are fitted as a single weighted point. Clusters are numbered
    by ascending mean ``study_count``.
    """
    learners = materialize(features.select("user_id", *FEATURE_COLUMNS))
    scaler = Standardiser.fit(learners, FEATURE_COLUMNS)
    if not any(map(scaler.varies, FEATURE_COLUMNS)):
        # Spark's k-means requires at least two distinct points.
        return learners.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})

    scaled_features = F.array(*map(scaler.scaled, FEATURE_COLUMNS))
    weighted_points = (
        learners.groupBy(*FEATURE_COLUMNS)
        .count()
        .withColumn("features", array_to_vector(scaled_features))
    )
    kmeans = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, weightCol="count")
    model = kmeans.fit(
        repartition_deterministically(
            weighted_points, FEATURE_COLUMNS, learners.count()
        )
    )
    sorted_centroids = sorted(
        (centroid.tolist(), prediction)
        for prediction, centroid in enumerate(model.clusterCenters())
    )
    centroids = create_small_table(
        learners.sparkSession,
        [
            (prediction, cluster_id, centroid)
            for cluster_id, (centroid, prediction) in enumerate(sorted_centroids)
        ],
        "prediction int, cluster_id int, centre array<double>",
    )
    squared_diffs = F.zip_with(scaled_features, "centre", lambda x, y: (x - y) ** 2)
    return (
        model.transform(
            learners.withColumn("features", array_to_vector(scaled_features))
        )
        .join(centroids, "prediction")
        .select(
            *learners.columns,
            "cluster_id",
            F.sqrt(array_sum(squared_diffs)).alias("distance")
        )
    )
