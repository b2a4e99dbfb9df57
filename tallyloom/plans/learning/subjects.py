"""Subject rankings.

Logs and ratings are each aggregated to one row per subject before they are joined. This prevents
join fan-out from inflating the metrics and keeps popular subjects from skewing the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.labels import LabeledBins
from tallyloom.functions.numeric import safe_divide
from tallyloom.operators.joins import count_matches_on_either
from tallyloom.operators.ranking import number_catalog_rows, top_n
from tallyloom.sources.workspace import materialize

HOT_RATING_THRESHOLD = 4
HEAT_PER_LEARNER = 100
DEFAULT_SUBJECT_RATING = 4.5

# The platform's two schemes for binning ratings into bands.
RATING_SCHEMES = {
    "whole": LabeledBins(
        {"高分(4.0-5.0)": 4, "中分(3.0-4.0)": 3, "低分(2.0-3.0)": 2}, "极低(<2.0)"
    ),
    "half": LabeledBins(
        {"优秀(4.5-5.0)": 4.5, "良好(3.5-4.5)": 3.5, "一般(2.5-3.5)": 2.5}, "较差(<2.5)"
    ),
}


def compute_study_stats(logs: DataFrame) -> DataFrame:
    """Compute the log count, distinct learner count and total downloads per ``subject_id``."""
    return logs.groupBy("subject_id").agg(
        F.count("*").alias("study_count"),
        F.count_distinct("creator").alias("learner_count"),
        F.sum("download_count").alias("total_downloads"),
    )


def compute_rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute row and distinct rater counts, and the rating count, sum and mean per ``subject_id``."""
    return ratings.groupBy("subject_id").agg(
        F.count("*").alias("rating_rows"),
        F.count_distinct("user_id").alias("rater_count"),
        F.count("rating").alias("rating_count"),
        F.sum("rating").alias("total_rating"),
        F.avg("rating").alias("mean_rating"),
    )


def rank_by_engagement(subjects: DataFrame, logs: DataFrame) -> DataFrame:
    """Rank all subjects, including those without logs, by a weighted sum of learners and downloads."""
    heat_score = F.col("learner_count") * HEAT_PER_LEARNER + F.col("total_downloads")
    scored = (
        subjects.select("subject_id", "subject_name")
        .join(compute_study_stats(logs), "subject_id", "left")
        .fillna(0)
        .withColumn("heat_score", heat_score)
    )
    return number_catalog_rows(scored, subjects, [F.desc("heat_score"), "subject_id"])


def build_leaderboard(
    subjects: DataFrame, logs: DataFrame, ratings: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` subjects by learner count, with their creator, status and rating stats."""
    with_study_stats = subjects.join(compute_study_stats(logs), "subject_id", "left")
    leaderboard = with_study_stats.join(
        compute_rating_stats(ratings), "subject_id", "left"
    ).select(
        "subject_id",
        "subject_name",
        "creator",
        "status",
        F.zeroifnull("learner_count").alias("learner_count"),
        F.zeroifnull(F.round("mean_rating", 2)).alias("avg_rating"),
        F.zeroifnull("total_rating").alias("total_rating"),
    )
    order_by = [F.desc("learner_count"), F.desc("avg_rating"), "subject_id"]
    return top_n(leaderboard, n, order_by).select("position", *leaderboard.columns)


def rank_by_rating(subjects: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rank rated subjects by mean rating and, separately, by popularity (rating rows times mean)."""
    popularity = safe_divide(
        F.col("rating_rows") * F.col("total_rating"), "rating_count", 2
    )
    rated = subjects.join(compute_rating_stats(ratings), "subject_id").select(
        "subject_id",
        "subject_name",
        F.col("rater_count").alias("learner_count"),
        "rating_count",
        F.round("mean_rating", 1).alias("avg_rating"),
        popularity.alias("popularity"),
        F.coalesce(F.col("mean_rating") >= HOT_RATING_THRESHOLD, F.lit(False)).alias(
            "is_hot"
        ),
    )
    rating_order = [
        F.desc_nulls_last("avg_rating"),
        F.desc("learner_count"),
        "subject_id",
    ]
    popularity_order = [F.desc_nulls_last("popularity"), "subject_id"]
    ranked = number_catalog_rows(rated, subjects, rating_order, "rating_position")
    return number_catalog_rows(
        ranked, subjects, popularity_order, "popularity_position"
    )


def match_studies_by_id_or_name(
    subjects: DataFrame, logs: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Count the logs that match each subject by id or name, and add the subject's rating stats."""
    join_keys = ("subject_id", "subject_name")
    pair_counts = materialize(logs.groupBy(*join_keys).agg(F.count("*").alias("n")))
    study_counts = count_matches_on_either(
        subjects.select(*join_keys), pair_counts, *join_keys, "study_count"
    )
    return study_counts.join(
        compute_rating_stats(ratings), "subject_id", "left"
    ).select(
        *study_counts.columns,
        F.zeroifnull("rating_count").alias("rating_count"),
        F.zeroifnull("total_rating").alias("total_rating"),
        F.coalesce("mean_rating", F.lit(DEFAULT_SUBJECT_RATING)).alias("avg_rating"),
    )


def count_ratings_by_band(ratings: DataFrame) -> DataFrame:
    """Count the ratings in each band of each scheme."""
    band_cols = {scheme: bins.of("rating") for scheme, bins in RATING_SCHEMES.items()}
    return (
        ratings.withColumns(band_cols)
        .unpivot([], list(RATING_SCHEMES), "scheme", "band")
        .groupBy("scheme", "band")
        .agg(F.count("*").alias("n"))
    )
