"""Recommend highly rated subjects that a user hasn't studied yet.

Subjects are ranked once globally. If a user has studied ``m`` ranked subjects, their top ``n``
unstudied subjects lie within the first ``m + n`` ranks, which avoids a cross join with the catalog.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ranking import collect_list_ordered, number_catalog_rows, top_n
from tallyloom.plans.learning.subjects import HOT_RATING_THRESHOLD, compute_rating_stats

NUM_RECOMMENDATIONS = 5


def rank_by_high_ratings(subjects: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rank all subjects that have high ratings by the mean and count of those ratings."""
    rating_stats = compute_rating_stats(
        ratings.filter(F.col("rating") >= HOT_RATING_THRESHOLD)
    )
    return number_catalog_rows(
        _score_subjects(subjects, rating_stats), subjects, _ranking_order(), "rank"
    )


def get_top_rated_subjects(
    subjects: DataFrame, ratings: DataFrame, n: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the top ``n`` subjects whose overall mean rating is at least ``HOT_RATING_THRESHOLD``."""
    rating_stats = compute_rating_stats(ratings).filter(
        F.col("mean_rating") >= HOT_RATING_THRESHOLD
    )
    return top_n(_score_subjects(subjects, rating_stats), n, _ranking_order(), "rank")


def recommend(
    users: DataFrame,
    logs: DataFrame,
    ranking: DataFrame,
    hot_subjects: DataFrame,
    n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend up to ``n`` subjects per user: the top unstudied ones, padded from ``hot_subjects``."""
    studies = logs.select(F.col("creator").alias("username"), "subject_id")
    studied_by_user = (
        lookup_join(studies, ranking.select("subject_id", "rank"), "subject_id")
        .groupBy("username")
        .agg(F.collect_set("rank").alias("studied_ranks"))
    )
    studied_ranks = F.coalesce("studied_ranks", F.array())
    unstudied_ranks = F.slice(
        F.array_except(F.sequence(F.lit(1), F.size(studied_ranks) + n), studied_ranks),
        1,
        n,
    )
    candidates = users.join(studied_by_user, "username", "left").select(
        "username", "user_id", F.explode(unstudied_ranks).alias("rank")
    )
    personal_entry = F.when(
        F.isnotnull("subject_id"), _recommendation_struct("personal")
    )
    candidate_lists = (
        lookup_join(candidates, ranking, "rank", "left")
        .groupBy("username", "user_id")
        .agg(
            F.array_compact(collect_list_ordered(personal_entry, "rank")).alias(
                "personal"
            )
        )
        .withColumn(
            "hot",
            hot_subjects.agg(
                collect_list_ordered(_recommendation_struct("hot"), "rank")
            ).scalar(),
        )
    )
    fallbacks = F.filter(
        "hot",
        lambda entry: ~F.array_contains("personal.subject_name", entry["subject_name"]),
    )
    recommendations = F.posexplode(
        F.slice(F.concat("personal", fallbacks), 1, n)
    ).alias("place", "entry")
    return candidate_lists.select("user_id", recommendations).select(
        "user_id",
        (F.col("place") + 1).alias("position"),
        "entry.subject_id",
        "entry.score",
        "entry.raters",
        "entry.origin",
    )


def _score_subjects(subjects: DataFrame, rating_stats: DataFrame) -> DataFrame:
    return subjects.join(rating_stats, "subject_id").select(
        "subject_id",
        "subject_name",
        F.round("mean_rating", 1).alias("score"),
        F.col("rating_rows").alias("raters"),
    )


def _ranking_order() -> list[Column]:
    return [F.desc("score"), F.desc("raters"), F.asc("subject_id")]


def _recommendation_struct(origin: str) -> Column:
    return F.struct(
        "subject_id", "subject_name", "score", "raters", F.lit(origin).alias("origin")
    )
