"""Query entry points for the learning platform."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.calculations import Calculation, call_registered_udf
from tallyloom.operators.cleaning import clean_records
from tallyloom.plans.learning import (
    activity,
    clusters,
    recommendations,
    studies,
    subjects,
)
from tallyloom.sources.tables import read_table, read_tables

PERSON_FIELDS = ("real_name", "age", "major")
PERSON_DEFAULTS = MappingProxyType({"real_name": "未知姓名", "age": 1, "major": "N/A"})

TIMES_TEN = Calculation(
    on_value=lambda value: value * 10,
    result_type="bigint",
    on_batch=lambda values: pc.multiply(values.cast("int64"), 10),
)


def learner_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and average activity metrics of the four learner segments."""
    return activity.profile_segments(
        *read_tables(spark, data_dir, "platform_users", "study_logs")
    )


def learner_clusters(
    spark: SparkSession, data_dir: str, *, k: int = 4, seed: int = 42
) -> DataFrame:
    """Cluster learners by study behaviour using k-means."""
    users, logs = read_tables(spark, data_dir, "platform_users", "study_logs")
    return clusters.cluster_learners(
        activity.build_learner_features(users, logs), k, seed
    )


def user_volume_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment all users by study record count, including empty segments."""
    return activity.segment_by_study_count(
        *read_tables(spark, data_dir, "platform_users", "study_logs")
    )


def rater_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users by the mean rating they give."""
    return activity.segment_by_mean_rating(
        read_table(spark, data_dir, "subject_ratings")
    )


def top_users_by_duration(
    spark: SparkSession, data_dir: str, *, n: int = 10
) -> DataFrame:
    """Return the top users by study time, with a human-readable duration."""
    users, logs = read_tables(spark, data_dir, "platform_users", "study_logs")
    return activity.get_top_users_by_study_time(users, logs, n)


def studied_rated_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the users who studied a subject with those who rated it."""
    tables = read_tables(
        spark, data_dir, "platform_users", "study_logs", "subject_ratings"
    )
    return activity.compute_study_rating_overlap(*tables)


def subject_heat_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return study volume, distinct learners, downloads and engagement rank per subject."""
    return subjects.rank_by_engagement(
        *read_tables(spark, data_dir, "subjects", "study_logs")
    )


def subject_leaderboard(
    spark: SparkSession, data_dir: str, *, n: int = 15
) -> DataFrame:
    """Return the top subjects by learner count, with owner, status and rating totals."""
    tables = read_tables(spark, data_dir, "subjects", "study_logs", "subject_ratings")
    return subjects.build_leaderboard(*tables, n)


def subject_rating_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rated subjects by mean rating and by popularity, and flag hot subjects."""
    return subjects.rank_by_rating(
        *read_tables(spark, data_dir, "subjects", "subject_ratings")
    )


def subject_hot_list(
    spark: SparkSession, data_dir: str, *, n: int = recommendations.NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the top-rated subjects, the cold-start recommendations for users with no history."""
    return recommendations.get_top_rated_subjects(
        *read_tables(spark, data_dir, "subjects", "subject_ratings"), n
    )


def subject_studies_by_id_or_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match study records to subjects by id or name, and include subject rating metrics."""
    tables = read_tables(spark, data_dir, "subjects", "study_logs", "subject_ratings")
    return subjects.match_studies_by_id_or_name(*tables)


def subject_rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subject ratings per band for the platform's two sets of quality bands."""
    return subjects.count_ratings_by_band(
        read_table(spark, data_dir, "subject_ratings")
    )


def study_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate study record counts and study time per calendar day."""
    return studies.compute_daily_trend(read_table(spark, data_dir, "study_logs"))


def study_keyword_search(
    spark: SparkSession,
    data_dir: str,
    *,
    keyword: str = "mock test",
    page: int = 2,
    page_size: int = 10,
) -> DataFrame:
    """Search study logs by keyword; return one page, newest first, with the total match count."""
    logs = read_table(spark, data_dir, "study_logs")
    return studies.search_logs(logs, keyword, page, page_size)


def platform_user_directory(
    spark: SparkSession,
    data_dir: str,
    *,
    name: str = "",
    page: int = 1,
    page_size: int = 10,
) -> DataFrame:
    """Return a page of users, newest first, with a total count; optionally filter by real name."""
    users = read_table(spark, data_dir, "platform_users")
    return studies.search_users(users, name, page, page_size)


def user_records_clean(
    spark: SparkSession,
    data_dir: str,
    *,
    checked: Sequence[str] = PERSON_FIELDS,
    min_values: int = 2,
    duplicate_key: Sequence[str] = PERSON_FIELDS,
    fill: Mapping[str, object] = PERSON_DEFAULTS,
) -> DataFrame:
    """Drop user records with too many missing values, deduplicate and fill the remaining nulls."""
    columns = dict.fromkeys(["user_id", *checked, *duplicate_key, *fill])
    users = read_table(spark, data_dir, "platform_users").select(*columns)
    return clean_records(users, "user_id", checked, min_values, duplicate_key, fill)


def custom_calculation_apply(
    spark: SparkSession,
    data_dir: str,
    *,
    calculation: Calculation = TIMES_TEN,
    name: str = "custom_calculation",
) -> DataFrame:
    """Apply a UDF to interaction counts: by registered name, directly and in batches."""
    calculation.register(spark, name)
    return read_table(spark, data_dir, "subject_ratings").select(
        "rating_id",
        call_registered_udf(spark, name, "interaction_count").alias("by_name"),
        calculation.apply("interaction_count").alias("by_object"),
        calculation.apply_to_batches("interaction_count").alias("by_batch"),
    )
