"""Trends, searches, lookups and summary metrics for the learning platform."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numeric import safe_divide
from tallyloom.functions.text import contains_keyword, null_to_empty
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ranking import paginate
from tallyloom.operators.reshape import union_all
from tallyloom.sources.workspace import materialize

SEARCH_FIELDS = ("title", "subject_name", "summary", "creator")


def compute_daily_trend(logs: DataFrame) -> DataFrame:
    """Aggregate study count and duration by day, omitting days without logs."""
    return (
        logs.filter(F.isnotnull("create_time"))
        .groupBy(F.col("create_time").cast("date").alias("study_date"))
        .agg(
            F.count("*").alias("study_count"),
            F.zeroifnull(F.sum("duration")).alias("total_duration"),
            F.zeroifnull(F.avg("duration")).alias("avg_duration"),
        )
    )


def search_logs(
    logs: DataFrame,
    keyword: str,
    page: int,
    page_size: int,
    fields: Sequence[str] = SEARCH_FIELDS,
) -> DataFrame:
    """Return one page of logs that contain ``keyword`` in any of ``fields``, newest first."""
    has_keyword = reduce(
        operator.or_, (contains_keyword(field, keyword) for field in fields)
    )
    matches = logs.filter(has_keyword).select(
        "study_id", "title", "subject_name", "creator"
    )
    page_rows = paginate(materialize(matches), [F.desc("study_id")], page, page_size)
    return page_rows.select("position", *matches.columns, "total_matches")


def search_users(users: DataFrame, name: str, page: int, page_size: int) -> DataFrame:
    """Return one page of users whose real name contains ``name`` (all if empty), newest first."""
    matches = users.filter(contains_keyword("real_name", name)) if name else users
    page_rows = paginate(matches, [F.desc("user_id")], page, page_size)
    return page_rows.select("position", *users.columns, "total_matches")


def with_category(logs: DataFrame, subjects: DataFrame) -> DataFrame:
    """Look up each log's subject and category by name, using the latest subject for duplicate names."""
    latest_by_name = subjects.groupBy("subject_name").agg(
        F.max("subject_id").alias("matched_subject_id"),
        F.max_by("category", "subject_id").alias("category"),
    )
    joined = lookup_join(
        logs.select("study_id", "subject_name"), latest_by_name, "subject_name", "left"
    )
    return joined.select(
        "study_id", "matched_subject_id", null_to_empty("category").alias("category")
    )


def build_overview(
    users: DataFrame, subjects: DataFrame, logs: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return platform totals and breakdowns as rows of ``metric``, ``label`` and ``amount``."""
    tables = {"users": users, "subjects": subjects, "ratings": ratings}
    totals = (
        logs.agg(
            F.count("*").alias("studies"),
            F.zeroifnull(F.sum("duration")).alias("total_duration"),
            F.zeroifnull(F.avg("duration")).alias("avg_duration"),
        )
        .withColumns(
            {name: table.agg(F.count("*")).scalar() for name, table in tables.items()}
        )
        .withColumn(
            "studies_per_user", F.zeroifnull(safe_divide("studies", "users", 1))
        )
    )

    def count_by(df: DataFrame, column: str, metric: str) -> DataFrame:
        grouped = df.groupBy(F.col(column).alias("label"))
        return grouped.agg(F.lit(metric).alias("metric"), F.count("*").alias("amount"))

    metrics = [
        totals.unpivot([], totals.columns, "metric", "amount"),
        count_by(users, "user_type", "users_by_type"),
        count_by(subjects, "status", "subjects_by_status"),
    ]
    return union_all(metrics).select("metric", "label", "amount")
