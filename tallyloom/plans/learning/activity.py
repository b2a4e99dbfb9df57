"""Per-user study activity metrics and user segmentation."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.labels import LabeledBins
from tallyloom.functions.numeric import safe_divide, round_stable
from tallyloom.functions.text import format_duration
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ranking import top_n
from tallyloom.sources.literals import create_single_column_table
from tallyloom.sources.workspace import materialize

LEARNER_USER_TYPE = "学员"
REVIEW_DAYS = 7
RECENT_DAYS = 30

# Segment names, from the most active users to those who have never studied.
ACTIVE = "活跃用户"
REGULAR = "普通用户"
QUIET = "沉默用户"
NEWCOMER = "新手用户"
STUDY_DAYS_BANDS = LabeledBins({ACTIVE: 15, REGULAR: 5}, lowest=QUIET, inclusive=False)
ACTIVITY_RATIO_BANDS = LabeledBins(
    {ACTIVE: 0.5, REGULAR: 0.2}, lowest=QUIET, inclusive=False
)
STUDY_COUNT_BANDS = LabeledBins(
    {"高活跃学习者": 20, "中等活跃者": 5, "轻度参与者": 1}, lowest="新注册用户"
)
MEAN_RATING_BANDS = LabeledBins({"高活跃": 4, "中等活跃": 3}, lowest="低活跃")


def compute_study_activity(
    users: DataFrame, logs: DataFrame, recent_days: int, as_of: date | None = None
) -> DataFrame:
    """Compute study metrics for every user, filling missing numeric values with zero.

    Logs count as recent from ``recent_days`` before ``as_of`` (default: the latest log date).
    A single pass aggregates them by user, day and subject. Windows run over one row per user and
    day, so their size is bounded by the date range, regardless of how many logs a user has.
    """
    aggregates = {
        "logs": F.count("*"),
        "minutes": F.sum("duration"),
        "timed": F.count("duration"),
    }
    keys = ["creator", F.col("create_time").cast("date").alias("day"), "subject_id"]
    logs = materialize(
        logs.groupBy(*keys).agg(*[aggregates[name].alias(name) for name in aggregates])
    )
    reference_date = F.lit(as_of) if as_of else logs.agg(F.max("day")).scalar()
    user_window = Window.partitionBy("creator").orderBy("day")
    continues_streak = F.datediff("day", F.lag("day").over(user_window)).eqNullSafe(1)
    daily_activity = (
        logs.groupBy("creator", "day")
        .agg(*[F.sum(name).alias(name) for name in aggregates])
        .withColumn(
            "is_recent", F.col("day") >= F.date_sub(reference_date, recent_days)
        )
        .withColumn("streak_start", F.when(~continues_streak, F.col("day")))
        .withColumn(
            "streak", F.datediff("day", F.max("streak_start").over(user_window)) + 1
        )
    )
    user_metrics = daily_activity.groupBy("creator").agg(
        F.sum("logs").alias("study_count"),
        F.sum("minutes").alias("total_duration"),
        F.sum("timed").alias("timed_count"),
        F.count("day").alias("study_days"),
        F.sum(F.when(F.col("is_recent"), F.col("logs"))).alias("recent_count"),
        F.max("streak").cast("bigint").alias("max_consecutive_days"),
        F.max("day").alias("last_study_date"),
    )
    subject_counts = logs.groupBy("creator").agg(
        F.count_distinct("subject_id").alias("subject_count")
    )
    return _join_user_metrics(users, user_metrics.join(subject_counts, "creator"))


def build_learner_features(
    users: DataFrame, logs: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Build behavioural features and assign a segment for each learner."""
    return compute_study_activity(
        _filter_learners(users), logs, REVIEW_DAYS, as_of
    ).select(
        "user_id",
        "study_count",
        (F.col("total_duration") / 60).alias("study_hours"),
        F.zeroifnull(safe_divide("total_duration", "timed_count", 2)).alias(
            "avg_duration"
        ),
        "study_days",
        F.col("recent_count").alias("review_count"),
        "subject_count",
        "max_consecutive_days",
        _assign_segment(STUDY_DAYS_BANDS, F.col("study_days")),
    )


def build_activity_features(
    users: DataFrame, logs: DataFrame, ratings: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Compute recent activity, mean rating and segment for all users, including non-learners."""
    avg_ratings = ratings.groupBy("user_id").agg(
        F.round(F.avg("rating"), 2).alias("avg_rating")
    )
    studies_per_subject = safe_divide(
        "study_count", F.greatest("subject_count", F.lit(1)), 2
    )
    activity_ratio = F.least(
        safe_divide("recent_count", F.lit(RECENT_DAYS), 2), F.lit(1.0)
    )
    activity = compute_study_activity(users, logs, RECENT_DAYS, as_of).join(
        avg_ratings, "user_id", "left"
    )
    return activity.select(
        "user_id",
        "study_count",
        "subject_count",
        studies_per_subject.alias("studies_per_subject"),
        "recent_count",
        activity_ratio.alias("activity_ratio"),
        "total_duration",
        F.zeroifnull("avg_rating").alias("avg_rating"),
        "last_study_date",
        _assign_segment(ACTIVITY_RATIO_BANDS, activity_ratio),
    )


def profile_segments(users: DataFrame, logs: DataFrame) -> DataFrame:
    """Compute the size and average activity metrics of each learner segment."""
    segments = (
        compute_study_activity(_filter_learners(users), logs, REVIEW_DAYS)
        .groupBy(_assign_segment(STUDY_DAYS_BANDS, F.col("study_days")))
        .agg(
            F.count("*").alias("learners"),
            F.avg("study_count").alias("avg_studies"),
            F.avg("subject_count").alias("avg_subjects"),
            F.avg("study_days").alias("avg_days"),
            (F.sum("total_duration") / 60).alias("total_hours"),
        )
    )
    return segments.withColumn(
        "all_learners", _filter_learners(users).agg(F.count("*")).scalar()
    )


def segment_by_study_count(users: DataFrame, logs: DataFrame) -> DataFrame:
    """Segment users by study record count, including empty segments."""
    segment_stats = (
        _compute_study_totals(users, logs)
        .groupBy(STUDY_COUNT_BANDS.of("study_count").alias("segment"))
        .agg(
            F.count("*").alias("user_count"), F.avg("study_count").alias("avg_studies")
        )
    )
    segments = create_single_column_table(
        users.sparkSession, STUDY_COUNT_BANDS.labels, "segment string"
    )
    return segments.join(segment_stats, "segment", "left").fillna(0)


def segment_by_mean_rating(ratings: DataFrame) -> DataFrame:
    """Segment users by the mean rating they give, weighting each user equally."""
    return (
        ratings.groupBy("user_id")
        .agg(F.avg("rating").alias("mean"))
        .groupBy(MEAN_RATING_BANDS.of("mean").alias("segment"))
        .agg(
            F.count("*").alias("user_count"),
            round_stable(F.avg("mean"), 2).alias("avg_rating"),
        )
    )


def get_top_users_by_study_time(users: DataFrame, logs: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` users by total study time."""
    return top_n(
        _compute_study_totals(users, logs), n, [F.desc("total_duration"), "user_id"]
    ).select(
        "position",
        "user_id",
        "username",
        "real_name",
        "study_count",
        "total_duration",
        format_duration("total_duration").alias("duration_text"),
    )


def compute_study_rating_overlap(
    users: DataFrame, logs: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Classify each observed (user, subject) pair as studied, rated or both.

    A single aggregation yields the union, the intersection and both set differences.
    """
    study_counts = (
        logs.filter(F.isnotnull("subject_id"))
        .groupBy(F.col("creator").alias("username"), "subject_id")
        .agg(F.count("*").alias("studied"))
    )
    studied = lookup_join(
        study_counts, users.select("username", "user_id"), "username"
    ).drop("username")
    rated = ratings.select("user_id", "subject_id", F.lit(1).alias("rated"))
    pairs = (
        studied.unionByName(rated, allowMissingColumns=True)
        .groupBy("user_id", "subject_id")
        .agg(F.sum("studied").alias("studied"), F.sum("rated").alias("rated"))
    )
    relation = F.when(F.isnull("rated"), "studied_only").when(
        F.isnull("studied"), "rated_only"
    )
    return pairs.select(
        "user_id",
        "subject_id",
        relation.otherwise("both").alias("relation"),
        (F.zeroifnull("studied") + F.zeroifnull("rated")).alias("occurrences"),
    )


def _filter_learners(users: DataFrame) -> DataFrame:
    return users.filter(F.col("user_type") == LEARNER_USER_TYPE)


def _assign_segment(bands: LabeledBins, metric: Column) -> Column:
    return (
        F.when(F.col("study_count") == 0, NEWCOMER)
        .otherwise(bands.of(metric))
        .alias("segment")
    )


def _compute_study_totals(users: DataFrame, logs: DataFrame) -> DataFrame:
    totals = logs.groupBy("creator").agg(
        F.count("*").alias("study_count"), F.sum("duration").alias("total_duration")
    )
    return _join_user_metrics(users, totals)


def _join_user_metrics(users: DataFrame, creator_metrics: DataFrame) -> DataFrame:
    """Left-join per-creator metrics to users, filling missing numeric values with zero."""
    metrics = creator_metrics.withColumnRenamed("creator", "username")
    return users.join(metrics, "username", "left").fillna(0, metrics.columns)
