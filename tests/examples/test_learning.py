"""Tests for the learning platform queries, using synthetic data and hand-computed results."""

from datetime import datetime

import pytest

from tallyloom.plans.learning import queries
from tests.support import assert_rows, write_table

USERS = [
    (1, "ann", "甲", None, 20, None, "学员"),
    (2, "bo", "甲", None, 20, None, "学员"),
    (3, "cy", None, None, None, "Art", "老师"),
]
SUBJECTS = [(1, "Maths", "cy", "启用", "A"), (2, "Art"), (3, "Art", None, "启用", "B")]
LOGS = [
    (1, "Mock Test", 1, "Maths", None, None, "ann", datetime(2025, 1, 1), 3, 60),
    (2, "mock test 2", 1, "Art", None, None, "ann", datetime(2025, 1, 2), None, 15),
    (3, "mock  test", 2, None, None, None, "ann", None, 1, None),
    (4, "x", 1, "Law", "MOCK TEST", None, "Ann", datetime(2025, 1, 9), 4, 5),
]
RATINGS = [
    (1, 1, 1, 4.5, 2, "good"),
    (2, 2, 1, 3.5, None, ""),
    (3, 9, 2, None, -1, None),
]


@pytest.fixture
def root(tmp_path):
    write_table(tmp_path, "platform_users", USERS)
    write_table(tmp_path, "subjects", SUBJECTS)
    write_table(tmp_path, "study_logs", LOGS)
    return write_table(tmp_path, "subject_ratings", RATINGS)


def test_user_segments(spark, root):
    assert_rows(
        queries.learner_segment_profile(spark, root),
        ("沉默用户", 1, 3.0, 2.0, 2.0, 1.25, 2),
        ("新手用户", 1, 0.0, 0.0, 0.0, 0.0, 2),
    )
    assert_rows(
        queries.user_volume_segments(spark, root),
        ("高活跃学习者", 0, 0.0),
        ("中等活跃者", 0, 0.0),
        ("轻度参与者", 1, 3.0),
        ("新注册用户", 2, 0.0),
    )
    raters_df = queries.rater_segments(spark, root)
    assert_rows(
        raters_df, ("高活跃", 1, 4.5), ("中等活跃", 1, 3.5), ("低活跃", 1, None)
    )


def test_subject_rankings_and_study_metrics(spark, root):
    assert_rows(
        queries.subject_heat_board(spark, root),
        (1, "Maths", 3, 2, 7, 207, 1),
        (2, "Art", 1, 1, 1, 101, 2),
        (3, "Art", 0, 0, 0, 0, 3),
    )
    assert_rows(
        queries.subject_leaderboard(spark, root),
        (1, 1, "Maths", "cy", "启用", 2, 4.0, 8.0),
        (2, 2, "Art", None, None, 1, 0.0, 0.0),
        (3, 3, "Art", None, "启用", 0, 0.0, 0.0),
    )
    assert_rows(
        queries.subject_studies_by_id_or_name(spark, root),
        (1, "Maths", 3, 2, 8.0, 4.0),
        (2, "Art", 2, 0, 0.0, 4.5),
        (3, "Art", 1, 0, 0.0, 4.5),
    )


def test_user_records(spark, root):
    assert_rows(queries.user_records_clean(spark, root), (1, "甲", 20, "N/A", 2))
    page_df = queries.platform_user_directory(spark, root, name="甲")
    assert_rows(
        page_df.select("position", "user_id", "total_matches"), (1, 2, 2), (2, 1, 2)
    )
