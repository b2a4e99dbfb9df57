"""Tests for the learning platform's jobs and models."""

from datetime import datetime

import numpy as np
import pytest

from tallyloom.plans.learning import queries
from tallyloom.plans.learning.clusters import FEATURE_COLUMNS
from tallyloom.sources.tables import read_table
from tests.support import as_on_a_cluster, assert_rows, report, rows, write_table


def learner(user_id: int) -> dict:
    return {"user_id": user_id, "username": f"user{user_id}", "user_type": "学员"}


def make_study_record(user_id: int, day: int, subject_id: int = 1) -> dict:
    create_time = datetime(2025, 1, day)
    return {
        "creator": f"user{user_id}",
        "subject_id": subject_id,
        "create_time": create_time,
    }


def test_cleaning_rules_are_configurable(spark, tmp_path):
    users = [
        (3, "c", None, "x", 30),
        (2, "b", None, "x", None),
        (1, "a", None, None, 10),
    ]
    root = write_table(tmp_path, "platform_users", users)
    cleaned_df = queries.user_records_clean(
        spark,
        root,
        checked=["gender"],
        min_values=1,
        duplicate_key=["gender"],
        fill={"age": 0},
    )
    assert rows(cleaned_df) == [(2, "x", 0, 2)]


def test_kmeans_converges_with_low_inertia(spark, data_dir):
    clusters_pdf = queries.learner_clusters(spark, data_dir).toPandas()
    features = clusters_pdf[list(FEATURE_COLUMNS)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(clusters_pdf.cluster_id).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.study_count.is_monotonic_increasing
    assert (distances.argmin(axis=1) == clusters_pdf.cluster_id).all()
    np.testing.assert_allclose(clusters_pdf.distance, distances.min(axis=1), atol=1e-6)
    assert (clusters_pdf.distance**2).sum() < (scaled_features**2).to_numpy().sum() / 2


def test_identical_learners_share_one_cluster(spark, tmp_path):
    write_table(tmp_path, "study_logs", [])
    root = write_table(tmp_path, "platform_users", map(learner, range(3)))
    clusters_df = queries.learner_clusters(spark, root)
    assert rows(clusters_df.select("cluster_id", "distance")) == [(0, 0)] * 3


@pytest.mark.parametrize("query", [queries.learner_clusters])
def test_results_are_independent_of_partitioning(spark, small_data_dir, query):
    expected = rows(query(spark, small_data_dir))
    with as_on_a_cluster(spark):
        assert_rows(query(spark, small_data_dir), *expected)
