"""Tests for the evaluation queries, using six predictions and hand-computed results."""

import math

import pytest

from tallyloom.plans.evaluation import jobs, queries
from tests.support import assert_rows, write_table

# True class, predicted class and confidence.
PREDICTIONS = [
    (0, 0, 0.9),
    (0, 1, 0.5),
    (0, 1, 0.2),
    (0, 2, 0.5),
    (1, 1, 0.5),
    (3, 0, 0.9),
]


@pytest.fixture
def root(tmp_path):
    records = [
        (i, f"p{i}", actual, f"n{actual}", predicted, f"n{predicted}", confidence)
        for i, (actual, predicted, confidence) in enumerate(PREDICTIONS)
    ]
    return write_table(tmp_path, "image_predictions", records)


def test_class_metrics(spark, root):
    assert_rows(
        jobs.classifier_evaluation(spark, root).filter(
            "class_label < 3 OR class_label = 101"
        ),
        (0, "001", "n0", 4, 2, 1, 0.25, 0.5, 0.3333),
        (1, "002", "n1", 1, 3, 1, 1.0, 0.3333, 0.5),
        (2, "003", "n2", 0, 1, 0, 0.0, 0.0, 0.0),
        (101, "102", None, 0, 0, 0, 0.0, 0.0, 0.0),
    )
    summary_df = queries.classifier_summary(spark, root)
    assert_rows(summary_df, (6, 2, 33.33, 1.23, 0.82, 0.82, 1, 1, 101, (1,), 2, 0.0))


def test_confusion_matrix_and_top_confusions(spark, root):
    assert_rows(
        queries.confusion_matrix(spark, root),
        (0, 0, 1, 3, None),
        (0, 1, 2, 3, 1),
        (0, 2, 1, 3, 2),
        (1, 1, 1, 0, None),
        (3, 0, 1, 1, 1),
    )
    assert_rows(
        queries.top_confusions(spark, root),
        (1, 0, 1, 2, "p1", "p4"),
        (2, 0, 2, 1, "p3", ""),
        (3, 3, 0, 1, "p5", "p0"),
    )


def test_low_recall_classes(spark, root):
    zero_support_rows = [
        (label - 1, label, 0.0, 0, (), None) for label in (2, 4, 5, 6, 7)
    ]
    assert_rows(
        queries.low_recall_classes(spark, root),
        (2, 3, 0.0, 1, ("p5",), 0),
        *zero_support_rows,
    )


def test_tied_scores_share_roc_point_and_get_half_credit_in_auc(spark, root):
    auc = (3.5 + 2) / 8
    assert_rows(
        queries.confidence_roc_curve(spark, root),
        (0.9, 1, 1, 0.5, 0.25, auc),
        (0.5, 2, 3, 1.0, 0.75, auc),
        (0.2, 2, 4, 1.0, 1.0, auc),
    )


def test_softmax_is_stable_for_large_scores(spark, tmp_path):
    vectors = [(1, [9000.0, 9001.0, 9000.0]), (2, [1.0, math.nan]), (3, None)]
    assert_rows(
        queries.top_classes_from_scores(
            spark, write_table(tmp_path, "embeddings", vectors)
        ),
        (1, 1, 1, math.e / (math.e + 2)),
        (1, 2, 0, 1 / (math.e + 2)),
        (1, 3, 2, 1 / (math.e + 2)),
    )
