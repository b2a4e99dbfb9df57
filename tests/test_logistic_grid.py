"""Tests for batched logistic grid search against one ``pyspark.ml`` fit per fold and parameter set."""

import statistics
import uuid
from dataclasses import replace

import numpy as np
import pytest
from tallyloom.ml import logistic_grid
from tallyloom.ml.training import Examples, with_features
from tallyloom.sources.literals import create_small_table


def build_examples(spark, features: np.ndarray, labels: np.ndarray) -> Examples:
    """Build examples split into a test set and two cross-validation folds."""
    records = [
        (n, n % 3 or None, int(labels[n]), *row)
        for n, row in enumerate(features.tolist())
    ]
    schema = "id bigint, fold int, label int, a double, b double, c double, d double"
    return Examples.of(
        with_features(create_small_table(spark, records, schema), list("abcd")), ["id"]
    )


@pytest.fixture(scope="module")
def examples(spark) -> Examples:
    """Return examples with mixed-scale features, including two nearly collinear and one constant."""
    a, b, c, noise = np.random.default_rng(1).normal(size=(4, 3000))
    features = np.column_stack([a, a + b / 10, 40 * c + 7, np.full(len(a), 0.1)])
    return build_examples(spark, features, a + b + c + noise > 0.5)


@pytest.mark.parametrize("scale", [0, 1, 1000])
def test_loss_and_gradient_are_numerically_stable(scale):
    rng = np.random.default_rng(3)
    design = rng.normal(size=(2500, 4))
    labels = rng.integers(2, size=2500).astype(float)
    weights = rng.normal(size=(2, 4)) * scale
    train_sums, holdout_sums = logistic_grid._sum_losses(
        weights, np.array([2, 1]), (1, labels, design)
    )
    margins = design @ weights[0]
    expected_loss = (np.logaddexp(0, margins) - labels * margins).sum()
    expected_gradient = (np.exp(-np.logaddexp(0, -margins)) - labels) @ design
    np.testing.assert_allclose(
        train_sums, [expected_loss, *expected_gradient], rtol=1e-11
    )
    assert not holdout_sums.any()
