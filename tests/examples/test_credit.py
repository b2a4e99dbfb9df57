"""Tests for the credit queries, using synthetic accounts and hand-computed results."""

import pytest

from tallyloom.plans.credit import queries
from tests.support import assert_rows, write_table

MISSING_MONTHS = [None] * 3
# Credit limit, sex, education, marital status, age; six months each of delays, bills and payments; default flag.
ACCOUNT_WITH_NULLS = (
    99,
    2,
    5,
    0,
    30,
    2,
    -2,
    *MISSING_MONTHS,
    3,
    59,
    118,
    *MISSING_MONTHS,
    -7,
    18,
    0,
    *MISSING_MONTHS,
    6,
    1,
)
STEADY_ACCOUNT = (9, 1, 1, 2, 50, *[0] * 6, *[99] * 6, *[2_000] * 6, 0)


@pytest.fixture
def root(tmp_path):
    return write_table(
        tmp_path,
        "credit_accounts",
        [(1, *ACCOUNT_WITH_NULLS), (2, *STEADY_ACCOUNT), (3, *STEADY_ACCOUNT), (4,)],
    )


def test_quality_checks(spark, root):
    assert_rows(
        queries.credit_quality_checks(spark, root), (4, 1, 1, 1, 2, 1, 1, 2, 1, 2.0)
    )


def test_default_rates_and_means_by_outcome(spark, root):
    rates_df = queries.default_rates_by_group(spark, root).filter(
        "dimension = 'education'"
    )
    assert_rows(rates_df, ("education", 1, 2, 2, 0.0), ("education", 5, 1, 1, 100.0))
    assert_rows(
        queries.credit_means_by_outcome(spark, root).filter(
            "feature IN ('pay_2', 'pay_3')"
        ),
        (0, "pay_2", 2, 0.0),
        (0, "pay_3", 2, 0.0),
        (1, "pay_2", 1, -2.0),
        (1, "pay_3", 0, None),
    )
