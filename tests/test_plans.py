"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from tallyloom.cli import discover_entry_points
from tests.support import as_on_a_cluster


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name: str) -> str:
        with as_on_a_cluster(spark):
            discover_entry_points()[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("study_daily_trend", {"create_time", "duration"}),
        ("user_volume_segments", {"username", "creator"}),
        ("pay_range_parse_strict", {"card_id", "salary_text"}),
        ("card_line_roles", {"card_id", "card_lines"}),
        ("turnover_spikes", {"quote_id", "symbol", "quoted_at", "amount"}),
        ("classifier_summary", {"true_label", "pred_label"}),
        ("word_count", {"text"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan_of(name)))
    assert set(re.findall(r"(\w+):", schemas)) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("market_breadth_daily", "EqualTo(kind,stock)"),
        ("index_rebased_series", "In(symbol"),
        ("learner_segment_profile", "EqualTo(user_type"),
        ("search_hot_keys", "EqualTo(role,user)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in " ".join(re.findall(r"PushedFilters: (.*)", plan_of(name)))


@pytest.mark.parametrize(
    "name",
    [
        "movie_catalog_parse",
        "pay_range_parse_basic",
        "top_classes_from_scores",
    ],
)
def test_row_level_transforms_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python", plan_of(name))


def test_approx_quantiles_use_partial_sketches_without_coalesce(plan_of):
    plan = plan_of("credit_quantiles_approx")
    assert "Coalesce" not in plan and "partial_kll_sketch_agg" in plan
