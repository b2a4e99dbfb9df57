"""Tests that every query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

from inspect import getmodule

import pytest

from tallyloom.cli import discover_entry_points
from tallyloom.equivalent_sql import has_equivalent_sql
from tests.support import as_on_a_cluster, assert_matches_sql

QUERIES = {
    name: query
    for name, query in discover_entry_points().items()
    if has_equivalent_sql(getmodule(query).__package__, name)
}


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_matches_sql(spark, QUERIES[name], data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_tables_without_broadcast_joins(
    spark, awkward_dir, name
):
    with as_on_a_cluster(spark):
        assert_matches_sql(spark, QUERIES[name], awkward_dir)
