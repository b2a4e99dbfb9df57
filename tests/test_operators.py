"""Tests comparing the reusable operators with single-node reference implementations."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyloom.operators import ranking
from tallyloom.operators.calculations import Calculation, call_registered_udf
from tallyloom.operators.correlation import correlation_matrix
from tallyloom.operators.joins import lookup_join, upsert
from tallyloom.operators.quantiles import quantile, rank_value_counts
from tallyloom.sources.literals import create_small_table
from tests.support import as_on_a_cluster, rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with as_on_a_cluster(spark):
        yield


@pytest.fixture
def skewed(spark):
    """Return 600 rows where about half share one key and a sixth have a null key."""
    rng = random.Random(1)
    records = [
        (n, rng.choice([0, 0, 0, 1, 2, None]), rng.randrange(50)) for n in range(600)
    ]
    return create_small_table(spark, records, "id bigint, key int, amount int")


def largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    records = [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    lookup_df = create_small_table(spark, records, "key bigint, name string")
    assert rows(lookup_join(skewed, lookup_df, "key", how)) == rows(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    facts_df = spark.range(4000).withColumn("key", F.expr("if(id % 2 = 0, id, 1)"))
    joined_df = lookup_join(facts_df, spark.range(4000).toDF("key"), "key")
    assert largest_partition_share(joined_df) < 0.2


def test_upsert_replaces_by_key_including_null(spark):
    target_df = create_small_table(
        spark, [(1, "old"), (2, "old"), (None, "old")], "key int, value string"
    )
    updates_df = create_small_table(
        spark, [(2, "new"), (3, "new"), (None, "new")], "key int, value string"
    )
    merged_df = upsert(target_df, updates_df, ["key"])
    assert rows(merged_df) == [(None, "new"), (1, "old"), (2, "new"), (3, "new")]


def test_row_numbers_match_window_function(skewed):
    order_by = [F.desc("amount"), "id"]
    expected_df = skewed.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by))
    )
    numbered_df = ranking.number_rows(skewed, order_by)
    assert rows(numbered_df) == rows(expected_df)
    assert largest_partition_share(numbered_df) < 0.3

    group_row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    numbered_df = ranking.number_rows_per_group(skewed, ["key"], order_by)
    assert rows(numbered_df) == rows(skewed.select("*", group_row_number))


def test_number_rows_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(800, numPartitions=8).select(
        (F.col("id") < 0).alias("same")
    )
    numbered_df = ranking.number_rows(duplicates_df, ["same"])
    assert rows(numbered_df) == [(False, position) for position in range(1, 801)]
    assert largest_partition_share(numbered_df) < 0.3


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_match_window_function(skewed, keys):
    group_window = Window.partitionBy(*keys)
    sums = [
        F.sum("amount").over(window)
        for window in (group_window.orderBy("id"), group_window)
    ]
    totals_df = ranking.running_totals(skewed, keys, ["id"], {"so_far": "amount"})
    assert rows(totals_df) == rows(skewed.select("*", *sums))


def test_top_n_per_group_limits_before_shuffle(skewed, capsys):
    ranking.top_n_per_group(skewed, ["key"], 3, ["id"]).explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[-1]


@pytest.mark.parametrize("shallow_rows", [0, 1000])
def test_paginate_returns_requested_page(skewed, monkeypatch, shallow_rows):
    monkeypatch.setattr(ranking, "SHALLOW_PAGE_ROWS", shallow_rows)
    ids_df = skewed.select("id")
    assert rows(ranking.paginate(ids_df, ["id"], 3, 2)) == [(4, 5, 600), (5, 6, 600)]
    assert rows(ranking.paginate(ids_df, ["id"], 301, 2)) == []


def test_quantiles_match_numpy(skewed):
    counts_df = skewed.groupBy("key", "amount").agg(F.count("*").alias("n"))
    probabilities = [0, 0.1, 0.5, 0.77, 1]
    grouped = rank_value_counts(counts_df, ["key"], "amount").groupBy("key")
    records = rows(skewed)
    for key, *actual in rows(
        grouped.agg(*[quantile("amount", p) for p in probabilities])
    ):
        group_amounts = [amount for _, row_key, amount in records if row_key == key]
        assert actual == pytest.approx(np.quantile(group_amounts, probabilities))


def test_correlations_match_pandas_with_nulls_and_large_offsets(spark):
    rng = np.random.default_rng(2)
    input_pdf = pd.DataFrame(
        rng.normal(size=(200, 2)) + [0, 1e9], columns=["near", "far"]
    )
    input_pdf.loc[:99, "near"] = None
    input_pdf["constant_beside_near"] = np.where(
        input_pdf["near"].isna(), input_pdf.index, 0.1
    )
    matrix_pdf = correlation_matrix(
        spark.createDataFrame(input_pdf), list(input_pdf)
    ).toPandas()
    actual = matrix_pdf.pivot(
        index="column_a", columns="column_b", values="correlation"
    )
    expected = input_pdf.corr()
    np.testing.assert_allclose(
        actual.loc[expected.index, expected.columns], expected, atol=1e-6
    )


def test_scalar_udf_supports_custom_function_and_return_type(spark):
    stars_udf = Calculation(lambda count: "*" * count, "string")
    stars_udf.register(spark, "stars")
    counts_df = create_small_table(spark, [(2,), (None,)], "n int")
    udf_cols = [
        call_registered_udf(spark, "stars", "n"),
        stars_udf.apply("n"),
        stars_udf.apply_to_batches("n"),
    ]
    assert rows(counts_df.select(*udf_cols).toDF("a", "b", "c")) == [
        (None,) * 3,
        ("**",) * 3,
    ]
    with pytest.raises(LookupError, match="never_registered"):
        call_registered_udf(spark, "never_registered", "n")
