"""Tests for the pay, city and demand models, evaluated on held-out listings."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallyloom.plans.listings import models, queries, scoring
from tallyloom.plans.listings.vocabulary import CATEGORY_FIELDS
from tallyloom.sources.tables import read_table
from tests.support import report, rows, write_table


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def forest_pay(spark, data_dir, model_dir):
    return models.pay_forest_model(spark, data_dir, output_dir=model_dir)


@pytest.fixture(scope="module")
def classified(spark, data_dir, model_dir):
    return models.city_classifier(spark, data_dir, output_dir=model_dir)


def join_with_listings(spark, root, predictions_df):
    listings_pdf = read_table(spark, root, "job_listings").toPandas()
    return (
        predictions_df.toPandas()
        .merge(listings_pdf)
        .sort_values("listing_id", ignore_index=True)
    )


def test_linear_model_matches_least_squares_fit(
    spark, awkward_dir, output_dir, tmp_path
):
    predictions_df = models.pay_linear_model(spark, awkward_dir, output_dir=output_dir)
    result_pdf = join_with_listings(spark, awkward_dir, predictions_df)
    categories = result_pdf[list(CATEGORY_FIELDS)].fillna("").replace("", "未知")
    codes = [
        np.unique(categories[field], return_inverse=True)[1]
        for field in CATEGORY_FIELDS
    ]
    design = np.column_stack([np.ones(len(result_pdf)), *codes])
    is_train = result_pdf.split == "train"
    weights = np.linalg.lstsq(design[is_train], result_pdf.pay[is_train])[0]
    np.testing.assert_allclose(result_pdf.predicted, design @ weights, atol=1e-6)
    assert abs((~is_train).sum() - len(result_pdf) / 4) < 1
    assert (
        result_pdf.range_low == (result_pdf.predicted - 5).clip(lower=0).astype(int)
    ).all()

    # A failed retraining run must not modify the saved model or its category encodings.
    empty_dir = write_table(tmp_path, "job_listings", [])
    with pytest.raises(ValueError, match="no rows"):
        models.pay_linear_model(spark, empty_dir, output_dir=output_dir)
    input_df = spark.createDataFrame(
        [categories.iloc[0].to_dict(), dict.fromkeys(CATEGORY_FIELDS, "新")]
    )
    scored_pdf = models.predict_pay(
        input_df, f"{output_dir}/pay_linear_model"
    ).toPandas()
    assert sorted(scored_pdf.predicted) == pytest.approx(
        sorted([result_pdf.predicted[0], weights[0]])
    )


def test_forest_outperforms_linear_model_on_test_set(forest_pay, model_dir):
    result_pdf = forest_pay.toPandas()
    test_pdf = result_pdf[result_pdf.split == "test"]
    r2 = 1 - ((test_pdf.predicted - test_pdf.pay) ** 2).mean() / test_pdf.pay.var(
        ddof=0
    )
    metrics = report(f"{model_dir}/pay_forest_model", "pay_forest_model")
    assert metrics["test"]["r2"] == pytest.approx(r2)
    assert r2 > max(0.15, metrics["linear_test"]["r2"])
    assert sum(metrics["importances"].values()) == pytest.approx(1)


def test_saved_forest_has_expected_tree_and_sample_counts(spark, forest_pay, model_dir):
    nodes_df = spark.read.parquet(f"{model_dir}/pay_forest_model/version-*/model/data")
    counts = F.col("nodeData.rawCount")
    trees_df = nodes_df.groupBy("treeID").agg(
        F.max(counts).alias("root"), F.min(counts).alias("leaf")
    )
    n_trees, mean_root_size, min_leaf_size = trees_df.agg(
        F.count("*"), F.avg("root"), F.min("leaf")
    ).first()
    assert (n_trees, min_leaf_size) == (200, 2)
    assert mean_root_size == pytest.approx(
        forest_pay.where("split = 'train'").count(), rel=0.01
    )


def test_scoring_uses_available_saved_models(
    spark, data_dir, model_dir, forest_pay, classified, output_dir
):
    scored_df = scoring.advert_model_scoring(
        spark, data_dir, output_dir=output_dir, model_dir=model_dir
    )
    result_pdf = scored_df.join(
        queries.pay_range_parse_strict(spark, data_dir), "card_id"
    ).toPandas()
    assert len(result_pdf) == read_table(spark, data_dir, "job_cards").count()
    assert (
        result_pdf[["predicted_city", "forest_low", *CATEGORY_FIELDS]]
        .notna()
        .all(axis=None)
    )
    assert result_pdf[["linear_pay", "demand_level"]].isna().all(axis=None)
    assert (
        result_pdf.forest_pay.corr(result_pdf.salary_lower + result_pdf.salary_high)
        > 0.2
    )
    matched_pdf = result_pdf.merge(
        join_with_listings(spark, data_dir, forest_pay), on=list(CATEGORY_FIELDS)
    )
    assert len(matched_pdf) and (matched_pdf.forest_pay == matched_pdf.predicted).all()
    metrics = report(output_dir, "advert_model_scoring")
    assert metrics["failed"].keys() == {"pay_linear_model", "hiring_intensity_model"}
    assert metrics["pay_test_figures"]["pay_forest_model"]["r2"] > 0.15


def test_scoring_trains_all_four_models_if_none_are_given(spark, tmp_path):
    listings = [
        {"listing_id": n, "salary_lower": 8, "salary_high": 12, "city": "甲"}
        for n in range(8)
    ]
    write_table(tmp_path, "job_listings", listings)
    scored_df = scoring.advert_model_scoring(
        spark, write_table(tmp_path, "job_cards", [(1,)])
    )
    pay = (10.0, 5, 15)
    assert rows(scored_df) == [
        (1, *["未知"] * 5, "甲", (("甲", 100.0),), *pay, *pay, 8.0, 0.0, "低")
    ]


def test_city_classifier_handles_high_cardinality_labels(spark, tmp_path, output_dir):
    listings = [{"listing_id": n, "city": f"c{min(n, 10_000)}"} for n in range(10_050)]
    root = write_table(tmp_path, "job_listings", listings)
    predictions_df = models.city_classifier(spark, root, output_dir=output_dir)
    assert rows(predictions_df.where("listing_id = 0").select("predicted_city")) == [
        ("c10000",)
    ]


def test_city_classifier_beats_majority_baseline_and_reloads(
    spark, data_dir, classified, model_dir
):
    result_pdf = join_with_listings(spark, data_dir, classified)
    test_pdf = result_pdf[result_pdf.split == "test"]
    baseline_accuracy = test_pdf.city.value_counts(normalize=True).max()
    assert (test_pdf.predicted_city == test_pdf.city).mean() > baseline_accuracy + 0.03
    for top3, predicted_city in zip(result_pdf.top3, result_pdf.predicted_city):
        assert top3[0]["city"] == predicted_city
        assert top3[0]["pct"] >= top3[1]["pct"] >= top3[2]["pct"]

    listings_df = read_table(spark, data_dir, "job_listings").where(F.isnotnull("city"))
    rescored_df = models.predict_city(
        listings_df, f"{model_dir}/city_classifier"
    ).orderBy("listing_id")
    assert list(rescored_df.toPandas().predicted_city) == list(
        result_pdf.predicted_city
    )


def test_demand_predictions_correlate_with_job_counts(spark, awkward_dir, output_dir):
    predictions_df = models.hiring_intensity_model(
        spark, awkward_dir, output_dir=output_dir
    )
    result_pdf = predictions_df.toPandas()
    min_count = result_pdf.job_count.min()
    max_count = result_pdf.job_count.max()
    train_pdf = result_pdf[result_pdf.split == "train"]
    assert result_pdf.predicted.between(min_count, max_count).all()
    assert train_pdf.predicted.corr(train_pdf.job_count) > 0
    expected = (
        100 * (result_pdf.predicted - min_count) / (0.95 * (max_count - min_count))
    ).clip(0, 100)
    np.testing.assert_allclose(result_pdf.score, expected, atol=0.05)

    features_df = predictions_df.select("city", "com_type", "com_size")
    rescored_df = models.predict_demand(
        features_df, f"{output_dir}/hiring_intensity_model"
    )
    assert sorted(rescored_df.toPandas().score) == sorted(result_pdf.score)


def test_prediction_requires_saved_model(spark, output_dir):
    with pytest.raises(FileNotFoundError, match="no saved model"):
        models.predict_pay(spark.range(1), output_dir)
