"""Tests for the market overview, evaluation, manifest and log parsing jobs."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

from tallyloom.plans.evaluation import jobs as evaluation_jobs
from tallyloom.plans.evaluation.queries import training_best_epoch
from tallyloom.plans.logs.queries import order_log_parse, search_hot_keys
from tallyloom.plans.market.jobs import market_overview_document
from tests.support import read_json_lines, rows, write_table

IMAGES = [
    (1, "x/y/a.jpg", 0, "rose", 0, "rose", 0.9),
    (2, "b.jpg", 101, "iris", 0, "rose", 0.4),
]


def test_overview_rerun_overwrites_only_affected_day_partitions(
    spark, tmp_path, output_dir
):
    def run_job(run_name, prices):
        quotes = [
            (day, "index", "idx01", None, datetime(2025, 3, day), price)
            for day, price in prices
        ]
        root = write_table(tmp_path / run_name, "market_quotes", quotes)
        market_overview_document(spark, root, output_dir=output_dir)

    run_job("first", [(3, "1"), (4, "2")])
    run_job("second", [(4, "5")])
    for day, price in [("2025-03-03", 1), ("2025-03-04", 5)]:
        (document,) = read_json_lines(output_dir, f"overviews/day={day}")
        assert (document["trade_date"], document["indices"][0]["price"]) == (day, price)
        assert (document["breadth"], document["sectors"]) == (None, [])


def test_evaluation_rerun_overwrites_all_outputs(spark, tmp_path, output_dir):
    root = write_table(tmp_path, "image_predictions", IMAGES)
    for _ in range(2):
        evaluation_jobs.classifier_evaluation(spark, root, output_dir=output_dir)
    output_names = [path.name for path in Path(output_dir).iterdir()]
    row_counts = {name: len(read_json_lines(output_dir, name)) for name in output_names}
    assert row_counts == {
        "per_class_metrics": 102,
        "classifier_summary": 1,
        "confusion_matrix": 2,
        "top_confusions": 1,
        "predictions": 2,
    }
    assert [row["correct"] for row in read_json_lines(output_dir, "predictions")] == [
        True,
        False,
    ]


def test_manifest_applies_split_precedence_and_overwrites_on_rerun(
    spark, tmp_path, output_dir
):
    def run_job(csv_rows):
        path = tmp_path / "lists.csv"
        path.write_text(f"image_id,split\n{csv_rows}")
        job = evaluation_jobs.image_split_manifest
        return rows(job(spark, root, id_lists=str(path), output_dir=output_dir))

    root = write_table(tmp_path, "image_predictions", IMAGES)
    expected = [(1, "test", "test/001/a.jpg"), (2, "val", "val/102/b.jpg")]
    assert run_job("1,test\n1,val\n2,train\n2,val\n3,val\n") == expected
    assert run_job("2,train\n") == [(2, "train", "train/102/b.jpg")]
    manifest_dir = Path(output_dir, "manifest")
    assert list(manifest_dir.glob("split=*/folder=*")) == [
        manifest_dir / "split=train" / "folder=102"
    ]


def test_best_epoch_breaks_ties_by_earliest_epoch(spark, tmp_path):
    history = [(1, 4, 0.5), (1, 3, 0.9), (1, 1, 0.2), (1, 2, 0.9), (2, 1, -1.0)]
    root = write_table(tmp_path, "training_histories", history)
    assert rows(training_best_epoch(spark, root)) == [
        (1, 4, 2, 0.9, 0.5),
        (2, 1, 1, -1.0, -1.0),
    ]


def test_order_log_aggregation_tolerates_malformed_records(spark, tmp_path):
    # Synthetic orders; the last two are intentionally malformed.
    orders = [
        '{"id":1,"timestamp":"2025-03-09T02:30.05Z","category":"书","areaName":"北","money":"0.10"}',
        '{"id":2,"category":"书","areaName":"北","money":"0.2"}',
        '{"id":3,"timestamp":"2025-13-01T00:00.00Z","category":"书","areaName":"北","money":"n/a"}',
        '{"id":',
    ]
    path = tmp_path / "orders.txt"
    path.write_text("|".join(orders[:3]) + "|\n\n" + orders[3], encoding="utf-8")
    order_time = datetime(2025, 3, 9, 2, 30, 5)
    assert rows(order_log_parse(spark, str(path))) == [
        (None, None, 1, 0, None, None),
        ("北", "书", 3, Decimal("0.30"), order_time, order_time),
    ]


def test_dictionary_tokenizes_search_queries_without_spaces(spark, tmp_path):
    # Synthetic search queries.
    root = write_table(
        tmp_path,
        "conversations",
        [(7, 1, "user", "大数据课程"), (7, 2, "user", "大数据")],
    )
    hot_keys_df = search_hot_keys(spark, root, dictionary=["大数据"]).select(
        "position", "hot_key", "n"
    )
    assert rows(hot_keys_df) == [(1, "7_大数据", 2), (2, "7_课程", 1)]
