"""Tests for file and database I/O, snapshot tables and job folders."""

import math
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.session import changed_settings
from tallyloom.sources import workspace
from tallyloom.sources.database import URL_SETTING, Database
from tallyloom.sources.files import EXPORT_FORMATS, PARQUET, read_csv_by_name
from tallyloom.sources.literals import create_small_table
from tallyloom.sources.publish import publish, store_analyses
from tallyloom.sources.snapshots import SnapshotTable
from tallyloom.sources.tables import register_views
from tallyloom.sources.workspace import JobFolder
from tests.support import report, rows


@pytest.fixture
def folder(spark, output_dir):
    return JobFolder(spark, "job", output_dir)


@pytest.mark.parametrize("name", EXPORT_FORMATS)
def test_export_formats_round_trip_duplicates_negatives_and_null_rows(
    spark, output_dir, name
):
    records = [
        (None, None, None),
        (-1, None, -2.5),
        (-1, None, -2.5),
        (2**62, 0, 1e-300),
    ]
    df = create_small_table(spark, records, "a bigint, b int, c double")
    EXPORT_FORMATS[name].write(df, output_dir)
    assert rows(EXPORT_FORMATS[name].read(spark, output_dir, df.schema)) == records


def test_csv_columns_are_resolved_by_trimmed_name(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_text(
        'Name ,unused, ID\n"Roe, ""J""",x,1\nDoe,y,?\n', encoding="utf-8-sig"
    )
    schema = StructType.fromDDL("person_id int, name string")
    people_df = read_csv_by_name(spark, str(path), schema, aliases={"id": "person_id"})
    assert rows(people_df) == [(None, "Doe"), (1, 'Roe, "J"')]
    with pytest.raises(ValueError, match="person_id"):
        read_csv_by_name(spark, str(path), schema)


def test_views_can_be_shared_across_sessions(spark):
    register_views({"three": spark.range(3)}, across_sessions=True)
    assert spark.newSession().table("global_temp.three").count() == 3


def test_partitioned_database_read_returns_all_rows(spark):
    database = Database.in_process(spark, "split_reads")
    database.write(spark.range(100), "numbers")
    numbers_df = database.read(spark, "numbers", split_by="id")
    assert numbers_df.rdd.getNumPartitions() == database.max_connections
    assert rows(numbers_df) == rows(spark.range(100))


def test_database_write_converts_non_finite_values_to_null(spark):
    database = Database.in_process(spark, "non_finite")
    database.write(
        create_small_table(spark, [(1.5,), (math.nan,), (-math.inf,)], "x double"),
        "numbers",
    )
    assert rows(database.read(spark, "numbers")) == [(None,), (None,), (1.5,)]


def test_database_uses_configured_url_and_omits_it_from_repr(spark):
    # Dummy URL; no connection is opened.
    with changed_settings(spark, {URL_SETTING: "jdbc:mysql://example.invalid/reports"}):
        database = Database.for_output(spark)
    assert database.quote("n") == "`n`"
    assert "example" not in repr(database)


def test_failed_write_preserves_previous_snapshot(spark, output_dir):
    table = SnapshotTable(spark, output_dir, "id bigint")
    assert rows(table.read()) == []
    table.write(spark.range(2))
    with pytest.raises(PySparkException):
        table.write(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    assert rows(SnapshotTable(spark, output_dir, "id bigint").read()) == [(0,), (1,)]


def test_snapshots_overwrite_only_affected_partitions_and_ignore_replays(
    spark, output_dir
):
    table = SnapshotTable(spark, output_dir, "id int", partition_by="part")
    for version, records in [
        (0, [(1, "a"), (2, "b")]),
        (1, [(3, "b")]),
        (1, [(4, "a")]),
        (2, []),
    ]:
        table.write(create_small_table(spark, records, "id int, part string"), version)
    assert rows(table.read()) == [(1,), (3,)]
    assert rows(table.read(["b", "c"])) == [(3,)]


def test_snapshot_cleanup_preserves_versions_from_earlier_runs(spark, output_dir):
    SnapshotTable(spark, output_dir, "id bigint").write(spark.range(1))
    reopened_table = SnapshotTable(spark, output_dir, "id bigint")
    for _ in range(3):
        reopened_table.write(spark.range(1))
    assert [int(path.name[:12]) for path in sorted(Path(output_dir).iterdir())] == [
        0,
        2,
        3,
    ]


def test_job_folder_defaults_to_configured_shared_folder(spark, tmp_path, monkeypatch):
    workspace.get_checkpoint_dir(spark)
    # The real config cannot change after the session starts, so patch in a test key.
    monkeypatch.setattr(
        workspace, "SHARED_FOLDER_SETTING", "spark.tallyloom.test.shared"
    )
    with changed_settings(spark, {workspace.SHARED_FOLDER_SETTING: str(tmp_path)}):
        assert Path(JobFolder(spark, "job").root).parent == tmp_path


def test_stages_resume_after_interruption_and_rerun_after_completion(folder):
    calls = []

    def run_second_stage():
        calls.append("second")
        if len(calls) == 2:
            raise InterruptedError

    stages = {"first": lambda: calls.append("first"), "second": run_second_stage}
    with pytest.raises(InterruptedError):
        folder.run_stages(stages)
    folder.run_stages(stages)
    folder.run_stages(stages)
    assert calls == ["first", "second", "second", "first", "second"]


def test_publish_skips_missing_report(spark, folder, caplog):
    assert publish(
        {"here": spark.range(2)}, ["gone", "here"], folder, PARQUET, None
    ) == {"here": 2}
    assert "gone" in caplog.text


def test_store_analyses_isolates_failures(spark, folder):
    analyses = {
        "broken": lambda: spark.range(1).select("absent"),
        "sound": lambda: spark.range(1),
    }
    assert rows(store_analyses(folder, analyses, result="sound")) == [(0,)]
    assert list(report(folder.root, "job")["failed"]) == ["broken"]
    with pytest.raises(PySparkException):
        store_analyses(folder, analyses, result="broken")
