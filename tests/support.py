"""Helpers for building small tables and comparing results with DuckDB."""

import json
import math
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from inspect import getmodule
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tallyloom.equivalent_sql import load_equivalent_sql
from tallyloom.operators import skew
from tallyloom.session import changed_settings
from tallyloom.sources.tables import get_table_schema


def write_table(root: Path, name: str, records: Iterable[Mapping | tuple]) -> str:
    """Append records to a Parquet table and return the data root. Omitted columns are null."""
    schema = to_arrow_schema(get_table_schema(name))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in records
    ]
    table_dir = root / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), part_file)
    return str(root)


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples in a deterministic sort order."""
    return _normalize_rows(df.toArrow())


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that all rows match, ignoring order and comparing floats with a tolerance."""
    actual_rows = rows(df)
    expected_rows = sorted(expected, key=_sort_key)
    assert _close(
        tuple(actual_rows), tuple(expected_rows)
    ), f"{actual_rows} should be {expected_rows}"


def report(output_dir: str, job_name: str) -> dict:
    """Read the metrics from a job's JSON report."""
    return json.loads(
        Path(output_dir, f"{job_name}.report.json").read_text(encoding="utf-8")
    )


def read_json_lines(output_dir: str, name: str) -> list:
    """Read all JSON Lines records from one of a job's output directories."""
    part_files = sorted(Path(output_dir, name).glob("part-*"))
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_bytes().splitlines()
    ]


@contextmanager
def as_on_a_cluster(spark: SparkSession):
    """Force large-table code paths: salting, no auto-broadcast and no partition coalescing."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, conf_overrides), mock.patch.object(
        skew, "PROBE_FRACTION", 1.0
    ):
        yield


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def count_records_written(node) -> int:
        node_name = node.nodeName()
        if node_name == "AdaptiveSparkPlan":
            return count_records_written(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return count_records_written(node.plan())
        node_records = (
            node.longMetric("shuffleRecordsWritten").value()
            if node_name == "Exchange"
            else 0
        )
        children = node.children()
        return node_records + sum(
            count_records_written(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(spark: SparkSession, query: Callable, data_dir: str) -> None:
    """Assert that a query returns the same schema and rows as its equivalent SQL in DuckDB."""
    sql = load_equivalent_sql(getmodule(query).__package__, query.__name__)
    assert_same_table(query(spark, data_dir), run_sql(sql, data_dir))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing floats with a tolerance."""
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()
    actual_rows = rows(actual)
    expected_rows = _normalize_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _close(
            actual_row, expected_row
        ), f"{actual_row} should be {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_rows(table: pa.Table) -> list[tuple]:
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted((_plain(list(record)) for record in records), key=_sort_key)


def _plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_plain, value)) if isinstance(value, list) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if value is None or value != value:
        return (0,) if value is None else (2,)
    return 1, round(value, 6) if isinstance(value, float) else value


def _close(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
