"""File formats for exchanging tables with other systems."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.arrays import evaluate_once
from tallyloom.functions.text import null_to_empty
from tallyloom.sources import filesystem


@dataclass(frozen=True)
class SparkFormat:
    """A built-in Spark file source with options shared by the reader and writer."""

    source: str
    options: Mapping[str, object] = field(default_factory=dict)

    def write(self, df: DataFrame, path: str, mode: str = "overwrite") -> None:
        """Write the DataFrame to ``path``, overwriting by default."""
        df.write.format(self.source).options(**self.options).mode(mode).save(path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read ``path`` with an explicit schema."""
        return (
            spark.read.format(self.source)
            .options(**self.options)
            .schema(schema)
            .load(path)
        )


@dataclass(frozen=True)
class DelimitedTextFormat:
    """Unquoted delimited text, with nulls written as empty fields.

    Spark's CSV reader skips whitespace-only lines, which would drop an all-null
    tab-separated row. Reading the files as plain text preserves it.
    """

    separator: str

    def write(self, df: DataFrame, path: str) -> None:
        """Write the DataFrame to ``path``, overwriting existing data."""
        values = [null_to_empty(df[name].cast("string")) for name in df.columns]
        df.select(F.concat_ws(self.separator, *values)).write.mode("overwrite").text(
            path
        )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read ``path`` with an explicit schema."""
        fields_df = read_fields(spark, path, self.separator)
        return fields_df.select(
            *[
                F.nullif(F.get("fields", index), F.lit(""))
                .cast(column.dataType)
                .alias(column.name)
                for index, column in enumerate(schema)
            ]
        )


_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

PARQUET = SparkFormat("parquet")
CSV = SparkFormat("csv", _CSV_OPTIONS)
JSON_WITH_NULLS = SparkFormat("json", {"ignoreNullFields": False})

REPORT_FORMATS = {"parquet": PARQUET, "csv": CSV, "json": JSON_WITH_NULLS}
EXPORT_FORMATS = {
    "text": DelimitedTextFormat("---"),
    "tsv": DelimitedTextFormat("\t"),
    "csv": SparkFormat("csv", {**_CSV_OPTIONS, "sep": ";"}),
    "json": SparkFormat("json", {"ignoreNullFields": True}),
    "parquet": PARQUET,
}

FileFormat = SparkFormat | DelimitedTextFormat


def get_format(name: str, formats: Mapping[str, FileFormat]) -> FileFormat:
    """Look up a file format by name, raising ``ValueError`` if it is unknown."""
    if name not in formats:
        raise ValueError(
            f"Unknown file format {name!r}; choose from {', '.join(formats)}"
        )
    return formats[name]


def read_fields(
    spark: SparkSession, path: str, separator: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read text lines, including empty ones, and split them into a ``fields`` array column."""
    line = F.col("value")
    if encoding.upper() != "UTF-8":
        line = F.decode(line.cast("binary"), encoding)
    fields = evaluate_once(F.split(line, re.escape(separator)))
    return spark.read.text(path).select(fields.alias("fields"))


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    schema: StructType,
    aliases: Mapping[str, str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file, matching schema columns by header name rather than position.

    Header names are trimmed and lowercased, then mapped through ``aliases``. Values that can't
    be parsed as their declared type become null. ``multi_line`` allows line breaks inside quoted
    values, but prevents Spark from splitting a file across tasks.
    """
    filesystem.require_paths(spark, [path])
    csv_format = SparkFormat("csv", {**_CSV_OPTIONS, "multiLine": multi_line})
    header = spark.read.options(**csv_format.options).csv(path).columns
    names = [name.strip("\ufeff \t").lower() for name in header]
    names = [(aliases or {}).get(name, name) for name in names]
    missing_columns = [name for name in schema.names if name not in names]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    file_schema = StructType()
    for name in names:
        file_schema.add(
            name, schema[name].dataType if name in schema.names else "string"
        )
    return csv_format.read(spark, path, file_schema).select(*schema.names)


def write_json_array(df: DataFrame, path: str) -> None:
    """Write rows as a single sorted JSON array, keeping null fields. For small reports only."""
    rows = F.sort_array(F.collect_list(F.struct(*df.columns)))
    df.agg(F.to_json(rows, {"ignoreNullFields": "false"})).write.mode("overwrite").text(
        path
    )


def write_partitioned(
    df: DataFrame,
    path: str,
    cols: list[str],
    file_format: SparkFormat,
    keep_others: bool = False,
) -> None:
    """Write the DataFrame partitioned by ``cols``.

    Existing partitions absent from ``df`` are removed unless ``keep_others`` is set, which
    enables dynamic partition overwrite.
    """
    writer = df.write.format(file_format.source).options(**file_format.options)
    writer.option("partitionOverwriteMode", "dynamic" if keep_others else "static")
    writer.mode("overwrite").partitionBy(*cols).save(path)


def write_routed_lines(
    df: DataFrame, path: str, route: Column, line: Column, routes: Iterable[int]
) -> DataFrame:
    """Write each row's ``line`` as text partitioned by ``route`` and read the result back.

    All routes are written in one pass without a shuffle, so a skewed route stays spread across
    tasks. Every value in ``routes`` gets a partition directory, even if it has no rows.
    """
    spark = df.sparkSession
    lines_df = df.select(
        line.cast("string").alias("line"), route.cast("int").alias("route")
    )
    write_partitioned(lines_df, path, ["route"], SparkFormat("text"))
    for route_id in routes:
        filesystem.make_folder(spark, filesystem.join(path, f"route={route_id}"))
    stored_df = spark.read.text(path).withColumnRenamed("value", "line")
    # Partition discovery can't infer the route column when there are no data files.
    return stored_df if "route" in stored_df.columns else lines_df.limit(0)
