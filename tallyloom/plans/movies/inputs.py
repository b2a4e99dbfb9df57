"""Read the three movie tables from ``::``-delimited text files or Parquet."""

import operator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

from tallyloom.functions.text import null_to_empty
from tallyloom.sources import filesystem
from tallyloom.sources.files import read_fields
from tallyloom.sources.tables import is_database_root, read_tables, get_table_schema
from tallyloom.sources.workspace import materialize

SEPARATOR = "::"
ENCODING = "ISO-8859-1"


class MovieTables(NamedTuple):
    """The movie, viewer and rating DataFrames."""

    movies: DataFrame
    viewers: DataFrame
    ratings: DataFrame


@dataclass(frozen=True)
class RatingFile:
    """A delimited input file with its table name, minimum field count and optional key column."""

    table: str
    file_name: str
    min_fields: int
    key: str | None = None

    def path(self, data_dir: str) -> str:
        """Return the file's path under a data root."""
        return filesystem.join(data_dir, self.file_name)

    def parse(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Parse lines into typed rows with ``fields`` and ``is_valid``; bad values become null."""
        schema = get_table_schema(self.table)
        lines = read_fields(spark, self.path(data_dir), SEPARATOR, ENCODING)
        typed_cols = {
            column.name: _cast_field(F.get("fields", i), column.dataType)
            for i, column in enumerate(schema)
        }
        not_null_checks = [
            F.isnotnull(column.name)
            for column in schema
            if column.dataType != StringType()
        ]
        is_valid = reduce(
            operator.and_, not_null_checks, F.size("fields") >= self.min_fields
        )
        return lines.withColumns(typed_cols).withColumn("is_valid", is_valid)

    def records(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Parse non-blank lines, setting ``has_id`` to false where the ID can't be parsed."""
        is_blank = F.array_join("fields", SEPARATOR).rlike(r"\A\s*\z")
        lines = self.parse(spark, data_dir).filter(~is_blank).drop("fields", "is_valid")
        return lines.withColumn(
            "has_id", F.isnotnull(self.key) if self.key else F.lit(True)
        )

    def valid_rows(self, parsed: DataFrame, strict: bool = False) -> DataFrame:
        """Return valid rows in the table's schema. If ``strict``, invalid rows raise an error."""
        condition = F.col("is_valid")
        if strict:
            line = F.array_join("fields", SEPARATOR)
            error_expr = F.raise_error(
                F.concat(F.lit(f"Bad line in {self.file_name}: "), line)
            )
            condition = F.when(condition, True).otherwise(error_expr)
        return parsed.filter(condition).select(
            *[
                (
                    null_to_empty(column.name).alias(column.name)
                    if column.dataType == StringType()
                    else column.name
                )
                for column in get_table_schema(self.table)
            ]
        )


RATING_FILES = (
    RatingFile("movies", "movies.dat", min_fields=3, key="movie_id"),
    RatingFile("viewers", "users.dat", min_fields=4, key="user_id"),
    RatingFile("movie_ratings", "ratings.dat", min_fields=4),
)


def require_rating_files(spark: SparkSession, data_dir: str) -> None:
    """Raise an error listing any missing delimited files."""
    filesystem.require_paths(spark, [file.path(data_dir) for file in RATING_FILES])


def read_movie_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Read tables from a data root's delimited files, or via ``read_tables`` if there are none.

    Blank lines are skipped, as are movies and viewers without an ID. In all other lines,
    unparseable fields become null.
    """
    if not _has_rating_files(spark, data_dir):
        return read_tables(spark, data_dir, *names)
    files = {file.table: file for file in RATING_FILES}
    filesystem.require_paths(spark, [files[name].path(data_dir) for name in names])
    return [
        files[name].records(spark, data_dir).filter("has_id").drop("has_id")
        for name in names
    ]


def count_lines_without_id(spark: SparkSession, data_dir: str) -> dict[str, int]:
    """Count the movie and viewer lines that :func:`read_movie_tables` rejects for lacking an ID."""
    files = RATING_FILES if _has_rating_files(spark, data_dir) else ()
    return {
        file.table: file.records(spark, data_dir).filter(~F.col("has_id")).count()
        for file in files
        if file.key
    }


def load_movie_tables(spark: SparkSession, data_dir: str) -> MovieTables:
    """Load all three tables for reuse, materializing delimited files so they are parsed once."""
    tables = read_movie_tables(spark, data_dir, "movies", "viewers", "movie_ratings")
    if _has_rating_files(spark, data_dir):
        tables = map(materialize, tables)
    return MovieTables(*tables)


def _has_rating_files(spark: SparkSession, data_dir: str) -> bool:
    pattern = filesystem.join(data_dir, "*.dat")
    return not is_database_root(data_dir) and bool(filesystem.glob(spark, pattern))


def _cast_field(field: Column, data_type: DataType) -> Column:
    value = field.try_cast(data_type)
    return F.nanvl(value, F.lit(None)) if data_type == DoubleType() else value
