"""Feature encoders that are fitted once, saved, and reused for training and inference."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import default_if_empty
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ranking import number_rows_per_group
from tallyloom.sources.workspace import JobFolder

_EPSILON = 1e-14


@dataclass(frozen=True)
class CodeTables:
    """Label encodings for string fields. Each code is the label's 0-based rank within its field.

    The mapping is kept in a DataFrame to support fields of any cardinality. Null and empty values
    both map to the label ``blank``.
    """

    folder: JobFolder
    table: DataFrame
    fields: Sequence[str]
    blank: str

    @classmethod
    def fit(
        cls, df: DataFrame, fields: Sequence[str], blank_label: str, folder: JobFolder
    ) -> "CodeTables":
        """Fit the encodings for all fields in one pass and save them to ``folder``."""
        label_counts_df = (
            df.unpivot([], list(fields), "field", "label")
            .groupBy("field", default_if_empty("label", blank_label).alias("label"))
            .agg(F.count("*").alias("n"))
        )
        ranked_df = number_rows_per_group(label_counts_df, ["field"], ["label"])
        code = (F.col("position") - 1).cast("int").alias("code")
        codes_df = ranked_df.select("field", "label", code, "n")
        folder.store_json("codes.json", {"fields": list(fields), "blank": blank_label})
        return cls(folder, folder.store("codes", codes_df), fields, blank_label)

    @classmethod
    def load(cls, folder: JobFolder) -> "CodeTables":
        """Load the encodings saved by :meth:`fit`."""
        return cls(folder, folder.load("codes"), **folder.load_json("codes.json"))

    @property
    def columns(self) -> list[str]:
        """The names of the columns that :meth:`encode` adds."""
        return [f"{field}_code" for field in self.fields]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add a code column for each field. Labels unseen during fitting are encoded as 0."""
        encoded_df = df
        for field, code_col in zip(self.fields, self.columns):
            codes_df = self.table.filter(F.col("field") == field).select(
                "label", "code"
            )
            label = default_if_empty(field, self.blank).alias("_label")
            encoded_df = lookup_join(
                encoded_df.withColumn("_label", label),
                codes_df.toDF("_label", code_col),
                "_label",
                "left",
                keys_from=df.select(label),
            )
        return encoded_df.select(*df.columns, *self.columns).fillna(0, self.columns)


@dataclass(frozen=True)
class Standardiser:
    """A z-score scaler based on each column's mean and population standard deviation.

    Spark's scaler uses the sample standard deviation and requires vectors, which can't hold nulls.
    """

    moments: Mapping[str, Sequence[float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Standardiser":
        """Compute the mean and standard deviation of all columns in one pass, ignoring nulls."""
        stats_df = df.agg(
            *[F.array(F.avg(name), F.stddev_pop(name)) for name in columns]
        )
        return cls(dict(zip(columns, stats_df.first())))

    def varies(self, name: str) -> bool:
        """Return whether a column varies by more than floating-point error."""
        mean, stddev = self.moments[name]
        return mean is not None and stddev > abs(mean) * _EPSILON

    def scaled(self, name: str) -> Column:
        """Return a column's z-score, or 0 if it was constant during fitting. Nulls are preserved."""
        if not self.varies(name):
            return F.when(F.isnotnull(name), 0.0)
        mean, stddev = self.moments[name]
        return (F.col(name) - mean) * (1 / stddev)

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their standardised values."""
        return df.withColumns({name: self.scaled(name) for name in self.moments})
