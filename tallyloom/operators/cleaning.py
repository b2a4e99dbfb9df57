"""Clean records with missing values and duplicates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_records(
    df: DataFrame,
    id_col: str,
    null_check_cols: Sequence[str],
    min_non_null: int,
    dedup_keys: Sequence[str],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Drop sparse records, deduplicate and fill the remaining nulls.

    A record needs at least ``min_non_null`` non-null values in ``null_check_cols``. Among duplicates
    on ``dedup_keys``, the record with the lowest ID is kept and ``copies`` holds the group size.
    """
    non_key_cols = [name for name in df.columns if name not in dedup_keys]
    agg_exprs = [F.min_by(name, id_col).alias(name) for name in non_key_cols]
    return (
        df.dropna(thresh=min_non_null, subset=list(null_check_cols))
        .groupBy(*dedup_keys)
        .agg(F.count("*").alias("copies"), *agg_exprs)
        .select(*df.columns, "copies")
        .withColumns(
            {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
        )
    )
