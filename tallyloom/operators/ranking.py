"""Top-N queries, row numbers, running totals and pagination without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.arrays import integer_array
from tallyloom.functions.numeric import ColumnOrName
from tallyloom.operators.joins import join_null_safe
from tallyloom.operators.sizing import fits_broadcast
from tallyloom.sources.workspace import materialize

Order = Sequence[ColumnOrName]

# Pages that end within this many rows use a top-N query instead of a full sort.
SHALLOW_PAGE_ROWS = 10_000


def top_n(df: DataFrame, n: int, order: Order, name: str = "position") -> DataFrame:
    """Return the first ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], n: int, order: Order, name: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark also applies the ``row_number`` limit before the shuffle, so even a huge group shuffles
    only ``n`` rows from each task.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, position).filter(F.col(name) <= n)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row according to ``order``."""
    return top_n_per_group(df, keys, 1, order, "_place").drop("_place")


def collect_list_ordered(item: ColumnOrName, *order: ColumnOrName) -> Column:
    """Collect a group's items into an array sorted ascending by ``order``, then by item."""
    entries = F.collect_list(
        F.named_struct(F.lit("key"), F.struct(*order), F.lit("item"), item)
    )
    return F.sort_array(entries)["item"]


def number_rows(df: DataFrame, order: Order, name: str = "position") -> DataFrame:
    """Add consecutive row numbers starting at 1.

    The rows are range-partitioned and sorted, and each partition is offset by the row count of
    the preceding ones. Only one row per partition is collected to the driver.
    """
    sorted_df = _materialize_sorted_partitions(df, order)
    if _is_single_partition(sorted_df):
        return sorted_df.withColumn(name, F.col("_row") + 1).drop("_block", "_row")
    partition_stats = (
        sorted_df.groupBy("_block").agg(F.min("_row"), F.count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    preceding_rows = 0
    for partition_id, first_row_id, row_count in sorted(partition_stats):
        offsets[partition_id] = preceding_rows + 1 - first_row_id
        preceding_rows += row_count
    offset = integer_array(offsets)[F.col("_block")]
    return sorted_df.withColumn(name, F.col("_row") + offset).drop("_block", "_row")


def number_catalog_rows(
    df: DataFrame, catalog_df: DataFrame, order: Order, name: str = "position"
) -> DataFrame:
    """Add row numbers to a DataFrame with at most one row per row of ``catalog_df``.

    Uses a single-partition window if the catalog fits in a broadcast, otherwise a distributed sort.
    """
    if fits_broadcast(catalog_df):
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
    return number_rows(df, order, name).withColumn(name, F.col(name).cast("int"))


def number_rows_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, name: str = "position"
) -> DataFrame:
    """Add row numbers starting at 1 within groups of any size."""
    sorted_df = _materialize_sorted_partitions(df, [*keys, *order])
    local_keys = ["_block", *keys]
    if _is_single_partition(sorted_df):
        row_number = F.row_number().over(
            Window.partitionBy(*local_keys).orderBy("_row")
        )
        return sorted_df.select(*df.columns, row_number.cast("bigint").alias(name))
    cumulative_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_block"))
    offsets_df = (
        sorted_df.groupBy(*local_keys)
        .agg(F.count("*").alias("_size"), F.max("_row").alias("_last_row"))
        .select(*local_keys, (cumulative_count - F.col("_last_row")).alias("_shift"))
    )
    row_number = (F.col("_row") + F.col("_shift")).alias(name)
    return join_null_safe(sorted_df, offsets_df, local_keys).select(
        *df.columns, row_number
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, totals: Mapping[str, str]
) -> DataFrame:
    """Add running totals within groups of any size; empty ``keys`` means a single group.

    ``totals`` maps each output column to the non-null column it sums up to and including the
    current row. ``<output column>_final`` holds the group total. A group may span many sorted
    partitions: each is summed locally, then offset by the totals of the preceding partitions.
    """
    sorted_df = _materialize_sorted_partitions(df, [*keys, *order])
    local_keys = ["_block", *keys]
    local_win = Window.partitionBy(*local_keys)
    running_win = local_win.orderBy("_row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_df = sorted_df.withColumns(
        {name: F.sum(c).over(running_win) for name, c in totals.items()}
    )
    if _is_single_partition(sorted_df):
        group_totals = {
            f"{name}_final": F.sum(c).over(local_win) for name, c in totals.items()
        }
        return local_df.withColumns(group_totals).drop("_block", "_row")

    group_win = Window.partitionBy(*keys)
    prior_win = group_win.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums_df = sorted_df.groupBy(*local_keys).agg(
        *[F.sum(c).alias(name) for name, c in totals.items()]
    )
    offsets_df = sums_df.select(
        *local_keys,
        *[
            F.zeroifnull(F.sum(name).over(prior_win)).alias(f"_before_{name}")
            for name in totals
        ],
        *[F.sum(name).over(group_win).alias(f"{name}_final") for name in totals],
    )
    return join_null_safe(local_df, offsets_df, local_keys).select(
        *df.columns,
        *[(F.col(name) + F.col(f"_before_{name}")).alias(name) for name in totals],
        *[f"{name}_final" for name in totals],
    )


def paginate(df: DataFrame, order: Order, page: int, page_size: int) -> DataFrame:
    """Return one page of search results, with ``position`` and ``total_matches`` columns.

    The input is read twice, so materialize it if it is expensive to compute.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be at least 1")
    end = page * page_size
    if end <= SHALLOW_PAGE_ROWS:
        numbered_df = top_n(df, end, order)
    else:
        df = numbered_df = number_rows(df, order)
    return numbered_df.filter(
        F.col("position").between(end - page_size + 1, end)
    ).withColumns(
        {
            "position": F.col("position").cast("bigint"),
            "total_matches": df.agg(F.count("*")).scalar(),
        }
    )


def _materialize_sorted_partitions(df: DataFrame, order: Order) -> DataFrame:
    """Sort and materialize a DataFrame, since range partition boundaries vary between runs.

    Ties are broken by source partition ID, so that a heavily duplicated sort key can still be
    split across several partitions.
    """
    sorted_df = df.withColumn("_block", F.spark_partition_id()).orderBy(
        *order, "_block"
    )
    id_cols = {
        "_block": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols))


def _is_single_partition(sorted_df: DataFrame) -> bool:
    """Return whether adaptive query execution coalesced the sorted rows into one partition."""
    return sorted_df.rdd.getNumPartitions() <= 1
