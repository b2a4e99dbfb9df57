"""Joins and upserts that handle skewed keys."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.sizing import max_broadcast_rows, fits_broadcast
from tallyloom.operators.skew import find_hot_keys, find_top_keys, sample_keys
from tallyloom.session import changed_settings

HASH_JOIN_LIMIT_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table with few rows per key; ``how`` is ``inner`` or a left join.

    Spark broadcasts a lookup table within the broadcast threshold. Otherwise each hot key,
    including null, is salted in proportion to its frequency, and only the lookup rows for those
    keys are replicated. If ``facts_df`` is expensive to compute, pass the source of its join keys
    as ``keys_from`` to detect hot keys there instead.
    """
    keys_df = facts_df if keys_from is None else keys_from
    hot_keys_df = None if fits_broadcast(lookup_df) else find_hot_keys(keys_df, key)
    if hot_keys_df is None:
        return facts_df.join(lookup_df, key, how)

    num_salts = F.coalesce("_salts", F.lit(1))
    # The partition ID spreads identical rows across salts and, unlike rand(), is stable on retry.
    row_salt = F.pmod(F.hash(F.spark_partition_id(), *facts_df.columns), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            join_null_safe(df, hot_keys_df, [key], "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    joined_df = add_salt(facts_df, row_salt).join(
        add_salt(lookup_df, all_salts), [key, "_salt"], how
    )
    return joined_df.drop("_salt")


def chained_lookup_join(
    facts_df: DataFrame,
    first_df: DataFrame,
    first_key: str,
    second_df: DataFrame,
    second_key: str,
) -> DataFrame:
    """Inner-join two lookup tables, avoiding a shuffle for facts with a frequent ``second_key``.

    If ``second_df`` is too large to broadcast, its most frequently referenced rows are broadcast
    instead, up to the broadcast threshold and regardless of table size. Only the remaining facts
    are shuffled for that join. Both branches scan ``facts_df``, so pass a materialized table.
    """
    keys_df, hot_keys_df = facts_df, None
    max_rows = max_broadcast_rows(second_df)
    if max_rows and not fits_broadcast(second_df):
        keys_df = sample_keys(facts_df, first_key, second_key)
        hot_keys_df = find_top_keys(keys_df, second_key, max_rows)

    def join_first(df: DataFrame) -> DataFrame:
        return lookup_join(df, first_df, first_key, keys_from=keys_df)

    if hot_keys_df is None:
        return lookup_join(
            join_first(facts_df), second_df, second_key, keys_from=keys_df
        )

    def keep_hot(df: DataFrame) -> DataFrame:
        return df.join(hot_keys_df, second_key, "left_semi")

    def drop_hot(df: DataFrame) -> DataFrame:
        return df.join(hot_keys_df, second_key, "left_anti")

    hot_df = join_first(keep_hot(facts_df)).join(
        F.broadcast(keep_hot(second_df)), second_key
    )
    cold_df = lookup_join(
        join_first(drop_hot(facts_df)),
        second_df,
        second_key,
        keys_from=drop_hot(keys_df),
    )
    return hot_df.unionByName(cold_df)


def bounded_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow shuffled hash joins instead of sort-merge joins for queries run in this context.

    Spark uses one only if no build-side shuffle partition exceeds the advisory partition size, or
    the session's own threshold if set. Larger joins still use sort-merge, which can spill to disk.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    threshold = spark.conf.get(HASH_JOIN_LIMIT_SETTING, advisory_size)
    return changed_settings(spark, {HASH_JOIN_LIMIT_SETTING: threshold})


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on ``keys`` where null matches null, as in ``groupBy``."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def count_matches_on_either(
    df: DataFrame, pair_counts_df: DataFrame, key_a: str, key_b: str, output_col: str
) -> DataFrame:
    """Add the number of facts that match each row on ``key_a`` or ``key_b``.

    ``pair_counts_df`` holds the fact count ``n`` for each key pair. An OR join condition would
    compare every row with every fact; by inclusion-exclusion, three equi-joins on the counts give
    the same result. Null keys never match.
    """
    key_sets = {"_by_first": [key_a], "_by_second": [key_b], "_by_both": [key_a, key_b]}
    joined_df = df
    for count_col, keys in key_sets.items():
        counts_df = pair_counts_df.groupBy(*keys).agg(F.sum("n").alias(count_col))
        joined_df = joined_df.join(counts_df, keys, "left")
    match_count = (
        F.zeroifnull("_by_first")
        + F.zeroifnull("_by_second")
        - F.zeroifnull("_by_both")
    )
    return joined_df.select(*df.columns, match_count.alias(output_col))


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all updates plus the existing rows whose keys have no update."""
    unchanged_df = join_null_safe(
        existing_df, updates_df.select(*keys), keys, "left_anti"
    )
    return updates_df.unionByName(unchanged_df)
