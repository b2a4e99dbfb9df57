"""Tests for joining ratings to viewer and movie tables that are both too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from tallyloom.operators import joins, skew
from tallyloom.plans.movies import queries
from tallyloom.session import changed_settings
from tests.support import as_on_a_cluster, rows, write_table

# Synthetic skewed data: three movies account for 80% of the ratings.
GENRES = [
    "Drama",
    "Comedy|Drama",
    "Horror",
    "Romance|Drama",
    "Action|Comedy",
    "Western",
]
MOVIES = [(n, f"Film {n} ({1989 + n % 30})", GENRES[n % 6]) for n in range(300)]
VIEWERS = [(n, "FFM"[n % 3], (18, 25)[n % 2], n % 7) for n in range(200)]
RATINGS = [
    (n % 199, n % 3 + 1 if n % 5 else n // 5 % 300, n % 4 + 1.0, n) for n in range(6000)
]


@pytest.fixture(autouse=True)
def room_for_a_few_rows(spark):
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "400"}
    with as_on_a_cluster(spark), changed_settings(spark, broadcast_conf):
        yield


def write_tables(root, movies=MOVIES, viewers=VIEWERS, ratings=RATINGS) -> str:
    write_table(root, "movies", movies)
    write_table(root, "viewers", viewers)
    return write_table(root, "movie_ratings", ratings)


def test_find_top_keys_respects_limit_and_returns_none_without_skew(spark):
    sample_df = spark.range(4000).select(
        F.expr("if(id % 2 = 0, id % 4, id % 1000)").alias("key")
    )
    assert rows(skew.find_top_keys(sample_df, "key", 3)) == [(0,), (1,), (2,)]
    assert skew.find_top_keys(sample_df.filter("key % 2 = 1"), "key", 3) is None


@pytest.mark.parametrize(
    ("size", "join"), [("1m", "ShuffledHashJoin"), ("100", "SortMergeJoin")]
)
def test_uses_shuffled_hash_join_only_for_small_partitions(spark, capsys, size, join):
    joined_df = spark.range(8000).join(spark.range(2000), "id")
    advisory_size_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": size}
    with changed_settings(spark, advisory_size_conf), joins.bounded_hash_joins(spark):
        assert len(joined_df.collect()) == 2000
    joined_df.explain()
    assert join in capsys.readouterr().out.partition("Initial Plan")[0]
    assert spark.conf.get(joins.HASH_JOIN_LIMIT_SETTING, None) is None
