"""Each viewer's rated movies in chronological order, with null timestamps last."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.ranking import collect_list_ordered, number_rows_per_group
from tallyloom.operators.skew import find_hot_keys

_CHUNK_SIZE = 10_000


def build_movie_lists(ratings: DataFrame) -> DataFrame:
    """Build one movie list per viewer, with rating totals.

    To mitigate skew, ratings for hot user IDs are sorted and counted across the cluster, so a
    single task only concatenates presorted chunks. The list must still fit in one array value;
    :func:`paginate_movie_lists` has no such limit.
    """
    history = ratings.dropna(subset=["user_id", "movie_id"])
    hot_keys = find_hot_keys(history, "user_id")
    if hot_keys is None:
        return _build_short_lists(history)
    short_lists = _build_short_lists(history.join(hot_keys, "user_id", "left_anti"))
    return short_lists.unionByName(
        _build_long_lists(history.join(hot_keys, "user_id", "left_semi"))
    )


def paginate_movie_lists(ratings: DataFrame, page_size: int) -> DataFrame:
    """Paginate each viewer's movies chronologically so that no task holds a full history."""
    history = ratings.dropna(subset=["user_id", "movie_id"]).drop("rating")
    sort_cols = [F.asc_nulls_last("rated_at"), "movie_id"]
    return (
        number_rows_per_group(history, ["user_id"], sort_cols)
        .groupBy("user_id", F.ceil(F.col("position") / page_size).alias("page"))
        .agg(collect_list_ordered("movie_id", "position").alias("movie_ids"))
    )


def _build_short_lists(history: DataFrame) -> DataFrame:
    ordered_ids = collect_list_ordered(
        "movie_id", F.isnull("rated_at"), "rated_at"
    ).alias("movie_ids")
    distinct_movies = (
        F.size(F.array_distinct("movie_ids")).cast("bigint").alias("distinct_movies")
    )
    lists = history.groupBy("user_id").agg(ordered_ids, *_rating_aggregates())
    return lists.select("user_id", "movie_ids", "n", distinct_movies, "rating_sum")


def _build_long_lists(history: DataFrame) -> DataFrame:
    chunks = paginate_movie_lists(history, _CHUNK_SIZE).groupBy("user_id")
    lists = chunks.agg(
        F.flatten(collect_list_ordered("movie_ids", "page")).alias("movie_ids")
    )
    distinct_movies = F.count_distinct("movie_id").alias("distinct_movies")
    return lists.join(
        history.groupBy("user_id").agg(distinct_movies, *_rating_aggregates()),
        "user_id",
    )


def _rating_aggregates() -> list[Column]:
    return [F.count("*").alias("n"), F.zeroifnull(F.sum("rating")).alias("rating_sum")]
