"""Build the nested summary document served by the movie site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.ranking import collect_list_ordered
from tallyloom.plans.movies.audiences import MEN_25_34, WOMEN_18_24
from tallyloom.plans.movies.catalog import build_movie_entries
from tallyloom.plans.movies.inputs import MovieTables
from tallyloom.plans.movies.statistics import WIDELY_RATED
from tallyloom.plans.movies.totals import genre_totals, mean_rating

MOST_RATED_LIMIT = 500
STARS = range(1, 6)


def build_site_summary(
    tables: MovieTables, audience_totals: DataFrame, entries: DataFrame
) -> DataFrame:
    """Build a single row of totals and top-N lists from audience totals and all movie entries.

    Ratings with a null movie ID or value are excluded.
    """
    most_rated_order = [-F.col("n")]
    top_rated_order = [-F.col("avg_rating"), -F.col("n")]
    movies = entries.drop("genres")
    female_totals = audience_totals.filter(F.col("audience") == WOMEN_18_24)
    male_totals = audience_totals.filter(F.col("audience") == MEN_25_34)
    ranked_lists = {
        "movie_stats": _collect_sorted_array(
            movies, most_rated_order, MOST_RATED_LIMIT
        ),
        "top10_movies": _collect_sorted_array(
            movies.filter(F.col("n") >= WIDELY_RATED), top_rated_order, 10
        ),
        "female_top10": _collect_sorted_array(
            build_movie_entries(female_totals, tables.movies).drop("genres"),
            top_rated_order,
            10,
        ),
        "genre_stats": _collect_sorted_array(
            _build_genre_entries(audience_totals, tables.movies), most_rated_order
        ),
        "male_genre_top3": _collect_sorted_array(
            _build_genre_entries(male_totals, tables.movies), top_rated_order, 3
        ),
    }
    star_counts = [
        F.count_if((F.col("rating") >= star) & (F.col("rating") < star + 1))
        for star in STARS
    ]
    counts = tables.ratings.filter(F.isnotnull("movie_id")).agg(
        F.count("rating").alias("total_ratings"),
        F.array(*star_counts).alias("star_counts"),
    )
    return counts.select(
        tables.movies.agg(F.count("*")).scalar().alias("total_movies"),
        tables.viewers.agg(F.count("*")).scalar().alias("total_users"),
        "total_ratings",
        *[items.alias(name) for name, items in ranked_lists.items()],
        "star_counts",
    )


def _build_genre_entries(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    totals = genre_totals(
        movie_totals.filter(F.col("rated") > 0).join(movies, "movie_id")
    )
    return totals.select("genre", mean_rating(2), F.col("rated").alias("n"))


def _collect_sorted_array(
    entries: DataFrame, sort_cols: list[Column], limit: int | None = None
) -> Column:
    """Collect entries into a sorted array, breaking ties on the key (the first column)."""
    sort_cols = [*sort_cols, entries.columns[0]]
    if limit is not None:
        entries = entries.orderBy(*sort_cols).limit(limit)
    return entries.agg(
        collect_list_ordered(F.struct(*entries.columns), *sort_cols)
    ).scalar()
