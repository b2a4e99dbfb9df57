"""Movie queries over a data root."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from tallyloom.plans.movies import catalog, histories
from tallyloom.plans.movies.inputs import load_movie_tables, read_movie_tables


def movie_catalog_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse catalog entries into title, release year and genre list."""
    (movies,) = read_movie_tables(spark, data_dir, "movies")
    return catalog.parse_catalog(movies)


def movie_title_index(
    spark: SparkSession, data_dir: str, *, page_size: int = catalog.PAGE_SIZE
) -> DataFrame:
    """Assign each movie a position and page number in the alphabetical catalog."""
    (movies,) = read_movie_tables(spark, data_dir, "movies")
    return catalog.build_title_index(movies, page_size)


def movie_catalog_search(
    spark: SparkSession,
    data_dir: str,
    *,
    text: str = "the",
    genre: str = "Drama",
    min_rating: float = 3.0,
    max_rating: float = 5.0,
    min_count: int = 5,
    sort_by: str = "n",
    page: int = 1,
    page_size: int = catalog.PAGE_SIZE,
) -> DataFrame:
    """Search rated movies by title, genre, mean rating and rating count; return one page."""
    search = catalog.CatalogSearch(
        text, genre, min_rating, max_rating, min_count, sort_by
    )
    movies, ratings = read_movie_tables(spark, data_dir, "movies", "movie_ratings")
    return catalog.search_catalog(movies, ratings, search, page, page_size)


def movie_detail(
    spark: SparkSession, data_dir: str, *, movie_ids: Sequence[int] = (0, 1, 7, 50)
) -> DataFrame:
    """Look up rated movies by ID, including those missing from the catalog."""
    movies, ratings = read_movie_tables(spark, data_dir, "movies", "movie_ratings")
    return catalog.look_up_movies(movies, ratings, movie_ids)


def viewer_movie_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each viewer's rated movies into one chronological list, with rating totals."""
    (ratings,) = read_movie_tables(spark, data_dir, "movie_ratings")
    return histories.build_movie_lists(ratings)


def viewer_movie_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = 100
) -> DataFrame:
    """List each viewer's rated movies chronologically, in pages of at most ``page_size``."""
    (ratings,) = read_movie_tables(spark, data_dir, "movie_ratings")
    return histories.paginate_movie_lists(ratings, page_size)
