"""The movie catalog: parsing, alphabetical index, search and lookup."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.ranking import number_rows, paginate
from tallyloom.plans.movies.totals import genre_list, mean_rating, rating_totals
from tallyloom.sources.workspace import materialize

PAGE_SIZE = 20
UNKNOWN_GENRE = "Unknown"
SORT_ORDERS = {"n": ("n", "avg_rating"), "avg_rating": ("avg_rating", "n")}


@dataclass(frozen=True)
class CatalogSearch:
    """Catalog search criteria. An empty ``text`` or ``genre`` matches every movie."""

    text: str = ""
    genre: str = ""
    min_rating: float = 0
    max_rating: float = 5
    min_count: int = 0
    sort_by: str = "n"

    def __post_init__(self):
        if self.sort_by not in SORT_ORDERS:
            raise ValueError(f"sort_by must be one of {', '.join(SORT_ORDERS)}")


def parse_catalog(movies: DataFrame) -> DataFrame:
    """Parse entries into title, release year (from the title suffix) and genre list."""
    year = F.regexp_extract("title", r"\(([0-9]{1,9})\)\z", 1).try_cast("int")
    return movies.select(
        "movie_id",
        "title",
        year.alias("release_year"),
        genre_list().alias("genre_list"),
    )


def build_title_index(movies: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Assign each movie a position and page number, sorted case-insensitively by title."""
    with_sort_key = movies.select("movie_id", "title", F.lower("title").alias("folded"))
    numbered = number_rows(
        with_sort_key, [F.asc_nulls_last("folded"), "movie_id"]
    ).drop("folded")
    return numbered.withColumn("page", F.ceil(F.col("position") / page_size))


def search_catalog(
    movies: DataFrame,
    ratings: DataFrame,
    search: CatalogSearch,
    page: int,
    page_size: int,
) -> DataFrame:
    """Return one page of matching rated movies, with total match and page counts."""
    if search.text:
        movies = movies.filter(F.lower("title").contains(search.text.lower()))
    if search.genre:
        movies = movies.filter(F.array_contains(genre_list(), search.genre))
    matches = (
        rating_totals(ratings.filter(F.isnotnull("rating")), "movie_id")
        .join(movies, "movie_id")
        .select("movie_id", "title", "n", mean_rating(2))
        .filter(F.col("avg_rating").between(search.min_rating, search.max_rating))
        .filter(F.col("n") >= search.min_count)
    )
    sort_cols = [*map(F.desc, SORT_ORDERS[search.sort_by]), "movie_id"]
    total_pages = F.ceil(F.col("total_matches") / page_size).alias("total_pages")
    page_df = paginate(materialize(matches), sort_cols, page, page_size)
    return page_df.select("position", *matches.columns, "total_matches", total_pages)


def build_movie_entries(movie_totals: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each rated movie's title, genres and rating stats, with placeholders if uncatalogued."""
    catalog = movies.withColumn("is_catalogued", F.lit(True))
    is_catalogued = F.col("is_catalogued")
    title = F.when(is_catalogued, F.col("title")).otherwise(
        F.concat(F.lit("Movie "), "movie_id")
    )
    genres = F.when(is_catalogued, genre_list()).otherwise(
        F.array(F.lit(UNKNOWN_GENRE))
    )
    rated_movies = movie_totals.filter(F.isnotnull("movie_id") & (F.col("rated") > 0))
    return rated_movies.join(catalog, "movie_id", "left").select(
        "movie_id",
        title.alias("title"),
        genres.alias("genres"),
        mean_rating(2),
        F.col("rated").alias("n"),
    )


def look_up_movies(
    movies: DataFrame, ratings: DataFrame, movie_ids: Sequence[int]
) -> DataFrame:
    """Return entries for the requested movies that have ratings, filtering both scans by ID."""
    is_requested = F.col("movie_id").isin(*movie_ids)
    movie_totals = rating_totals(ratings.filter(is_requested), "movie_id")
    entries = build_movie_entries(movie_totals, movies.filter(is_requested))
    return entries.withColumnRenamed("genres", "genre_list")
