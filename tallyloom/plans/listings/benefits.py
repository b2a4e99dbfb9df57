"""Extract benefit keywords and tags from job listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import tokenize_with_dictionary
from tallyloom.operators.joins import join_null_safe
from tallyloom.operators.ranking import collect_list_ordered, top_n, top_n_per_group
from tallyloom.sources.workspace import materialize

SEPARATORS = "/、，+"
MIN_WORD_LENGTH = 2
MAX_TAG_LENGTH = 15
MAX_LISTED_TAGS = 30
TOP_N_WORDS = 120


def get_top_keywords(
    listings: DataFrame,
    dictionary: Sequence[str],
    stop_words: Sequence[str],
    n: int = TOP_N_WORDS,
) -> DataFrame:
    """Return the ``n`` most frequent benefit keywords."""
    tokens = tokenize_with_dictionary("job_benefits", dictionary, SEPARATORS)
    word_counts = (
        listings.select(F.explode_outer(tokens).alias("word"))
        .filter(
            (F.length("word") >= MIN_WORD_LENGTH) & ~F.col("word").isin(*stop_words)
        )
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return top_n(word_counts, n, [F.desc("n"), "word"]).select("position", "word", "n")


def collect_tags_by_search(
    cards: DataFrame, max_tags: int = MAX_LISTED_TAGS
) -> DataFrame:
    """Count the distinct tags per search (keyword and city) and concatenate the first ``max_tags``."""
    search_keys = ["keyword", "city"]
    tags = materialize(
        cards.select(
            *search_keys,
            "card_id",
            F.posexplode(F.split("tags", "/")).alias("place", "piece")
        )
        .withColumn("tag", F.trim("piece"))
        .filter(F.length("tag").between(MIN_WORD_LENGTH, MAX_TAG_LENGTH))
        .groupBy(*search_keys, "tag")
        .agg(F.min(F.struct("card_id", "place")).alias("first_seen"))
    )
    tag_counts = tags.groupBy(*search_keys).agg(F.count("*").alias("tag_count"))
    concatenated_tags = (
        top_n_per_group(tags, search_keys, max_tags, ["first_seen"])
        .groupBy(*search_keys)
        .agg(
            F.array_join(collect_list_ordered("tag", "position"), "/").alias("benefits")
        )
    )
    return join_null_safe(tag_counts, concatenated_tags, search_keys)
