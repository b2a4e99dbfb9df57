"""Count words in documents and search queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.text import pad_words_with_spaces
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.operators.sizing import repartition_if_small

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def count_words(df: DataFrame, text_column: str) -> DataFrame:
    """Count occurrences of each word, splitting only on spaces and line breaks."""
    # Splitting on a single literal character avoids the regex engine and is much faster.
    space = F.lit(" ")
    normalized = F.replace(
        F.replace(text_column, F.lit("\n"), space), F.lit("\r"), space
    )
    words = repartition_if_small(df).select(
        F.explode(F.split(normalized, " ")).alias("word")
    )
    return (
        words.filter(F.col("word") != "").groupBy("word").agg(F.count("*").alias("cnt"))
    )


def get_top_words_per_user(
    searches: DataFrame,
    user_column: str,
    text_column: str,
    n: int,
    dictionary: Sequence[str] = (),
) -> DataFrame:
    """Return each user's ``n`` most frequent words, each with a ``<user>_<word>`` key.

    Words are runs of letters and digits. An optional ``dictionary`` segments these runs further,
    to tokenize languages written without spaces.
    """
    segmented = (
        pad_words_with_spaces(text_column, dictionary) if dictionary else text_column
    )
    words = F.regexp_extract_all(segmented, F.lit(_WORD_PATTERN), 0)
    counts = (
        searches.select(user_column, F.explode(words).alias("word"))
        .groupBy(user_column, "word")
        .agg(F.count("*").alias("n"))
    )
    return top_n_per_group(counts, [user_column], n, [F.desc("n"), "word"]).select(
        user_column,
        "position",
        "word",
        F.concat_ws("_", user_column, "word").alias("hot_key"),
        "n",
    )
