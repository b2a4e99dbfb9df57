"""Text and log queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.plans.logs import orders, words
from tallyloom.sources import filesystem
from tallyloom.sources.tables import read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in a data root's ``documents`` table, or in a folder of plain text files."""
    try:
        documents = read_table(spark, data_dir, "documents")
    except FileNotFoundError:
        table_glob = filesystem.join(data_dir, "*.{parquet,csv}")
        if filesystem.glob(spark, table_glob) or not filesystem.exists(spark, data_dir):
            raise
        documents = spark.read.text(data_dir).withColumnRenamed("value", "text")
    return words.count_words(documents, "text")


def search_hot_keys(
    spark: SparkSession, data_dir: str, *, n: int = 5, dictionary: Sequence[str] = ()
) -> DataFrame:
    """Return each user's most frequent search terms as ``<user>_<word>`` keys."""
    searches = read_table(spark, data_dir, "conversations").filter(
        F.col("role") == "user"
    )
    return words.get_top_words_per_user(searches, "conv_id", "text", n, dictionary)


def order_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the order log in a file or folder and aggregate it by area and category."""
    filesystem.require_paths(spark, [data_dir])
    return orders.aggregate_by_area_and_category(
        orders.parse_orders(spark.read.text(data_dir))
    )
