"""Parse order logs, where each line holds ``|``-delimited JSON objects with numbers as strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_SCHEMA = (
    "id string, timestamp string, category string, areaName string, money string"
)
MONEY_TYPE = "decimal(28,2)"

# Log timestamps look like 2019-05-08T01:03.00Z, with a dot before the seconds.
_TIMESTAMP_PATTERN = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\.[0-9]{2})Z\z"


def parse_orders(lines: DataFrame) -> DataFrame:
    """Parse log lines into one typed row per JSON object; missing or malformed fields are null."""
    json_records = lines.select(F.explode(F.split("value", r"\|")).alias("text"))
    orders = json_records.filter(F.trim("text") != "").select(
        F.inline_outer(F.array(F.from_json("text", ORDER_SCHEMA)))
    )
    iso_timestamp = F.translate(
        F.regexp_extract("timestamp", _TIMESTAMP_PATTERN, 1), ".", ":"
    )
    return orders.select(
        F.col("id").try_cast("bigint").alias("order_id"),
        iso_timestamp.try_cast("timestamp_ntz").alias("ordered_at"),
        F.col("areaName").alias("area_name"),
        "category",
        F.col("money").try_cast(MONEY_TYPE).alias("money"),
    )


def aggregate_by_area_and_category(orders: DataFrame) -> DataFrame:
    """Compute the order count, exact total and first and last order time per area and category."""
    return orders.groupBy("area_name", "category").agg(
        F.count("*").alias("order_count"),
        F.zeroifnull(F.sum("money")).cast(MONEY_TYPE).alias("total_money"),
        F.min("ordered_at").alias("first_order"),
        F.max("ordered_at").alias("last_order"),
    )
