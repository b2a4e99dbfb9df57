"""The raw account table and its columns. Monthly columns are ordered from newest to oldest."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.tables import read_table

ID_COLUMN = "account_id"
LABEL_COLUMN = "default_next_month"
DELAY_COLUMNS = ("pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6")
BILL_COLUMNS = tuple(f"bill_amt{month}" for month in range(1, 7))
PAYMENT_COLUMNS = tuple(f"pay_amt{month}" for month in range(1, 7))
AMOUNT_COLUMNS = ("limit_bal", *BILL_COLUMNS, *PAYMENT_COLUMNS)


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw account table from ``data_dir``."""
    return read_table(spark, data_dir, "credit_accounts")
