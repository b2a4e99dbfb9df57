"""Schemas and readers for the input tables in a data root.

A data root is a local or remote directory with a ``<table>.parquet`` or ``<table>.csv`` for each
table, the output directory of a job that maintains the table, or the JDBC URL of a database.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyloom.sources import filesystem
from tallyloom.sources.database import Database
from tallyloom.sources.files import read_csv_by_name
from tallyloom.sources.snapshots import SnapshotTable

SCHEMAS = {
    "movies": "movie_id bigint, title string, genres string",
    "viewers": "user_id bigint, gender string, age int, occupation int, zip_code string",
    "movie_ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "platform_users": """
        user_id bigint, username string, real_name string, gender string, age int, major string,
        user_type string, create_time timestamp_ntz""",
    "subjects": """
        subject_id bigint, subject_name string, creator string, status string, category string,
        credit int, create_time timestamp_ntz""",
    "study_logs": """
        study_id bigint, title string, subject_id bigint, subject_name string, summary string,
        content string, creator string, create_time timestamp_ntz, download_count int,
        duration int""",
    "subject_ratings": """
        rating_id bigint, user_id bigint, subject_id bigint, rating double, interaction_count int,
        remark string, created_at timestamp_ntz""",
    "job_listings": """
        listing_id bigint, job_name string, job_area string, salary_lower int, salary_high int,
        com_name string, com_type string, com_size string, work_year string, education string,
        job_benefits string, city string, district string, street string""",
    "job_cards": """
        card_id bigint, board string, keyword string, city string, title string, company string,
        salary_text string, area string, tags string, com_info string, card_lines array<string>""",
    "credit_accounts": """
        account_id bigint, limit_bal bigint, sex int, education int, marriage int, age int,
        pay_0 int, pay_2 int, pay_3 int, pay_4 int, pay_5 int, pay_6 int,
        bill_amt1 bigint, bill_amt2 bigint, bill_amt3 bigint,
        bill_amt4 bigint, bill_amt5 bigint, bill_amt6 bigint,
        pay_amt1 bigint, pay_amt2 bigint, pay_amt3 bigint,
        pay_amt4 bigint, pay_amt5 bigint, pay_amt6 bigint, default_next_month int""",
    "market_quotes": """
        quote_id bigint, kind string, symbol string, symbol_name string, quoted_at timestamp_ntz,
        price string, prev_close string, volume string, amount string, sector_pct string""",
    "image_predictions": """
        image_id bigint, image_path string, true_label int, true_name string, pred_label int,
        pred_name string, confidence double""",
    "training_histories": "run_id bigint, epoch bigint, score double",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Maps alternative CSV header names to schema column names, per table.
HEADER_ALIASES = {
    "credit_accounts": {
        "id": "account_id",
        "default.payment.next.month": "default_next_month",
        "default payment next month": "default_next_month",
    },
}


def get_table_schema(name: str) -> StructType:
    """Return the declared schema of a table."""
    return StructType.fromDDL(SCHEMAS[name])


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return filesystem.join(data_dir, f"{name}.parquet")


def is_database_root(data_dir: str) -> bool:
    """Return whether a data root is a JDBC URL."""
    return str(data_dir).startswith("jdbc:")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return read_tables(spark, data_dir, name)[0]


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables, failing fast if any is missing."""
    if is_database_root(data_dir):
        return [
            _read_from_database(spark, Database.at(spark, data_dir), name)
            for name in names
        ]
    return [_read_from_folder(spark, data_dir, name) for name in names]


def register_views(tables: dict[str, DataFrame], across_sessions: bool = False) -> None:
    """Register tables as temp views, or as ``global_temp.<name>`` if ``across_sessions`` is set."""
    for name, df in tables.items():
        if across_sessions:
            df.createOrReplaceGlobalTempView(name)
        else:
            df.createOrReplaceTempView(name)


def _read_from_folder(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    parquet_path = get_table_path(data_dir, name)
    csv_path = filesystem.join(data_dir, f"{name}.csv")
    if filesystem.exists(spark, parquet_path):
        return spark.read.schema(SCHEMAS[name]).parquet(parquet_path)
    if filesystem.exists(spark, csv_path):
        return read_csv_by_name(
            spark, csv_path, get_table_schema(name), HEADER_ALIASES.get(name)
        )
    snapshot_table = SnapshotTable(
        spark, filesystem.join(data_dir, name), SCHEMAS[name]
    )
    if snapshot_table.exists():
        return snapshot_table.read()
    raise FileNotFoundError(f"Missing input: {parquet_path} or {csv_path}")


def _read_from_database(
    spark: SparkSession, database: Database, name: str
) -> DataFrame:
    schema = get_table_schema(name)
    df = database.read(spark, name, split_by=schema.names[0])
    return df.select(*[df[field.name].cast(field.dataType) for field in schema])
