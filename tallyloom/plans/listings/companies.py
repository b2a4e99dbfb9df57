"""Infer company industry and size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.functions.labels import Rules, case_when, match_first_rule, recode
from tallyloom.functions.text import is_non_empty, null_to_empty
from tallyloom.operators.joins import lookup_join
from tallyloom.plans.listings import vocabulary
from tallyloom.sources.files import read_csv_by_name

DIRECTORY_SCHEMA = "com_name string, com_type string, com_size string"


def read_company_directory(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a company directory from CSV, keeping the last row with a non-empty type per company.

    Files are ordered by path. ``multi_line`` allows line breaks inside quoted values, but makes
    files unsplittable, so each is read by a single task.
    """
    schema = StructType.fromDDL(DIRECTORY_SCHEMA)
    row_order = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return (
        read_csv_by_name(spark, path, schema, multi_line=multi_line)
        .withColumn("line", row_order)
        .filter(is_non_empty("com_name") & is_non_empty("com_type"))
        .groupBy("com_name")
        .agg(*[F.max_by(name, "line").alias(name) for name in ("com_type", "com_size")])
    )


def fill_missing_company_types(
    listings: DataFrame,
    directory: DataFrame,
    industry_rules: Rules = vocabulary.INDUSTRY_BY_UNAMBIGUOUS_NAME,
    size_rules: Rules = (),
) -> DataFrame:
    """Fill blank company types from the directory, falling back to name rules, and add ``origin``.

    ``directory`` must have one row per ``com_name``. When the type is inferred from the name, a
    blank size is also inferred from it using ``size_rules``.
    """
    directory_lookup = directory.select(
        "com_name",
        F.col("com_type").alias("listed_type"),
        null_to_empty("com_size").alias("listed_size"),
    )
    is_blank = ~is_non_empty("com_type")
    use_directory = is_blank & F.isnotnull("listed_type")
    inferred_type = F.when(
        is_blank & ~use_directory, match_first_rule("com_name", industry_rules)
    )
    origin = case_when(
        [
            (~is_blank, "kept"),
            (use_directory, "directory"),
            (F.isnotnull("inferred"), "rule"),
        ],
        otherwise="unresolved",
    )
    com_type = F.coalesce(
        F.when(use_directory, F.col("listed_type")), "inferred", "com_type"
    )
    should_infer_size = F.isnotnull("inferred") & ~is_non_empty("com_size")
    com_size = F.coalesce(
        F.when(use_directory, F.col("listed_size")),
        F.when(should_infer_size, match_first_rule("com_name", size_rules)),
        "com_size",
    )
    return (
        lookup_join(listings, directory_lookup, "com_name", "left")
        .withColumn("inferred", inferred_type)
        .withColumns({"origin": origin, "com_type": com_type, "com_size": com_size})
        .withColumn(
            "com_type",
            recode("com_type", vocabulary.INDUSTRY_SYNONYMS, F.col("com_type")),
        )
        .select(*listings.columns, "origin")
    )


def infer_from_names(listings: DataFrame) -> DataFrame:
    """Count listings per company and infer its type and size from its name (empty if unknown).

    The rules are applied after aggregation, so they run once per company rather than per listing.
    """
    companies = listings.filter(is_non_empty("com_name")).groupBy("com_name")
    return companies.agg(F.count("*").alias("listings")).withColumns(
        {
            "com_type": null_to_empty(
                match_first_rule("com_name", vocabulary.INDUSTRY_BY_NAME)
            ),
            "com_size": null_to_empty(
                match_first_rule("com_name", vocabulary.SIZE_BY_NAME)
            ),
        }
    )
