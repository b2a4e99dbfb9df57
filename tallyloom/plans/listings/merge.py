"""Upsert incoming listings, filling missing fields without overwriting existing values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numeric import percent
from tallyloom.functions.text import is_non_empty
from tallyloom.operators.ranking import number_rows
from tallyloom.sources.workspace import materialize

JOB_KEY = ["job_name", "com_name"]
FILLABLE_FIELDS = ("education", "work_year", "com_type", "com_size")
MERGE_AUDIT_COLUMNS = ("card_id bigint", "outcome string", "filled array<string>")


def merge_listings(listings: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return all listings after the upsert, with ``card_id``, ``outcome`` and ``filled`` audit columns.

    ``incoming`` must have one row per job. Each row matches only that job's oldest listing, found
    by aggregating first, so both joins stay one-to-one even if a job has duplicate listings. New
    jobs get sequential ids starting after the current maximum.
    """
    id_aggs = F.min("listing_id").alias("listing_id"), F.max("listing_id").alias(
        "newest_id"
    )
    jobs = materialize(
        listings.groupBy(*JOB_KEY).agg(*id_aggs).join(incoming, JOB_KEY, "full")
    )
    incoming_jobs = jobs.filter(F.isnotnull("card_id")).drop("newest_id")
    existing = _fill_missing_fields(
        listings, incoming_jobs.filter(F.isnotnull("listing_id"))
    )

    max_id = F.zeroifnull(jobs.agg(F.max("newest_id")).scalar())
    inserts = number_rows(
        incoming_jobs.filter(F.isnull("listing_id")), ["card_id"], "listing_id"
    ).withColumns(
        {
            "listing_id": F.col("listing_id") + max_id,
            "street": F.lit(""),
            "outcome": F.lit("inserted"),
            "filled": F.array(),
        }
    )
    return existing.unionByName(inserts)


def merge_metrics() -> list[Column]:
    """Return aggregate expressions for update, insert and fill counts, and post-merge coverage."""
    fill_counts = [
        F.count_if(F.array_contains("filled", field)).alias(field)
        for field in FILLABLE_FIELDS
    ]
    return [
        F.count_if(F.col("outcome") == "updated").alias("updated"),
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.struct(*fill_counts).alias("fills"),
        fillable_coverage(),
    ]


def fillable_coverage() -> Column:
    """Return an aggregate expression for the percentage of non-empty values in each fillable field."""
    percentages = [
        percent(F.count_if(is_non_empty(field)), F.count("*"), 1).alias(field)
        for field in FILLABLE_FIELDS
    ]
    return F.struct(*percentages).alias("coverage_pct")


def _fill_missing_fields(listings: DataFrame, matched: DataFrame) -> DataFrame:
    updates = matched.select(
        "listing_id", "card_id", F.struct(*FILLABLE_FIELDS).alias("offer")
    )
    incoming = F.col("offer")
    fill_conditions = {
        field: ~is_non_empty(field) & is_non_empty(incoming[field])
        for field in FILLABLE_FIELDS
    }
    filled_fields = F.array_compact(
        F.array(*[F.when(cond, field) for field, cond in fill_conditions.items()])
    )
    values = {
        name: F.coalesce(F.when(cond, incoming[name]), name)
        for name, cond in fill_conditions.items()
    }
    return (
        listings.join(updates, "listing_id", "left")
        .withColumns({"filled": filled_fields, **values})
        .withColumn(
            "outcome", F.when(F.size("filled") > 0, "updated").otherwise("unchanged")
        )
        .drop("offer")
    )
