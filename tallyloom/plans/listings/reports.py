"""Job market metrics and data quality reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.labels import LabeledBins, custom_sort_key
from tallyloom.functions.numeric import clip, percent, safe_divide
from tallyloom.functions.text import default_if_empty, is_non_empty
from tallyloom.operators.counting import coverage
from tallyloom.operators.ranking import number_rows, number_rows_per_group
from tallyloom.plans.listings.merge import FILLABLE_FIELDS
from tallyloom.plans.listings.pay import midpoint_pay
from tallyloom.plans.listings.vocabulary import UNKNOWN
from tallyloom.sources.literals import create_single_column_table
from tallyloom.sources.workspace import materialize

MARKET_DIMENSIONS = ["city", "education", "com_type", "com_size", "com_name"]
TOP_N_EMPLOYERS = 15
EDUCATION_ORDER = ("博士", "硕士", "本科", "大专")
EXPERIENCE_ORDER = ("应届", "1-3年", "3-5年", "5-10年", "10年以上")
PAY_BAND_WIDTH = 10

COVERAGE_GRADES = LabeledBins({"OK": 80, "WARN": 50}, lowest="FAIL", inclusive=False)
MISSING_FIELD_FLAGS = {
    "company": "NO_COMPANY",
    "salary": "NO_SALARY",
    "education": "NO_EDU",
    "work_year": "NO_WY",
}

DEMAND_DIMENSIONS = {
    "city": "city_mean",
    "com_type": "type_mean",
    "com_size": "size_mean",
}
DEMAND_LEVELS = LabeledBins({"高": 65, "中": 30}, lowest="低")
FULL_SCORE_AT_PCT = 95


def compute_kpis(listings: DataFrame) -> DataFrame:
    """Compute one row of KPIs in a single pass by pre-aggregating by city."""
    by_city = listings.groupBy("city").agg(
        F.count("*").alias("n"),
        F.sum(midpoint_pay()).alias("pay"),
        F.count(midpoint_pay()).alias("paid"),
        F.max("salary_high").alias("highest"),
    )
    city_sort_key = F.when(F.isnotnull("city"), F.struct(-F.col("n"), "city"))
    return by_city.agg(
        F.zeroifnull(F.sum("n")).alias("total_jobs"),
        safe_divide(F.sum("pay"), F.sum("paid"), 1).alias("avg_salary"),
        F.max("highest").alias("max_salary"),
        F.min_by("city", city_sort_key).alias("top_city"),
        F.count("city").alias("city_count"),
    )


def compute_market_shares(
    listings: DataFrame, top_n_employers: int = TOP_N_EMPLOYERS
) -> DataFrame:
    """Compute listing shares by city, education, industry, company size and top employer."""
    counts = materialize(
        listings.unpivot([], MARKET_DIMENSIONS, "dimension", "label")
        .groupBy("dimension", "label")
        .agg(F.count("*").alias("n"))
    )
    totals = counts.groupBy("dimension").agg(
        F.sum(F.when(is_non_empty("label"), F.col("n"))).alias("covered"),
        F.sum("n").alias("total"),
    )
    labelled = counts.filter(is_non_empty("label"))
    is_employer = F.col("dimension") == "com_name"
    count_order = [F.desc("n"), "label"]
    top_employers = (
        labelled.filter(is_employer).orderBy(*count_order).limit(top_n_employers)
    )
    education_sort_key = F.when(
        F.col("dimension") == "education", custom_sort_key("label", EDUCATION_ORDER)
    )
    report_df = labelled.filter(~is_employer).unionByName(top_employers)
    ranked = number_rows_per_group(
        report_df, ["dimension"], [education_sort_key, *count_order]
    )
    return ranked.join(totals, "dimension").select(
        *counts.columns,
        "covered",
        "total",
        percent("n", "covered", 1).alias("pct"),
        F.col("position").cast("int"),
    )


def compute_pay_by_experience(listings: DataFrame) -> DataFrame:
    """Compute mean pay by experience level; standard levels rank first, even with no listings."""
    pay_columns = {
        "avg_low": "salary_lower",
        "avg_high": "salary_high",
        "avg_salary": midpoint_pay(),
    }
    means = [
        F.round(F.avg(value), 1).alias(name) for name, value in pay_columns.items()
    ]
    grouped = listings.filter(is_non_empty("work_year")).groupBy("work_year")
    standard_levels = create_single_column_table(
        listings.sparkSession, EXPERIENCE_ORDER, "work_year string"
    )
    all_levels = grouped.agg(F.count("*").alias("n"), *means).join(
        standard_levels, "work_year", "full"
    )
    ordered = number_rows(
        all_levels, [custom_sort_key("work_year", EXPERIENCE_ORDER), "work_year"]
    )
    return ordered.select(
        "work_year",
        F.col("position").cast("int"),
        F.zeroifnull("n").alias("n"),
        *pay_columns,
    )


def count_by_pay_band(listings: DataFrame, width: int = PAY_BAND_WIDTH) -> DataFrame:
    """Count listings per pay band from 0 to the highest observed band, including empty bands."""
    counts = materialize(
        listings.filter(midpoint_pay() >= 0)
        .groupBy(F.floor(midpoint_pay() / width).alias("id"))
        .agg(F.count("*").alias("n"))
    )
    num_bands = counts.agg(F.zeroifnull(F.max("id") + 1)).first()[0]
    start = F.col("id") * width
    all_bands = listings.sparkSession.range(num_bands).join(counts, "id", "left")
    return all_bands.select(
        start.cast("int").alias("band_start"),
        F.format_string("%d-%dK", start, start + width).alias("label"),
        F.zeroifnull("n").alias("n"),
    )


def compute_field_completeness(listings: DataFrame) -> DataFrame:
    """Compute each field's completeness and its OK, WARN or FAIL status."""
    return coverage(listings, _completeness_checks()).withColumn(
        "status", COVERAGE_GRADES.of("coverage_pct")
    )


def find_incomplete_listings(listings: DataFrame) -> DataFrame:
    """Return the IDs of listings that lack required fields, with a flag per missing field."""
    flagged = listings.select("listing_id", missing_field_flags().alias("flags"))
    return flagged.filter(F.size("flags") > 0)


def missing_field_flags(**overrides: Column) -> Column:
    """Return flags for missing required fields; ``overrides`` replaces default checks by field."""
    checks = _completeness_checks() | overrides
    flags = [
        F.when(~checks[field], flag) for field, flag in MISSING_FIELD_FLAGS.items()
    ]
    return F.array_compact(F.array(*flags))


def count_jobs(listings: DataFrame) -> DataFrame:
    """Count listings per combination of city, industry and company size."""
    keys = [default_if_empty(name, UNKNOWN).alias(name) for name in DEMAND_DIMENSIONS]
    return listings.groupBy(*keys).agg(F.count("*").alias("job_count"))


def with_demand_score(
    df: DataFrame, count_column: str, min_count: Column, max_count: Column
) -> DataFrame:
    """Scale ``count_column`` to a ``score`` from 0 to 100, and add its ``demand_level``."""
    raw_score = percent(
        (F.col(count_column) - min_count) * 100,
        (max_count - min_count) * FULL_SCORE_AT_PCT,
        1,
    )
    scored = df.withColumn("score", clip(F.zeroifnull(raw_score), 0, 100))
    return scored.withColumn("demand_level", DEMAND_LEVELS.of("score"))


def compute_hiring_demand(listings: DataFrame) -> DataFrame:
    """Score demand per (city, industry, company size), with each dimension's mean job count."""
    counts = materialize(count_jobs(listings))
    min_count, max_count = (
        counts.agg(agg_func("job_count")).scalar() for agg_func in (F.min, F.max)
    )
    demand = with_demand_score(counts, "job_count", min_count, max_count)
    columns = [*demand.columns, *DEMAND_DIMENSIONS.values()]
    for dimension, mean_column in DEMAND_DIMENSIONS.items():
        means = counts.groupBy(dimension).agg(F.avg("job_count").alias(mean_column))
        demand = demand.join(means, dimension)
    return demand.select(*columns)


def _completeness_checks() -> dict[str, Column]:
    has_pay = (F.zeroifnull("salary_lower") != 0) & (F.zeroifnull("salary_high") != 0)
    text_checks = {field: is_non_empty(field) for field in FILLABLE_FIELDS}
    return {**text_checks, "company": is_non_empty("com_name"), "salary": has_pay}
