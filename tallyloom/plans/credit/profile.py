"""Data profiling for the raw account table."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numeric import clip, percent, safe_divide
from tallyloom.operators.correlation import correlation_matrix
from tallyloom.operators.counting import totals_with_duplicates
from tallyloom.operators.quantiles import quantile, rank_value_counts
from tallyloom.plans.credit.accounts import (
    AMOUNT_COLUMNS,
    BILL_COLUMNS,
    DELAY_COLUMNS,
    ID_COLUMN,
    LABEL_COLUMN,
    PAYMENT_COLUMNS,
)
from tallyloom.plans.credit.features import negative_bills
from tallyloom.sources.literals import create_small_table, create_single_column_table
from tallyloom.sources.workspace import materialize

OUTLIER_IQR_MULTIPLIER = 1.5
CORRELATION_COLUMNS = (
    "limit_bal",
    "age",
    *DELAY_COLUMNS,
    *BILL_COLUMNS,
    *PAYMENT_COLUMNS,
)
RATE_DIMENSIONS = ["pay_0", "education", "marriage", "sex"]
COMPARISON_COLUMNS = ["limit_bal", "age", "bill_amt1", "pay_amt1", *DELAY_COLUMNS]
HISTOGRAM_FEATURES = [
    "limit_bal",
    "age",
    "bill_amt1",
    "bill_amt6",
    "pay_amt1",
    "pay_amt6",
]
HISTOGRAM_BINS = 60
PERCENTILES = (1, 25, 50, 75, 99)
# KLL sketch size; gives a maximum normalized rank error of about 1 in 5,000.
SKETCH_SIZE = 16_384
# Number of scan tasks whose sketches are merged by a single task.
SKETCH_FAN_IN = 1_000


def profile_columns(accounts: DataFrame) -> DataFrame:
    """Compute null counts, moments, exact quartiles and outlier counts per column.

    The accounts are scanned once to build value counts, from which all statistics are derived.
    """
    columns = [name for name in accounts.columns if name != ID_COLUMN]
    grouped = accounts.unpivot([], columns, "column_name", "value").groupBy(
        "column_name", "value"
    )
    ranked = rank_value_counts(
        grouped.agg(F.count("*").alias("n")), ["column_name"], "value"
    )
    value = F.col("value").cast("double")
    n = F.col("n")
    base_stats = materialize(
        ranked.groupBy("column_name").agg(
            F.max("population").alias("present"),
            F.sum(F.when(value.isNull(), n)).alias("null_count"),
            safe_divide(F.sum(value * n), F.max("population")).alias("mean_value"),
            F.min(value).alias("min_value"),
            quantile("value", 0.25).alias("q1"),
            quantile("value", 0.5).alias("median_value"),
            quantile("value", 0.75).alias("q3"),
            F.max(value).alias("max_value"),
        )
    )
    iqr_margin = (F.col("q3") - F.col("q1")) * OUTLIER_IQR_MULTIPLIER
    is_outlier = ~value.between(F.col("q1") - iqr_margin, F.col("q3") + iqr_margin)
    # Safe to broadcast: one row per column.
    stats = (
        ranked.join(F.broadcast(base_stats), "column_name")
        .groupBy(*base_stats.columns)
        .agg(
            F.sum((value - F.col("mean_value")) ** 2 * n).alias("squares"),
            F.sum(F.when(is_outlier, n)).alias("outliers"),
        )
    )
    is_amount = F.col("column_name").isin(*AMOUNT_COLUMNS)
    column_names = create_single_column_table(
        accounts.sparkSession, columns, "column_name string"
    )
    return column_names.join(stats, "column_name", "left").select(
        "column_name",
        F.zeroifnull("present").alias("n"),
        F.zeroifnull("null_count").alias("null_count"),
        "mean_value",
        F.sqrt(safe_divide("squares", F.col("present") - 1)).alias("std_value"),
        "min_value",
        "q1",
        "median_value",
        "q3",
        "max_value",
        F.when(is_amount, F.zeroifnull("outliers")).alias("outlier_count"),
    )


def run_quality_checks(accounts: DataFrame) -> DataFrame:
    """Count undocumented codes, negative bills, nulls, duplicates and outcomes in a summary row."""
    values = accounts.drop(ID_COLUMN)
    checks = {
        "bad_education": ~F.col("education").between(1, 4),
        "bad_marriage": ~F.col("marriage").between(1, 3),
        "negative_bills": negative_bills(),
        "incomplete_accounts": reduce(
            operator.or_, map(F.isnull, values.drop(LABEL_COLUMN).columns)
        ),
    }
    label = F.col(LABEL_COLUMN)
    outcomes = {
        "defaulted": label == 1,
        "repaid": label == 0,
        "unlabelled": label.isNull(),
    }
    return totals_with_duplicates(
        values, {"accounts": F.lit(1), **checks, **outcomes}
    ).select(
        "accounts",
        *checks,
        F.col("duplicates").alias("duplicate_accounts"),
        *outcomes,
        safe_divide("repaid", "defaulted", 2).alias("imbalance"),
    )


def compute_correlations(accounts: DataFrame) -> DataFrame:
    """Compute the correlation matrix of limits, age, delays, bills and payments."""
    return correlation_matrix(accounts, CORRELATION_COLUMNS)


def compute_default_rates(accounts: DataFrame) -> DataFrame:
    """Compute the default rate by latest payment status, education, marital status and sex."""
    return (
        accounts.unpivot(LABEL_COLUMN, RATE_DIMENSIONS, "dimension", "code")
        .filter(F.isnotnull("code"))
        .groupBy("dimension", "code")
        .agg(
            F.count("*").alias("accounts"),
            F.count(LABEL_COLUMN).alias("labelled"),
            percent(F.sum(LABEL_COLUMN), F.count(LABEL_COLUMN)).alias("default_pct"),
        )
    )


def compute_means_by_outcome(accounts: DataFrame) -> DataFrame:
    """Compute the means of the main features for defaulted and non-defaulted accounts."""
    return (
        accounts.filter(F.isnotnull(LABEL_COLUMN))
        .unpivot(LABEL_COLUMN, COMPARISON_COLUMNS, "feature", "value")
        .groupBy(LABEL_COLUMN, "feature")
        .agg(F.count("value").alias("n"), F.avg("value").alias("mean_value"))
    )


def compute_histograms(accounts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute equal-width histograms of the main features by outcome, including empty bins."""
    min_max = accounts.agg(
        *[F.array(F.min(name), F.max(name)) for name in HISTOGRAM_FEATURES]
    )
    ranges = dict(zip(HISTOGRAM_FEATURES, min_max.first()))
    counts = (
        accounts.withColumns(
            {name: _bin_index(name, *bounds, bins) for name, bounds in ranges.items()}
        )
        .unpivot(LABEL_COLUMN, HISTOGRAM_FEATURES, "feature", "bin")
        .groupBy("feature", "bin")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col(LABEL_COLUMN) == 1).alias("defaulted"),
            F.count_if(F.col(LABEL_COLUMN) == 0).alias("repaid"),
        )
    )
    bin_starts = [
        (name, index, low + index * (high - low) / bins)
        for name, (low, high) in ranges.items()
        if low is not None
        for index in range(bins)
    ]
    schema = "feature string, bin int, bin_start double"
    all_bins = create_small_table(accounts.sparkSession, bin_starts, schema)
    return all_bins.join(counts, ["feature", "bin"], "left").fillna(0)


def approximate_percentiles(accounts: DataFrame) -> DataFrame:
    """Estimate percentiles of the amount columns in one pass, using a KLL sketch per column.

    Each scan task builds sketches for all columns. These are merged in two stages, so no task
    receives more than a few thousand of them.
    """
    merge_group = F.floor(F.spark_partition_id() / SKETCH_FAN_IN)
    sketches = [
        F.kll_sketch_agg_bigint(name, SKETCH_SIZE).alias(name)
        for name in AMOUNT_COLUMNS
    ]
    merged = [
        F.kll_merge_agg_bigint(name, SKETCH_SIZE).alias(name) for name in AMOUNT_COLUMNS
    ]
    n = F.kll_sketch_get_n_bigint("sketch")

    def estimate_percentile(pct: int) -> Column:
        value = F.when(
            n > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(pct / 100))
        )
        return F.struct(F.lit(pct).alias("pct"), n.alias("n"), value.alias("estimate"))

    return (
        accounts.groupBy(merge_group)
        .agg(*sketches)
        .agg(*merged)
        .unpivot([], list(AMOUNT_COLUMNS), "column_name", "sketch")
        .select(
            "column_name", F.inline(F.array(*map(estimate_percentile, PERCENTILES)))
        )
    )


def _bin_index(name: str, low: int | None, high: int | None, bins: int) -> Column:
    """Bin an integer column, using integer arithmetic to avoid float errors at bin edges."""
    if low == high:
        return F.when(F.isnotnull(name), 0)
    integer_type = "bigint" if (high - low) * bins < 2**63 else "decimal(20,0)"
    index = F.expr(
        f"(CAST({name} AS {integer_type}) - ({low})) * {bins} div {high - low}"
    )
    return clip(index, high=bins - 1).cast("int")
