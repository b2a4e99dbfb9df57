"""Query entry points for the credit data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.correlation import correlation_matrix
from tallyloom.operators.ranking import top_n
from tallyloom.plans.credit import profile
from tallyloom.plans.credit.accounts import ID_COLUMN, LABEL_COLUMN, read_accounts
from tallyloom.sources.literals import create_small_table


def credit_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report undocumented codes, negative bills, missing values, duplicates and class balance."""
    return profile.run_quality_checks(read_accounts(spark, data_dir))


def credit_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of limits, age, delays, bills and payments."""
    return profile.compute_correlations(read_accounts(spark, data_dir))


def default_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by latest payment status, education, marital status and sex."""
    return profile.compute_default_rates(read_accounts(spark, data_dir))


def credit_means_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare defaulters with other accounts by limit, age, bill, payment and delays."""
    return profile.compute_means_by_outcome(read_accounts(spark, data_dir))


def credit_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = profile.HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms of the main account features by outcome."""
    return profile.compute_histograms(read_accounts(spark, data_dir), bins)


def credit_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of all amount columns in one pass, without sorting."""
    return profile.approximate_percentiles(read_accounts(spark, data_dir))
