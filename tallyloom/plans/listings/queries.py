"""Job listing queries over a data root."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.listings import (
    benefits,
    card_lines,
    companies,
    pay,
    reports,
    vocabulary,
)
from tallyloom.sources.tables import read_table


def pay_range_parse_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card's pay into a monthly range in thousands using the lenient rules."""
    return _parse_pay_ranges(read_table(spark, data_dir, "job_cards"), pay.BASIC_RULES)


def pay_range_parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each card's pay, converting day rates and yuan amounts and rejecting invalid ranges."""
    return _parse_pay_ranges(read_table(spark, data_dir, "job_cards"), pay.STRICT_RULES)


def card_line_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pay, location, education, experience and company size from each card's lines."""
    return card_lines.with_line_roles(read_table(spark, data_dir, "job_cards")).select(
        "card_id",
        "job_name",
        "pay_text",
        "place",
        "district",
        "education",
        "work_year",
        "com_size",
    )


def card_label_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the education, experience and company size in card lines to standard labels."""
    parsed_cards = card_lines.with_line_roles(read_table(spark, data_dir, "job_cards"))
    labelled = card_lines.with_standard_labels(parsed_cards)
    return labelled.select("card_id", *vocabulary.STANDARD_LABELS)


def card_company_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each card's company name and tags based on line length and order."""
    parsed_cards = card_lines.with_line_roles(read_table(spark, data_dir, "job_cards"))
    return card_lines.with_company_by_length(parsed_cards).select(
        "card_id", "com_name", "tags"
    )


def card_industry_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a standard industry for each line-based card from its ownership line or full text."""
    parsed_cards = card_lines.with_line_roles(read_table(spark, data_dir, "job_cards"))
    return card_lines.with_industry_label(parsed_cards).select("card_id", "com_type")


def company_name_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the industry and size class of every company from its name alone."""
    return companies.infer_from_names(read_table(spark, data_dir, "job_listings"))


def listing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the job market KPIs as a single row."""
    return reports.compute_kpis(read_table(spark, data_dir, "job_listings"))


def experience_pay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pay by required experience, ranked by seniority."""
    return reports.compute_pay_by_experience(
        read_table(spark, data_dir, "job_listings")
    )


def pay_histogram(
    spark: SparkSession, data_dir: str, *, width: int = reports.PAY_BAND_WIDTH
) -> DataFrame:
    """Count listings per pay band."""
    return reports.count_by_pay_band(read_table(spark, data_dir, "job_listings"), width)


def benefit_keywords_top(
    spark: SparkSession,
    data_dir: str,
    *,
    dictionary: Sequence[str] = vocabulary.BENEFIT_WORDS,
    stop_words: Sequence[str] = vocabulary.STOP_WORDS,
    n: int = benefits.TOP_N_WORDS,
) -> DataFrame:
    """Return the most frequent benefit keywords, using a dictionary to tokenize unspaced text."""
    listings = read_table(spark, data_dir, "job_listings")
    return benefits.get_top_keywords(listings, dictionary, stop_words, n)


def benefit_word_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent benefit keywords using the full dictionary and stop word list."""
    listings = read_table(spark, data_dir, "job_listings")
    return benefits.get_top_keywords(
        listings, vocabulary.ALL_BENEFIT_WORDS, vocabulary.ALL_STOP_WORDS
    )


def benefit_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the distinct tags of each search into one short benefits string."""
    return benefits.collect_tags_by_search(read_table(spark, data_dir, "job_cards"))


def hiring_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hiring demand for each combination of city, industry and company size."""
    return reports.compute_hiring_demand(read_table(spark, data_dir, "job_listings"))


def _parse_pay_ranges(job_cards: DataFrame, rules: pay.PayRules) -> DataFrame:
    pay_df = pay.with_pay_range(
        job_cards.select("card_id", "salary_text"), "salary_text", rules
    )
    return pay_df.drop("salary_text")
