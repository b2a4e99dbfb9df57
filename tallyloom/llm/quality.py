"""Document-level and host-level quality filters.

Everything here is a Spark SQL expression; no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.words import WORD_PATTERN, split_words
from tallyloom.operators.joins import lookup_join
from tallyloom.sources.workspace import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Lower and upper bounds on the prior strength, as an equivalent number of documents.
PRIOR_STRENGTH_RANGE = (2.0, 1_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds: the minimum word count and maximum repetition for a document, and the
    maximum document failure rate for a host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failure_rate: float = 0.5


def evaluate_document_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each document's quality metrics and flag whether it or its host fails the rules.

    ``host`` is a column of ``docs`` or an expression, such as the host part of a URL. The result
    has one row per input row: ``doc_id``, the :data:`METRIC_COLUMNS`, ``base_failed``, ``kept``,
    ``host``, ``host_failure_rate`` and ``host_rejected``. Other input columns are ignored.

    Null text is treated as empty and fails. Documents with a null host skip the host check and
    have a null failure rate. Duplicate rows each count toward their host, and a null ``doc_id``
    is passed through. Values equal to a threshold pass. Empty input produces an empty result.
    """
    metrics = compute_text_metrics(
        docs.withColumn("host", _as_column(host)), carry=("doc_id", "host")
    )
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    evaluated_docs = materialize(
        metrics.withColumn("base_failed", too_short | too_repetitive)
    )

    host_rates = estimate_host_failure_rates(evaluated_docs).select(
        "host", "host_failure_rate"
    )
    host_rejected = F.coalesce(
        F.col("host_failure_rate") > rules.max_host_failure_rate, F.lit(False)
    )
    return lookup_join(evaluated_docs, host_rates, "host", "left").select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & ~host_rejected).alias("kept"),
        "host",
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
    )


def filter_by_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_document_quality`, with all columns.

    The join key covers id, host and text, so rows with null or duplicate ids are filtered
    independently.
    """
    doc_key = F.struct("doc_id", F.xxhash64(_as_column(host), "text").alias("content"))
    keyed_docs = docs.select(
        doc_key.alias("doc_id"), _as_column(host).alias("host"), "text"
    )
    rejected = evaluate_document_quality(keyed_docs, "host", rules).filter(
        ~F.col("kept")
    )
    rejected = rejected.select(F.col("doc_id").alias("rejected")).distinct()
    return docs.join(rejected, doc_key == rejected["rejected"], "left_anti")


def compute_text_metrics(
    docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Compute :data:`METRIC_COLUMNS` over each full ``text``, passing ``carry`` columns through.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts the lines that contain
    a word and duplicate an earlier line. ``n_repeat_words`` counts the words covered by any word
    trigram that occurs more than once in the text.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized = docs.select(
        *carry,
        split_words("text").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.char_length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_ngram_words(F.col("windows")),
    }
    return tokenized.withColumn("windows", _sorted_ngrams(F.col("words"))).select(
        *carry, *[metrics[name].cast("bigint").alias(name) for name in METRIC_COLUMNS]
    )


def estimate_host_failure_rates(evaluated_docs: DataFrame) -> DataFrame:
    """Estimate the ``base_failed`` rate per ``host`` using empirical Bayes shrinkage.

    A beta prior is fitted by the method of moments, weighting hosts equally so that a very large
    host doesn't dominate. ``host_failure_rate`` is the posterior mean: hosts with few documents
    stay close to the prior, while hosts with many stay close to their observed rate.
    """
    counts = evaluated_docs.groupBy("host").agg(
        F.count("*").alias("n_documents"), F.count_if("base_failed").alias("n_failed")
    )
    counts = materialize(counts.filter(F.col("host").isNotNull()))
    mean, strength = _fit_beta_prior(counts)
    posterior = (F.col("n_failed") + mean * strength) / (
        F.col("n_documents") + strength
    )
    return counts.withColumn("host_failure_rate", posterior)


def _fit_beta_prior(counts: DataFrame) -> tuple[float, float]:
    """Return the mean and strength (alpha + beta) of a beta prior on true host failure rates."""
    rate = F.col("n_failed") / F.col("n_documents")
    moments = counts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_documents")))
    mean, variance, noise = moments.first()
    min_strength, max_strength = PRIOR_STRENGTH_RANGE
    if not variance or noise == 1:
        return mean or 0.0, max_strength
    # Overdispersion (normalized variance not explained by sampling noise) is 1 / (strength + 1).
    overdispersion = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = 1 / overdispersion - 1 if overdispersion > 0 else max_strength
    return mean, min(max(strength, min_strength), max_strength)


def _sorted_ngrams(words: Column) -> Column:
    """Return all word n-grams with their start positions, sorted so duplicates are adjacent."""
    n_ngrams = F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    shifted = [
        F.slice(words, offset + 1, n_ngrams).alias(f"word{offset}")
        for offset in range(REPEAT_WINDOW)
    ]
    starts = F.slice(F.sequence(F.lit(0), n_ngrams), 1, n_ngrams)
    return F.sort_array(F.arrays_zip(*shifted, starts.alias("start")))


def _count_repeated_ngram_words(ngrams: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        is_equal = F.lit(True)
        for offset in reversed(range(REPEAT_WINDOW)):
            is_equal &= (
                ngrams[index][f"word{offset}"] == ngrams[index - 1][f"word{offset}"]
            )
        return is_equal

    def get_word_positions(index: Column) -> Column:
        starts = ngrams[index - 1]["start"], ngrams[index]["start"]
        return F.array(
            *[start + offset for start in starts for offset in range(REPEAT_WINDOW)]
        )

    duplicate_indices = F.filter(
        F.sequence(F.lit(1), F.size(ngrams) - 1), equals_previous
    )
    positions = F.array_distinct(
        F.flatten(F.transform(duplicate_indices, get_word_positions))
    )
    return F.when(F.size(ngrams) > 1, F.size(positions)).otherwise(0)


def _as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
