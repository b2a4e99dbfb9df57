"""Tests for document metrics, host-level quality scoring and the quality filter."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyloom.llm import quality
from tallyloom.llm.queries import quality_verdicts
from tallyloom.sources.literals import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_id,
    make_documents,
    get_physical_plan,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import as_on_a_cluster, rows

SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def create_host_docs_df(spark, hosts):
    """Create a documents DataFrame from a mapping of host to (passing count, failing count)."""
    records = [
        (generate_text(i, 60) if i < n_passing else "too short", host)
        for host, (n_passing, n_failing) in hosts.items()
        for i in range(n_passing + n_failing)
    ]
    return create_small_table(
        spark, [(doc_id, *row) for doc_id, row in enumerate(records)], SCHEMA
    )


def test_metrics_match_hand_computed_values(spark):
    text = "a b c d\n\na b c d\n \n \n<é> a b"
    assert rows(quality.compute_text_metrics(make_documents(spark, [text]))) == [
        (0, 11, 13, 2, 1, 8)
    ]


def test_metrics_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b",
        "x\r\nx\nx\r",
        generate_text(1, 200_000, 60),
    ]
    actual = collect_by_id(quality.compute_text_metrics(make_documents(spark, texts)))
    assert actual == {
        i: {"doc_id": i, **compute_expected_metrics(text)}
        for i, text in enumerate(texts)
    }


def test_sample_table_matches_python_reference(spark, data_dir):
    actual = collect_by_id(quality_verdicts(spark, data_dir))
    for doc in read_sample_documents(data_dir):
        expected, row = compute_expected_metrics(doc["text"]), actual.pop(doc["doc_id"])
        failed = (
            expected["n_words"] < 50
            or 2 * expected["n_repeat_words"] > expected["n_words"]
        )
        assert {name: row[name] for name in expected} == expected
        assert (row["base_failed"], row["kept"]) == (failed, not failed)
    assert not actual


def test_documents_exactly_at_thresholds_pass(spark):
    def make_unique_words(start, n):
        return " ".join(f"u{i}" for i in range(start, start + n))

    at_limit, over_limit = [
        f"{make_unique_words(0, 15)} {make_unique_words(100, n)} {make_unique_words(0, 15)}"
        for n in (30, 29)
    ]
    docs_df = make_documents(
        spark,
        [make_unique_words(0, 49), make_unique_words(0, 50), at_limit, over_limit],
    )
    quality_df = quality.evaluate_document_quality(docs_df, F.lit(None).cast("string"))
    assert rows(quality_df.select("doc_id", "kept")) == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_rejects_low_quality_host_but_not_host_with_small_sample(spark):
    hosts = {f"good{i}": (18, 2) for i in range(12)}
    hosts |= {"spam": (10, 90), "small": (1, 2), None: (1, 9)}
    with as_on_a_cluster(spark):
        quality_df = quality.evaluate_document_quality(
            create_host_docs_df(spark, hosts)
        )
        retained_counts = dict(rows(quality_df.groupBy("host").agg(F.count_if("kept"))))
    assert retained_counts == {
        host: n_passing for host, (n_passing, _) in hosts.items()
    } | {"spam": 0}


def test_smoothed_failure_rates_match_hand_computed_values(spark):
    quality_df = quality.evaluate_document_quality(
        create_host_docs_df(spark, {"a": (8, 2), "b": (4, 6)})
    )
    # Mean 0.4 and variance 0.04 with ten documents per host give a prior weight of 12.5.
    rates = dict(rows(quality_df.select("host", "host_failure_rate").distinct()))
    assert rates == pytest.approx({"a": 7 / 22.5, "b": 11 / 22.5})


@pytest.mark.parametrize(
    "hosts", [{}, {"a": (3, 0)}, {"a": (0, 3)}, {"a": (1, 0), "b": (0, 1)}]
)
def test_handles_degenerate_priors(spark, hosts):
    quality_df = quality.evaluate_document_quality(create_host_docs_df(spark, hosts))
    assert quality_df.where("kept").count() == sum(
        n_passing for n_passing, _ in hosts.values()
    )


def test_filter_preserves_columns_duplicates_and_null_ids(spark):
    valid_text = generate_text(1, 60)
    records = [
        (1, valid_text, "a"),
        (1, valid_text, "a"),
        (1, "short", "a"),
        (None, valid_text, None),
    ]
    records += [(None, None, None), (2, generate_text(2, 60), "a")]
    conflicting_columns = [
        "host",
        "kept",
        "words",
        "rejected",
        "content",
        *quality.METRIC_COLUMNS,
    ]
    docs_df = with_conflicting_columns(
        create_small_table(spark, records, SCHEMA), conflicting_columns
    )
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df) == rows(docs_df.where(F.length("text") > 5))


def test_physical_plans_have_no_python_udfs(spark):
    docs_df = create_host_docs_df(spark, {"a": (2, 1)}).repartition(2)
    for df in (
        quality.compute_text_metrics(docs_df),
        quality.filter_by_quality(docs_df),
    ):
        assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
