"""Tests for per-source targets, the knapsack solver and corpus mixing."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyloom.llm import mixing
from tallyloom.llm.knapsack import fit_budget, solve_bounded_knapsack
from tallyloom.llm.queries import source_mix
from tallyloom.sources.literals import create_small_table
from tests.llm.corpus import (
    WORD_PATTERN,
    collect_by_id,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import as_on_a_cluster, rows

SCHEMA = "doc_id bigint, text string, source string"


def create_corpus_df(spark, sizes_by_source):
    doc_specs = [
        (size, source) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    records = [
        (doc_id, generate_text(doc_id, size), source)
        for doc_id, (size, source) in enumerate(doc_specs)
    ]
    return create_small_table(spark, records, SCHEMA)


def get_totals_by_source(plan_df):
    totals_df = plan_df.groupBy("source").agg(F.max("target"), F.sum("taken"))
    return {
        source: (target, selected_size)
        for source, target, selected_size in rows(totals_df)
    }


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(0, 4), max_size=4),
    st.integers(0, 200),
)
def test_knapsack_matches_brute_force(counts_by_size, budget):
    sizes = np.array([*counts_by_size], np.int64)
    available = np.array([*counts_by_size.values()], np.int64)
    subset_sums = {
        int(sizes @ counts) for counts in product(*[range(n + 1) for n in available])
    }
    selected = solve_bounded_knapsack(sizes, available, budget)
    assert (selected <= available).all()
    assert selected @ sizes == min(
        subset_sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_preserves_size_distribution():
    sizes = np.arange(50, 5_000)
    available = 10**12 // sizes**2
    budget = int(sizes @ available) // 3 + 1
    selected = fit_budget(sizes, available, budget)
    assert selected @ sizes == budget
    assert selected / available == pytest.approx(1 / 3, abs=0.01)


def test_excess_budget_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # Of the 1,000-word budget, "B" is capped at 30, pushing "a" over its cap of 240. The rest is split 1:5.
    docs_df = create_corpus_df(
        spark, {"B": [10], "a": [30, 50], "é": [10] * 60, None: [10] * 31}
    )
    totals = get_totals_by_source(mixing.plan_mix(docs_df, (5, 2, 1)))
    assert totals["B"] == (30, 30)
    assert totals["a"] == pytest.approx((240, 240))
    assert totals["é"] == pytest.approx((730 / 6, 120))
    assert totals[None] == pytest.approx((730 * 5 / 6, 610))


def test_named_weights_and_custom_size_expression(spark):
    docs_df = create_corpus_df(spark, {"a": [1] * 10, "b": [1] * 10, "c": [1] * 10})
    plan_df = mixing.plan_mix(docs_df, {"a": 3, "b": 1}, share=0.4, size=F.lit(7))
    assert get_totals_by_source(plan_df) == {"a": (63, 63), "b": (21, 21), "c": (0, 0)}


def test_oversized_budget_caps_every_source_at_max_repeats(spark):
    plan_df = mixing.plan_mix(
        create_corpus_df(spark, {"a": [4, 5], "b": [6]}), (1,), share=9, max_repeats=2
    )
    assert get_totals_by_source(plan_df) == {"a": (18, 18), "b": (12, 12)}


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs_df = create_corpus_df(spark, {"a": [3] * 40, "b": [3] * 400})
    baseline = rows(mixing.plan_mix(docs_df, (1, 1)))
    with as_on_a_cluster(spark):
        assert rows(mixing.plan_mix(docs_df.repartition(5), (1, 1))) == baseline
    assert rows(mixing.plan_mix(docs_df, (1, 1), seed=1)) != baseline


def test_edge_case_rows(spark):
    records = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x y", "b"),
        (3, "x y", "b"),
        (None, "z", None),
    ]
    records += [(4, generate_text(0, 100_000), "c")]
    conflicting_columns = [
        "size",
        "copies",
        "target",
        "place",
        "identity",
        "row",
        "n",
        "n_rows",
        "col",
    ]
    docs_df = with_conflicting_columns(
        create_small_table(spark, records, SCHEMA), conflicting_columns
    )
    copies = rows(mixing.plan_mix(docs_df, (5, 2, 1)).select("doc_id", "copies"))
    assert copies == [(None, 3), (1, 0), (2, 0), (3, 3), (3, 3), (4, 1)]
    mixed_df = mixing.mix_documents(docs_df, (5, 2, 1))
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[0] for row in rows(mixed_df)) == {None: 3, 3: 6, 4: 1}


@pytest.mark.parametrize("sizes", [{}, {"a": [0, 0]}])
def test_empty_table_or_empty_documents(spark, sizes):
    docs_df = create_corpus_df(spark, sizes)
    assert get_totals_by_source(mixing.plan_mix(docs_df, (5, 2, 1))) == dict.fromkeys(
        sizes, (0, 0)
    )
    assert rows(mixing.mix_documents(docs_df, (5, 2, 1))) == []


def test_sample_table_mix_selects_closest_subset_sum_to_each_target(spark, data_dir):
    plan_df = source_mix(spark, data_dir)
    plan_by_id = collect_by_id(plan_df)
    subset_sums = defaultdict(lambda: {0})
    for doc in read_sample_documents(data_dir):
        row = plan_by_id.pop(doc["doc_id"])
        assert row["size"] == len(WORD_PATTERN.findall(doc["text"]))
        assert row["taken"] in {copies * row["size"] for copies in range(4)}
        subset_sums[doc["source"]] |= {
            total + row["size"] for total in subset_sums[doc["source"]]
        }
    assert not plan_by_id
    for source, (target, selected_size) in get_totals_by_source(plan_df).items():
        remainder = round(target) % max(subset_sums[source])
        assert abs(round(target) - selected_size) == min(
            abs(remainder - total) for total in subset_sums[source]
        )
