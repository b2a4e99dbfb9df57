"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest

from tallyloom.llm import blocks, minimizers, passages
from tallyloom.llm.queries import passage_removal
from tallyloom.llm.suffix_levels import SuffixLevels
from tallyloom.sources.literals import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_near_duplicate,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import as_on_a_cluster, rows


def brute_force_deduplicate(texts, length):
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[i : i + length] for i in range(len(data) - length + 1)]
        removal_mask = bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                removal_mask[i : i + length] = b"x" * length
        seen.update(windows)
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append((doc_id, len(data), spans, retained))
    return results


def test_suffix_levels_stay_sorted_deduplicated_and_geometrically_sized():
    text = np.random.default_rng(0).choice(np.array([0, 1, 200, 255], np.uint8), 6_007)
    prefixes = [text[i : i + 8].tobytes() for i in range(6_000)]
    index, first_owners = SuffixLevels(text, 8), {}
    for starts in np.arange(6_000).reshape(-1, 50):
        expected = [
            first_owners.setdefault(prefixes[i], i // 7) for i in starts.tolist()
        ]
        assert index.add(starts, starts // 7).tolist() == expected
        size_classes = [level.size_class for level in index.levels]
        assert size_classes == sorted(set(size_classes), reverse=True)
    stored_prefixes = [[prefixes[i] for i in level.starts] for level in index.levels]
    assert all(level == sorted(level) for level in stored_prefixes)
    assert sorted(sum(stored_prefixes, [])) == sorted(first_owners)


def test_handles_length_boundaries_and_duplicate_or_null_ids(spark):
    passage = generate_text(1, 30)[:50]
    records = [
        (5, f"<{passage}>"),
        (5, f"<{passage}>"),
        (6, f"é{passage}{passage}"),
        (7, passage[:49]),
        (8, passage[49:] + "z" * 200),
        (9, None),
        (None, passage),
    ]
    docs_df = create_small_table(spark, records, "doc_id bigint, text string")
    actual = rows(
        passages.remove_repeated_passages(
            with_conflicting_columns(docs_df, ["block", "kept", "shard"])
        )
    )
    assert [row[:3] for row in actual] == [
        (None, 50, ((0, 50),)),
        (5, 52, ()),
        (5, 52, ()),
        (6, 102, ((2, 102),)),
        (7, 49, ()),
        (8, 201, ()),
        (9, 0, ()),
    ]
    assert actual[3][3] == "é".encode()


@pytest.mark.parametrize("length", [16, 50, 131])
def test_frequent_passages_and_edge_cases_across_blocks_and_batches(
    spark, monkeypatch, length
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(minimizers, "WINDOWS_AT_ONCE", 999)
    monkeypatch.setattr(passages, "BATCH_SUFFIXES", 300)
    monkeypatch.setattr(passages, "EXCERPTS_AT_ONCE", 500)
    monkeypatch.setattr(passages, "HOT_OCCURRENCES", 32)
    rng = random.Random(length)
    hot_passage = generate_text(1, 40)
    long_text = generate_text(2, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[(text or "") * 30 for text in EDGE_CASE_TEXTS] * 2,
        long_text,
        make_near_duplicate(long_text, 0, 900),
    ]
    texts += [
        f"{generate_text(seed, seed % 9)} {hot_passage} {generate_text(-seed, 20)}"
        for seed in range(10, 90)
    ]
    texts += ["".join(rng.choices("a\0", (9, 1), k=400)) for _ in range(30)]
    texts += ["a" * 30_000, "a" * length, "a" * (length - 1), *[hot_passage] * 10]
    rng.shuffle(texts)
    with as_on_a_cluster(spark):
        actual = rows(
            passages.remove_repeated_passages(make_documents(spark, texts), length)
        )
    assert actual == brute_force_deduplicate(dict(enumerate(texts)), length)


@pytest.mark.parametrize("texts", [[], [None, ""], [generate_text(1, 50)]])
def test_input_without_repeated_passages(spark, texts):
    actual = rows(passages.remove_repeated_passages(make_documents(spark, texts)))
    assert actual == brute_force_deduplicate(dict(enumerate(texts)), 50)


def test_sample_table_matches_brute_force(spark, data_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_sample_documents(data_dir)}
    assert rows(passage_removal(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_deduplicate(texts, 50)
    ]
