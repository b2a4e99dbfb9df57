"""Tests that incremental deduplication with the persisted passage index matches a single full run."""

import random
from pathlib import Path

import pytest

from tallyloom.llm import blocks, stored_levels
from tallyloom.llm.passage_index import PassageIndex
from tallyloom.llm.queries import passage_removal
from tallyloom.sources.literals import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_passages import brute_force_deduplicate
from tests.support import as_on_a_cluster, rows

PASSAGE = generate_text(1, 30)[:60]


def create_batch_df(spark, records):
    docs_df = create_small_table(spark, records, "doc_id bigint, text string")
    return with_conflicting_columns(docs_df, ["batch", "excerpt", "route"])


def collect_spans(cleaned_df):
    return [(row[0], row[2]) for row in rows(cleaned_df)]


def test_batches_match_brute_force_across_splits_and_merges(
    spark, monkeypatch, output_dir
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(stored_levels, "PIECE_SUFFIXES", 300)
    rng = random.Random(0)
    long_text = generate_text(2, 1_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[(text or "") * 30 for text in EDGE_CASE_TEXTS] * 2,
        "a" * 5_000,
        "a" * 50,
    ]
    texts += [make_near_duplicate(long_text, seed, 20) for seed in range(6)]
    texts += [
        f"{generate_text(seed, 9)} {PASSAGE} {generate_text(seed + 900, 9)}"
        for seed in range(10, 400)
    ]
    rng.shuffle(texts)
    records = list(enumerate(texts))
    index = PassageIndex(spark, output_dir)

    actual = rows(index.add(create_batch_df(spark, records[:80]), 0))
    actual += rows(index.add(create_batch_df(spark, records[80:370]), 1))
    (merged_level,) = index.levels()
    assert spark.read.parquet(f"{merged_level.path}/splits").count() > 0
    actual += rows(index.add(create_batch_df(spark, records[370:410]), 2))
    assert len(index.levels()) == 2
    with as_on_a_cluster(spark):
        actual += rows(index.add(create_batch_df(spark, records[410:]), 3))

    assert actual == brute_force_deduplicate(dict(records), 50)
    size_tiers = [level.n_suffixes.bit_length() for level in index.levels()]
    assert size_tiers == sorted(set(size_tiers), reverse=True)
    stored_paths = {str(path) for path in Path(output_dir).glob("level-*")}
    assert stored_paths == {level.path for level in index.levels()}


def test_retrying_interrupted_or_committed_batch_is_idempotent(
    spark, monkeypatch, output_dir
):
    def interrupt_commit(*_):
        raise InterruptedError

    first_batch_df = create_batch_df(spark, [(7, PASSAGE), (7, PASSAGE), (8, None)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PassageIndex, "_commit", interrupt_commit)
        PassageIndex(spark, output_dir).add(first_batch_df, 0)
    for _ in range(2):
        assert collect_spans(
            PassageIndex(spark, output_dir).add(first_batch_df, 0)
        ) == [(7, ()), (7, ()), (8, ())]

    index = PassageIndex(spark, output_dir)
    (initial_level,) = index.levels()
    assert collect_spans(index.add(create_batch_df(spark, []), 1)) == []
    later_batch_df = create_batch_df(
        spark, [(None, PASSAGE[5:]), (1, f"<{PASSAGE}>"), (2, PASSAGE[:49])]
    )
    assert collect_spans(index.add(later_batch_df, 2)) == [
        (None, ((0, 55),)),
        (1, ((1, 61),)),
        (2, ()),
    ]
    assert initial_level not in index.levels() and Path(initial_level.path).exists()

    with pytest.raises(ValueError, match="next batch is number 3"):
        index.add(later_batch_df, 4)
    with pytest.raises(ValueError, match="50 bytes"):
        PassageIndex(spark, output_dir, 64).add(later_batch_df, 3)


def test_first_batch_of_sample_table_matches_non_incremental_run(
    spark, small_data_dir, output_dir
):
    incremental_df = passage_removal(
        spark, small_data_dir, index_dir=output_dir, batch=0
    )
    assert rows(incremental_df) == rows(passage_removal(spark, small_data_dir))
    with pytest.raises(ValueError, match="together"):
        passage_removal(spark, small_data_dir, index_dir=output_dir)
