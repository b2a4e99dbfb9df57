"""Tests for training shards: sequence permutation, on-disk format and round-trip decoding."""

import hashlib
from pathlib import Path

import numpy as np
import pytest

from tallyloom.llm import bpe, token_shards
from tallyloom.llm.feistel import FeistelPermutation
from tallyloom.llm.queries import training_shards
from tallyloom.llm.shard_files import ShardSet
from tallyloom.sources.literals import create_small_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_documents,
    with_conflicting_columns,
)
from tests.support import as_on_a_cluster, rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    *[generate_text(seed, 7 * seed) for seed in range(30)],
    generate_text(0, 30_000),
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def shards(spark, vocabulary, tmp_path_factory):
    shard_dir = tmp_path_factory.mktemp("shards") / "with space"
    with as_on_a_cluster(spark):
        docs_df = make_documents(spark, TEXTS)
        return token_shards.write_training_shards(
            docs_df, vocabulary, str(shard_dir), 64, 50, "a"
        )


def read_shard_files(shards):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(shards.folder).glob("*.bin"))
    }


def read_token_stream(shards):
    stored_tokens = np.frombuffer(
        b"".join(read_shard_files(shards).values()), shards.dtype
    )
    slots = shards.order.forward(np.arange(shards.n_sequences))
    return stored_tokens.reshape(-1, shards.sequence_length)[slots].ravel()


def decode_shard_texts(shards, vocabulary):
    stream = read_token_stream(shards)[: shards.n_tokens]
    tokens_per_doc = np.split(stream, np.flatnonzero(stream == shards.end_id) + 1)[:-1]
    return [
        b"".join(vocabulary.tokens.take(ids[:-1]).to_pylist()).decode()
        for ids in tokens_per_doc
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 64, 65, 1_000, 4_097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, "key")
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == indices.tolist()
    assert np.array_equal(permutation.backward(permutation.forward(indices)), indices)


def test_permutation_is_uniform_uncorrelated_and_key_dependent():
    size, indices = 10**13, np.arange(20_000)
    slots = FeistelPermutation(size, "a").forward(indices)
    assert np.histogram(slots, 10, (0, size))[0] == pytest.approx(2_000, rel=0.1)
    assert abs(np.corrcoef(slots[:-1], slots[1:])[0, 1]) < 0.03
    assert (slots != FeistelPermutation(size, "b").forward(indices)).all()
    with pytest.raises(ValueError):
        FeistelPermutation(5, "a").forward(np.array([5]))


def test_shards_have_fixed_stride_and_round_trip_all_texts(spark, shards, vocabulary):
    sizes = [len(data) for data in read_shard_files(shards).values()]
    assert len(sizes) == shards.n_shards > 20
    assert set(sizes[:-1]) == {50 * 64 * 2}
    assert decode_shard_texts(shards, vocabulary) == [text or "" for text in TEXTS]
    assert set(read_token_stream(shards)[shards.n_tokens - 1 :]) == {shards.end_id}
    digests = {
        name: hashlib.sha256(data).hexdigest()
        for name, data in read_shard_files(shards).items()
    }
    assert dict(rows(spark.read.parquet(f"{shards.folder}/shards"))) == digests
    end_offsets = [
        start + n - 1
        for _, start, n in rows(spark.read.parquet(f"{shards.folder}/documents"))
    ]
    assert (
        end_offsets
        == np.flatnonzero(read_token_stream(shards) == shards.end_id)[
            : len(TEXTS)
        ].tolist()
    )


def test_reading_resumes_at_any_slot(spark, shards):
    reopened = ShardSet.open(shards.folder)
    stored_bytes = b"".join(read_shard_files(shards).values())
    assert reopened == shards
    for slot in (0, 50, 73, shards.n_sequences - 1, shards.n_sequences):
        assert (
            b"".join(map(bytes, reopened.read(slot)))
            == stored_bytes[slot * shards.stride :]
        )
    remaining_rows = rows(
        token_shards.read_sequences(spark, reopened, 73).select("slot", "tokens")
    )
    assert (
        b"".join(tokens for _, tokens in remaining_rows)
        == stored_bytes[73 * shards.stride :]
    )


def test_shard_bytes_are_independent_of_partitioning(
    spark, shards, vocabulary, output_dir
):
    docs_df = make_documents(spark, TEXTS).coalesce(1)
    rerun_shards = token_shards.write_training_shards(
        docs_df, vocabulary, output_dir, 64, 50, "a"
    )
    assert read_shard_files(rerun_shards) == read_shard_files(shards)
    with pytest.raises(Exception, match="already exists"):
        token_shards.write_training_shards(docs_df.limit(1), vocabulary, output_dir)


def test_handles_nulls_duplicates_and_token_ids_above_uint16(spark, output_dir):
    wide_vocabulary = bpe.Vocabulary(
        {bytes([value]): 70_000 + value for value in range(256)}
    )
    records = [(2, "b"), (2, "b"), (1, None), (None, "a")]
    docs_df = create_small_table(spark, records, "doc_id bigint, text string")
    docs_df = with_conflicting_columns(docs_df, ["part", "tokens", "shard"])
    shards = token_shards.write_training_shards(
        docs_df, wide_vocabulary, output_dir, 7, 1
    )
    assert (shards.stride, shards.n_sequences) == (28, 1)
    assert decode_shard_texts(shards, wide_vocabulary) == ["a", "", "b", "b"]


def test_empty_table(spark, vocabulary, output_dir):
    shards = token_shards.write_training_shards(
        make_documents(spark, []), vocabulary, output_dir
    )
    assert (ShardSet.open(output_dir).n_shards, read_shard_files(shards)) == (0, {})
    assert rows(token_shards.read_sequences(spark, shards)) == []


def test_sample_table(spark, small_data_dir, vocabulary, output_dir):
    sequence_rows = rows(training_shards(spark, small_data_dir, output_dir=output_dir))
    shards = ShardSet.open(f"{output_dir}/tokens")
    docs = sorted(read_sample_documents(small_data_dir), key=lambda doc: doc["doc_id"])
    assert decode_shard_texts(shards, vocabulary) == [doc["text"] for doc in docs]
    assert sum(row[4] for row in sequence_rows) == shards.n_tokens
    shard_bytes = list(read_shard_files(shards).values())
    for _, _, shard, offset, _, digest in sequence_rows:
        assert (
            hashlib.sha256(
                shard_bytes[shard][offset : offset + shards.stride]
            ).hexdigest()
            == digest
        )
