"""Materialise a corpus as token sequences in training order.

Documents are concatenated in id order into one token stream, which is split into sequences. A
keyed Feistel permutation assigns each sequence its slot, avoiding both a sort on random keys and
a lookup table. Sequences are then range-partitioned by slot across the tasks that write the shards.
"""

from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.arrays import integer_array
from tallyloom.llm.bpe import Encoder, Vocabulary
from tallyloom.llm.ragged import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from tallyloom.llm.scratch import Scratch, eager_shuffle_cleanup
from tallyloom.llm.shard_files import ShardSet, shard_name
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources import filesystem

# Write shards in up to this many passes, so only a fraction of the tokens is shuffled at a time.
WRITE_PASSES = 4

_STREAM_SCHEMA = (
    "doc_id bigint, part int, first_token bigint, n_tokens bigint, tokens binary"
)
_SEQUENCE_SCHEMA = "slot bigint, sequence bigint, tokens binary"


def write_training_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    sequence_length: int = 2_048,
    shard_sequences: int = 2_048,
    key: str = "",
) -> ShardSet:
    """Tokenise ``docs`` and write shards to a new folder, which must be writable by all executors.

    Two Parquet tables are written alongside the :class:`ShardSet` files: ``documents``
    (``doc_id``, ``first_token`` stream offset, ``n_tokens``) and ``shards`` (``file``,
    ``sha256``). Token ids use two bytes if the vocabulary fits, otherwise four. The same documents
    and key produce byte-identical shards regardless of input partitioning. Input columns other
    than ``doc_id`` and ``text`` are ignored.

    Null or empty text produces only the end token. Null ids sort first, ties on id are broken by
    a hash of the text, and duplicate rows are all written. Empty input produces a layout file
    with no shards.
    """
    if sequence_length < 1 or shard_sequences < 1:
        raise ValueError("sequence_length and shard_sequences must be at least 1")
    spark = docs.sparkSession
    dtype = "<u2" if vocabulary.size < 1 << 16 else "<u4"
    with Scratch(spark, "tokens") as scratch, eager_shuffle_cleanup(spark):
        stream, n_tokens = _assign_global_offsets(
            scratch.store("parts", _tokenise_documents(docs, vocabulary, dtype))
        )
        doc_index = stream.select("doc_id", "first_token", "n_tokens")
        doc_index.write.parquet(filesystem.join(folder, "documents"))
        shards = ShardSet(
            folder,
            n_tokens,
            sequence_length,
            shard_sequences,
            dtype,
            vocabulary.size,
            key,
        )
        pass_size = max(
            -(-shards.n_shards // WRITE_PASSES), spark.sparkContext.defaultParallelism
        )
        for first_shard in range(0, shards.n_shards, pass_size):
            shard_range = range(
                first_shard, min(first_shard + pass_size, shards.n_shards)
            )
            manifest = _write_shards(stream, shards, shard_range)
            manifest.write.mode("append").parquet(filesystem.join(folder, "shards"))
    shards.finish()
    return shards


def read_sequences(
    spark: SparkSession, shards: ShardSet, first_slot: int = 0
) -> DataFrame:
    """Read the stored sequences into a DataFrame, starting at ``first_slot``.

    Each row has a ``slot``, ``sequence`` (index in the stream), ``shard``, ``byte_offset`` within
    the shard, ``n_tokens`` excluding padding, and the packed ``tokens``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for slot, sequences in shards.read_shard(shard, first_slot):
                rows = np.arange(len(sequences) + 1)
                tokens = to_binary_array(sequences, rows * shards.sequence_length).cast(
                    pa.binary()
                )
                slots = slot + rows[:-1]
                columns = [slots, shards.order.backward(slots), tokens]
                yield pa.record_batch(columns, ["slot", "sequence", "tokens"])

    shard_ids = spark.range(first_slot // shards.shard_sequences, shards.n_shards)
    remaining_tokens = shards.n_tokens - F.col("sequence") * shards.sequence_length
    return shard_ids.mapInArrow(read_partition, _SEQUENCE_SCHEMA).select(
        "slot",
        "sequence",
        F.floor(F.col("slot") / shards.shard_sequences).alias("shard"),
        (F.col("slot") % shards.shard_sequences * shards.stride).alias("byte_offset"),
        F.least(remaining_tokens, F.lit(shards.sequence_length)).alias("n_tokens"),
        "tokens",
    )


def _tokenise_documents(
    docs: DataFrame, vocabulary: Vocabulary, dtype: str
) -> DataFrame:
    """Return each document's packed tokens and their start offset within its range partition."""

    def tokenise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, position = Encoder(vocabulary), 0
        for batch in batches:
            row = 0
            for token_ids, offsets in encoder.encode(batch["text"]):
                with_eos = np.insert(
                    token_ids.astype(dtype), offsets[1:], vocabulary.size
                )
                offsets = offsets + np.arange(len(offsets))
                yield (
                    batch.slice(row, len(offsets) - 1)
                    .select(["doc_id", "part"])
                    .append_column("first_token", pa.array(position + offsets[:-1]))
                    .append_column("n_tokens", pa.array(np.diff(offsets)))
                    .append_column(
                        "tokens", to_binary_array(with_eos, offsets).cast(pa.binary())
                    )
                )
                row = row + len(offsets) - 1
                position = position + len(with_eos)

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    sorted_docs = texts.orderBy("doc_id", F.xxhash64("text"))
    return sorted_docs.withColumn("part", F.spark_partition_id()).mapInArrow(
        tokenise_partition, _STREAM_SCHEMA
    )


def _assign_global_offsets(tokenised_docs: DataFrame) -> tuple[DataFrame, int]:
    """Make ``first_token`` a global offset; collects one total per partition to the driver."""
    sizes = dict(tokenised_docs.groupBy("part").agg(F.sum("n_tokens")).collect())
    starts = [
        0,
        *accumulate(sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)),
    ]
    first_token = F.col("first_token") + integer_array(starts)[F.col("part")]
    return tokenised_docs.withColumn("first_token", first_token), starts[-1]


def _write_shards(stream: DataFrame, shards: ShardSet, shard_range: range) -> DataFrame:
    """Split documents at sequence boundaries and write the given shards in slot order."""
    seq_len = shards.sequence_length
    shard_tokens = shards.sequence_length * shards.shard_sequences

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            targets, tokens = _split_at_sequence_boundaries(batch, shards)
            shard = targets // shard_tokens
            fragments = pa.record_batch(
                [shard, targets, tokens], ["shard", "target", "tokens"]
            )
            yield fragments.filter(
                (shard >= shard_range.start) & (shard < shard_range.stop)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fragments = (
            fragment
            for batch in batches
            for fragment in zip(
                batch["shard"].to_pylist(), batch["tokens"].to_numpy(False)
            )
        )
        for shard, shard_fragments in groupby(fragments, itemgetter(0)):
            digest = shards.write_shard(shard, map(itemgetter(1), shard_fragments))
            yield pa.record_batch({"file": [shard_name(shard)], "sha256": [digest]})

    spark = stream.sparkSession
    pad_bytes = np.full(
        -shards.n_tokens % seq_len, shards.end_id, shards.dtype
    ).tobytes()
    padding = spark.range(0, 1, 1, 1).select(F.lit(shards.n_tokens), F.lit(pad_bytes))
    n_partitions = min(len(shard_range), get_shuffle_partitions(spark))
    partition_id = F.floor(
        (F.col("shard") - shard_range.start) * n_partitions / len(shard_range)
    ).cast("int")
    return (
        stream.select("first_token", "tokens")
        .union(padding)
        .mapInArrow(split_documents, "shard bigint, target bigint, tokens binary")
        .repartitionById(n_partitions, partition_id)
        .sortWithinPartitions("target")
        .mapInArrow(write_partition, "file string, sha256 string")
    )


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, shards: ShardSet
) -> tuple[np.ndarray, pa.Array]:
    """Split documents into per-sequence fragments; return their output token offsets and tokens."""
    seq_len = shards.sequence_length
    data, offsets = flatten_bytes(batch["tokens"])
    tokens = data.view(shards.dtype)
    doc_starts = batch["first_token"].to_numpy()
    doc_ends = doc_starts + np.diff(offsets) // tokens.itemsize
    n_fragments = -(-doc_ends // seq_len) - doc_starts // seq_len
    seq_ids = concat_ranges(doc_starts // seq_len, n_fragments)
    fragment_starts = np.maximum(np.repeat(doc_starts, n_fragments), seq_ids * seq_len)
    sizes = (
        np.minimum(np.repeat(doc_ends, n_fragments), (seq_ids + 1) * seq_len)
        - fragment_starts
    )
    targets = shards.order.forward(seq_ids) * seq_len + fragment_starts % seq_len
    return targets, to_binary_array(tokens, sizes_to_offsets(sizes)).cast(pa.binary())
