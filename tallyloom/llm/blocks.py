"""Partition a corpus into blocks of a few megabytes that exchange requests and replies with shards.

A block sends each shard one row of packed arrays, and the shard replies to each item in request
order. Replies therefore align with the block when it is re-read, without shuffling ids or
positions. All passes within a query plan reuse a single shuffle of the texts.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.ragged import to_binary_array, flatten_bytes, run_offsets
from tallyloom.session import get_shuffle_partitions

BLOCK_BYTES = 4 << 20
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 64
# Minimum block size when spreading a small corpus across the session's shuffle partitions.
MIN_BLOCK_BYTES = 256 << 10
# Large corpora use more than the configured number of partitions to keep task retries cheap.
BLOCKS_PER_TASK = 64
BLOCKS_PER_COUNTING_SHARD = 3

REPLY_SCHEMA = "block bigint, shard bigint, reply binary"


class Block:
    """The documents in one block, sorted by id with nulls last."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.data, self.offsets = flatten_bytes(rows["text"])

    def message(self, shards: np.ndarray, **arrays: pa.Array) -> pa.Table:
        """Build one request row per shard, with a binary column for each array."""
        packed = {name: array.cast(pa.binary()) for name, array in arrays.items()}
        return pa.table(
            {"block": np.full(len(shards), self.number), "shard": shards, **packed}
        )


class BlockedCorpus:
    """``doc_id`` and ``text``, hash-partitioned into blocks to spread duplicates and sources."""

    def __init__(self, docs: DataFrame):
        texts = docs.select(F.col("doc_id").cast("bigint"), "text")
        row_bytes = (
            F.zeroifnull(F.octet_length("text")).cast("bigint") + ROW_OVERHEAD_BYTES
        )
        n_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 0
        n_partitions = get_shuffle_partitions(docs.sparkSession)
        self.n_blocks = (
            max(
                n_bytes // BLOCK_BYTES,
                min(n_bytes // MIN_BLOCK_BYTES, 2 * n_partitions),
            )
            + 1
        )
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.n_blocks))
        self._partitions = min(
            max(n_partitions, self.n_blocks // BLOCKS_PER_TASK), self.n_blocks
        )
        self._rows = texts.withColumn("block", block_id).repartition(
            self._partitions, "block"
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *replies: DataFrame
    ) -> DataFrame:
        """Call ``func`` with each block and its bytes from each reply DataFrame, in shard order."""
        blocks = self._rows.groupBy("block")
        if not replies:
            return blocks.applyInArrow(lambda rows: func(Block(rows)), schema)
        topics = range(len(replies))

        def apply_with_replies(rows: pa.Table, reply_rows: pa.Table) -> pa.Table:
            reply_rows = reply_rows.sort_by("shard")
            payloads = [
                reply_rows["reply"].filter(pc.equal(reply_rows["topic"], topic))
                for topic in topics
            ]
            return func(
                Block(rows), *[flatten_bytes(payload)[0] for payload in payloads]
            )

        replies_df, *other_dfs = [
            df.withColumn("topic", F.lit(i)) for i, df in enumerate(replies)
        ]
        for other_df in other_dfs:
            replies_df = replies_df.union(other_df)
        return blocks.cogroup(replies_df.groupBy("block")).applyInArrow(
            apply_with_replies, schema
        )

    def answer(
        self, requests: DataFrame, func: Callable[[pa.Table], pa.Array]
    ) -> DataFrame:
        """Call ``func`` on each shard's requests; it must return one binary reply per request."""

        def build_replies(received: pa.Table) -> pa.Table:
            reply = func(received).cast(pa.binary())
            return received.select(["block", "shard"]).append_column("reply", reply)

        by_shard = requests.repartition(self._partitions, "shard").groupBy("shard")
        return by_shard.applyInArrow(build_replies, REPLY_SCHEMA)

    def count(self, get_fingerprints: Callable[[Block], np.ndarray]) -> DataFrame:
        """Count 64-bit fingerprints across blocks; read replies with :func:`get_count_bit_lengths`.

        Each block pre-aggregates, sending every distinct fingerprint once. Shards compare only 32
        bits of each fingerprint, so collisions can cause overcounts but never undercounts.
        """
        n_shards = self.n_blocks // BLOCKS_PER_COUNTING_SHARD + 1

        def compute_partial_counts(block: Block) -> pa.Table:
            fingerprints, counts = np.unique(
                get_fingerprints(block), return_counts=True
            )
            shards = assign_shards(fingerprints, n_shards)
            shard_offsets = run_offsets(shards)
            return block.message(
                shards[shard_offsets[:-1]],
                keys=to_binary_array(fingerprints.astype(np.uint32), shard_offsets),
                counts=to_binary_array(
                    np.minimum(counts, 0xFFFF).astype(np.uint16), shard_offsets
                ),
            )

        schema = "block bigint, shard bigint, keys binary, counts binary"
        return self.answer(
            self.apply(compute_partial_counts, schema), _sum_fingerprint_counts
        )


def get_count_bit_lengths(fingerprints: np.ndarray, replies: np.ndarray) -> np.ndarray:
    """Return the bit length of each fingerprint's corpus-wide count (1 if it occurs only once)."""
    return replies[np.unique(fingerprints, return_inverse=True)[1]]


def assign_shards(fingerprints: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition fingerprints into shards of equal width."""
    return ((fingerprints >> 32) * n_shards >> 32).astype(np.int64)


def _sum_fingerprint_counts(received: pa.Table) -> pa.Array:
    keys, offsets = flatten_bytes(received["keys"])
    keys = keys.view(np.uint32)
    counts = flatten_bytes(received["counts"])[0].view(np.uint16)
    # Pack each key's index into the low bits so that a plain sort can replace a slower argsort.
    entries = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    indices = entries & 0xFFFFFFFF
    group_offsets = run_offsets(entries >> 32)
    totals = np.add.reduceat(counts[indices], group_offsets[:-1], dtype=np.int64)
    replies = np.empty(len(keys), np.uint8)
    replies[indices] = np.repeat(np.frexp(totals)[1], np.diff(group_offsets))
    return to_binary_array(replies, offsets // keys.itemsize)
