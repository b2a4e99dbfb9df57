"""Incremental passage deduplication for a corpus ingested in batches, such as successive crawls.

Passages from earlier batches are stored in LSM-style levels (:mod:`tallyloom.llm.stored_levels`).
Each batch is merge-scanned against every level, then compacted into a new level together with all
levels in the same or a smaller size tier. This keeps O(log n) levels and rewrites each suffix
O(log n) times.
"""

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.blocks import REPLY_SCHEMA, Block, BlockedCorpus
from tallyloom.llm.minimizers import find_minimizer_runs, validate_window_length
from tallyloom.llm.passages import (
    RESULT_SCHEMA,
    remove_corpus_repeats,
    dictionary_encode_spans,
)
from tallyloom.llm.ragged import to_binary_array, sizes_to_offsets, run_offsets
from tallyloom.llm.scratch import Scratch
from tallyloom.llm.stored_levels import StoredLevel, count_suffixes
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.reshape import union_all
from tallyloom.sources import filesystem
from tallyloom.sources.literals import create_small_table
from tallyloom.sources.snapshots import SnapshotTable

_MANIFEST_SCHEMA = "name string, depth int, n_suffixes bigint, n_shards bigint"
_EXCERPT_SCHEMA = "block bigint, starts array<bigint>, route bigint, excerpt binary"


class PassageIndex:
    """A persistent index of the passages in all ingested batches. Supports one writer at a time.

    ``manifest`` lists the active levels, and ``cleaned`` stores each batch's result. After
    compaction, an instance deletes only the obsolete levels it wrote, not those from earlier runs.
    """

    def __init__(self, spark: SparkSession, folder: str, min_bytes: int = 50):
        validate_window_length(min_bytes)
        self._spark, self._min_bytes = spark, min_bytes
        self._path = partial(filesystem.join, folder)
        self._manifest = SnapshotTable(spark, self._path("manifest"), _MANIFEST_SCHEMA)
        self._cleaned = SnapshotTable(
            spark, self._path("cleaned"), RESULT_SCHEMA, "batch"
        )
        self._written: dict[str, filesystem.OwnedFolder] = {}

    def levels(self) -> list[StoredLevel]:
        """Return the active levels, largest first."""
        entries = sorted(
            self._manifest.read().collect(), key=lambda level: -level.n_suffixes
        )
        return [StoredLevel(self._path(name), *metadata) for name, *metadata in entries]

    def add(self, docs: DataFrame, batch: int) -> DataFrame:
        """Index a batch and return it with passages seen in earlier documents removed.

        Documents from earlier batches take precedence regardless of id. Otherwise the result
        matches :func:`tallyloom.llm.passages.remove_repeated_passages`, including edge cases.

        Batches are numbered consecutively from 0. Adding an already indexed batch returns its
        stored result, so an interrupted run can be safely retried with the same documents.
        """
        latest_batch = self._manifest.version()
        levels = self.levels()
        if not 0 <= batch <= latest_batch + 1:
            raise ValueError(
                f"The next batch is number {latest_batch + 1}, not {batch}"
            )
        if levels and levels[0].depth != self._min_bytes:
            raise ValueError(f"The index holds passages of {levels[0].depth} bytes")
        if batch > latest_batch:
            with Scratch(self._spark, "passages") as scratch:
                corpus = BlockedCorpus(docs)
                extracted = corpus.apply(
                    partial(_extract_block_excerpts, self._min_bytes), _EXCERPT_SCHEMA
                )
                locations = scratch.store("located", extracted)
                excerpts = scratch.store(
                    "excerpts", locations.select("route", "excerpt").distinct()
                )
                matches = [level.find(excerpts) for level in levels]
                index_replies = (
                    [_build_block_replies(locations, union_all(matches))]
                    if matches
                    else []
                )
                cleaned = remove_corpus_repeats(corpus, self._min_bytes, *index_replies)
                self._cleaned.write(cleaned.withColumn("batch", F.lit(batch)), batch)
                self._commit(self._grown(levels, excerpts, scratch), batch)
        return self._cleaned.read([batch])

    def _grown(
        self, levels: list[StoredLevel], excerpts: DataFrame, scratch: Scratch
    ) -> list[StoredLevel]:
        """Write the excerpts as a new level and return the updated list of levels.

        Cascading merges are combined into a single write.
        """
        retained = list(levels)
        to_merge = []
        n_suffixes = count_suffixes(excerpts, self._min_bytes)
        if not n_suffixes:
            return retained
        while (
            retained and retained[-1].n_suffixes.bit_length() <= n_suffixes.bit_length()
        ):
            n_suffixes += retained[-1].n_suffixes
            to_merge.append(retained.pop().excerpts(self._spark))
        if to_merge:
            excerpts = scratch.store(
                "merged", union_all([excerpts, *to_merge]).distinct()
            )
        path = self._path(f"level-{uuid.uuid4().hex}")
        self._written[path] = filesystem.OwnedFolder(self._spark, path)
        return [*retained, StoredLevel.write(excerpts, path, self._min_bytes)]

    def _commit(self, levels: list[StoredLevel], batch: int) -> None:
        entries = [
            (
                level.path.rpartition("/")[2],
                level.depth,
                level.n_suffixes,
                level.n_shards,
            )
            for level in levels
        ]
        self._manifest.write(
            create_small_table(self._spark, entries, _MANIFEST_SCHEMA), batch
        )
        for path in self._written.keys() - {level.path for level in levels}:
            self._written.pop(path).remove()


def _extract_block_excerpts(length: int, block: Block) -> pa.Table:
    """Return a block's distinct excerpts, with the offsets of all occurrences in ``starts``."""
    starts, n_windows, shard_keys = find_minimizer_runs(
        block.data, block.offsets, length
    )
    encoded = dictionary_encode_spans(block.data, starts, n_windows + length - 1)
    codes = encoded.indices.to_numpy()
    order = np.argsort(codes)
    group_offsets = run_offsets(codes[order])
    return pa.table(
        {
            "block": np.full(len(encoded.dictionary), block.number),
            "starts": pa.ListArray.from_arrays(group_offsets, starts[order]),
            "route": shard_keys[order[group_offsets[:-1]]].view(np.int64),
            "excerpt": encoded.dictionary.cast(pa.binary()),
        }
    )


def _build_block_replies(locations: DataFrame, matches: DataFrame) -> DataFrame:
    """Build per-block replies with the start offsets of windows already in the index."""

    def pack_replies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = sizes_to_offsets(batch["windows"].value_lengths().to_numpy())
            reply = to_binary_array(batch["windows"].flatten().to_numpy(), bounds).cast(
                pa.binary()
            )
            yield batch.select(["block", "shard"]).append_column("reply", reply)

    windows = F.transform(
        "starts", lambda start: F.transform("offsets", lambda offset: start + offset)
    )
    return (
        lookup_join(locations, matches, "excerpt")
        .select(
            "block", F.col("route").alias("shard"), F.flatten(windows).alias("windows")
        )
        .mapInArrow(pack_replies, REPLY_SCHEMA)
    )
