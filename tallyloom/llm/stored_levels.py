"""One level of a persisted passage index: bounded-size suffix arrays, one per Parquet row.

A level stores ``excerpt``s, the text spans whose windows share a minimizer, sharded by that
minimizer's fingerprint (``route``). A shard skewed by a frequent minimizer is split into pieces by
hashing the full window. The piece that can contain a window therefore depends only on the window's
bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.ragged import flatten_bytes, sizes_to_offsets, concat_ranges
from tallyloom.llm.scratch import materialize_compressed
from tallyloom.llm.suffix_levels import suffix_prefixes
from tallyloom.operators.joins import lookup_join
from tallyloom.sources import filesystem

# Approximate number of suffixes a task indexes or looks up at a time.
PIECE_SUFFIXES = 1 << 18

_PIECE_SCHEMA = (
    "piece bigint, route array<bigint>, excerpt array<binary>, suffixes binary"
)
_SPLIT_SCHEMA = "shard bigint, n_pieces bigint"


@dataclass(frozen=True)
class StoredLevel:
    """A persisted index of excerpt suffixes, sorted by their first ``depth`` bytes."""

    path: str
    depth: int
    n_suffixes: int
    n_shards: int

    @classmethod
    def write(cls, excerpts: DataFrame, path: str, depth: int) -> "StoredLevel":
        """Index distinct excerpts into an empty directory. The input is scanned multiple times."""
        n_suffixes = count_suffixes(excerpts, depth)
        level = cls(path, depth, n_suffixes, n_suffixes // PIECE_SUFFIXES + 1)
        shards = excerpts.groupBy(level._shard()).agg(
            _n_pieces(depth).alias("n_pieces")
        )
        materialize_compressed(
            shards.filter("n_pieces > 2"), filesystem.join(path, "splits")
        )
        pieces = (
            level._placed(excerpts)
            .select("piece", "route", "excerpt")
            .distinct()
            .groupBy("piece")
            .applyInArrow(lambda rows: _index_piece(rows, depth), _PIECE_SCHEMA)
        )
        materialize_compressed(pieces, filesystem.join(path, "pieces"))
        return level

    def excerpts(self, spark: SparkSession) -> DataFrame:
        """Return all indexed excerpts, for compaction into a larger level."""
        return self._pieces(spark).select(F.inline(F.arrays_zip("route", "excerpt")))

    def find(self, excerpts: DataFrame) -> DataFrame:
        """Look up distinct excerpts and return them with the ``offsets`` of matching windows.

        Probes are salted and each piece is replicated once per salt value, so a large batch is
        distributed across many tasks even if the level is small.
        """
        depth, probes = self.depth, self._placed(excerpts)
        salt_counts = probes.groupBy("piece").agg(_n_pieces(depth).alias("n_turns"))
        probe_salt = F.pmod(F.xxhash64("whole", "offset"), "n_turns")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("n_turns") - 1))
        salted_probes = lookup_join(probes, salt_counts, "piece").withColumn(
            "turn", probe_salt
        )
        replicated_pieces = (
            self._pieces(excerpts.sparkSession)
            .join(salt_counts, "piece")
            .select("piece", "excerpt", "suffixes", all_salts)
            .toDF("asked", "indexed", "suffixes", "copy")
        )
        return (
            salted_probes.groupBy("piece", "turn")
            .cogroup(replicated_pieces.groupBy("asked", "copy"))
            .applyInArrow(
                lambda rows, piece: _merge_scan(rows, piece, depth),
                "excerpt binary, offsets array<bigint>",
            )
        )

    def _shard(self) -> Column:
        return F.pmod("route", F.lit(self.n_shards)).alias("shard")

    def _pieces(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(_PIECE_SCHEMA).parquet(
            filesystem.join(self.path, "pieces")
        )

    def _placed(self, excerpts: DataFrame) -> DataFrame:
        """Assign a ``piece`` to each excerpt, or to each window ``offset`` in a split shard."""
        reader = excerpts.sparkSession.read.schema(_SPLIT_SCHEMA)
        splits = reader.parquet(filesystem.join(self.path, "splits"))
        sharded = excerpts.select(
            "route", F.col("excerpt").alias("whole"), self._shard()
        )
        size = F.octet_length("whole")
        width = F.when(F.isnull("n_pieces"), size).otherwise(self.depth)
        bucket = F.zeroifnull(F.pmod(F.xxhash64("excerpt"), "n_pieces"))
        return (
            lookup_join(sharded, splits, "shard", "left")
            .withColumn("offset", F.explode(F.sequence(F.lit(0), size - width)))
            .withColumn("excerpt", F.substring("whole", F.col("offset") + 1, width))
            .withColumn("piece", F.col("shard") + bucket * self.n_shards)
            .drop("shard", "n_pieces")
        )


def count_suffixes(excerpts: DataFrame, depth: int) -> int:
    """Count the ``depth``-byte windows across all excerpts."""
    return excerpts.agg(_n_suffixes(depth)).first()[0] or 0


def _n_suffixes(depth: int) -> Column:
    return F.sum(F.octet_length("excerpt") - depth + 1)


def _n_pieces(depth: int) -> Column:
    return F.ceil(_n_suffixes(depth) / PIECE_SUFFIXES)


def _index_piece(rows: pa.Table, depth: int) -> pa.Table:
    """Build one row containing a piece's excerpts and the suffix array of its distinct windows."""
    text, bounds = flatten_bytes(rows["excerpt"])
    starts = concat_ranges(bounds[:-1], np.diff(bounds) - depth + 1)
    first_indices = np.unique(suffix_prefixes(text, depth)[starts], return_index=True)[
        1
    ]
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(rows)], rows[name].combine_chunks())
        for name in ("route", "excerpt")
    }
    suffixes = starts[first_indices].astype("<u4").tobytes()
    return pa.table(
        {"piece": rows["piece"][:1], **list_columns, "suffixes": [suffixes]}
    )


def _merge_scan(probes: pa.Table, piece: pa.Table, depth: int) -> pa.Table:
    """Sort the probe windows and look them up in a piece's suffix array."""
    text, bounds = flatten_bytes(probes["excerpt"])
    n_windows = np.diff(bounds) - depth + 1
    is_match = np.zeros(n_windows.sum(), bool)
    if len(probes) and len(piece):
        windows = suffix_prefixes(text, depth)[concat_ranges(bounds[:-1], n_windows)]
        keys, inverse = np.unique(windows, return_inverse=True)
        suffixes = np.frombuffer(piece["suffixes"][0].as_py(), "<u4")
        indexed = suffix_prefixes(flatten_bytes(piece["indexed"][0].values)[0], depth)[
            suffixes
        ]
        is_match = (indexed.take(np.searchsorted(indexed, keys), mode="clip") == keys)[
            inverse
        ]
    match_bounds = sizes_to_offsets(is_match)[sizes_to_offsets(n_windows)]
    offsets = pa.ListArray.from_arrays(
        match_bounds, concat_ranges(probes["offset"].to_numpy(), n_windows)[is_match]
    )
    return pa.table({"excerpt": probes["whole"], "offsets": offsets}).filter(
        np.diff(match_bounds) > 0
    )
