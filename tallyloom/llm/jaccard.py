"""An exact Jaccard similarity self-join of documents on their word shingles.

1. Count all shingles and order them by ascending frequency. A document whose prefix contains only
   shingles unique to it cannot match anything and is pruned (prefix filtering).
2. Deduplicate identical sets, then bucket them into families by a prefix shingle so that highly
   similar sets are grouped together.
3. In a large family, sets close enough to a pivot are guaranteed to match each other and are
   marked ``settled``. Their links are inferred from their overlap with the pivot, however many
   there are. If link counts aren't needed, this applies to every set that matches the pivot.
4. Split families into tiles. Two tiles are compared only if their prefixes share a shingle that
   passes the size and positional filters, and they aren't in the same ``settled`` group.
   :mod:`tallyloom.llm.set_relations` joins them; tasks emit link counts and roots, not pairs.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.blocks import Block, BlockedCorpus, get_count_bit_lengths
from tallyloom.llm.components import EdgeAccumulator, merge_partial_components
from tallyloom.llm.ragged import to_binary_array, sizes_to_offsets
from tallyloom.llm.scratch import Scratch, eager_shuffle_cleanup
from tallyloom.llm.set_relations import TokenSets, prefix_lengths, find_similar_sets
from tallyloom.llm.words import build_shingle_sets
from tallyloom.operators.joins import lookup_join
from tallyloom.sources.workspace import materialize

# Target tile size in bytes. Each set is estimated as its shingles plus SET_OVERHEAD_BYTES.
TILE_BYTES = 4 << 20
SET_OVERHEAD_BYTES = 2 << 10

_SET_SCHEMA = """
    doc_id bigint, n_shingles bigint, key binary, family bigint, n_prefix bigint,
    shared array<bigint>"""


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking those whose shingle Jaccard similarity is >= ``min_percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
    the connected component) and, with ``count_links``, ``n_links`` (the number of other rows
    linked directly). Other input columns are ignored. Shingles are compared by 64-bit hash.

    A text shorter than ``shingle_words`` words forms a single shingle. Null texts and texts without
    words have no links. The threshold is inclusive. Duplicate rows are linked like any identical
    texts. Different texts with the same id are compared separately, but may end up in one
    component. A row with a null id has no links and a null component. Empty input produces an
    empty result.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingle_words must be at least 1, and min_percent from 1 to 100"
        )
    spark = docs.sparkSession
    with Scratch(spark, "jaccard") as scratch, eager_shuffle_cleanup(spark):
        shingled = scratch.store(
            "documents", _shingle_documents(docs, shingle_words, min_percent)
        )
        distinct_sets = scratch.store("sets", _deduplicate_sets(shingled))
        grouped = scratch.store(
            "groups", _split_by_pivot(distinct_sets, min_percent, count_links)
        )
        sets = scratch.store("tiles", _assign_tiles(grouped))
        tile_links = (
            sets.join(_build_tile_pairs(sets, min_percent), "tile")
            .groupBy("first", "second")
            .applyInArrow(
                lambda members: _join_tiles(members, min_percent),
                "key binary, node bigint, n_links bigint, root bigint",
            )
        )
        n_pivot_links = F.col("group_copies") - F.col("copies")
        pivot_links = sets.filter("settled").select(
            "key", "node", n_pivot_links, "group_node"
        )
        members = sets.select("key", "node", "copies")
        components = scratch.store(
            "linked", merge_partial_components(members, tile_links.union(pivot_links))
        )
        columns = ["doc_id", "n_shingles"]
        joined = lookup_join(
            shingled.select(*columns, "key").dropna(), components, "key"
        )
        singletons = shingled.filter(F.isnull("key")).select(
            *columns, "doc_id", F.lit(0)
        )
        clusters = joined.select(*columns, "component_id", "n_links").union(singletons)
        return materialize(clusters if count_links else clusters.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the full row with the minimum id in each :func:`cluster_near_duplicates` cluster.

    Ties on id go to the text that sorts first. All rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(
        docs, shingle_words, min_percent, count_links=False
    )
    is_first = (F.min("component_id") == F.col("doc_id")).alias("is_first")
    id_stats = clusters.groupBy("doc_id").agg(is_first, F.count("*").alias("n_rows"))
    duplicate_ids = materialize(
        id_stats.dropna().filter(~F.col("is_first") | (F.col("n_rows") > 1))
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduped = rows.join(duplicate_ids, "doc_id", "left_anti")
    tied_ids = duplicate_ids.filter("is_first")
    if not tied_ids.isEmpty():
        ties = rows.join(tied_ids, "doc_id", "left_semi")
        deduped = deduped.union(
            ties.groupBy("doc_id").agg(F.min_by("row", F.struct("row.text")))
        )
    return deduped.select("row.*")


def _shingle_documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    corpus = BlockedCorpus(docs)
    counts = corpus.count(
        lambda block: build_shingle_sets(block.data, block.offsets, width)[0]
    )
    return corpus.apply(partial(_shingle_block, width, percent), _SET_SCHEMA, counts)


def _shingle_block(
    width: int, percent: int, block: Block, counts: np.ndarray
) -> pa.Table:
    """Return each document's set size and, for match candidates, shared shingles rarest first."""
    shingles, offsets = build_shingle_sets(block.data, block.offsets, width)
    frequencies = get_count_bit_lengths(shingles, counts)
    sizes = np.diff(offsets)
    n_unshared = np.diff(sizes_to_offsets(frequencies == 1)[offsets])
    n_prefix = np.minimum(prefix_lengths(sizes, percent), sizes) - n_unshared
    keys = [None] * len(sizes)
    shared = [None] * len(sizes)
    families = np.zeros(len(sizes), np.uint64)
    has_id = block.doc_ids.is_valid().to_numpy(zero_copy_only=False)
    for row in np.flatnonzero((n_prefix > 0) & has_id):
        doc_slice = slice(offsets[row], offsets[row + 1])
        order = np.argsort(frequencies[doc_slice], kind="stable")[n_unshared[row] :]
        sorted_shingles = shingles[doc_slice][order]
        sorted_freqs = frequencies[doc_slice][order]
        keys[row] = hashlib.sha256(shingles[doc_slice]).digest()[:16]
        shared[row] = sorted_shingles.view(np.int64)
        # Near-duplicates differ in their rarest shingles but share the prefix's most frequent ones.
        families[row] = sorted_shingles[
            np.searchsorted(sorted_freqs, sorted_freqs[n_prefix[row] - 1])
        ]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_shingles": sizes,
            "key": pa.array(keys, pa.binary()),
            "family": families.view(np.int64),
            "n_prefix": n_prefix,
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )


def _deduplicate_sets(shingled: DataFrame) -> DataFrame:
    aggs = [
        F.first(name).alias(name)
        for name in ("n_shingles", "family", "n_prefix", "shared")
    ]
    return (
        shingled.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"), *aggs)
    )


def _n_tiles() -> Column:
    return F.ceil(
        F.sum(8 * F.col("n_shingles") + SET_OVERHEAD_BYTES) / TILE_BYTES
    ).alias("n_tiles")


def _split_by_pivot(sets: DataFrame, percent: int, count_links: bool) -> DataFrame:
    """Split each large family into two ``group``s: sets near its pivot (``settled``) and the rest.

    Two sets containing i and j of the pivot's p shared shingles overlap by at least i + j - p.
    All sets whose half of that bound covers their part of the required overlap thus match pairwise.
    """
    size = F.col("n_shingles")
    pivot = F.max_by(F.struct("shared", size), F.struct(F.size("shared") / size, "key"))
    pivots = sets.groupBy("family").agg(_n_tiles(), pivot.alias("pivot"))
    overlap = F.size(F.array_intersect("shared", "pivot.shared")).cast("bigint")
    if count_links:
        is_close = (100 + percent) * (
            2 * overlap - F.size("pivot.shared")
        ) >= 2 * percent * size
    else:
        is_close = (100 + percent) * overlap >= percent * (
            size + F.col("pivot.n_shingles")
        )
    # The pivot must pass the same check, or the other sets wouldn't be connected through it.
    is_valid_pivot = F.size("pivot.shared") / F.col(
        "pivot.n_shingles"
    ) > 2 * percent / (100 + percent)
    return (
        lookup_join(
            sets,
            pivots.filter((F.col("n_tiles") > 1) & is_valid_pivot),
            "family",
            "left",
        )
        .withColumn("settled", F.isnotnull("pivot") & is_close)
        .withColumn("group", F.xxhash64("family", "settled"))
        .drop("family", "pivot", "n_tiles")
    )


def _assign_tiles(sets: DataFrame) -> DataFrame:
    group_stats = sets.groupBy("group").agg(
        _n_tiles(),
        F.sum("copies").alias("group_copies"),
        F.min("node").alias("group_node"),
    )
    tile = F.xxhash64("group", F.pmod(F.xxhash64("key"), "n_tiles"))
    return lookup_join(sets, group_stats, "group").withColumn("tile", tile)


def _build_tile_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """Return candidate tile pairs (``first``, ``second``), with one row per ``tile`` in a pair."""
    size = F.col("n_shingles")
    prefix = F.slice("shared", 1, F.col("n_prefix").cast("int"))
    entries = sets.withColumn("n_shared", F.size("shared").cast("bigint")).select(
        "group",
        "settled",
        "tile",
        size,
        "n_shared",
        F.posexplode(prefix).alias("at", "shingle"),
    )
    # Positional filter: the number of remaining shingles bounds the size of a matching set.
    max_match_size = (
        F.ceil((F.col("n_shared") - F.col("at")) * (100 + percent) / percent) - size
    )
    postings = entries.groupBy("shingle", "group", "settled", "tile").agg(
        F.min(size).alias("smallest"), F.max(max_match_size).alias("reach")
    )
    other_postings = postings.withColumnsRenamed(
        {name: f"other_{name}" for name in postings.columns[1:]}
    )
    # Join on groups before tiles, so pairs within a ``settled`` group are never generated.
    cross_pairs = (
        postings.join(
            other_postings.select("shingle", "other_group").distinct(), "shingle"
        )
        .filter("group != other_group OR NOT settled")
        .join(other_postings, ["shingle", "other_group"])
        .filter(
            "tile < other_tile AND smallest <= other_reach AND other_smallest <= reach"
        )
        .select("tile", "other_tile")
        .distinct()
    )
    self_join_tiles = (
        sets.filter("NOT settled").groupBy("tile").count().filter("count > 1")
    )
    pairs = cross_pairs.union(self_join_tiles.select("tile", "tile")).toDF(
        "first", "second"
    )
    return pairs.withColumn(
        "tile", F.explode(F.array_distinct(F.array("first", "second")))
    )


def _join_tiles(members: pa.Table, percent: int) -> pa.Table:
    """Index the first tile and probe it with the second, sorted so similar sets are adjacent."""
    sort_key = to_binary_array(*_flatten_shingles(members))
    members = members.append_column("likeness", sort_key)
    members = members.sort_by([("tile", "ascending"), ("likeness", "ascending")])
    sets = TokenSets(
        *_flatten_shingles(members), members["n_shingles"].to_numpy(), percent
    )
    tiles = members["tile"].to_numpy()
    build_rows = np.flatnonzero(tiles == tiles[0])
    probe_rows = np.flatnonzero(tiles == tiles[-1])
    accumulator = EdgeAccumulator(members)
    for row, matches in find_similar_sets(sets, build_rows, probe_rows):
        accumulator.add(np.full(len(matches), row), matches)
    return accumulator.table()


def _flatten_shingles(members: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    shingles = members["shared"].combine_chunks()
    return shingles.flatten().to_numpy(), sizes_to_offsets(
        shingles.value_lengths().to_numpy()
    )
