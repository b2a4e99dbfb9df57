"""Exact near-duplicate clustering of embeddings by cosine similarity.

Vectors are deduplicated, sorted along the first principal axis and split into equal-sized tiles
regardless of skew. Each tile is paired only with tiles close enough on that axis to hold a match,
and :mod:`tallyloom.llm.cosine_tiles` compares each tile pair. Tasks emit link counts and component
roots instead of individual matches.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.arrays import integer_array
from tallyloom.llm.components import EdgeAccumulator, merge_partial_components
from tallyloom.llm.cosine_tiles import PrincipalAxes, Vectors, find_similar_pairs
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.ranking import number_rows
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.workspace import materialize

# Min and max vectors per tile. The cap of TILE_VALUES elements per tile takes precedence.
TILE_ROWS_RANGE = (1 << 12, 1 << 15)
TILE_VALUES = 1 << 20
PAIRS_PER_PARTITION = 2
# Number of grid cells on the first axis (-1 to 1), used to find candidate tile pairs.
CELLS = 256


def cluster_embeddings(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Cluster rows by linking those whose ``embedding`` cosine similarity is >= ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked
    directly), ``component_id`` (the minimum id in the connected component) and ``kept`` (whether
    the row has that id). Other input columns are ignored.

    Null, empty and zero vectors, and those with null or non-finite elements, have no links.
    Vectors of different dimensions are never linked to each other. The threshold is inclusive.
    Duplicate rows are linked like any identical vectors and share the same ``kept`` value.
    Different vectors with the same id may end up in one component. A row with a null id has no
    links, has a null component and is kept. Empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").alias("vector")
    )
    is_valid = F.col("vec_id").isNotNull() & _is_finite_nonzero(F.col("vector"))
    singletons = rows.filter(~is_valid).select(
        "vec_id",
        F.lit(0).cast("bigint").alias("n_links"),
        F.col("vec_id").alias("component_id"),
    )
    distinct_df = materialize(
        rows.filter(is_valid)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    components = materialize(_cluster_distinct_vectors(distinct_df, threshold))
    digests = rows.filter(is_valid).select("vec_id", _vector_digest())
    clusters = (
        lookup_join(digests, components, "digest")
        .select(singletons.columns)
        .union(singletons)
    )
    return clusters.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def compute_principal_axes(distinct_df: DataFrame, dimensions: int) -> PrincipalAxes:
    """Compute principal axes of the normalized vectors, aggregating second moments in Spark."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dimensions, dimensions))
        for batch in batches:
            unit_vectors = Vectors(batch["vector"], dimensions).units()
            moments += unit_vectors.T @ unit_vectors
        indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch({"cell": indices, "moment": moments.flat[indices]})

    partials = distinct_df.select("vector").mapInArrow(
        compute_partial_moments, "cell bigint, moment double"
    )
    sums = partials.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    lower_triangle = np.zeros((dimensions, dimensions))
    lower_triangle.flat[sums["cell"].to_numpy()] = sums["moment"].to_numpy()
    return PrincipalAxes(lower_triangle)


def choose_tile_size(n_vectors: int, dimensions: int, n_partitions: int) -> int:
    """Return the number of vectors per tile.

    A tile is shuffled once per tile pair, so use the largest size that keeps all partitions busy.
    """
    min_rows, max_rows = TILE_ROWS_RANGE
    target_rows = math.ceil(
        n_vectors / math.isqrt(2 * PAIRS_PER_PARTITION * n_partitions)
    )
    return min(max(target_rows, min_rows), max_rows, max(TILE_VALUES // dimensions, 1))


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _vector_digest() -> Column:
    """Hash ``vector`` to a 128-bit join key, so vectors are shuffled only for comparison."""
    hashes = [F.xxhash64(F.lit(seed), F.size("vector"), "vector") for seed in (0, 1)]
    return F.struct(hashes[0].alias("low"), hashes[1].alias("high")).alias("digest")


def _cluster_distinct_vectors(distinct_df: DataFrame, threshold: float) -> DataFrame:
    """Return ``digest``, ``n_links`` and ``component_id`` for each distinct vector.

    An oversized vector of unique length can match only its own duplicates, so it is handled
    separately to avoid padding every tile to its length.
    """
    size_counts = distinct_df.groupBy(F.size("vector").alias("size")).count()
    dimensions = size_counts.filter("count > 1").agg(F.max("size")).first()[0] or 0
    is_oversized = F.size("vector") > dimensions
    oversized = distinct_df.filter(is_oversized).select(
        _vector_digest(),
        (F.col("copies") - 1).alias("n_links"),
        F.col("node").alias("component_id"),
    )
    if not dimensions:
        return oversized
    candidates = distinct_df.filter(~is_oversized)
    components = _find_similarity_components(
        candidates, compute_principal_axes(candidates, dimensions), threshold
    )
    return components.select(oversized.columns).union(oversized)


def _find_similarity_components(
    distinct_df: DataFrame, axes: PrincipalAxes, threshold: float
) -> DataFrame:
    @F.arrow_udf("double")
    def project_onto_first_axis(list_array: pa.Array) -> pa.Array:
        return pa.array(
            Vectors(list_array, axes.dimensions).units() @ axes.rotation[:, 0]
        )

    def compare_tiles(tile_pair: pa.Table) -> pa.Table:
        tiles = tile_pair["members"].combine_chunks()
        members = pa.Table.from_struct_array(tiles.flatten())
        rows = np.arange(len(members))
        first = rows[: len(tiles[0])]
        second = rows[-len(tiles[-1]) :]
        vectors = Vectors(members["vector"].combine_chunks(), axes.dimensions)
        accumulator = EdgeAccumulator(members)
        for left, right in find_similar_pairs(vectors, first, second, axes, threshold):
            accumulator.add(left, right)
        return accumulator.table()

    projected = distinct_df.withColumn("coordinate", project_onto_first_axis("vector"))
    members = number_rows(projected, ["coordinate", "node"], "key")
    n_partitions = get_shuffle_partitions(distinct_df.sparkSession)
    partial_components = (
        _build_tile_pairs(
            members,
            choose_tile_size(members.count(), axes.dimensions, n_partitions),
            threshold,
        )
        .repartition(n_partitions, "first", "second")
        .groupBy("first", "second")
        .applyInArrow(
            compare_tiles, "key bigint, node bigint, n_links bigint, root bigint"
        )
    )
    return merge_partial_components(
        members.select("key", "node", "copies", _vector_digest()), partial_components
    )


def _build_tile_pairs(
    members: DataFrame, tile_size: int, threshold: float
) -> DataFrame:
    """Replicate each tile's ``members`` for every tile pair (``first``, ``second``) it is in."""
    cell = F.floor((F.col("coordinate") + 1) * (CELLS / 2))
    tiled = members.withColumns(
        {
            "tile": F.floor((F.col("key") - 1) / tile_size),
            "cell": F.least(F.greatest(cell, F.lit(0)), F.lit(CELLS - 1)).cast("int"),
        }
    )
    tile_ranges = tiled.groupBy("cell").agg(F.min("tile"), F.max("tile")).collect()
    # Matching unit vectors are at most sqrt(2 - 2 cos) apart, which also bounds any single axis.
    radius = math.floor(math.sqrt(2 - 2 * threshold) * CELLS / 2) + 2
    neighbors = [
        [row for row in tile_ranges if abs(row.cell - i) <= radius]
        for i in range(CELLS)
    ]
    min_tiles = integer_array(
        [min((row[1] for row in rows), default=0) for rows in neighbors]
    )
    max_tiles = integer_array(
        [max((row[2] for row in rows), default=0) for rows in neighbors]
    )

    tiles = tiled.groupBy("tile").agg(
        F.collect_list(F.struct("key", "node", "copies", "vector")).alias("members"),
        F.sequence(min_tiles[F.min("cell")], max_tiles[F.max("cell")]).alias(
            "partners"
        ),
    )
    return tiles.withColumn("partner", F.explode("partners")).select(
        F.least("tile", "partner").alias("first"),
        F.greatest("tile", "partner").alias("second"),
        "members",
    )
