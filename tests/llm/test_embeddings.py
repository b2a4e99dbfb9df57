"""Tests for embedding clustering against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyloom.llm import cosine_tiles, embeddings
from tallyloom.llm.queries import embedding_duplicates
from tallyloom.sources.literals import create_small_table
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import as_on_a_cluster, rows, write_table

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_deduplicate(matrix, threshold):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= threshold
    roots = find_connected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def make_clustered_vectors(dimensions):
    """Generate clusters with cosine similarity near 0.9, many exact duplicates, and random vectors."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(12, dimensions))
    clustered = centroids[rng.integers(0, 12, 400)] + 0.33 * rng.normal(
        size=(400, dimensions)
    )
    matrix = np.vstack(
        [clustered, np.tile(centroids[0], (200, 1)), rng.normal(size=(60, dimensions))]
    )
    return rng.permutation(matrix).astype(np.float32).astype(float)


@pytest.mark.parametrize("dimensions", [4, 64])
def test_matches_brute_force_across_many_tiles(
    spark, tmp_path, monkeypatch, dimensions
):
    monkeypatch.setattr(embeddings, "TILE_VALUES", 40 * dimensions)
    monkeypatch.setattr(cosine_tiles, "SQUARE", 16)
    matrix = make_clustered_vectors(dimensions)
    root = write_table(tmp_path, "embeddings", enumerate(matrix.tolist()))
    with as_on_a_cluster(spark):
        assert rows(embedding_duplicates(spark, root)) == brute_force_deduplicate(
            matrix, 0.9
        )


def test_tile_size_scales_with_table_size_up_to_limit():
    sizes = [
        embeddings.choose_tile_size(n_vectors, 64, 100)
        for n_vectors in (10, 10**5, 10**12)
    ]
    assert sizes == [4_096, 5_000, 16_384]
    assert [
        embeddings.choose_tile_size(10**12, dimensions, 100)
        for dimensions in (2, 10**7)
    ] == [32_768, 1]


def test_dissimilar_pairs_are_pruned_before_computing_cosine(monkeypatch):
    matrix = np.random.default_rng(0).normal(size=(1_000, 64))
    vectors = cosine_tiles.Vectors(pa.array(matrix.tolist()), 64)
    indices = np.arange(1_000)
    monkeypatch.setattr(
        vectors, "cosines", lambda *_: pytest.fail("a pair was not ruled out")
    )
    axes = cosine_tiles.PrincipalAxes(vectors.units().T @ vectors.units())
    assert not list(
        cosine_tiles.find_similar_pairs(vectors, indices, indices, axes, 0.9)
    )


def test_edge_case_vectors_threshold_boundary_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    # The first two vectors have a cosine similarity of exactly 0.9.
    records = [(20, [1.0, 0, 0, 0]), (21, [9.0, 3, 3, 1]), (21, [9.0, 3, 3, 1])]
    records += [
        (22, [1.0, 0, 0]),
        (23, [0, 1e200]),
        (24, [0, 1e-200]),
        (None, [0, 1.0]),
    ]
    df = create_small_table(spark, [*enumerate(invalid_vectors), *records], SCHEMA)
    clusters_df = embeddings.cluster_embeddings(
        with_conflicting_columns(df, ["vector", "node", "key", "kept"])
    )
    assert rows(clusters_df) == [
        (None, 0, None, True),
        *[(vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))],
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]


def test_high_dimensional_outlier_matches_only_its_duplicates(spark):
    outlier = [1.0] * 200_000
    df = create_small_table(
        spark, enumerate([[1.0, 0], outlier, [1.0, 0.1], outlier]), SCHEMA
    )
    assert rows(embeddings.cluster_embeddings(df)) == [
        (0, 1, 0, True),
        (1, 1, 1, True),
        (2, 1, 0, False),
        (3, 1, 1, False),
    ]


def test_empty_and_single_row_tables(spark):
    assert (
        rows(embeddings.cluster_embeddings(create_small_table(spark, [], SCHEMA))) == []
    )
    single_row_df = create_small_table(spark, [(3, [2.0])], SCHEMA)
    assert rows(embeddings.cluster_embeddings(single_row_df)) == [(3, 0, 3, True)]
