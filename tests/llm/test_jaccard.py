"""Tests for the Jaccard similarity join and its helpers against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import blocks, jaccard, set_relations
from tallyloom.llm.components import connected_components
from tallyloom.llm.queries import shingle_groups
from tallyloom.llm.ragged import flatten_bytes, sizes_to_offsets
from tallyloom.llm.words import build_shingle_sets
from tallyloom.sources.literals import create_small_table
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
)
from tests.support import as_on_a_cluster, rows

SCHEMA = "doc_id bigint, text string"


def get_shingles(text, width):
    words = corpus.WORD_PATTERN.findall((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def find_similar_pairs(sets, min_percent):
    return {
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(sets.items(), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= min_percent * (len(left) + len(right) - overlap)
    }


def brute_force_clusters(texts, width, min_percent):
    sets = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    edges = find_similar_pairs(sets, min_percent)
    roots = corpus.find_connected_components(sets, edges)
    degrees = Counter(sum(edges, ()))
    return sorted((node, len(sets[node]), roots[node], degrees[node]) for node in sets)


def build_sets(token_sets, min_percent):
    sizes = np.array([len(token_set) for token_set in token_sets])
    tokens = np.array(
        [token for token_set in token_sets for token in sorted(token_set)]
    )
    return set_relations.TokenSets(tokens, sizes_to_offsets(sizes), sizes, min_percent)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aAé\0 \n", max_size=40), max_size=5), st.integers(1, 4))
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, width):
    hashes, offsets = build_shingle_sets(
        *flatten_bytes(pa.array(texts, pa.string())), width
    )
    hashed_sets = [set(hashes[start:stop]) for start, stop in zip(offsets, offsets[1:])]
    shingle_sets = [get_shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, shingle_sets))
    overlaps = [
        [len(a & b) for a, b in combinations(sets, 2)]
        for sets in (hashed_sets, shingle_sets)
    ]
    assert overlaps[0] == overlaps[1]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1), st.integers(1, 100)
)
def test_pruning_preserves_all_similar_pairs(token_sets, min_percent):
    indices = np.arange(len(token_sets))
    matches = set_relations.find_similar_sets(
        build_sets(token_sets, min_percent), indices, indices
    )
    pairs = {
        (neighbour, row)
        for row, neighbours in matches
        for neighbour in neighbours.tolist()
    }
    assert pairs == find_similar_pairs(dict(enumerate(token_sets)), min_percent)


def test_near_duplicates_reuse_overlap_results(monkeypatch):
    intersected = []
    original_intersect = set_relations.OverlapCounter._intersect

    def spy_intersect(counter, candidates):
        intersected.extend(candidates)
        return original_intersect(counter, candidates)

    monkeypatch.setattr(set_relations.OverlapCounter, "_intersect", spy_intersect)
    sets = build_sets([set(range(200)) - {omitted} for omitted in range(100)], 85)
    indices = np.arange(100)
    matches = set_relations.find_similar_sets(sets, indices, indices)
    assert sum(len(neighbours) for _, neighbours in matches) == 4_950
    assert len(intersected) < 100


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(-100, 300), 400)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *[(nodes[100], node) for node in nodes[100:]],
    ]
    actual = dict(
        rows(
            connected_components(
                create_small_table(spark, edges * 2, "a bigint, b bigint")
            )
        )
    )
    roots = corpus.find_connected_components(nodes, edges)
    assert actual == {node: root for node, root in roots.items() if root != node}


@pytest.mark.parametrize("count_links", [True, False])
def test_skewed_clusters_chains_and_edge_case_texts_across_many_tiles(
    spark, monkeypatch, count_links
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(jaccard, "TILE_BYTES", 40_000)
    base_text = generate_text(1, 150)
    long_text = generate_text(2, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base_text] * 40,
        base_text.upper(),
        long_text,
        make_near_duplicate(long_text, 0, 50),
    ]
    texts += [make_near_duplicate(base_text, seed, 1 + seed % 4) for seed in range(120)]
    texts += [f"{base_text} {generate_text(seed, seed)}" for seed in range(10, 60, 3)]
    texts += [
        " ".join(generate_text(3, 400).split()[start : start + 200])
        for start in range(0, 200, 12)
    ]
    random.Random(0).shuffle(texts)
    with as_on_a_cluster(spark):
        actual = rows(
            jaccard.cluster_near_duplicates(
                make_documents(spark, texts), 4, 85, count_links
            )
        )
    expected = brute_force_clusters(dict(enumerate(texts)), 4, 85)
    assert actual == (expected if count_links else [row[:3] for row in expected])


def test_large_clique_is_clustered_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_BYTES", 40_000)
    monkeypatch.setattr(
        jaccard, "_join_tiles", lambda *_: pytest.fail("tiles were compared")
    )
    texts = [f"{generate_text(1, 150)} visitor {doc_id}" for doc_id in range(3_000)]
    clusters_df = jaccard.cluster_near_duplicates(make_documents(spark, texts))
    assert rows(clusters_df) == [(doc_id, 148, 0, 2_999) for doc_id in range(3_000)]


def test_variants_cluster_transitively_via_original_without_tile_join(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_BYTES", 40_000)
    monkeypatch.setattr(
        jaccard, "_join_tiles", lambda *_: pytest.fail("tiles were compared")
    )
    original = generate_text(1, 150)
    texts = [
        original + f" own{seed}" * 2 + " " + generate_text(seed, 25)
        for seed in range(2, 999)
    ]
    deduplicated_df = jaccard.drop_near_duplicates(
        make_documents(spark, [*texts, original])
    )
    assert rows(deduplicated_df) == [(0, texts[0])]


def test_threshold_boundary_duplicate_rows_and_null_ids(spark):
    words = generate_text(1, 40).split()
    # The texts have 20, 16 and 12 shingles, so the first two have exactly 80% Jaccard similarity.
    texts = [" ".join(words[:length]) for length in (24, 20, 16)]
    records = [
        (7, texts[0]),
        (3, texts[1]),
        (3, texts[1]),
        (1, texts[2]),
        (None, texts[0]),
    ]
    records += [(8, None), (9, None)]
    docs_df = with_conflicting_columns(
        create_small_table(spark, records, SCHEMA), ["key", "block", "row", "n_links"]
    )
    assert rows(jaccard.cluster_near_duplicates(docs_df)) == [
        (None, 20, None, 0),
        (1, 12, 1, 0),
        (3, 16, 3, 2),
        (3, 16, 3, 2),
        (7, 20, 3, 2),
        (8, 0, 8, 0),
        (9, 0, 9, 0),
    ]
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in rows(deduplicated_df)] == [None, 1, 3, 8, 9]


def test_empty_table(spark):
    assert rows(jaccard.cluster_near_duplicates(make_documents(spark, []))) == []


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError):
        jaccard.cluster_near_duplicates(make_documents(spark, []), min_percent=0)


def test_sample_table_matches_brute_force(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in corpus.read_sample_documents(data_dir)
    }
    assert rows(shingle_groups(spark, data_dir)) == brute_force_clusters(texts, 4, 85)
