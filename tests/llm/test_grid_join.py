"""Test the epsilon grid order join against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from tallyhouse.llm import grid_join
from tallyhouse.llm.forest import UnionFind
from tallyhouse.llm.queries import embedding_duplicates
from tallyhouse.llm.vectors import rows_per_block
from tests.llm.support import find_connected_components
from tests.support import assert_matches_definition, assert_rows, query_duckdb

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_clusters(vectors, min_cosine):
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= min_cosine
    cluster_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, int(adjacency[i].sum()) - 1, cluster_ids[i], cluster_ids[i] == i)
        for i in cluster_ids
    ]


@pytest.mark.parametrize(("width", "min_cosine"), [(3, 0.995), (12, 0.95)])
def test_finds_all_pairs_across_blocks_and_leaves(
    frame, fine_slices, monkeypatch, width, min_cosine
):
    monkeypatch.setattr(grid_join, "LEAF_ROWS", 6)
    monkeypatch.setattr(grid_join, "FAN_OUT", 3)
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(600, width))
    vectors[400:] = vectors[:200] + rng.normal(0, 0.3, (200, width))
    vectors[::3] = vectors[0] + rng.normal(0, 0.15, (200, width))
    vectors[::10] = vectors[3]
    df = frame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result = grid_join.find_near_duplicate_vectors(df, min_cosine, block_rows=40)
    assert_rows(result, brute_force_clusters(vectors, min_cosine))


def test_distant_intervals_are_skipped(monkeypatch):
    monkeypatch.setattr(grid_join, "LEAF_ROWS", 4)
    coordinates = np.arange(64.0)[:, None]
    pairs = grid_join.find_candidate_intervals(
        coordinates, range(64), range(64), epsilon=1.0
    )
    neighbours = [(a, b) for a in range(0, 64, 4) for b in (a, a + 4) if b < 64]
    assert sorted((a.start, b.start) for a, b in pairs) == neighbours


@pytest.mark.parametrize("plane", [(0, 1), (1, 6), (6, 7)])
def test_cosine_threshold_uses_double_precision(frame, monkeypatch, plane):
    monkeypatch.setattr(grid_join, "LEAF_ROWS", 1)
    angles = np.cumsum(np.arccos([0.95 + 1e-12, 0.95 - 1e-12] * 8))
    vectors = np.zeros((16, 8))
    vectors[:, plane] = np.column_stack([np.cos(angles), np.sin(angles)])
    result = grid_join.find_near_duplicate_vectors(
        frame(enumerate(vectors.tolist()), VECTORS_SCHEMA), 0.95
    )
    assert_rows(result, brute_force_clusters(vectors, 0.95))


def test_block_size_scales_with_row_count_up_to_memory_limit():
    sizes = [rows_per_block(n_rows, 64, n_blocks=10) for n_rows in (0, 200_000, 10**9)]
    assert sizes == [8192, 20_000, 65_536]
    assert rows_per_block(10**9, 4096, n_blocks=10) == 1024


def test_edge_case_rows(frame):
    invalid = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan],
        [math.inf, 0.0],
    ]
    similar = [[1.0, 0.0], [1.0, 0.0], [1e300, 1e299], [1e-300]]
    rows = [*enumerate(invalid + similar), (8, [1.0, 0.0]), (None, [1.0, 0.0])]
    df = frame(
        [(*row, "x", "y") for row in rows],
        VECTORS_SCHEMA + ", point string, kept string",
    )
    expected = [(i, 0, i, True) for i in range(8)] + [
        (i, 3, 8, i == 8) for i in range(8, 12)
    ]
    assert_rows(grid_join.find_near_duplicate_vectors(df, 0.95), expected)


def test_empty_input(frame):
    assert grid_join.find_near_duplicate_vectors(
        frame([], VECTORS_SCHEMA), 0.95
    ).isEmpty()


def test_union_find_matches_connected_components():
    edges = np.random.default_rng(3).integers(0, 500, (450, 2))
    union_find = UnionFind(500)
    for batch in np.array_split(edges, 3):
        union_find.link(*batch.T)
    assert union_find.roots.tolist() == list(
        find_connected_components(range(500), edges.tolist()).values()
    )


def test_sample_embeddings_with_near_duplicates(spark, frame, sample_dir, tmp_path):
    vectors = np.array(
        [row[0] for row in query_duckdb(sample_dir, "SELECT embedding FROM embeddings")]
    )
    near_duplicates = np.tile(vectors[:20], (5, 1)) + np.random.default_rng(4).normal(
        0, 0.035, (100, 64)
    )
    df = frame(
        enumerate([*vectors.tolist(), *near_duplicates.tolist()]),
        VECTORS_SCHEMA.replace("double", "float"),
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    result = embedding_duplicates(spark, str(tmp_path))
    assert_matches_definition(result, embedding_duplicates, str(tmp_path))
