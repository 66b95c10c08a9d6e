"""Test product quantization against brute-force k-means."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import quantization
from tallyhouse.llm.quantization import (
    BoundedSearch,
    compress_vectors,
    decompress_vectors,
)
from tallyhouse.llm.queries import embedding_codes
from tests.support import assert_matches_definition, assert_rows, query_duckdb

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_quantize(vectors, n_parts=8, n_entries=16, n_rounds=6):
    """Return the codes, squared errors and codebooks for vectors already sorted by ID."""
    quantized = np.array(
        [[math.floor(4096 * x) for x in vector] for vector in vectors], object
    )
    subvectors = quantized.reshape(len(vectors), n_parts, -1)
    codebooks = subvectors[:n_entries].transpose(1, 0, 2).copy()
    for rounds_left in range(n_rounds, -1, -1):
        sq_distances = ((subvectors[:, :, None] - codebooks) ** 2).sum(axis=3)
        codes = sq_distances.argmin(axis=2)
        for subspace, entry in np.ndindex(codebooks.shape[:2]):
            members = subvectors[codes[:, subspace] == entry, subspace]
            if rounds_left and len(members):
                codebooks[subspace, entry] = members.sum(axis=0) // len(members)
    return (
        list(map(bytes, codes.tolist())),
        sq_distances.min(axis=2).sum(axis=1),
        codebooks,
    )


@pytest.mark.parametrize("spread", [2, 1000, 10**9, 10**25])
@pytest.mark.parametrize("n_entries", [1, 2, 9])
def test_bounded_search_matches_brute_force_including_ties(spread, n_entries):
    rng = np.random.default_rng(n_entries)

    def random_array(*shape):
        return rng.integers(-1000, 1001, shape).astype(object) * spread // 1000

    subvectors = random_array(200, 2, 3)
    history = [random_array(2, n_entries, 3)]
    bounds = None
    for _ in range(12):
        bounds = BoundedSearch(history).assign(subvectors, bounds)
        nearest = (
            ((subvectors[:, :, None] - history[-1]) ** 2).sum(axis=3).argmin(axis=2)
        )
        assert (bounds["entry"] == nearest).all()
        history.append(
            history[-1] + random_array(2, n_entries, 3) // 20 * rng.integers(-1, 2)
        )


def test_oscillating_centroids_do_not_increase_rescans():
    rng = np.random.default_rng(0)
    subvectors = rng.integers(0, 1000, (3000, 1, 2))
    centroids = rng.integers(0, 1000, (1, 8, 2))
    history, bounds, rescans = [], None, []
    for iteration in range(40):
        history.append(centroids + 5 * (iteration % 2))
        search = BoundedSearch(history)
        bounds = search.assign(subvectors, bounds)
        rescans.append(search.n_rescans)
    # Cumulative centroid movement would by now exceed nearly every gap between the bounds.
    assert rescans[0] == 3000 and max(rescans[1:]) == rescans[1] < 450
    assert (bounds["lower_round"] == 0).mean() > 0.85


def test_handles_edge_case_rows(frame, monkeypatch):
    monkeypatch.setattr("tallyhouse.llm.quantization.ROUNDS_PER_CHECKPOINT", 2)
    valid = [
        (1, [0.5, -0.3, 1, 2]),
        (1, [0.5, -0.3, 1, 2]),
        (2, []),
        (3, [0.1, 0.2, -7]),
    ]
    valid += [(4, [1e25, 0, 0, 1]), (5, [0.5, -0.3, 1, 3]), (None, [0, 0, -0.0001, 0])]
    invalid = [(-1, None), (-2, [None, 1]), (-3, [math.nan] * 9), (-4, [1, -math.inf])]
    df = frame(
        [(*row, "x", 0) for row in invalid + valid],
        VECTORS_SCHEMA + ", row string, code int",
    )
    result, codebooks = compress_vectors(df.coalesce(2), 2, 4, 3, keep=["row", "code"])
    codes, errors, centroids = brute_force_quantize(
        [(vector + [0] * 4)[:4] for _, vector in valid], 2, 4, 3
    )
    assert_rows(
        result, [(row[0], "x", *outputs) for row, *outputs in zip(valid, codes, errors)]
    )
    assert codebooks.entries.tolist() == centroids.tolist()


def test_round_trip_is_lossless_with_one_centroid_per_row(frame):
    rows = [(1, [0.5, -0.25]), (2, [3.0, 1.0])]
    codes, codebooks = compress_vectors(
        frame(rows, VECTORS_SCHEMA), n_parts=2, n_rounds=1
    )
    assert codebooks.entries.shape == (2, 2, 1)
    codes = (
        codes.drop("error")
        .union(frame([(3, None)], "vec_id long, code binary"))
        .coalesce(1)
    )
    assert_rows(decompress_vectors(codes, codebooks).drop("code"), [*rows, (3, None)])


def test_evicting_cached_bounds_does_not_change_results(spark, frame, monkeypatch):
    def clear_cache_and_reassign(*args, reassign=quantization._reassigned):
        spark.catalog.clearCache()
        return reassign(*args)

    monkeypatch.setattr(quantization, "_reassigned", clear_cache_and_reassign)
    vectors = np.random.default_rng(0).normal(size=(60, 4)).tolist()
    result, _ = compress_vectors(
        frame(enumerate(vectors), VECTORS_SCHEMA).coalesce(2), 2, 4, 3
    )
    codes, errors, _ = brute_force_quantize(vectors, 2, 4, 3)
    assert_rows(result, zip(range(60), codes, errors))


def test_tied_and_invalid_vectors_match_sql_definition(spark, frame, tmp_path):
    vectors = (np.random.default_rng(1).integers(-3, 3, (120, 16)) / 4096).tolist()
    vectors[3:6] = None, [None] * 16, [math.nan] * 16
    rows = [
        (vec_id, vector, vec_id % 3 or None) for vec_id, vector in enumerate(vectors)
    ]
    df = frame(rows, VECTORS_SCHEMA + ", label int").coalesce(2)
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_matches_definition(
        embedding_codes(spark, str(tmp_path)), embedding_codes, str(tmp_path)
    )


def test_no_valid_vectors_returns_empty_result(frame):
    codes, codebooks = compress_vectors(frame([(1, None)], VECTORS_SCHEMA))
    assert codes.isEmpty() and codebooks.entries.size == 0


def test_sample_embeddings_with_null_labels(spark, sample_dir, tmp_path):
    df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    df.replace(3, None, "label").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = query_duckdb(
        str(tmp_path), "SELECT vec_id, label, embedding FROM embeddings ORDER BY 1"
    )
    ids, labels, vectors = zip(*rows)
    codes, errors, codebooks = brute_force_quantize(vectors)
    error_by_label = Counter()
    for label, error in zip(labels, errors):
        error_by_label[label] += error
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    expected = zip(ids, map(bytes.hex, codes), errors, map(error_by_label.get, labels))
    assert_rows(
        embedding_codes(spark, str(tmp_path)), [(*row, digest) for row in expected]
    )
