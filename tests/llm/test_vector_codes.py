"""Tests for product quantisation against a brute-force reference using exact integer arithmetic."""

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.queries import compressed_embeddings
from panelspark.llm.vector_codes import (
    SliceIndex,
    decode_vectors,
    encode_vectors,
    fit_codebooks,
)
from tests.llm.support import table, collect_sorted_tuples, with_conflicting_columns
from tests.support.tables import read_rows

SCHEMA = "vec_id long, embedding array<double>"


def reference_nearest_centroid(point, centroids):
    return min(
        (sum((x - y) ** 2 for x, y in zip(point, centroid, strict=True)), n)
        for n, centroid in enumerate(centroids)
    )


def reference_product_quantiser(vectors, n_subspaces=16, n_centroids=64):
    """Return the codebooks and each vector's code and squared error. Vectors must be sorted by ID."""
    sub_dim = len(vectors[0]) // n_subspaces
    codebooks = []
    assignments = []
    for subspace in range(n_subspaces):
        points = [
            [math.floor(256 * x) for x in vector[subspace * sub_dim :][:sub_dim]]
            for vector in vectors
        ]
        centroids = points[:n_centroids]
        for _ in range(2):
            clusters = [[] for _ in centroids]
            for point in points:
                clusters[reference_nearest_centroid(point, centroids)[1]].append(point)
            means = [
                [sum(axis) // len(cluster) for axis in zip(*cluster, strict=True)]
                for cluster in clusters
            ]
            centroids = [
                mean or centroid
                for mean, centroid in zip(means, centroids, strict=True)
            ]
        codebooks.append(centroids)
        assignments.append(
            [reference_nearest_centroid(point, centroids) for point in points]
        )
    return codebooks, [
        (bytes(n for _, n in nearest), sum(error for error, _ in nearest))
        for nearest in zip(*assignments, strict=True)
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 2**32),
    st.integers(1, 64),
    st.integers(1, 6),
    st.sampled_from([1, 3, 100, 2**28]),
)
def test_slice_index_finds_nearest_centroid(seed, n_centroids, n_dims, spread):
    rng = np.random.default_rng(seed)
    centroids = rng.integers(-spread, spread + 1, (n_centroids, n_dims))
    points = rng.integers(-2 * spread, 2 * spread + 1, (40, n_dims))
    indices, distances = SliceIndex(centroids).nearest(points)
    expected = [
        reference_nearest_centroid(point, centroids.tolist())
        for point in points.tolist()
    ]
    assert list(zip(distances.tolist(), indices.tolist(), strict=True)) == expected


def test_initial_search_radius_prunes_most_centroids():
    points = np.random.default_rng(0).normal(0, 32, (1064, 4)).astype(np.int64)
    index = SliceIndex(points[:64])
    assert np.bitwise_count(index.within(points[64:], index.initial_radius)).mean() < 10


def test_compressed_embeddings_match_reference_and_skip_invalid_vectors(
    spark, sample_dir, tmp_path
):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    for row in rows[::7]:
        row["label"] = None
    invalid_vectors = [None, [None] * 64, [math.nan] + [0.0] * 63, [-math.inf] * 64]
    invalid_rows = [
        {"vec_id": -1 - n, "embedding": vector, "label": 1}
        for n, vector in enumerate(invalid_vectors)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows[::-1] + invalid_rows),
        tmp_path / "embeddings.parquet",
        row_group_size=100,
    )

    codebooks, encoded = reference_product_quantiser([row["embedding"] for row in rows])
    digest = sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, (_, error) in zip(rows, encoded, strict=True):
        error_by_label[row["label"]] += error
    assert collect_sorted_tuples(compressed_embeddings(spark, str(tmp_path))) == [
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, (code, error) in zip(rows, encoded, strict=True)
    ]


@pytest.mark.parametrize("n_vectors", [1, 5, 200])
def test_handles_ties_duplicates_and_small_inputs(spark, n_vectors):
    rng = random.Random(n_vectors)
    rows = [(n, [rng.randint(-2, 2) / 256 for _ in range(4)]) for n in range(n_vectors)]
    rows += [rows[-1], (None, [-1e5, 0.001, -0.001, 1e5])]
    embeddings = with_conflicting_columns(table(spark, SCHEMA, rows))
    codebooks = fit_codebooks(embeddings, n_parts=2, n_entries=16)
    expected_codebooks, encoded = reference_product_quantiser(
        [vector for _, vector in rows], 2, 16
    )
    assert codebooks.entries.tolist() == expected_codebooks
    expected = [
        (vec_id, *code_and_error)
        for (vec_id, _), code_and_error in zip(rows, encoded, strict=True)
    ]
    assert Counter(
        collect_sorted_tuples(
            encode_vectors(embeddings, codebooks).select("vec_id", "code", "error")
        )
    ) == Counter(expected)


def test_invalid_vectors_are_not_encoded_and_do_not_affect_codebooks(spark):
    rows = [(n, [n / 10, -n / 10, 0.5]) for n in range(10, 15)]
    invalid_rows = [
        (1, []),
        (2, [0.1] * 50_000),
        (3, [0.1] * 50_000),
        (4, [1e300, 0.0, 0.0]),
    ]
    embeddings = table(spark, SCHEMA, rows + invalid_rows)
    codebooks = fit_codebooks(embeddings, n_parts=2)
    assert (
        codebooks.entries.tolist()
        == reference_product_quantiser([[*vector, 0.0] for _, vector in rows], 2)[0]
    )

    actual = collect_sorted_tuples(
        decode_vectors(encode_vectors(embeddings, codebooks), codebooks).select(
            "vec_id", "error", "decoded"
        )
    )
    assert actual[:4] == [(vec_id, None, None) for vec_id, _ in invalid_rows]
    np.testing.assert_allclose(
        [row[2] for row in actual[4:]], [vector for _, vector in rows], atol=1 / 512
    )


def test_handles_empty_input(spark):
    empty_df = table(spark, SCHEMA, [])
    codebooks = fit_codebooks(empty_df)
    assert collect_sorted_tuples(encode_vectors(empty_df, codebooks)) == []
    assert collect_sorted_tuples(
        encode_vectors(table(spark, SCHEMA, [(1, [0.0] * 16)]), codebooks).select(
            "code"
        )
    ) == [(None,)]
