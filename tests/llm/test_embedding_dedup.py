"""Compare embedding deduplication with a brute-force cosine similarity matrix."""

from __future__ import annotations

import numpy as np
import pytest

from panelspark.llm.embedding_dedup import (
    find_embedding_near_duplicates,
    build_vector_comparison_groups,
)
from panelspark.llm.queries import near_duplicate_embeddings
from tests.llm.support import (
    reference_connected_components,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, read_rows, run_sql

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(
    ids: list[int], vectors: np.ndarray, threshold: float = 0.95
) -> list[dict]:
    norms = np.linalg.norm(vectors, axis=1)
    edges = np.argwhere(
        np.triu(vectors @ vectors.T / np.outer(norms, norms) >= threshold, 1)
    )
    components = reference_connected_components(ids, np.array(ids)[edges].tolist())
    return [
        {
            "vec_id": vec_id,
            "n_links": degree,
            "component_id": root,
            "kept": root == vec_id,
        }
        for vec_id, (root, degree) in components.items()
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings")
    expected = brute_force_dedup(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    actual = near_duplicate_embeddings(spark, sample_dir).toArrow()
    assert_same_rows(actual, expected)
    assert_same_rows(actual, run_sql(sample_dir, "near_duplicate_embeddings"))


@pytest.mark.parametrize(
    ("width", "threshold", "block_bytes"),
    [(32, 0.95, 16 << 20), (3, 0.999, 3000), (32, 0.99, 14_000)],
)
def test_matches_near_threshold_are_exact_on_skewed_data(
    spark, width, threshold, block_bytes
):
    rng = np.random.default_rng(width)
    base_vectors = rng.normal(size=(1200, width)) * np.linspace(2, 0.5, width)
    base_vectors /= np.linalg.norm(base_vectors, axis=1)[:, None]
    noise = rng.normal(size=(1400, width)) * np.sqrt((1 - threshold) / width)
    vectors = np.vstack(
        (
            base_vectors,
            base_vectors[0] + noise[:900],
            3 * (base_vectors[:500] + 1.4 * noise[900:]),
            base_vectors[[1] * 40],
        )
    )
    ids = rng.permutation(len(vectors)).tolist()
    embeddings_df = with_conflicting_columns(
        table(spark, SCHEMA, zip(ids, vectors.tolist(), strict=True))
    )
    result_df = find_embedding_near_duplicates(
        embeddings_df, threshold, block_bytes=block_bytes
    )
    assert_same_rows(result_df, brute_force_dedup(ids, vectors, threshold))


def test_invalid_vectors_are_unmatched_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, start=10),
        (None, [1.0, 0.0]),
        (9, [1.0, 0.0]),
        (9, [0.0, 1.0]),
    ]
    rows += [
        (1, [1e-300, 0.0]),
        (1, [1e-300, 0.0]),
        (2, [1e300, 0.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (4, [-3.0, -4.0]),
        (5, [0.0, -1.0]),
        (22, [0.0, 0.0, 1.0]),
        (23, [1.0] * 200_000),
    ]
    actual = collect_sorted_tuples(
        find_embedding_near_duplicates(table(spark, SCHEMA, rows), 0.8)
    )
    assert actual[:5] == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
    ]
    assert actual[5:] == [(vec_id, 0, vec_id, True) for vec_id in range(9, 24)]


def test_oversized_vectors_match_without_padding_other_vectors(spark):
    rows = [(n, [1.0, n]) for n in range(2000)] + [
        (-1, [1.0] * 200_000),
        (-2, [1.0] * 199_999 + [2.0]),
    ]
    assert collect_sorted_tuples(
        find_embedding_near_duplicates(table(spark, SCHEMA, rows))
    )[:2] == [(-2, 1, -2, True), (-1, 1, -2, False)]


def test_replication_factor_grows_sublinearly_without_losing_matches(spark):
    def make_vectors_with_near_duplicates(n_vectors: int) -> np.ndarray:
        rng = np.random.default_rng(n_vectors)
        base_vectors = rng.normal(size=(n_vectors * 9 // 10, 64))
        return np.vstack(
            (
                base_vectors,
                base_vectors[: n_vectors // 10]
                + rng.normal(0, 0.33, (n_vectors // 10, 64)),
            )
        )

    def measure_replication_factor(n_vectors: int) -> float:
        vectors_df = table(
            spark,
            "id long, vector array<double>",
            enumerate(make_vectors_with_near_duplicates(n_vectors).tolist()),
        )
        return (
            build_vector_comparison_groups(
                vectors_df, n_vectors, np.eye(64), 0.95, block_bytes, 1e-9
            )[0].count()
            / n_vectors
        )

    block_bytes = 32 * 64 * 8
    factors = [
        measure_replication_factor(n_vectors) for n_vectors in (2000, 4000, 8000)
    ]
    assert (
        factors[1] < 1.5 * factors[0]
        and factors[2] < 1.5 * factors[1]
        and factors[2] < 8000 / 32 / 4
    )

    vectors = make_vectors_with_near_duplicates(2000)
    result_df = find_embedding_near_duplicates(
        table(spark, SCHEMA, enumerate(vectors.tolist())), block_bytes=block_bytes
    )
    assert_same_rows(result_df, brute_force_dedup(list(range(2000)), vectors))


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_near_duplicates(table(spark, SCHEMA, [])).collect() == []
