"""Compare multi-index Hamming search with a brute-force scan."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm import hamming_search
from panelspark.llm.hamming_search import hamming_top_k, sign_code
from panelspark.llm.queries import nearest_codes
from tests.llm.support import table, collect_sorted_tuples, with_conflicting_columns
from tests.support.tables import assert_same_rows, read_rows, run_sql

SCHEMA = "vec_id long, code binary"


def brute_force_search(
    codes: dict[int, bytes], queries: dict[int, bytes], k: int
) -> list[tuple]:
    int_codes = {
        vec_id: int.from_bytes(code, "little") for vec_id, code in codes.items()
    }
    results = []
    for query_id, code in queries.items():
        query_bits = int.from_bytes(code, "little")
        nearest = sorted(
            ((query_bits ^ code_bits).bit_count(), vec_id)
            for vec_id, code_bits in int_codes.items()
        )[:k]
        results += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(nearest, start=1)
        ]
    return sorted(results)


def test_sample_matches_brute_force(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings")
    codes = {
        row["vec_id"]: np.packbits(np.array(row["embedding"]) > 0).tobytes()
        for row in rows
    }
    queries = {vec_id: code for vec_id, code in codes.items() if vec_id % 100 == 0}
    result_df = nearest_codes(spark, sample_dir)
    assert collect_sorted_tuples(result_df) == brute_force_search(codes, queries, 10)
    assert_same_rows(result_df, run_sql(sample_dir, "nearest_codes"))


@pytest.mark.parametrize(("n_bytes", "layout"), [(2, {"cell_rows": 30}), (13, {})])
def test_multi_round_search_is_exact_with_ties_and_skew(spark, n_bytes, layout):
    rng = random.Random(n_bytes)
    hot_code = rng.randbytes(n_bytes)
    codes = {
        vec_id: hot_code if vec_id % 3 == 0 else rng.randbytes(n_bytes)
        for vec_id in range(-300, 1800)
    }
    queries = {vec_id: code for vec_id, code in codes.items() if vec_id % 35 == 0} | {
        10**15: b"\xff"
    }
    codes_df = with_conflicting_columns(table(spark, SCHEMA, codes.items()))
    result_df = hamming_top_k(
        codes_df, table(spark, SCHEMA, queries.items()), 7, **layout
    )
    assert collect_sorted_tuples(result_df) == brute_force_search(codes, queries, 7)


def test_replication_and_cell_size_are_bounded_with_hot_keys_and_long_codes(
    spark, monkeypatch
):
    rng = random.Random(1)
    round_dfs = []
    original_deal_round = hamming_search.deal_round
    codes = {
        n: (b"same" if n % 3 == 0 else rng.randbytes(4)) + rng.randbytes(4)
        for n in range(3000)
    }
    codes |= {
        -1: codes[5] + b"\x01" * 100_000,
        -2: codes[5] + b"\x01" * 99_990,
        -3: codes[5] + bytes(9),
    }
    monkeypatch.setattr(
        hamming_search,
        "deal_round",
        lambda *args: round_dfs.append(original_deal_round(*args)) or round_dfs[-1],
    )
    queries = dict(list(codes.items())[2000:])
    result_df = hamming_top_k(
        table(spark, SCHEMA, codes.items()),
        table(spark, SCHEMA, queries.items()),
        3,
        cell_rows=100,
    )
    assert collect_sorted_tuples(result_df) == brute_force_search(codes, queries, 3)

    cell_sizes = [
        row["count"]
        for row in round_dfs[0]
        .where("bound IS NULL")
        .groupBy("cell", "salt")
        .count()
        .collect()
    ]
    assert (
        sum(cell_sizes) == 6 * len(codes)
        and max(cell_sizes) < 250
        and len(round_dfs) <= 3
    )


def test_handles_edge_cases_and_fewer_than_k_rows(spark):
    codes_df = table(
        spark,
        SCHEMA,
        [
            (1, b"\x00"),
            (1, b"\x00"),
            (2, b"\xff"),
            (3, b""),
            (4, None),
            (None, b"\x01"),
        ],
    )
    codes = {1: b"\x00", 2: b"\xff", 3: b""}
    assert collect_sorted_tuples(
        hamming_top_k(codes_df, codes_df, 5)
    ) == brute_force_search(codes, codes, 5)


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, SCHEMA, [])
    single_row_df = table(spark, SCHEMA, [(1, b"a")])
    assert (
        hamming_top_k(empty_df, single_row_df).collect()
        == hamming_top_k(single_row_df, empty_df).collect()
        == []
    )


def test_sign_code_handles_edge_case_vectors(spark):
    vectors = [None, [], [1.0, None, float("nan"), -1.0, 0.0, 2.0, 0.0, 0.0, 3.0]]
    codes_df = table(spark, "n int, vector array<float>", enumerate(vectors)).select(
        "n", sign_code(F.col("vector"))
    )
    assert collect_sorted_tuples(codes_df) == [(0, None), (1, None), (2, b"\x84\x80")]
