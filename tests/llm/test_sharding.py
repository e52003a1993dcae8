"""Tests for sharding: co-located groups, balanced byte sizes and contiguous slots."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelspark.llm.queries import balanced_shards
from panelspark.llm.sharding import assign_shards, karmarkar_karp, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, size long, group string"


def validate_and_get_shard_sizes(rows, group_key) -> list[int]:
    """Assert that no group spans shards and slots are contiguous, then return shard sizes in ascending order."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert len({(group_key(row), row.shard) for row in rows}) == len(
        {group_key(row) for row in rows}
    )
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in rows_by_shard.values()
    )
    return sorted(
        sum(max(row.size or 0, 0) for row in shard) for shard in rows_by_shard.values()
    )


def test_karmarkar_karp_beats_greedy_on_textbook_case():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(karmarkar_karp(sizes, [0, 0]), sizes)) == [14, 16]
    assert karmarkar_karp([3, 2], [0, 9, 1]).tolist() == [0, 2]
    assert karmarkar_karp([3, 2], [0]).tolist() == [0, 0]


@pytest.mark.parametrize("n_shards", [2, 3, 8])
def test_karmarkar_karp_loads_match_reference(n_shards):
    rng = random.Random(n_shards)
    for n_items in range(1, 60):
        sizes = [rng.randrange(10**12) for _ in range(n_items)]
        partitions = [[0] * (n_shards - 1) + [size] for size in sizes]
        while len(partitions) > 1:
            *partitions, left, right = sorted(
                partitions, key=lambda loads: loads[-1] - loads[0]
            )
            partitions.append(sorted(map(sum, zip(left, reversed(right), strict=True))))
        assert (
            sorted(np.bincount(karmarkar_karp(sizes, [0] * n_shards), sizes, n_shards))
            == partitions[0]
        )


def test_null_and_empty_texts_are_grouped_together(spark, tmp_path):
    docs = pa.table({"doc_id": range(4), "text": [None, "", None, "a"]})
    pq.write_table(docs, tmp_path / "documents.parquet")
    *empty_rows, text_row = collect_sorted_tuples(
        balanced_shards(spark, str(tmp_path)).select("size", "text_crc32", "shard")
    )
    assert (
        empty_rows == [(1, 0, empty_rows[0][2])] * 3 and text_row[2] != empty_rows[0][2]
    )


def test_sample_shards_are_balanced_within_tolerance(spark, sample_dir, sample_docs):
    texts = {row["doc_id"]: row["text"].encode() for row in sample_docs}
    rows = balanced_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    loads = validate_and_get_shard_sizes(rows, lambda row: texts[row.doc_id])
    assert len(loads) == 8 and loads[-1] - loads[0] <= 20


def test_multi_cell_assignment_balances_skewed_groups_regardless_of_partitioning(spark):
    rng = random.Random(3)
    rows = [
        (n, rng.randrange(1, 2000), "hot" if n % 3 == 0 else f"g{n}")
        for n in range(9000)
    ]
    rows += [(-n, 150_000 * n, f"large{n}") for n in range(1, 5)]
    items = table(spark, SCHEMA, rows)
    actual = assign_shards(items, 8, "size", "group", cell_groups=300).collect()
    *other_sizes, hot_shard_size = validate_and_get_shard_sizes(
        actual, lambda row: row.group
    )
    assert hot_shard_size == sum(size for _, size, group in rows if group == "hot")
    assert other_sizes[-1] - other_sizes[0] <= 10
    assert sorted(actual) == sorted(
        assign_shards(
            items.repartition(5), 8, "size", "group", cell_groups=300
        ).collect()
    )


def test_assigns_slots_to_all_edge_case_rows(spark):
    rows = [
        (1, 5, "a"),
        (1, 5, "a"),
        (None, 4, None),
        (2, 6, None),
        (3, None, ""),
        (4, -2, "b"),
    ]
    items = with_conflicting_columns(table(spark, SCHEMA, rows))
    actual = assign_shards(items, 2, "size", "group")
    assert collect_sorted_tuples(actual.drop("shard", "slot")) == collect_sorted_tuples(
        items
    )
    assert validate_and_get_shard_sizes(actual.collect(), lambda row: row.group) == [
        10,
        10,
    ]
    assert assign_shards(table(spark, SCHEMA, []), 2, "size", "group").collect() == []


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    write_shards(
        with_conflicting_columns(make_documents(spark, rows)),
        str(tmp_path / "shards"),
        3,
    )
    shards = [
        pq.read_table(shard_dir).to_pylist()
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert len(shards) == 3
    assert all(
        [row["slot"] for row in shard] == list(range(len(shard))) for shard in shards
    )
    assert Counter(
        (row["doc_id"], row["text"]) for shard in shards for row in shard
    ) == Counter(rows)
