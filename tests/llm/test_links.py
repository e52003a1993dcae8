"""Test connected components, global row numbering, partition sums and staging."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
from pyspark.sql import functions as F

from panelspark.llm.frames import (
    ROWS_PER_PARTIAL_SUM,
    add_shuffled_row_number,
    stage_and_clean_shuffle,
    sum_over_partitions,
)
from panelspark.llm.links import connected_components
from panelspark.sources import filesystem
from panelspark.workspace import ScratchScope
from tests.llm.support import (
    reference_connected_components,
    table,
    collect_sorted_tuples,
)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 200), 300)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(300, 600)), (7000, 7000)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with ScratchScope() as scope:
        result_df = connected_components(
            table(spark, "a long, b long", edges), "a", "b"
        )
    *intermediates_exist, final_exists = (
        filesystem.exists(*folder) for folder in scope.folders
    )
    assert intermediates_exist and not any(intermediates_exist) and final_exists
    assert collect_sorted_tuples(result_df) == sorted(
        (node, root) for node, (root, _) in expected.items() if root != node
    )


def test_skewed_group_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    def collect_numbered_rows(session):
        df = session.range(3000).withColumn(
            "group", F.greatest(F.col("id") % 9, F.lit(6))
        )
        return collect_sorted_tuples(
            add_shuffled_row_number(df, "group", ["id"], "number")
        )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    rows = collect_numbered_rows(spark)
    assert rows == collect_numbered_rows(other_session)
    for group in (6, 7, 8):
        row_numbers = sorted(
            row_number for _, row_group, row_number in rows if row_group == group
        )
        assert row_numbers == list(range(len(row_numbers)))


def test_tree_aggregates_partial_sums(spark):
    def compute_count_and_sum(batch):
        return np.array([len(batch), batch["id"].to_numpy().sum()])

    total = sum_over_partitions(
        spark.range(0, 1000, 1, 12),
        12 * ROWS_PER_PARTIAL_SUM,
        compute_count_and_sum,
        (2,),
    )
    assert total.tolist() == [1000, 499_500]


def test_sum_preserves_shape_with_zero_entries_and_empty_input(spark):
    def make_antidiagonal_matrix(batch):
        return np.array([[0, len(batch)], [-len(batch), 0]])

    assert sum_over_partitions(
        spark.range(0, 3, 1, 4), 3, make_antidiagonal_matrix, (2, 2)
    ).tolist() == [[0, 3], [-3, 0]]
    assert sum_over_partitions(
        spark.range(0), 0, make_antidiagonal_matrix, (2, 2)
    ).tolist() == [[0, 0], [0, 0]]


def test_staging_does_not_modify_session_config(spark, monkeypatch):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    set_calls = []
    monkeypatch.setattr(spark.conf, "set", lambda *args: set_calls.append(args))
    assert (
        stage_and_clean_shuffle(spark.range(5).repartition(2), "numbers").count() == 5
    )
    assert spark.conf.get(config_key) == "false" and not set_calls
