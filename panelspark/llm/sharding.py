"""Size-balanced sharding that keeps each group in one shard, using Karmarkar-Karp differencing.

Each group starts as a partial partition with one non-empty shard. The two partial partitions with the largest spread
are merged, pairing the largest shard of one with the smallest of the other, until one remains (Karmarkar and Karp,
"The differencing method of set partitioning", 1982).

Groups are processed in tiers of similar size, largest first. Each tier is hashed into cells, which are buckets small
enough for a single task. The current shard loads are passed to each cell as an extra partial partition, scaled to the
cell's share of the tier, so that small groups offset the imbalance left by large ones. The last cell of a tier uses
the actual loads and corrects the rounding error of the others.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.frames import (
    hash_bucket,
    resolve_column,
    add_shuffled_row_number,
    unique_column_name,
)
from panelspark.operators.joins import join_lookup
from panelspark.workspace import stage

# Maximum size ratio between groups in the same tier, for groups larger than the mean.
TIER_RATIO = 64


def karmarkar_karp(sizes: Sequence[int], loads: Sequence[int]) -> np.ndarray:
    """Return the shard index of each item, given the shards' existing ``loads``."""
    n_items, n_shards = len(sizes), len(loads)

    # A subset is (sum, highest member index), with index -1 if empty. Shards are members indexed after the items.
    partitions = [
        [(size, item), *[(0, -1)] * (n_shards - 1)] for item, size in enumerate(sizes)
    ]
    partitions.append(
        sorted(
            ((load, n_items + shard) for shard, load in enumerate(loads)), reverse=True
        )
    )
    heap = [
        (subsets[-1][0] - subsets[0][0], tiebreaker, subsets)
        for tiebreaker, subsets in enumerate(partitions)
    ]
    heapq.heapify(heap)

    parents = list(range(n_items + n_shards))
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        merged = []
        for (left_sum, left_member), (right_sum, right_member) in zip(
            left, reversed(right), strict=True
        ):
            low, high = sorted((left_member, right_member))
            if low >= 0:
                parents[low] = high
            merged.append((left_sum + right_sum, high))
        merged.sort(reverse=True)
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], tiebreaker, merged))

    for item in reversed(range(n_items)):
        parents[item] = parents[parents[item]]
    return np.array(parents[:n_items], np.int64) - n_items


def _run_karmarkar_karp_per_cell(
    groups: DataFrame, loads: np.ndarray, tier_bytes: int | None
) -> DataFrame:
    """Assign a ``shard`` to each group, scaling ``loads`` by the cell's share of ``tier_bytes`` if given."""

    def assign_cell_shards(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("group")
        sizes = cell["bytes"].to_pylist()
        initial_loads = (
            np.rint(loads * (sum(sizes) / tier_bytes)).astype(np.int64)
            if tier_bytes
            else loads
        )

        # Rotate the shard order per cell so that ties don't always favour the same shards.
        shards = np.roll(np.arange(len(loads), dtype=np.int32), cell["cell"][0].as_py())

        # Exclude shards that already exceed the final mean load. Their spread would always be the largest, and
        # differencing would degenerate into assigning one group at a time.
        while initial_loads[shards].max() * len(shards) > initial_loads[
            shards
        ].sum() + sum(sizes):
            shards = np.delete(shards, initial_loads[shards].argmax())
        assigned_shards = shards[karmarkar_karp(sizes, initial_loads[shards].tolist())]
        return pa.table(
            {"group": cell["group"], "bytes": cell["bytes"], "shard": assigned_shards}
        )

    return groups.groupBy("cell").applyInArrow(
        assign_cell_shards, "group binary, bytes long, shard int"
    )


def _balance_shards(groups: DataFrame, n_shards: int, cell_groups: int) -> DataFrame:
    """Return ``group, shard`` assignments for a staged DataFrame of ``group, bytes``."""
    mean_bytes = groups.agg(F.avg("bytes")).first()[0]
    if mean_bytes is None:
        return groups.select("group", F.lit(0).alias("shard"))
    tier = F.floor(
        F.log(float(TIER_RATIO), F.greatest(F.col("bytes") / mean_bytes, F.lit(1.0)))
    )
    tier_stats = groups.groupBy(tier).agg(F.count("*"), F.sum("bytes")).collect()

    loads = np.zeros(n_shards, np.int64)
    assignments = []
    for tier_index, n_groups, n_bytes in sorted(tier_stats, reverse=True):
        n_cells = ceil(n_groups / cell_groups)
        cells = groups.where(tier == tier_index).withColumn(
            "cell", hash_bucket(n_cells, "group")
        )
        scaled_batches = [(cells.where("cell > 0"), n_bytes)] if n_cells > 1 else []
        for batch, tier_bytes in [*scaled_batches, (cells.where("cell = 0"), None)]:
            assignments.append(
                stage(
                    _run_karmarkar_karp_per_cell(
                        batch, loads - loads.min(), tier_bytes
                    ),
                    "placed-groups",
                )
            )
            for shard, added_bytes in (
                assignments[-1].groupBy("shard").sum("bytes").collect()
            ):
                loads[shard] += added_bytes
    return reduce(DataFrame.union, assignments).drop("bytes")


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size_column: str,
    group_column: str,
    id_column: str = "doc_id",
    cell_groups: int = 1 << 14,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, balancing shard sizes while keeping each group in one shard.

    Slots are consecutive from 0 within each shard, in a pseudo-random order of the ids. Neither column depends on the
    input partitioning, and ties between groups are broken by a hash of their keys. A group larger than the target shard
    size produces an oversized shard, and the remaining data is balanced across the other shards. Null keys form one
    group, null or negative sizes count as 0, null ids are treated like any other id, and duplicate rows each get a
    slot. Existing ``shard`` and ``slot`` columns are replaced. Empty input returns an empty DataFrame.

    All columns are staged and shuffled, so pass only those that are needed.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    passthrough_df = df.drop("shard", "slot")
    group_hash = F.unhex(
        F.sha2(F.to_json(F.array(resolve_column(df, group_column))), 256)
    )
    items = df.select(
        resolve_column(df, id_column).alias("id"),
        F.substring(group_hash, 1, 16).alias("group"),
        F.greatest(resolve_column(df, size_column).cast("long"), F.lit(0)).alias(
            "bytes"
        ),
        F.struct(*(resolve_column(df, name) for name in passthrough_df.columns)).alias(
            "row"
        ),
    )
    items = stage(items, "shard-items")
    groups = stage(
        items.groupBy("group").agg(F.greatest(F.sum("bytes"), F.lit(1)).alias("bytes")),
        "shard-groups",
    )
    sharded_df = stage(
        join_lookup(
            items, _balance_shards(groups, n_shards, cell_groups), "group", salt=True
        ),
        "placed-items",
    )
    return add_shuffled_row_number(sharded_df, "shard", ["id", "group"], "slot").select(
        "row.*", "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    folder: str,
    n_shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write documents as Parquet to a new ``folder``, partitioned by ``shard``, with file names in slot order.

    Identical texts go to the same shard, with null treated as empty. A document's size is its UTF-8 byte length plus
    one for a separator. Assignments are computed from digests, so the texts are shuffled only for the join with their
    assignments and for the sort.
    """
    text = F.coalesce(resolve_column(docs, text_column).cast("string"), F.lit(""))
    doc_key = F.struct(
        resolve_column(docs, id_column).alias("id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    doc_sizes = docs.select(
        doc_key.alias("doc"), (F.octet_length(text) + 1).alias("size")
    ).select("*", "doc.*")
    assignments = (
        assign_shards(doc_sizes, n_shards, "size", "digest", "id")
        .groupBy("doc", "shard")
        .agg(F.min("slot"))
    )

    # Duplicate rows have consecutive slots.
    join_key = unique_column_name(docs, "doc")
    sharded_df = (
        docs.withColumn(join_key, doc_key)
        .drop("shard", "slot")
        .join(assignments.toDF(join_key, "shard", "slot"), join_key)
    )
    slot = (
        F.col("slot")
        + F.row_number().over(Window.partitionBy(join_key).orderBy("slot"))
        - 1
    )
    sharded_df.withColumn("slot", slot).drop(join_key).orderBy(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(folder)
