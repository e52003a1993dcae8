"""Exact k-nearest-neighbour search over binary codes, using incremental multi-index hashing.

Codes are split into ``m`` segments, each with its own hash table (Norouzi, Punjani and Fleet, "Fast exact search in
Hamming space with multi-index hashing", 2014). Step ``r`` of a search increases the radius in one segment by one bit.
Any code not found by then differs by more than ``r`` bits in total, so a query is complete once ``r`` reaches its k-th
smallest distance.

Each hash table is partitioned into cells by key prefix, and a probe is routed only to the cell that holds its key.
The search radius grows over a few rounds. After each round, completed queries are dropped and the rest get an updated
distance bound. Each code is shuffled once per segment and round, regardless of the number of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil, log2
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.arrays import (
    slice_by_weight,
    from_binary_array,
    lengths_to_offsets,
    ranges,
    run_offsets,
    to_padded_matrix,
)
from panelspark.llm.frames import hash_bucket, resolve_column, stage_and_clean_shuffle
from panelspark.operators.dedupe import top_k_per_key
from panelspark.operators.joins import join_lookup, union_by_name
from panelspark.operators.skew import get_shuffle_partitions
from panelspark.sources.tables import literal_table
from panelspark.workspace import stage_with_metrics

# Factor by which the per-segment search radius grows each round.
ROUND_GROWTH = 3

# Limit each segment to 2**20 prefixes, since the prefix list is broadcast to every task. Skewed cells are salted.
MAX_PREFIX_BITS = 20

# Number of probes or candidates that a task materializes at a time.
_STEP_SIZE = 1 << 19

_UNBOUNDED = 2**31 - 1
_NEIGHBOR_SCHEMA = "query_id long, neighbor_id long, distance int"


def sign_code(vector: Column) -> Column:
    """Pack one bit per component (1 if positive), most significant bit first. Return null for a null or empty vector."""
    bits = F.array_join(
        F.transform(
            vector, lambda x: F.when((x > 0) & ~F.isnan(x), "1").otherwise("0")
        ),
        "",
    )
    octets = F.regexp_extract_all(bits, F.lit(".{1,8}"), 0)
    hex_digits = F.transform(
        octets, lambda octet: F.lpad(F.conv(F.rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return F.when(F.size(vector) > 0, F.unhex(F.array_join(hex_digits, "")))


@dataclass(frozen=True)
class IndexLayout:
    """Layout that indexes the first ``n_bytes`` of each code and partitions each segment by its first ``prefix_bits``."""

    n_bytes: int
    n_segments: int
    prefix_bits: int

    @classmethod
    def of(cls, n_rows: int, n_bytes: int, cell_rows: int, n_tasks: int) -> IndexLayout:
        """Choose keys of about log2(n_rows) bits, giving about one row per key, and enough cells for all tasks."""
        n_segments = ceil(8 * n_bytes / max(n_rows.bit_length(), 4))
        prefix_bits = ceil(log2(max(n_rows / cell_rows, n_tasks / n_segments, 1)))
        return cls(
            n_bytes,
            n_segments,
            min(prefix_bits, 8 * n_bytes // n_segments, MAX_PREFIX_BITS),
        )

    def first_bit(self, segment: int) -> int:
        """Return the bit offset at which a segment starts."""
        return segment * 8 * self.n_bytes // self.n_segments

    def in_cells(self, codes_df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``segment``, and add the ``cell`` that its key belongs to."""
        first_bit = f"(segment * {8 * self.n_bytes}L div {self.n_segments})"
        four_bytes_hex = (
            f"rpad(hex(substring(code, int({first_bit} div 8) + 1, 4)), 8, '0')"
        )
        shifted_bits = f"bigint(conv({four_bytes_hex}, 16, 10)) >> int(32 - {self.prefix_bits} - {first_bit} % 8)"
        segments = codes_df.withColumn(
            "segment", F.explode(F.sequence(F.lit(0), F.lit(self.n_segments - 1)))
        )
        n_prefixes = 1 << self.prefix_bits
        return segments.withColumn(
            "cell", F.expr(f"segment * {n_prefixes}L + ({shifted_bits}) % {n_prefixes}")
        )


class _CellCodes:
    """Row or query codes decoded for one cell. Bytes past the indexed length are rare and stored separately as ints."""

    def __init__(self, table: pa.Table, layout: IndexLayout, cell: int):
        codes, (segment, prefix) = table["code"].combine_chunks(), divmod(
            cell, 1 << layout.prefix_bits
        )
        octets = to_padded_matrix(
            *from_binary_array(pc.binary_slice(codes, 0, layout.n_bytes)),
            ceil(layout.n_bytes / 8) * 8,
        )
        start = layout.first_bit(segment)
        stop = layout.first_bit(segment + 1)
        bits = np.unpackbits(octets[:, start // 8 : ceil(stop / 8)], axis=1)[
            :, start % 8 :
        ][:, : stop - start]
        self.ids = table["id"]
        self.words = octets.view(np.uint64)
        self.key_bits = stop - start - layout.prefix_bits
        prefixes, self.keys = np.divmod(
            bits @ (1 << np.arange(stop - start))[::-1], 1 << self.key_bits
        )
        self.off_by = np.bitwise_count(prefixes ^ prefix)

        self.is_long = pc.binary_length(codes).to_numpy() > layout.n_bytes
        self.tails = np.zeros(len(codes), object)
        for row in np.flatnonzero(self.is_long):
            self.tails[row] = int.from_bytes(
                codes[row].as_py()[layout.n_bytes :], "little"
            )
        self.n_bits = 8 * max(pc.max(pc.binary_length(codes)).as_py(), layout.n_bytes)

    def distances(
        self, indices: np.ndarray, other: _CellCodes, other_indices: np.ndarray
    ) -> np.ndarray:
        """Return the Hamming distance from each code at ``indices`` to the corresponding code in ``other``."""
        distances = np.bitwise_count(
            self.words[indices] ^ other.words[other_indices]
        ).sum(axis=1, dtype=np.int64)
        if (has_tail := self.is_long[indices] | other.is_long[other_indices]).any():
            distances[has_tail] += list(
                map(
                    int.bit_count,
                    self.tails[indices[has_tail]]
                    ^ other.tails[other_indices[has_tail]],
                )
            )
        return distances


class _CellIndex:
    """A direct-address table of a cell's rows, keyed by the segment bits after the prefix."""

    def __init__(self, rows: pa.Table, layout: IndexLayout, cell: int):
        self.layout = layout
        self.cell = cell
        self.codes = _CellCodes(rows.sort_by("id"), layout, cell)
        self.rows = np.argsort(self.codes.keys)
        self.counts = np.bincount(self.codes.keys, minlength=1 << self.codes.key_bits)
        self.starts, self.filled = lengths_to_offsets(self.counts), np.flatnonzero(
            self.counts
        )
        self.n_flipped = np.bitwise_count(np.arange(len(self.counts)))

    def _probe(
        self, keys: np.ndarray, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (query, row) pairs whose keys differ in exactly ``radius`` bits, in bounded chunks."""
        flip_masks = np.flatnonzero(self.n_flipped == radius)
        for query_slice in slice_by_weight(
            np.full(len(queries), min(len(flip_masks), len(self.filled))), _STEP_SIZE
        ):
            query_keys = keys[queries[query_slice], None]
            # In a sparse cell, scanning the occupied keys is cheaper than enumerating all bit flips.
            probes = (
                query_keys ^ flip_masks
                if len(flip_masks) <= len(self.filled)
                else np.tile(self.filled, (len(query_keys), 1))
            )
            query_idx, probe_idx = np.nonzero(
                (self.counts[probes] > 0)
                & (self.n_flipped[probes ^ query_keys] == radius)
            )
            query_idx, hits = (
                queries[query_slice][query_idx],
                probes[query_idx, probe_idx],
            )
            for chunk in slice_by_weight(counts := self.counts[hits], _STEP_SIZE):
                yield np.repeat(query_idx[chunk], counts[chunk]), self.rows[
                    ranges(self.starts[hits[chunk]], counts[chunk])
                ]

    def search(self, queries: pa.Table, radii: range, k: int) -> pa.Table:
        """Return each query's ``k`` nearest rows at the given ``radii``, excluding any beyond its distance ``bound``."""
        query_codes = _CellCodes(queries, self.layout, self.cell)
        bounds = queries["bound"].to_numpy()
        n_rows = len(self.rows)

        # Entries are encoded as distance * n_rows + row, so they sort by distance and then by id.
        sentinel = (max(query_codes.n_bits, self.codes.n_bits) + 1) * n_rows
        top_k = np.full((len(queries), k), sentinel)
        for radius in radii:
            step = radius * self.layout.n_segments + (
                self.cell >> self.layout.prefix_bits
            )
            is_pending = np.minimum(top_k[:, -1] // n_rows, bounds) >= step
            for prefix_distance in np.unique(query_codes.off_by[is_pending]).tolist():
                query_group = np.flatnonzero(
                    is_pending & (query_codes.off_by == prefix_distance)
                )
                for query_idx, rows in self._probe(
                    query_codes.keys, query_group, radius - prefix_distance
                ):
                    _merge_top_k(
                        top_k,
                        query_idx,
                        query_codes.distances(query_idx, self.codes, rows) * n_rows
                        + rows,
                        sentinel,
                    )

        query_idx, ranks = np.nonzero(
            (top_k < sentinel) & (top_k // n_rows <= bounds[:, None])
        )
        distances, rows = np.divmod(top_k[query_idx, ranks], n_rows)
        columns = [
            query_codes.ids.take(query_idx),
            self.codes.ids.take(rows),
            distances.astype(np.int32),
        ]
        return pa.table(columns, names=["query_id", "neighbor_id", "distance"])


def _merge_top_k(
    top_k: np.ndarray, queries: np.ndarray, entries: np.ndarray, sentinel: int
) -> None:
    """Merge and deduplicate new entries into each query's sorted, ``sentinel``-padded row of ``top_k``, in place."""
    k = top_k.shape[1]
    improves = entries < top_k[queries, -1]
    updated_queries = np.unique(queries[improves])
    existing = updated_queries[:, None] * (sentinel + 1) + top_k[updated_queries]
    queries, entries = np.divmod(
        np.union1d(existing, queries[improves] * (sentinel + 1) + entries[improves]),
        sentinel + 1,
    )
    ranks = np.arange(len(queries)) - np.searchsorted(queries, queries)
    top_k[queries[ranks < k], ranks[ranks < k]] = entries[ranks < k]


def _search_cells(
    batches: Iterator[pa.RecordBatch], layout: IndexLayout, radii: range, k: int
) -> Iterator[pa.RecordBatch]:
    """Index each cell's rows, then stream the queries that follow through the index, so their number is not limited."""

    def iter_cell_chunks() -> Iterator[tuple[tuple[int, int], pa.Table]]:
        for batch in batches:
            cells = batch["cell"].to_numpy()
            salts = batch["salt"].to_numpy()
            for start, stop in pairwise(
                np.union1d(run_offsets(cells), run_offsets(salts))
            ):
                yield (int(cells[start]), int(salts[start])), pa.table(
                    batch[start:stop]
                )

    for (cell, _), cell_chunks in groupby(iter_cell_chunks(), key=itemgetter(0)):
        rows, index = [], None
        for _, chunk in cell_chunks:
            n_rows = chunk["bound"].null_count
            rows += [chunk[:n_rows]] if n_rows else []
            if rows and n_rows < len(chunk):
                index = index or _CellIndex(pa.concat_tables(rows), layout, cell)
                yield from index.search(chunk[n_rows:], radii, k).to_batches()


def deal_round(
    rows: DataFrame,
    queries: DataFrame,
    cells: DataFrame,
    layout: IndexLayout,
    radii: range,
) -> DataFrame:
    """Assign rows to their cells, and replicate each query to those ``cells`` that it probes at ``radii``."""
    indexed_rows = join_lookup(layout.in_cells(rows), cells, "cell", salt=True)
    max_radius = F.least(
        F.floor((F.col("bound") - F.col("segment")) / layout.n_segments),
        F.lit(radii[-1]),
    )
    active_queries = layout.in_cells(queries).where(max_radius >= radii[0])
    flip_masks = rows.sparkSession.range(1 << layout.prefix_bits).selectExpr(
        "id AS flip", "bit_count(id) AS n_flipped"
    )
    expanded_queries = active_queries.withColumn(
        "n_flipped", F.explode(F.sequence(F.lit(0), max_radius))
    )
    expanded_queries = expanded_queries.join(F.broadcast(flip_masks), "n_flipped")
    probes = join_lookup(
        expanded_queries.withColumn("cell", F.expr("cell ^ flip")),
        cells,
        "cell",
        "inner",
    )
    return union_by_name(
        indexed_rows.withColumn("salt", hash_bucket(F.col("n_salts"), "id")),
        probes.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.col("n_salts") - 1))
        ),
    ).select("cell", "salt", "id", "code", "bound")


def hamming_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    code_column: str = "code",
    cell_rows: int = 1 << 18,
) -> DataFrame:
    """Return the ``k`` nearest rows to each query by Hamming distance, as ``query_id, rank, neighbor_id, distance``.

    Both tables need an integer id and a binary code. Shorter codes are treated as zero-padded, and a few unusually long
    codes add no cost for the rest. Ranks start at 1, and ties go to the smaller id. A query that is also in ``rows``
    matches itself. Rows and queries with a null id or code are dropped. Both tables are deduplicated by id, keeping the
    smallest code. If there are fewer than ``k`` rows, all are returned, so an empty table gives an empty result.
    Other columns are ignored.

    ``cell_rows`` is the approximate number of rows that a task holds in memory. It does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")

    def prepare_codes(df: DataFrame) -> DataFrame:
        selected = df.select(
            resolve_column(df, id_column).cast("long"), resolve_column(df, code_column)
        )
        return (
            selected.toDF("id", "code")
            .dropna()
            .groupBy("id")
            .agg(F.min("code").alias("code"))
        )

    # Among rows with identical codes, only the k smallest ids can appear in the result.
    pruned_rows = top_k_per_key(prepare_codes(rows), ["code"], ["id"], k, "copy").drop(
        "copy"
    )
    rows, row_metrics = stage_with_metrics(
        pruned_rows, "codes", usual_bytes=F.percentile_approx(F.length("code"), 0.99)
    )
    n_tasks = get_shuffle_partitions(rows)
    layout = IndexLayout.of(
        row_metrics.n_rows, row_metrics.usual_bytes or 1, cell_rows, n_tasks
    )
    cells = (
        layout.in_cells(rows)
        .groupBy("cell")
        .agg(F.ceil(F.count("*") / (2 * cell_rows)).alias("n_salts"))
    )
    cells = stage_and_clean_shuffle(cells, "cells")

    def run_search_round(
        previous_top_k: DataFrame, pending: DataFrame, radii: range
    ) -> DataFrame:
        # Cells are small but compute-heavy, so fix the partition count instead of letting AQE coalesce partitions.
        routed = deal_round(rows, pending, cells, layout, radii)
        routed = routed.repartitionById(
            n_tasks, ((F.col("cell") + F.col("salt")) % n_tasks).cast("int")
        )
        sorted_df = routed.sortWithinPartitions("cell", "salt", F.isnotnull("bound"))
        candidates = sorted_df.mapInArrow(
            lambda batches: _search_cells(batches, layout, radii, k), _NEIGHBOR_SCHEMA
        )
        rank = (
            F.dense_rank()
            .over(Window.partitionBy("query_id").orderBy("distance", "neighbor_id"))
            .alias("rank")
        )
        ranked = union_by_name(previous_top_k.drop("rank"), candidates).select(
            "query_id", rank, "neighbor_id", "distance"
        )
        return stage_and_clean_shuffle(
            ranked.where(F.col("rank") <= k).distinct(), "nearest-so-far"
        )

    pending, radii = prepare_codes(queries).withColumn(
        "bound", F.lit(_UNBOUNDED)
    ), range(ROUND_GROWTH)
    top_k = run_search_round(
        literal_table(rows.sparkSession, [], _NEIGHBOR_SCHEMA), pending, radii
    )
    while radii.stop * layout.n_segments <= 8 * layout.n_bytes:
        kth_distances = top_k.where(F.col("rank") == k).selectExpr(
            "query_id AS id", "distance AS bound"
        )
        bounded = (
            pending.drop("bound")
            .join(kth_distances, "id", "left")
            .fillna({"bound": _UNBOUNDED})
        )
        pending, pending_metrics = stage_with_metrics(
            bounded.where(F.col("bound") >= radii.stop * layout.n_segments), "pending"
        )
        if not pending_metrics.n_rows:
            break
        radii = range(radii.stop, radii.stop * ROUND_GROWTH)
        top_k = run_search_round(top_k, pending, radii)
    return top_k
