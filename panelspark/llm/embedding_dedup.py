"""Near-duplicate detection for embeddings, using tiled comparisons along the principal axes.

Rotating unit vectors onto the principal axes preserves cosine similarity and concentrates their norm in the leading
dimensions. The remainder of a partial dot product is bounded by the product of the two suffix norms, so a pair is
pruned as soon as its upper bound falls below the threshold. Remaining candidates are verified in double precision on
the original values.

Comparison groups are built with whichever of two strategies shuffles fewer copies of each vector. Grid blocking sorts
vectors along the leading axes, splits them into blocks and compares blocks with nearby bounding boxes. On isotropic
data, this takes one copy per block. Random-hyperplane LSH (Charikar, "Similarity estimation techniques from rounding
algorithms", 2002) buckets vectors in enough hash tables that a similar pair almost certainly shares a bucket. At a
cosine of 0.95, the number of copies then grows only with the sixth root of the block count: 49 for a thousand blocks,
165 for a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise, product
from math import acos, ceil, log, log1p, log2, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.arrays import from_list_array, to_list_array, to_padded_matrix
from panelspark.llm.frames import (
    hash_bucket,
    resolve_column,
    stage_and_clean_shuffle,
    sum_over_partitions,
)
from panelspark.llm.links import (
    LINK_STATS_SCHEMA,
    ExactDuplicateGroups,
    LinkAccumulator,
)
from panelspark.operators.joins import join_lookup, union_by_name
from panelspark.operators.ordering import number_rows
from panelspark.sources.tables import literal_table

# Number of leading axes used to sort blocks and tiles and to compute their bounding boxes.
BOUNDING_BOX_DIMS = 8

# Sized so that the partial dot products of two tiles fit in the CPU cache.
TILE_ROWS = 512

# Split even small inputs into this many blocks, so that comparisons are spread across tasks.
MIN_BLOCKS = 4

# LSH table index (``deal``), LSH bucket (``cell``) and the pair of blocks to compare (``one``, ``other``).
_COMPARISON_KEYS = ["deal", "cell", "one", "other"]


def is_valid_vector(vector: Column) -> Column:
    """Return whether all of a vector's components are non-null and finite, and at least one is non-zero."""
    is_finite = F.forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors as matrix rows, with their norms. Scaling rows by powers of two is exact and avoids overflow."""
    matrix = to_padded_matrix(*from_list_array(vectors), width)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])
    return matrix, np.linalg.norm(matrix, axis=1)


def _to_unit_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    matrix, norms = _to_scaled_matrix(vectors, width)
    return matrix / norms[:, None]


def _compute_principal_axes(
    vectors: DataFrame, n_vectors: int, width: int
) -> np.ndarray:
    """Return the principal axes of the normalized vectors as orthonormal columns, in descending order of variance.

    With fewer vectors than dimensions, the basis would be larger than the data, so the first few standard basis
    vectors are returned instead.
    """
    if n_vectors < width:
        return np.eye(width, min(width, BOUNDING_BOX_DIMS))

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        unit_vectors = _to_unit_vectors(batch["vector"], width)
        return np.vstack((unit_vectors.sum(axis=0), unit_vectors.T @ unit_vectors))

    means = sum_over_partitions(
        vectors.select("vector"), n_vectors, compute_moments, (width + 1, width)
    ) / max(n_vectors, 1)
    return np.linalg.eigh(means[1:] - np.outer(means[0], means[0]))[1][:, ::-1].copy()


@dataclass(frozen=True)
class _Tile:
    first_row: int
    sizes: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    parts: list[np.ndarray]
    suffix_norms: list[np.ndarray]
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, first_row: int, axes: np.ndarray) -> _Tile:
        width = len(axes)
        values, norms = _to_scaled_matrix(rows["vector"], width)
        unit_vectors = values / norms[:, None]
        rotated = (
            unit_vectors @ axes if axes.shape[1] == width else unit_vectors
        ).astype(np.float32)
        boundaries = sorted({0, ceil(width / 4), ceil(width / 2), width})
        parts = [rotated[:, start:stop].copy() for start, stop in pairwise(boundaries)]
        suffix_norms = [
            np.linalg.norm(rotated[:, stop:], axis=1) for stop in boundaries[1:]
        ]
        box_coords = rotated[:, :BOUNDING_BOX_DIMS]
        return cls(
            first_row,
            rows["size"].to_numpy(),
            values,
            norms,
            parts,
            suffix_norms,
            box_coords.min(0),
            box_coords.max(0),
        )


def _relax_threshold(threshold: float, width: int) -> float:
    """Lower the threshold by more than the rounding error of the single-precision pruning bounds."""
    return threshold - (width + 8) * float(np.finfo(np.float32).eps)


def _find_similar_pairs(
    left: _Tile, right: _Tile, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs from two tiles whose cosine similarity is at least ``threshold``."""
    relaxed_threshold = _relax_threshold(threshold, left.values.shape[1])
    rows = np.arange(len(left.values))
    columns = np.arange(len(right.values))
    gaps = np.maximum(np.maximum(left.low - right.high, right.low - left.high), 0)
    if gaps @ gaps > 2 - 2 * relaxed_threshold:
        return rows[:0], columns[:0]

    partial_products = np.float32(0)
    for step in range(len(left.parts)):
        products = left.parts[step][rows] @ right.parts[step][columns].T
        products += partial_products
        upper_bound = np.outer(
            left.suffix_norms[step][rows], right.suffix_norms[step][columns]
        )
        upper_bound += products
        is_candidate = upper_bound >= relaxed_threshold
        if left is right:
            is_candidate &= rows[:, None] < columns
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        partial_products = products[row_mask][:, column_mask]
        if not len(rows):
            return rows, columns

    cosines = (
        left.values[rows]
        @ right.values[columns].T
        / np.outer(left.norms[rows], right.norms[columns])
    )
    is_link = is_candidate[row_mask][:, column_mask] & (cosines >= threshold)
    left_idx, right_idx = np.nonzero(
        is_link & (left.sizes[rows, None] == right.sizes[columns])
    )
    return left.first_row + rows[left_idx], right.first_row + columns[right_idx]


def _compute_lsh_buckets(
    vectors: pa.Array | pa.ChunkedArray, hyperplanes: np.ndarray
) -> np.ndarray:
    """Return each vector's bucket in each LSH table. Integer-valued products keep the signs consistent across tasks."""
    n_tables, n_bits, width = hyperplanes.shape
    sign_bits = (
        np.rint(_to_scaled_matrix(vectors, width)[0] * 2**20)
        @ hyperplanes.reshape(-1, width).T
        > 0
    )
    return sign_bits.reshape(len(vectors), n_tables, n_bits) @ (1 << np.arange(n_bits))


def _compare_blocks(
    rows: pa.Table, axes: np.ndarray, threshold: float, hyperplanes: np.ndarray | None
) -> pa.Table:
    """Aggregate the links between two blocks, or within a single block, skipping those found in an earlier LSH table."""
    rows = rows.sort_by([("block", "ascending"), ("position", "ascending")])
    blocks = rows["block"].to_numpy()
    first_block_size = int(np.searchsorted(blocks, blocks[0], "right"))

    def build_tiles(start: int, stop: int) -> list[_Tile]:
        return [
            _Tile.of(rows[offset : min(offset + TILE_ROWS, stop)], offset, axes)
            for offset in range(start, stop, TILE_ROWS)
        ]

    left_tiles = build_tiles(0, first_block_size)
    right_tiles = build_tiles(first_block_size, len(rows))
    accumulator = LinkAccumulator(rows)
    for left, right in (
        product(left_tiles, right_tiles)
        if right_tiles
        else combinations_with_replacement(left_tiles, 2)
    ):
        left_idx, right_idx = _find_similar_pairs(left, right, threshold)
        if hyperplanes is not None and len(left_idx):
            linked_rows, endpoints = np.unique(
                [left_idx, right_idx], return_inverse=True
            )
            for buckets in _compute_lsh_buckets(
                rows["vector"].take(linked_rows), hyperplanes[: rows["deal"][0].as_py()]
            ).T:
                endpoints = endpoints[:, buckets[endpoints[0]] != buckets[endpoints[1]]]
            left_idx, right_idx = linked_rows[endpoints]
        accumulator.add(left_idx, right_idx)
    return accumulator.to_table()


def _assign_grid_blocks(
    vectors: DataFrame, axes: np.ndarray, max_distance: float, block_rows: int
) -> DataFrame:
    """Add ``head``, the projection onto the leading axes, and each vector's ``position`` and ``block`` in grid order."""
    leading_axes = axes[:, :BOUNDING_BOX_DIMS]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords = _to_unit_vectors(batch["vector"], len(leading_axes)) @ leading_axes
            yield batch.append_column(
                "head",
                to_list_array(
                    coords.ravel(), np.arange(len(coords) + 1) * coords.shape[1]
                ),
            )

    projected = vectors.mapInArrow(
        project, f"{vectors.schema.toDDL()}, head array<double>"
    )
    grid_cells = [
        F.floor(F.col("head")[axis] * 2 / max_distance)
        for axis in range(leading_axes.shape[1])
    ]
    numbered = number_rows(projected, [*grid_cells, "id"], "position")
    return numbered.withColumn("block", F.expr(f"(position - 1) div {block_rows}"))


def _find_candidate_block_pairs(
    vectors: DataFrame, n_axes: int, max_distance: float
) -> DataFrame:
    """Return a ``block, one, other`` row per member of each block pair with bounding boxes within ``max_distance``."""
    coords = [F.col("head")[axis] for axis in range(n_axes)]
    boxes = vectors.groupBy("block").agg(
        F.array(*map(F.min, coords)), F.array(*map(F.max, coords))
    )

    def explode_bands(side: str, margin: float) -> DataFrame:
        low = F.col(f"{side}_low")[0] - margin
        high = F.col(f"{side}_high")[0] + margin
        bands = F.explode(
            F.sequence(F.floor(low / max_distance), F.floor(high / max_distance))
        )
        return boxes.toDF(side, f"{side}_low", f"{side}_high").withColumn("band", bands)

    def axis_gap(axis: int) -> Column:
        return F.expr(
            f"greatest(one_low[{axis}] - other_high[{axis}], other_low[{axis}] - one_high[{axis}], 0)"
        )

    candidates = (
        explode_bands("one", max_distance)
        .join(explode_bands("other", 0), "band")
        .where("one <= other")
    )
    pairs = (
        candidates.where(
            sum(axis_gap(axis) ** 2 for axis in range(n_axes)) <= max_distance**2
        )
        .select("one", "other")
        .distinct()
    )
    return pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("one", "other")))
    )


def _generate_lsh_hyperplanes(
    n_blocks: int, width: int, threshold: float, miss_probability: float
) -> np.ndarray | None:
    """Return random hyperplanes, indexed ``[table, bit, axis]``, that give buckets of about one block each.

    Returns None unless LSH needs far fewer copies of each vector than there are blocks.
    """
    n_bits = max(ceil(log2(n_blocks)), 1)
    collision_probability = (
        1 - acos(max(_relax_threshold(threshold, width), -1)) / pi
    ) ** n_bits
    if not miss_probability or collision_probability < 1 / n_blocks:
        return None
    n_tables = ceil(log(miss_probability) / log1p(-collision_probability))
    if 2 * n_tables > n_blocks:
        return None
    return np.rint(np.random.default_rng(0).normal(0, 2**10, (n_tables, n_bits, width)))


def _assign_lsh_blocks(
    vectors: DataFrame, hyperplanes: np.ndarray, block_rows: int, limit: int
) -> DataFrame | None:
    """Assign each vector to its bucket in every LSH table, splitting oversized buckets into blocks.

    Vectors in an oversized bucket are replicated to every block pair that includes their block. Returns None if that
    would produce more than ``limit`` rows.
    """

    @F.arrow_udf("array<long>")
    def compute_buckets(batch: pa.Array) -> pa.Array:
        buckets = np.vstack(
            [
                _compute_lsh_buckets(batch[i : i + TILE_ROWS], hyperplanes)
                for i in range(0, len(batch), TILE_ROWS)
            ]
        )
        return to_list_array(
            buckets.ravel(), np.arange(len(batch) + 1) * len(hyperplanes)
        )

    bucketed = vectors.select(
        "*", F.posexplode(compute_buckets("vector")).alias("deal", "cell")
    )
    bucket_sizes = (
        bucketed.groupBy("deal", "cell")
        .count()
        .withColumn("n_blocks", F.ceil(F.col("count") / block_rows))
    )
    oversized = stage_and_clean_shuffle(
        bucket_sizes.where("n_blocks > 2"), "crowded-cells"
    )
    if (
        oversized.agg(F.sum(F.col("count") * F.col("n_blocks").cast("double"))).first()[
            0
        ]
        or 0
    ) > limit:
        return None
    assigned = join_lookup(bucketed, oversized.drop("count"), ["deal", "cell"]).fillna(
        {"n_blocks": 1}
    )
    assigned = assigned.withColumns(
        {"block": hash_bucket(F.col("n_blocks"), "id"), "position": F.col("id")}
    )
    replicated = assigned.withColumn(
        "met", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    return replicated.withColumns(
        {"one": F.least("block", "met"), "other": F.greatest("block", "met")}
    ).drop("met")


def build_vector_comparison_groups(
    vectors: DataFrame,
    n_vectors: int,
    axes: np.ndarray,
    threshold: float,
    block_bytes: int,
    miss_probability: float,
) -> tuple[DataFrame, np.ndarray | None]:
    """Return one row per vector and comparison group (``_COMPARISON_KEYS``), and the hyperplanes if LSH was used."""
    width = len(axes)
    block_rows = max(min(block_bytes // (8 * width), ceil(n_vectors / MIN_BLOCKS)), 1)
    n_blocks = ceil(n_vectors / block_rows)
    hyperplanes = _generate_lsh_hyperplanes(
        n_blocks, width, threshold, miss_probability
    )
    bucketed = (
        None
        if hyperplanes is None
        else _assign_lsh_blocks(
            vectors, hyperplanes, block_rows, limit=n_vectors * n_blocks // 2
        )
    )
    if bucketed is not None:
        return bucketed, hyperplanes
    max_distance = sqrt(2 - 2 * _relax_threshold(threshold, width))
    vectors = _assign_grid_blocks(vectors, axes, max_distance, block_rows)
    block_pairs = stage_and_clean_shuffle(
        _find_candidate_block_pairs(
            vectors, min(width, BOUNDING_BOX_DIMS), max_distance
        ),
        "meetings",
    )
    return (
        vectors.drop("head")
        .join(block_pairs, "block")
        .withColumns({"deal": F.lit(0), "cell": F.lit(0)}),
        None,
    )


def find_embedding_near_duplicates(
    df: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_bytes: int = 16 << 20,
    miss_probability: float = 1e-9,
) -> DataFrame:
    """Link all pairs of vectors whose double-precision cosine similarity is greater than or equal to ``threshold``.

    Returns one row per id with the id column, ``n_links`` (the number of directly linked vectors, including exact
    duplicates), ``component_id`` (the smallest id in the connected component) and ``kept`` (whether the row has that
    id). Vectors that are null, empty or all zero, or contain a null or non-finite value, are never linked, nor are
    vectors of different lengths. Rows with a null id are dropped. Duplicate rows count once, and an id with
    conflicting vectors is never linked. Other columns are ignored, and empty input gives an empty result.

    Each task holds a few copies of two blocks of ``block_bytes`` each. Larger blocks reduce replication in the shuffle.
    Pairs below the threshold are never linked. ``miss_probability`` bounds the probability that LSH, which is used
    from about sixty blocks upwards, misses a given link. Set it to 0 to disable LSH.
    """
    if not (-1 <= threshold <= 1 and 0 <= miss_probability < 1):
        raise ValueError(
            "A cosine threshold lies between -1 and 1, and a chance of missing a link below 1."
        )
    vector = F.col("vector")
    embeddings = df.select(
        resolve_column(df, id_column).cast("long").alias("id"),
        resolve_column(df, vector_column).cast("array<double>").alias("vector"),
    )
    fingerprint = F.when(
        is_valid_vector(vector),
        F.struct(F.xxhash64(vector), F.xxhash64(F.size(vector), vector)),
    )
    duplicate_groups = ExactDuplicateGroups.of(
        embeddings.select(
            "id", F.size(vector).alias("size"), fingerprint.alias("fingerprint")
        )
    )
    vectors = embeddings.where(is_valid_vector(vector)).join(
        duplicate_groups.representatives.drop("fingerprint"), "id"
    )
    vectors = stage_and_clean_shuffle(
        vectors.dropDuplicates(["id"]), "distinct-vectors"
    )

    def compute_link_stats(n_vectors: int, min_width: int, width: int) -> DataFrame:
        subset = vectors.where(F.col("size").between(min_width, width))
        axes = _compute_principal_axes(subset, n_vectors, width)
        replicated, hyperplanes = build_vector_comparison_groups(
            subset, n_vectors, axes, threshold, block_bytes, miss_probability
        )
        comparison_groups = replicated.groupBy(*_COMPARISON_KEYS)
        return comparison_groups.applyInArrow(
            lambda rows: _compare_blocks(rows, axes, threshold, hyperplanes),
            LINK_STATS_SCHEMA,
        )

    # Process each power-of-two length range separately, so that long vectors don't inflate the padding of the rest.
    length_ranges = vectors.groupBy(F.ceil(F.log2("size"))).agg(
        F.count("*").alias("n"), F.min("size"), F.max("size")
    )
    link_stats = (
        compute_link_stats(*range_stats)
        for _, *range_stats in length_ranges.where("n > 1").collect()
    )
    empty_stats = literal_table(df.sparkSession, [], LINK_STATS_SCHEMA)
    components = duplicate_groups.resolve(
        stage_and_clean_shuffle(union_by_name(empty_stats, *link_stats), "link-tallies")
    )
    is_canonical = F.col("id") == F.col("component_id")
    return components.select(
        F.col("id").alias(id_column),
        "n_links",
        "component_id",
        is_canonical.alias("kept"),
    )
