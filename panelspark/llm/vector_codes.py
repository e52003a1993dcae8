"""Integer product quantization: each subvector is replaced by the index of its nearest centroid (codebook entry).

The nearest centroid is found by slicing (Nene and Nayar, "A simple algorithm for nearest neighbor search in high
dimensions", 1997). A codebook has at most 64 centroids, so any subset fits in a 64-bit mask. Centroids are sorted along
each axis, and the mask of every prefix is precomputed. The centroids within a radius on one axis are then the
difference of two masks, and the AND over all axes selects those in a hypercube around the query point. Distances are
computed only for these candidates.

All arithmetic is exact, so codes and codebooks don't depend on the partitioning. Vectors are never shuffled: each
training iteration shuffles one table of partial sums per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.arrays import from_list_array, to_binary_array, to_padded_matrix
from panelspark.llm.frames import resolve_column

MAX_ENTRIES = 64

_MAX_DISTANCE = np.iinfo(np.int64).max


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


class SliceIndex:
    """Nearest-neighbor index over the centroids of one codebook, sorted along every axis."""

    def __init__(self, entries: np.ndarray):
        order = np.argsort(entries, axis=0).T
        self.entries = entries
        self.coordinates = np.sort(entries, axis=0).T.copy()
        self.prefixes = np.bitwise_or.accumulate(
            np.pad(np.uint64(1) << order.astype(np.uint64), ((0, 0), (1, 0))), 1
        )

        # Points tend to be about as far from their nearest centroid as neighboring centroids are from each other.
        neighbor_distances = np.sort(
            _squared_norms(entries[:, None] - entries), axis=1
        )[:, :2].max(axis=1)
        self.initial_radius = isqrt(int(np.median(neighbor_distances))) + 1

    def within(self, points: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return, for each point, a bitmask of the centroids within its radius on every axis."""
        masks = np.full(len(points), self.prefixes[0, -1])
        for values, coordinates, prefixes in zip(
            points.T, self.coordinates, self.prefixes, strict=True
        ):
            start = coordinates.searchsorted(values - radii)
            stop = coordinates.searchsorted(values + radii, "right")
            masks &= prefixes[stop] ^ prefixes[start]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest centroid and the squared distance. Ties go to the lower index.

        The search for a point ends once no centroid outside its hypercube can match the best candidate inside.
        Otherwise the radius grows to that candidate's distance, or doubles if the hypercube was empty.
        """
        best_ids = np.zeros(len(points), np.uint8)
        best_distances = np.full(len(points), _MAX_DISTANCE)
        pending = np.arange(len(points))
        radii = np.full(len(points), self.initial_radius)
        visited = np.zeros(len(points), np.uint64)
        while len(pending):
            candidates = self.within(points[pending], radii)
            for rows, centroid_ids in _iter_set_bits(pending, candidates & ~visited):
                distances = _squared_norms(points[rows] - self.entries[centroid_ids])
                current_best = best_distances[rows]
                is_better = (distances < current_best) | (
                    (distances == current_best) & (centroid_ids < best_ids[rows])
                )
                best_ids[rows[is_better]], best_distances[rows[is_better]] = (
                    centroid_ids[is_better],
                    distances[is_better],
                )
            # The factor stops floating-point rounding from underestimating the root. Overestimating is harmless.
            required_radii = np.where(
                candidates,
                (np.sqrt(best_distances[pending]) * (1 + 2**-50)).astype(np.int64),
                2 * radii,
            )
            needs_expansion = required_radii > radii
            pending = pending[needs_expansion]
            radii = required_radii[needs_expansion]
            visited = candidates[needs_expansion]
        return best_ids, best_distances


def _iter_set_bits(
    rows: np.ndarray, masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the rows with a nonzero mask and the index of their lowest set bit, clearing that bit each iteration."""
    while (is_nonzero := masks != 0).any():
        rows, masks = rows[is_nonzero], masks[is_nonzero]
        decremented = masks - np.uint64(1)
        yield rows, np.bitwise_count(decremented & ~masks)
        masks &= decremented


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks for vectors of a fixed ``length``.

    ``entries[subspace, centroid, dimension]`` holds the centroids in fixed point, with ``scale`` steps per unit.
    """

    entries: np.ndarray
    length: int
    scale: int

    def covers(self, vector: Column) -> Column:
        """Check that a vector is encodable: its length matches and its squared error cannot overflow int64."""
        max_squared_norm = (
            _MAX_DISTANCE / (1.1 + sqrt(len(self.entries))) ** 2 / self.scale**2
        )
        squared_norm = F.aggregate(
            vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
        )
        return (F.size(vector) == self.length) & (squared_norm <= max_squared_norm)

    def parts(self, vectors: pa.Array) -> np.ndarray:
        """Floor encodable vectors to fixed point and split them into a ``[subspace, vector, dimension]`` array."""
        (values, offsets), (n_parts, _, subvector_dim) = (
            from_list_array(vectors),
            self.entries.shape,
        )
        quantized = to_padded_matrix(
            np.floor(values.astype(np.float64) * self.scale).astype(np.int64),
            offsets,
            n_parts * subvector_dim,
        )
        return np.ascontiguousarray(
            quantized.reshape(len(vectors), n_parts, subvector_dim).swapaxes(0, 1)
        )


def _is_finite(vector: Column) -> Column:
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def _update_centroids(vectors_df: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration, moving each centroid to the floored mean of its assigned subvectors."""
    n_parts, n_entries, subvector_dim = codebooks.entries.shape
    shape = (n_parts, n_entries, subvector_dim + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indexes = list(map(SliceIndex, codebooks.entries))
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for index, points, subspace_sums in zip(
                indexes, codebooks.parts(batch["vector"]), sums, strict=True
            ):
                assignments, _ = index.nearest(points)
                for dim, values in enumerate([*points.T, 1]):
                    np.add.at(subspace_sums[:, dim], assignments, values)
        yield pa.record_batch({"cell": np.flatnonzero(sums), "total": sums[sums != 0]})

    # Collects one row per centroid component, regardless of the number of vectors.
    component_sums = (
        vectors_df.mapInArrow(compute_partial_sums, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.flat[component_sums[0].to_numpy()] = component_sums[1].to_numpy()
    sums, counts = totals[..., :-1], totals[..., -1:]
    return replace(
        codebooks,
        entries=np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries),
    )


def fit_codebooks(
    embeddings_df: DataFrame,
    n_parts: int = 16,
    n_entries: int = MAX_ENTRIES,
    n_iterations: int = 2,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Codebooks:
    """Train one k-means codebook per subspace on all vectors, seeded from the vectors with the smallest ids.

    Centroids with no assigned vectors are left unchanged. Null vectors and vectors with a null or non-finite component
    are ignored. The codebooks use the most common vector length (the shorter on a tie), zero-padded to a multiple of
    ``n_parts``. Vectors of any other length are also ignored, as are those too large for exact sums (by default, a norm
    above two million).

    Duplicate rows are all counted. When seeding, null ids sort last and ties on id are broken by vector. With fewer than
    ``n_entries`` vectors there is one centroid per vector, so empty input produces empty codebooks.
    """
    if not 1 <= n_entries <= MAX_ENTRIES or n_parts < 1:
        raise ValueError(
            f"There must be at least one part, with 1 to {MAX_ENTRIES} entries."
        )
    vectors_df = embeddings_df.select(
        *(resolve_column(embeddings_df, name) for name in (id_column, vector_column))
    ).toDF("id", "vector")
    length_counts_df = (
        vectors_df.where(_is_finite(F.col("vector")))
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    length, _ = length_counts_df.where("length > 0").orderBy(
        F.desc("count"), "length"
    ).first() or (n_parts, 0)

    codebooks = Codebooks(
        np.zeros((n_parts, 0, ceil(length / n_parts)), np.int64), length, scale
    )
    encodable_df = vectors_df.where(codebooks.covers(F.col("vector")))
    seeds = encodable_df.orderBy(F.asc_nulls_last("id"), "vector").take(n_entries)
    codebooks = replace(
        codebooks,
        entries=codebooks.parts(
            pa.array([seed.vector for seed in seeds], pa.list_(pa.float64()))
        ),
    )
    for _ in range(n_iterations if seeds else 0):
        codebooks = _update_centroids(encodable_df.select("vector"), codebooks)
    return codebooks


def encode_vectors(
    embeddings_df: DataFrame, codebooks: Codebooks, vector_column: str = "embedding"
) -> DataFrame:
    """Add each vector's ``code`` (one byte per subspace) and its squared quantization ``error`` in fixed-point units.

    Ties go to the lower centroid index. Rows whose vector is null or has a null or non-finite component are dropped.
    Other vectors that the codebooks cannot encode are kept with a null code and error. Duplicate rows and other columns
    are preserved, except that existing ``code`` and ``error`` columns are overwritten. Empty input gives empty output.
    """
    n_parts, n_entries, _ = codebooks.entries.shape

    @F.arrow_udf("code binary, error long")
    def encode(vectors: pa.Array) -> pa.Array:
        codes = np.zeros((len(vectors), n_parts), np.uint8)
        errors = np.zeros(len(vectors), np.int64)
        if (is_valid := vectors.is_valid().to_numpy(zero_copy_only=False)).any():
            for subspace, points in enumerate(codebooks.parts(vectors.drop_null())):
                codes[is_valid, subspace], distances = SliceIndex(
                    codebooks.entries[subspace]
                ).nearest(points)
                errors[is_valid] += distances
        packed_codes = to_binary_array(
            codes.ravel(), np.arange(len(vectors) + 1) * n_parts
        )
        return pa.StructArray.from_arrays(
            [packed_codes, errors], ["code", "error"], mask=vectors.is_null()
        )

    vector = resolve_column(embeddings_df, vector_column)
    encoded = encode(F.when(codebooks.covers(vector) & F.lit(n_entries > 0), vector))
    return embeddings_df.where(_is_finite(vector)).withColumns(
        {"code": encoded["code"], "error": encoded["error"]}
    )


def decode_vectors(
    encoded_df: DataFrame,
    codebooks: Codebooks,
    code_column: str = "code",
    output_column: str = "decoded",
) -> DataFrame:
    """Add the vector reconstructed from each code, using the midpoint of each fixed-point step.

    A null code decodes to null. All rows, including duplicates, and all other columns are preserved. Empty input gives
    empty output.
    """
    code = resolve_column(encoded_df, code_column)
    centroids = ((codebooks.entries + 0.5) / codebooks.scale).tolist()
    centroid_lookup = F.from_json(F.lit(str(centroids)), "array<array<array<double>>>")
    centroid_ids = (
        F.conv(F.hex(F.substring(code, subspace + 1, 1)), 16, 10).cast("int")
        for subspace in range(len(centroids))
    )
    subvectors = [
        centroid_lookup[subspace][centroid_id]
        for subspace, centroid_id in enumerate(centroid_ids)
    ]
    return encoded_df.withColumn(
        output_column, F.slice(F.concat(*subvectors), 1, codebooks.length)
    )
