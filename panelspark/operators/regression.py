"""Small linear models, fitted per group for any number of groups at once.

Each fit needs only a few sums per group (its sufficient statistics). These are computed as ordinary
aggregates and solved with column expressions, so a group's rows are never collected in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions import ColumnOrName, as_column
from panelspark.functions.numbers import safe_divide, row_total

# Exhaustive subset search is exact, but only practical for a few features.
MAX_FEATURES = 4
# Features are collinear if their Gram determinant is below this fraction of its upper bound.
COLLINEARITY_TOLERANCE = 1e-13


def _null_if_unpaired(value: ColumnOrName, other: ColumnOrName) -> Column:
    return F.when(as_column(other).isNotNull(), as_column(value))


def _has_variance(value: Column) -> Column:
    # Comparing min and max is exact, whereas rounding error can leave a computed variance slightly above zero.
    return F.min(value) < F.max(value)


def correlation(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation aggregate over rows with both values, or null if either is constant."""
    x, y = _null_if_unpaired(x, y), _null_if_unpaired(y, x)
    return F.when(
        _has_variance(x) & _has_variance(y),
        safe_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def fit_linear_regression(
    df: DataFrame, keys: Sequence[str], x: str, y: str
) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` per group. The fit is null without two distinct ``x`` values."""
    has_x_variance = _has_variance(_null_if_unpaired(x, y))
    return df.groupBy(*keys).agg(
        F.regr_count(y, x).alias("n_pairs"),
        F.when(has_x_variance, F.regr_slope(y, x)).alias("slope"),
        F.when(has_x_variance, F.regr_intercept(y, x)).alias("intercept"),
        correlation(x, y).alias("correlation"),
    )


def _determinant(matrix: list[list[Column]]) -> Column:
    first_row, *other_rows = matrix
    if not other_rows:
        return first_row[0]
    terms = (
        entry * _determinant([row[:i] + row[i + 1 :] for row in other_rows])
        for i, entry in enumerate(first_row)
    )
    return row_total(*(-term if i % 2 else term for i, term in enumerate(terms)))


def _product_sum(i: int, j: int) -> Column:
    return F.col(f"_sum_{min(i, j)}_{max(i, j)}")


def _solve_subset(subset: tuple[int, ...], n_features: int) -> Column:
    """Solve the normal equations by Cramer's rule, with weights outside ``subset`` fixed at 0.

    Index ``n_features`` refers to the target.
    """

    def normal_matrix(replaced_index: int | None = None) -> list[list[Column]]:
        return [
            [_product_sum(i, n_features if j == replaced_index else j) for j in subset]
            for i in subset
        ]

    det = _determinant(normal_matrix())
    det_upper_bound = F.lit(1.0)
    for i in subset:
        det_upper_bound *= _product_sum(i, i)
    weights = [
        safe_divide(_determinant(normal_matrix(i)), det) if i in subset else F.lit(0.0)
        for i in range(n_features)
    ]
    return F.when(det > COLLINEARITY_TOLERANCE * det_upper_bound, F.array(*weights))


def fit_non_negative_least_squares(
    df: DataFrame, keys: Sequence[str], features: Mapping[str, str], target: str
) -> DataFrame:
    """Fit non-negative least squares (NNLS) per group, with no intercept, ignoring rows with missing values.

    ``features`` maps each weight's name to its feature column. The result has ``n_rows``, the weights and their
    ``squared_error``. The optimum is the unconstrained solution on some subset of the features, so every
    subset is solved and the lowest-error solution with no negative weight is selected.
    """
    n_features = len(features)
    if not 1 <= n_features <= MAX_FEATURES:
        raise ValueError(
            f"Between 1 and {MAX_FEATURES} features can be fitted, not {n_features}."
        )
    columns = [*features.values(), target]
    product_sums = [
        F.coalesce(
            F.sum(F.col(columns[i]).cast("double") * F.col(columns[j])), F.lit(0.0)
        ).alias(f"_sum_{i}_{j}")
        for i, j in combinations_with_replacement(range(n_features + 1), 2)
    ]
    group_stats_df = (
        df.dropna(subset=columns)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), *product_sums)
    )

    def score_weights(weights: Column) -> Column:
        residual_coefs = [*(weights[i] for i in range(n_features)), F.lit(-1.0)]
        terms = (
            a * b * _product_sum(i, j)
            for i, a in enumerate(residual_coefs)
            for j, b in enumerate(residual_coefs)
        )
        return F.struct(row_total(*terms).alias("error"), weights.alias("weights"))

    subsets = (
        subset
        for size in range(1, n_features + 1)
        for subset in combinations(range(n_features), size)
    )
    candidates = F.array(
        F.lit([0.0] * n_features),
        *(_solve_subset(subset, n_features) for subset in subsets),
    )
    feasible = F.filter(candidates, lambda weights: F.array_min(weights) >= 0)
    best = F.col("_best")
    return group_stats_df.withColumn(
        "_best", F.array_min(F.transform(feasible, score_weights))
    ).select(
        *keys,
        "n_rows",
        *(best["weights"][i].alias(name) for i, name in enumerate(features)),
        F.greatest(best["error"], F.lit(0.0)).alias("squared_error"),
    )
