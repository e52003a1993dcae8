"""Pivoting from long to wide format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.functions.names import clean_names


def pivot_wider(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    categories: Sequence[str],
    measures: Mapping[str, str],
    order_col: str,
) -> DataFrame:
    """Pivot to one row per key, with a ``<prefix>_<category>`` column for each ``{prefix: column}`` in ``measures``.

    Duplicates are resolved in the same aggregation by taking the first value by ``order_col``. Missing cells
    are null, and rows in unlisted categories contribute only their key. Listing the categories explicitly
    avoids an extra scan, keeps the schema fixed and allows streaming input.
    """
    pivot_exprs = [
        F.min_by(measure, F.when(F.col(pivot_col) == category, F.col(order_col))).alias(
            f"{prefix}_{suffix}"
        )
        for prefix, measure in measures.items()
        for category, suffix in zip(categories, clean_names(categories), strict=True)
    ]
    return df.groupBy(*keys).agg(*pivot_exprs)
