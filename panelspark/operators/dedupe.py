"""Skew-tolerant deduplication that keeps the first rows per key, even for keys with millions of duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import ColumnOrName
from panelspark.operators.panel import Panel
from panelspark.operators.skew import is_balanced


def top_k_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, with their 1-based row number in ``rank_column``.

    Spark optimizes this filter into a per-key limit that each task applies before the shuffle. A hot key
    therefore shuffles at most ``k`` rows per task, and no task receives all of its rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(F.col(rank_column) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row per key by ``order_by``, including its nulls. Values from different rows are never mixed."""
    return top_k_per_key(df, keys, order_by, 1, "_position_in_key").drop(
        "_position_in_key"
    )


def deduplicate_if_skewed(
    reports_df: DataFrame, panel: Panel, *order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate reports if needed, so that they can be shuffled by entity without overloading a task.

    An entity can only have more rows than calendar days if it has duplicates. If a scan of the keys detects
    such skew, duplicates are dropped up front at the cost of an extra shuffle by entity and day.
    """
    return (
        reports_df
        if is_balanced(reports_df, panel.keys)
        else first_per_key(reports_df, panel.row_key, *order_by)
    )


def first_per_entity_day(
    balanced_df: DataFrame, panel: Panel, *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row per entity and day, reusing the shuffle and sort required by the panel's windows."""
    previous_day = F.lag(panel.order).over(
        Window.partitionBy(*panel.keys).orderBy(panel.order, *order_by)
    )
    flagged_df = balanced_df.withColumn(
        "_is_repeat", previous_day.eqNullSafe(F.col(panel.order))
    )
    return flagged_df.where(~F.col("_is_repeat")).drop("_is_repeat")


def to_daily_series(
    reports_df: DataFrame, panel: Panel, *order_by: ColumnOrName
) -> DataFrame:
    """Deduplicate dated reports to one row per entity and day, partitioned and sorted for the panel's windows."""
    return first_per_entity_day(
        deduplicate_if_skewed(reports_df, panel, *order_by), panel, *order_by
    )
