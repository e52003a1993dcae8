"""Uniqueness metrics, with logging helpers and data quality checks built on them.

Each metric is a single-row DataFrame. ``log_distinct_ratio`` logs it, and the ``require_*`` checks fail a job
before it publishes bad data. Comparisons are null-safe throughout, so rows with null keys are counted too.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from panelspark.functions.numbers import safe_divide, sum_or_zero
from panelspark.operators.day_sets import build_day_bitmaps
from panelspark.operators.panel import Panel

log = logging.getLogger(__name__)

# 2**14 buckets give an 8 kB HyperLogLog sketch with a standard error of 0.8%.
SKETCH_BITS = 14


class DataQualityError(ValueError):
    """Raised when data violates a constraint that downstream steps rely on."""


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of a row's values in ``columns``."""
    # xxhash64 skips nulls, so hash the null flags too: (null, 'a') and ('a', null) must differ.
    return F.xxhash64(*columns, *map(F.isnull, columns))


def _compute_distinct_ratio(
    group_counts_df: DataFrame, n_distinct: Column
) -> DataFrame:
    counts_df = group_counts_df.agg(
        sum_or_zero("n_rows").alias("n_rows"), n_distinct.alias("n_distinct")
    )
    return counts_df.withColumn("distinct_share", safe_divide("n_distinct", "n_rows"))


def compute_distinct_ratio(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_distinct`` and ``distinct_share`` over full rows. To check a key, select it first."""
    return _compute_distinct_ratio(
        df.groupBy(*df.columns).agg(F.count("*").alias("n_rows")), F.count("*")
    )


def day_set_distinct_ratio(bitmaps_df: DataFrame) -> DataFrame:
    """Compute the distinct ratio of (entity, day) keys from the output of ``build_day_bitmaps``."""
    return _compute_distinct_ratio(bitmaps_df, sum_or_zero("n_days"))


def panel_key_distinct_ratio(reports_df: DataFrame, panel: Panel) -> DataFrame:
    """Compute the distinct ratio of (entity, day) keys in dated reports, using bitmaps to reduce the shuffle."""
    return day_set_distinct_ratio(build_day_bitmaps(reports_df, panel))


def key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count distinct keys, duplicate keys, and duplicate keys with conflicting values.

    Keys are compared exactly. Rows that share a key are compared by a 64-bit hash, which keeps non-key
    columns out of the shuffle; the chance of missing a conflict is one in 2**64.
    """
    hashed_df = df.select(*keys, row_hash(df.columns).alias("_content"))
    key_stats_df = hashed_df.groupBy(*keys).agg(
        F.count("*").alias("_copies"),
        (F.min("_content") != F.max("_content")).alias("_conflicting"),
    )
    return key_stats_df.agg(
        sum_or_zero("_copies").alias("n_rows"),
        F.count("*").alias("n_keys"),
        safe_divide(F.count("*"), F.sum("_copies")).alias("key_share"),
        F.count_if(F.col("_copies") > 1).alias("n_repeated_keys"),
        F.count_if("_conflicting").alias("n_conflicting_keys"),
    )


def approx_key_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate key cardinality in a single scan, shuffling one HyperLogLog sketch per task instead of rows."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("_key", SKETCH_BITS))
    key_hashes_df = df.select(row_hash(keys).alias("_key"))
    counts_df = key_hashes_df.agg(
        F.count("*").alias("n_rows"), estimate.alias("approx_keys")
    )
    return counts_df.withColumn("approx_share", safe_divide("approx_keys", "n_rows"))


def log_distinct_counts(label: str, n_rows: int, n_distinct: int) -> Row:
    """Log precomputed total and distinct counts with their ratio, and return all three as a Row."""
    metrics = Row(
        n_rows=n_rows,
        n_distinct=n_distinct,
        distinct_share=n_distinct / n_rows if n_rows else None,
    )
    log.info("%s: %d in all, %d distinct, share %s", label, *metrics)
    return metrics


def log_distinct_ratio(ratio_df: DataFrame, label: str) -> Row:
    """Collect and log the result of ``compute_distinct_ratio`` or ``panel_key_distinct_ratio``."""
    metrics = ratio_df.first()
    return log_distinct_counts(label, metrics.n_rows, metrics.n_distinct)


def _require_no_duplicates(metrics: Row, label: str) -> Row:
    if metrics.n_rows != metrics.n_distinct:
        raise DataQualityError(
            f"{label}: only {metrics.n_distinct} of {metrics.n_rows} are distinct"
        )
    return metrics


def require_unique(ratio_df: DataFrame, label: str) -> Row:
    """Log a distinct ratio and raise ``DataQualityError`` if there are duplicates."""
    return _require_no_duplicates(log_distinct_ratio(ratio_df, label), label)


class KeyUniquenessObserver:
    """Measures the key distinct ratio of a finished panel during its write, reusing the existing sort order."""

    def __init__(self, panel: Panel):
        self.panel = panel
        self._observation = Observation()

    def on(self, df: DataFrame) -> DataFrame:
        """Return the same rows with the observation attached. Write the result next."""
        is_duplicate = self.panel.lag(self.panel.order).eqNullSafe(
            F.col(self.panel.order)
        )
        count_exprs = F.count("*").alias("n_rows"), F.count_if(
            ~F.col("_is_repeat")
        ).alias("n_distinct")
        return (
            df.withColumn("_is_repeat", is_duplicate)
            .observe(self._observation, *count_exprs)
            .drop("_is_repeat")
        )

    def require_unique(self, label: str) -> Row:
        """Log the distinct ratio and raise ``DataQualityError`` if there are duplicates. Call after the write."""
        return _require_no_duplicates(
            log_distinct_counts(label, **self._observation.get), label
        )


def require_equal_counts(label: str, expected: int, actual: int) -> None:
    """Raise ``DataQualityError`` if a step that should preserve the row count has changed it."""
    log.info("%s: %d rows in, %d rows out", label, expected, actual)
    if actual != expected:
        raise DataQualityError(f"{label}: {expected} rows became {actual}")


def require_same_count(before_df: DataFrame, after_df: DataFrame, label: str) -> None:
    """Check that two DataFrames have the same row count. Counting a join reads only the join keys."""
    require_equal_counts(label, before_df.count(), after_df.count())
