"""Global row numbers and ranks, computed without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.functions import ColumnOrName
from panelspark.functions.numbers import midpoint
from panelspark.operators.joins import join_lookup
from panelspark.operators.skew import get_shuffle_partitions
from panelspark.sources.tables import literal_table
from panelspark.workspace import checkpoint, stage

# Spark pads part file numbers to five digits. Beyond that, file name order would not match partition order.
MAX_RANGES = 100_000

_SPAN_BITS = 16


def number_rows(rows: DataFrame, order: Sequence[ColumnOrName], name: str) -> DataFrame:
    """Add a global 1-based row number using a range-partitioned sort. The result stays sorted across partitions.

    ``order`` should end with a unique column so that a partition boundary can fall within a run of equal values. Each
    task numbers its own rows, and each partition is then offset by the count of preceding rows. The row numbers are
    checkpointed so that a task retry cannot change them.
    """
    if get_shuffle_partitions(rows) > MAX_RANGES:
        sorted_df = rows.repartitionByRange(MAX_RANGES, *order).sortWithinPartitions(
            *order
        )
    else:
        sorted_df = rows.orderBy(*order)
    id_columns = {
        "_range": F.spark_partition_id(),
        name: F.monotonically_increasing_id(),
    }
    numbered_df = checkpoint(sorted_df.withColumns(id_columns))

    # Collects one row per partition, so at most MAX_RANGES rows regardless of input size.
    partition_stats = sorted(
        numbered_df.groupBy("_range").agg(F.min(name), F.count("*")).collect()
    )
    starts = accumulate((row_count for _, _, row_count in partition_stats), initial=1)
    offsets = [
        {"_range": partition_id, "_shift": start - min_id}
        for (partition_id, min_id, _), start in zip(
            partition_stats, starts, strict=False
        )
    ]
    joined_df = numbered_df.join(
        F.broadcast(
            literal_table(rows.sparkSession, offsets, "_range int, _shift long")
        ),
        "_range",
    )
    return joined_df.withColumn(name, F.col(name) + F.col("_shift")).drop(
        "_range", "_shift"
    )


def with_preceding_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight_column: str,
    name: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``weight_column`` per key. Large groups are split across range partitions."""
    partitioned_df = stage(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        ),
        "ranges",
    )
    partition_totals_df = partitioned_df.groupBy(*keys, "_range").agg(
        F.sum(weight_column).alias(weight_column)
    )

    def sum_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        frame = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(weight_column).over(frame) - F.col(weight_column)

    offsets_df = partition_totals_df.select(
        *keys, "_range", sum_preceding(keys, ["_range"]).alias("_shift")
    )
    prefix_sum = F.col("_shift") + sum_preceding([*keys, "_range"], order)
    return partitioned_df.join(offsets_df, [*keys, "_range"]).select(
        *rows.columns, prefix_sum.alias(name)
    )


def with_previous_value(
    rows: DataFrame, keys: Sequence[str], position: str, value_column: str, name: str
) -> DataFrame:
    """Add the previous row's ``value_column`` per key, ordered by ``position``. Values must be non-null.

    Large groups are bucketed by position, and the last value of each bucket is carried over to the next.
    """
    bucketed_df = rows.withColumn("_span", F.shiftright(position, _SPAN_BITS))
    last_values_df = bucketed_df.groupBy(*keys, "_span").agg(
        F.max_by(value_column, position).alias(name)
    )
    carryover_df = last_values_df.withColumn(
        name, F.lag(name).over(Window.partitionBy(*keys).orderBy("_span"))
    )
    previous_value = F.lag(value_column).over(
        Window.partitionBy(*keys, "_span").orderBy(position)
    )
    return bucketed_df.join(carryover_df, [*keys, "_span"]).select(
        *rows.columns, F.coalesce(previous_value, name).alias(name)
    )


def with_average_rank(
    rows: DataFrame, score: str, tiebreakers: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based rank by descending ``score``. Tied scores get the average of their row numbers.

    Null scores are not treated as ties: they get distinct ranks at the end, ordered by ``tiebreakers``.
    """
    numbered_df = number_rows(
        rows, [F.col(score).desc_nulls_last(), *tiebreakers], "_position"
    )
    average_ranks_df = numbered_df.groupBy(score).agg(
        midpoint(F.min("_position"), F.max("_position")).alias(name)
    )
    ranked_df = join_lookup(numbered_df, average_ranks_df, score, salt=True)
    return ranked_df.withColumn(
        name, F.coalesce(name, F.col("_position").cast("double"))
    ).drop("_position")


def tail(rows: DataFrame, order: str, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows by ``order``, sorted ascending."""
    return rows.orderBy(F.col(order).desc()).limit(n).orderBy(order)
