"""Helpers for running streaming queries and writing their output to tables.

Spark replays the last micro-batch after an interruption. The batch ID is used as the table version, so writes are
idempotent: a replay overwrites the first attempt's output and no rows are lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelspark.operators.steps import Step
from panelspark.sources.keyed_table import KeyedTable
from panelspark.sources.types import column_names


def catch_up(writer: DataStreamWriter, store_dir: str) -> None:
    """Process all data that has arrived since the last run, then stop. The checkpoint is stored under ``store_dir``."""
    query = (
        writer.option("checkpointLocation", f"{store_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    store_dir: str,
) -> None:
    """Process all available data, calling ``process_batch`` with each micro-batch and its ID."""
    catch_up(stream_df.writeStream.foreachBatch(process_batch), store_dir)


def upsert_aggregate(agg_df: DataFrame, table: KeyedTable, store_dir: str) -> None:
    """Run a streaming aggregation over all available data, upserting the groups updated by each micro-batch."""
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: table.commit(batch_id, df)
    )
    catch_up(writer, store_dir)


def first_reports(
    stream_df: DataFrame, table: KeyedTable, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate a stream on the keys of ``table``, keeping the first row so far by ``order_by``. Use in update mode.

    Each key's first row is kept in the state store and never expires, so a batch costs one lookup per key, however
    late its data is, and the target table is never read. Rows are tagged with the batch timestamp, which is stable
    across replays, and a key is emitted only by the batch that contains its current first row.
    """
    value_cols = [
        name
        for name in column_names(table.schema)
        if name not in (*table.keys, *order_by)
    ]
    grouped = stream_df.withColumn("_batch_time", F.current_timestamp()).groupBy(
        *table.keys
    )
    deduped = grouped.agg(
        F.min(F.struct(*order_by, "_batch_time", *value_cols)).alias("_first")
    ).select(*table.keys, "_first.*")
    return deduped.where(F.col("_batch_time") == F.current_timestamp()).drop(
        "_batch_time"
    )


def deduplicate_and_summarise(
    stream_df: DataFrame,
    order_by: Sequence[str],
    dedup_table: KeyedTable,
    summarise: Step,
    summary_table: KeyedTable,
    store_dir: str,
) -> None:
    """Process available data, upserting each key's first row to ``dedup_table`` and daily summaries to ``summary_table``.

    When an earlier row arrives late, the row it replaces must be retracted from that day's aggregates, which a running
    sum cannot do. Instead, only the dates that a batch changes are recomputed from their deduplicated rows.
    """
    (date_col,) = summary_table.keys

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dedup_table.commit(batch_id, batch_df)
        # Safe to collect: one row per calendar day, regardless of input size.
        changed_dates = [
            day
            for (day,) in dedup_table.changed_by(batch_id)
            .select(date_col)
            .distinct()
            .collect()
        ]
        summary_table.commit(
            batch_id,
            summarise(dedup_table.read().where(F.col(date_col).isin(changed_dates))),
        )

    catch_up(
        first_reports(stream_df, dedup_table, order_by)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch),
        store_dir,
    )
