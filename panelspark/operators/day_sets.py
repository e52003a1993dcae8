"""Bitmaps of the days on which each entity reports, built without shuffling the raw reports.

Many queries need only this set of days: counting days, finding missing days or counting entities per day.
It is stored as one bit per day in 64-day blocks. Each task partially aggregates its rows into these blocks,
which deduplicates them and shuffles up to 64 days as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.panel import Panel

_BLOCK_DAYS = 64


def build_day_bitmaps(reports_df: DataFrame, panel: Panel) -> DataFrame:
    """Build one bitmap per entity and block, with its report count ``n_rows`` and distinct day count ``n_days``."""
    epoch_day = F.unix_date(panel.order)
    offset = F.pmod(epoch_day, F.lit(_BLOCK_DAYS))
    day_bit = F.call_function("shiftleft", F.lit(1).cast("long"), offset)
    bitmaps_df = reports_df.groupBy(
        *panel.keys, (epoch_day - offset).alias("_first_day")
    ).agg(F.bit_or(day_bit).alias("_days"), F.count("*").alias("n_rows"))
    return bitmaps_df.withColumn("n_days", F.bit_count("_days"))


def merge_day_bitmaps(bitmaps_df: DataFrame, panel: Panel) -> DataFrame:
    """Roll up the output of ``build_day_bitmaps`` to the coarser keys of ``panel``."""
    grouped = bitmaps_df.groupBy(*panel.keys, "_first_day")
    merged_df = grouped.agg(
        F.bit_or("_days").alias("_days"), F.sum("n_rows").alias("n_rows")
    )
    return merged_df.withColumn("n_days", F.bit_count("_days"))


def explode_day_bitmaps(bitmaps_df: DataFrame, panel: Panel) -> DataFrame:
    """Explode the output of ``build_day_bitmaps`` into one row per entity and day."""
    exploded_df = bitmaps_df.withColumn(
        "_offset", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_DAYS - 1)))
    )
    date = F.date_from_unix_date(F.col("_first_day") + F.col("_offset"))
    return exploded_df.where(F.bit_get("_days", "_offset") == 1).select(
        *panel.keys, date.alias(panel.order)
    )
