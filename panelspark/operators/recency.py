"""Filters and columns relative to the latest date of a table or an entity.

A global date enters the query plan as a scalar subquery, which is computed once and sent to all tasks.
An unpartitioned window would move every row into a single partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions import ColumnOrName
from panelspark.functions.dates import weekday_name
from panelspark.functions.labels import indicator
from panelspark.operators.day_sets import build_day_bitmaps, explode_day_bitmaps
from panelspark.operators.joins import join_lookup
from panelspark.operators.panel import WEEK, Panel


def global_max(df: DataFrame, column: ColumnOrName = "date") -> Column:
    """Return the maximum of ``column`` as a scalar subquery usable on any DataFrame, or null if it has no values."""
    return df.agg(F.max(column)).scalar()


def date_anchor_columns(max_date: Column, date_col: str = "date") -> dict[str, Column]:
    """Build the dashboard columns for comparing the latest date with the same weekday in earlier weeks.

    ``max_date`` sets the scope: pass ``global_max`` for the whole table, or a panel's ``maximum`` for each entity.
    """
    row_date = F.col(date_col)
    one_week_before = F.date_sub(max_date, WEEK)
    two_weeks_before = F.date_sub(max_date, 2 * WEEK)
    return {
        "max_date": max_date,
        "one_week_date": one_week_before,
        "two_week_date": two_weeks_before,
        "max_date_ind": indicator(row_date == max_date),
        "one_wk_ind": indicator(row_date == one_week_before),
        "two_week_ind": indicator(row_date == two_weeks_before),
        "weekday": weekday_name(row_date),
        "max_weekday": weekday_name(max_date),
        "weekday_match": indicator(F.datediff(max_date, row_date) % WEEK == 0),
    }


def filter_after_watermark(
    df: DataFrame, watermark: Column, date_col: str = "date"
) -> DataFrame:
    """Keep rows dated strictly after ``watermark``, or all rows with a non-null date if it is null."""
    return df.where(
        F.col(date_col).isNotNull()
        & F.coalesce(F.col(date_col) > watermark, F.lit(True))
    )


def filter_trailing_days(df: DataFrame, days: int, date_col: str = "date") -> DataFrame:
    """Keep rows dated at most ``days`` calendar days before the latest date in ``df``."""
    return df.where(F.col(date_col) >= F.date_sub(global_max(df, date_col), days))


def get_latest_rows(
    feed_df: DataFrame, keys: Sequence[str], date_col: str = "date"
) -> DataFrame:
    """Return all rows on each entity's latest date. ``feed_df`` must be read directly from files.

    Ties are kept and their number is unbounded, so the latest dates are aggregated and joined back. Ranking
    over a window would send all of an entity's ties to one task.
    """
    latest_dates_df = feed_df.groupBy(*keys).agg(F.max(date_col).alias(date_col))
    return join_lookup(
        feed_df,
        latest_dates_df,
        [*keys, date_col],
        how="inner",
        null_safe=True,
        salt=True,
    )


def get_complete_dates(
    reports_df: DataFrame, panel: Panel, min_entities: int, count_col: str
) -> DataFrame:
    """Return one row per date on which at least ``min_entities`` entities report, with the entity count."""
    counts_df = (
        explode_day_bitmaps(build_day_bitmaps(reports_df, panel), panel)
        .groupBy(panel.order)
        .agg(F.count("*").alias(count_col))
    )
    return counts_df.where(F.col(count_col) >= min_entities)


def last_date_aggregates(
    measures: Mapping[str, str], date_col: str = "date"
) -> dict[str, Column]:
    """Build an aggregate per ``{feed: column}`` in ``measures``: the last date with a value, or null if none."""
    return {
        feed: F.max(F.when(F.isnotnull(column), F.col(date_col)))
        for feed, column in measures.items()
    }


def get_last_reported_dates(
    df: DataFrame, measures: Mapping[str, str], date_col: str = "date"
) -> DataFrame:
    """Compute ``last_date_aggregates`` and unpivot the result to one row per ``feed``."""
    aggregates = (
        last_date.alias(feed)
        for feed, last_date in last_date_aggregates(measures, date_col).items()
    )
    return df.agg(*aggregates).unpivot([], list(measures), "feed", "last_date")
