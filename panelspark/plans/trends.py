"""Seven-day rolling averages and week-over-week growth, using column names shared by all tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from panelspark.operators.panel import WEEK, Panel

Columns = dict[str, Column]


class Trend(NamedTuple):
    """Column names for a measure's seven-day average, previous week's average and week-over-week growth."""

    average: str
    last_week: str
    growth: str


CASES = Trend("pos_7d_avg", "lstwk_pos_7d_avg", "pos_incr_week")
DEATHS = Trend("death_7d_avg", "lstwk_death_7d_avg", "deaths_incr_week")
TESTS = Trend("test_7d_avg", "lstwk_test_7d_avg", "tests_incr_week")


def rolling_average_columns(
    panel: Panel, daily_counts: Mapping[Trend, str], strict: bool = False
) -> Columns:
    """Derive each trend's rolling average from its daily count column. With ``strict``, partial windows yield null."""
    return {
        trend.average: panel.moving_mean(count_col, strict=strict)
        for trend, count_col in daily_counts.items()
    }


def weekly_growth_columns(
    panel: Panel, trends: Collection[Trend], lag: int = WEEK
) -> Columns:
    """Return each rolling average lagged by ``lag`` rows (one week by default) and its growth over that period."""
    lagged_cols = {trend.last_week: panel.lag(trend.average, lag) for trend in trends}
    return lagged_cols | {
        trend.growth: panel.growth(trend.average, lag) for trend in trends
    }


def with_trends(
    daily_df: DataFrame,
    panel: Panel,
    daily_counts: Mapping[Trend, str],
    lag: int = WEEK,
) -> DataFrame:
    """Add the rolling averages and their weekly growth."""
    return daily_df.withColumns(
        rolling_average_columns(panel, daily_counts)
    ).withColumns(weekly_growth_columns(panel, daily_counts, lag))
