"""Rolling trends for any cumulative measure and window size, with an example of adding custom steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.dates import parse_date
from panelspark.functions.labels import indicator
from panelspark.functions.numbers import relative_change
from panelspark.operators.dedupe import to_daily_series
from panelspark.operators.panel import Panel
from panelspark.operators.steps import Step, chain_steps, derive_columns, drop_null_rows
from panelspark.plans.federal.feeds import FEED_DATE_FORMATS
from panelspark.sources.tables import LINE_NO, read_table


def period_trend(
    panel: Panel, cumulative_col: str, rows: int, tie_break: Sequence[str] = (LINE_NO,)
) -> Step:
    """Build a step that turns a cumulative column into daily counts, their sum and mean over ``rows``, and growth."""
    daily_col = f"new_{cumulative_col}"
    sum_col = f"{cumulative_col}_{rows}"
    mean_col = f"avg_{rows}"
    prior_mean_col = f"prior_avg_{rows}"
    trend_cols = {
        daily_col: panel.increment(cumulative_col),
        sum_col: panel.moving_sum(daily_col, rows, strict=True),
        mean_col: F.col(sum_col) / rows,
        prior_mean_col: panel.lag(mean_col, rows),
        "growth": relative_change(mean_col, prior_mean_col),
    }
    return chain_steps(
        lambda df: to_daily_series(df, panel, *map(F.asc_nulls_last, tie_break)),
        derive_columns(**trend_cols),
        lambda df: df.select(*panel.row_key, *trend_cols),
    )


def flag_rising(trend: DataFrame) -> DataFrame:
    """Flag rows with positive growth. Serves as an example of a custom step."""
    return trend.withColumn("rising", indicator(F.col("growth") > 0))


def custom_step_chain(
    spark: SparkSession,
    data_dir: str,
    table: str = "state_cases",
    keys: Sequence[str] = ("state",),
    order: str = "date",
    measure: str = "deaths",
    rows: int = 14,
    own_steps: Sequence[Step] = (flag_rising,),
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the trend of a cumulative measure, then apply ``own_steps``. Defaults to 14-day state deaths.

    A string ``order`` column must be the feed's date column. It is parsed, and rows without a valid date are dropped.
    Deduplication keeps each day's first row by ``tie_break``, which defaults to ``line_no`` if present, else the measure.
    """
    if rows < 1:
        raise ValueError("A trend spans at least one row.")
    feed_df = read_table(spark, data_dir, table)
    if dict(feed_df.dtypes).get(order) == "string":
        date_col, date_formats = FEED_DATE_FORMATS.get(table, (None, ()))
        if order != date_col:
            raise ValueError(
                f"{table}.{order} is text, which doesn't sort in time order."
            )
        feed_df = drop_null_rows(
            feed_df.withColumn(order, parse_date(order, *date_formats)), order
        )
    tie_break = tie_break or [LINE_NO if LINE_NO in feed_df.columns else measure]
    return chain_steps(
        period_trend(Panel(keys, order), measure, rows, tie_break), *own_steps
    )(feed_df)
