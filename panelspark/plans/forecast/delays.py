"""Per-state analysis of the case-to-death lag, and a backtest of the projection that assumes a fixed lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.regression import (
    fit_linear_regression,
    fit_non_negative_least_squares,
)
from panelspark.plans.state.totals import (
    DEATH_DELAYS,
    LATER_DEATHS,
    PROJECTION_DELAY,
    state_death_outlook,
)
from panelspark.plans.state.tracking import (
    STATE,
    read_state_days,
    state_average_columns,
)
from panelspark.plans.trends import CASES, DEATHS


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each state's two-week death projections against the actual death averages."""
    projected_col = "deaths_proj_2wks"
    actual_col = LATER_DEATHS[PROJECTION_DELAY]
    evaluation_df = state_death_outlook(spark, data_dir).dropna(
        subset=[projected_col, actual_col]
    )
    return evaluation_df.groupBy("state_abb").agg(
        F.count("*").alias("n_days"),
        F.avg(projected_col).alias("mean_projected"),
        F.avg(actual_col).alias("mean_outcome"),
        F.avg(F.abs(F.col(projected_col) - F.col(actual_col))).alias("mean_abs_error"),
    )


def case_death_lag_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of the future death average on the case average for each state and lag."""
    trends_df = read_state_days(spark, data_dir).withColumns(
        state_average_columns(CASES, DEATHS)
    )
    future_deaths_df = trends_df.withColumns(
        {str(lag): STATE.lead(DEATHS.average, lag) for lag in DEATH_DELAYS}
    )
    unpivoted_df = future_deaths_df.unpivot(
        ["state_abb", CASES.average],
        [str(lag) for lag in DEATH_DELAYS],
        "lag_rows",
        "deaths",
    )
    fits_df = fit_linear_regression(
        unpivoted_df, ["state_abb", "lag_rows"], CASES.average, "deaths"
    )
    return fits_df.withColumn("lag_rows", F.col("lag_rows").cast("int"))


def death_delay_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit non-negative weights that distribute each state's fatality ratio over lags of 14, 21 and 28 rows."""
    trends_df = read_state_days(spark, data_dir).withColumns(
        state_average_columns(CASES, DEATHS, strict=True)
    )
    lagged_cases_df = trends_df.withColumns(
        {f"cases_{lag}": STATE.lag(CASES.average, lag) for lag in DEATH_DELAYS}
    )
    feature_by_weight = {f"w{lag}": f"cases_{lag}" for lag in DEATH_DELAYS}
    return fit_non_negative_least_squares(
        lagged_cases_df, STATE.keys, feature_by_weight, DEATHS.average
    )
