"""An ensemble model that forecasts each state's death average two weeks ahead.

It blends three simple forecasts: a persistence baseline (deaths stay unchanged), cases lagged by two weeks,
and cases lagged by three weeks. The last two are scaled by the state's cumulative fatality ratio, which accounts
for its testing volume. The weights are pooled across states, so small states benefit from the others' data.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.numbers import safe_divide, row_total
from panelspark.operators.recency import global_max
from panelspark.operators.regression import fit_non_negative_least_squares
from panelspark.plans.state.totals import PROJECTION_DELAY
from panelspark.plans.state.tracking import (
    STATE,
    read_state_days,
    state_average_columns,
)
from panelspark.plans.trends import CASES, DEATHS
from panelspark.workspace import stage

log = logging.getLogger(__name__)

HOLDOUT_DAYS = 42
BASELINE_COMPONENT = "unchanged"
CASE_LAG_DAYS = {"after_two_weeks": 14, "after_three_weeks": 21}
COMPONENTS = [BASELINE_COMPONENT, *CASE_LAG_DAYS]

# The last digits of floating-point sums depend on task order, so round the weights to keep them deterministic.
_WEIGHT_DECIMALS = 6


def _deaths_from_lagged_cases(lag: int) -> Column:
    """Estimate deaths as the cumulative fatality ratio times the case average ``lag`` rows before the target date."""
    lagged_cases = F.col(f"_cases_{lag}")
    deaths = F.col(DEATHS.average)
    both_present = lagged_cases.isNotNull() & deaths.isNotNull()
    cumulative_window = STATE.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fatality_ratio = safe_divide(
        F.sum(F.when(both_present, deaths)).over(cumulative_window),
        F.sum(F.when(both_present, lagged_cases)).over(cumulative_window),
    )
    return fatality_ratio * F.coalesce(
        STATE.lag(CASES.average, lag - PROJECTION_DELAY), CASES.average
    )


def build_forecast_features(daily_df: DataFrame) -> DataFrame:
    """Build the ``COMPONENTS`` features and the ``outcome`` label. The features use no data from later rows."""
    trends_df = daily_df.withColumns(
        state_average_columns(CASES, DEATHS, strict=True)
    ).withColumns(
        {
            f"_cases_{lag}": STATE.lag(CASES.average, lag)
            for lag in CASE_LAG_DAYS.values()
        }
    )
    components = {BASELINE_COMPONENT: F.col(DEATHS.average)} | {
        name: _deaths_from_lagged_cases(lag) for name, lag in CASE_LAG_DAYS.items()
    }
    return trends_df.select(
        *STATE.row_key,
        CASES.average,
        DEATHS.average,
        STATE.lead(DEATHS.average, PROJECTION_DELAY).alias("outcome"),
        STATE.lead("date", PROJECTION_DELAY).alias("outcome_date"),
        *(
            F.greatest(F.coalesce(value, DEATHS.average), F.lit(0.0)).alias(name)
            for name, value in components.items()
        ),
    )


def fit_weights(training_df: DataFrame) -> dict[str, float]:
    """Fit non-negative component weights to predict ``outcome``. Fall back to the baseline if there are no training rows."""
    # Normalize each row by the magnitude of its forecasts so that the largest state doesn't dominate the fit.
    scale = 1 + row_total(*COMPONENTS) / len(COMPONENTS)
    scaled_df = training_df.select(
        *((F.col(name) / scale).alias(name) for name in (*COMPONENTS, "outcome"))
    )
    fit = fit_non_negative_least_squares(
        scaled_df, [], {name: name for name in COMPONENTS}, "outcome"
    ).first()
    if fit.n_rows == 0:
        return {BASELINE_COMPONENT: 1.0}
    return {name: round(fit[name], _WEIGHT_DECIMALS) for name in COMPONENTS}


def compute_holdout_errors(forecasts_df: DataFrame) -> Row:
    """Return ``n_rows`` and the mean absolute errors of ``model`` and ``unchanged``, over rows that have an outcome."""
    outcome = F.col("outcome")
    return forecasts_df.agg(
        F.count(outcome).alias("n_rows"),
        F.avg(F.abs(F.col("forecast") - outcome)).alias("model"),
        F.avg(F.abs(F.col(DEATHS.average) - outcome)).alias(BASELINE_COMPONENT),
    ).first()


def death_forecast_model(
    spark: SparkSession, data_dir: str, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Train on the data available ``holdout_days`` before the feed's last date, and forecast every later row."""
    features_df = stage(
        build_forecast_features(read_state_days(spark, data_dir)), "forecast_inputs"
    )
    cutoff = F.date_sub(global_max(features_df), holdout_days)
    valid_df = features_df.dropna(subset=[CASES.average, DEATHS.average])

    weights = fit_weights(valid_df.where(F.col("outcome_date") <= cutoff))
    weighted_sum = row_total(
        *(F.col(name) * weight for name, weight in weights.items())
    )
    forecasts_df = valid_df.where(F.col("date") > cutoff).select(
        *STATE.row_key,
        CASES.average,
        DEATHS.average,
        "outcome",
        weighted_sum.alias("forecast"),
    )
    log.info(
        "death forecast with weights %s: on %d held-back rows the mean error is %s, and %s for an unchanged average",
        weights,
        *compute_holdout_errors(forecasts_df),
    )
    return forecasts_df
