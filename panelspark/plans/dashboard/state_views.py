"""State and national summaries of the tracking feed for the dashboard's front page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numbers import safe_divide, relative_change, sum_or_zero
from panelspark.operators.panel import WEEK, Panel
from panelspark.plans.state.tracking import (
    NEW_TESTS,
    PATIENTS,
    STATE,
    corrected_test_columns,
    read_state_days,
    state_average_columns,
)
from panelspark.plans.trends import CASES, DEATHS, TESTS, rolling_average_columns

# No partition key is needed: the national series has one row per date, so it is as small as a single state's.
NATIONAL_PANEL = Panel([])

_NATIONAL_SUMS = {
    "new_cases": "positive_increase",
    "new_deaths": "death_increase",
    "new_tests": NEW_TESTS,
    "hospitalized": PATIENTS,
}


def national_testing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national daily cases, deaths, tests and hospitalizations, with rolling averages and weekly positivity."""
    sum_exprs = [
        sum_or_zero(measure).alias(name) for name, measure in _NATIONAL_SUMS.items()
    ]
    state_df = read_state_days(spark, data_dir).withColumns(corrected_test_columns())
    national_df = state_df.groupBy("date").agg(
        F.count("*").alias("n_states"), *sum_exprs
    )
    trends_df = national_df.withColumns(
        rolling_average_columns(
            NATIONAL_PANEL,
            {CASES: "new_cases", DEATHS: "new_deaths", TESTS: "new_tests"},
        )
    )
    return trends_df.withColumn("thiswk_pp", safe_divide(CASES.average, TESTS.average))


def state_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's latest case average, the averages one and two weeks earlier, and the trend direction."""

    def case_average_at(weeks_back: int) -> Column:
        return F.max(
            F.when(
                F.datediff("max_date", "date") == weeks_back * WEEK,
                F.col(CASES.average),
            )
        )

    daily_df = read_state_days(spark, data_dir).withColumns(
        state_average_columns(CASES) | {"max_date": STATE.maximum("date")}
    )
    summary_df = daily_df.groupBy("state_abb", "max_date").agg(
        case_average_at(0).alias("avg_now"),
        case_average_at(1).alias("avg_one_week"),
        case_average_at(2).alias("avg_two_weeks"),
    )
    current = F.col("avg_now")
    previous = F.col("avg_one_week")
    direction = (
        F.when(current > previous, "rising")
        .when(current < previous, "falling")
        .when(current == previous, "flat")
    )
    return summary_df.withColumns(
        {
            "change_one_week": relative_change(current, previous),
            "change_two_weeks": relative_change(current, "avg_two_weeks"),
            "direction": direction.otherwise("unknown"),
        }
    )
