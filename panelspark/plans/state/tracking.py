"""Tracking feed trends: cases, deaths, tests and hospitalizations per state and day.

Metrics are defined as column groups. Each group depends on the daily counts, their rolling averages, or the
weekly metrics derived from those. Each job here returns one group. The state table adds all groups at the
same dependency level together, so it needs only three passes over each series.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.dates import date_from_digits
from panelspark.functions.labels import indicator
from panelspark.functions.numbers import safe_divide, relative_change_or_zero
from panelspark.functions.patches import Patch, patch_by_key
from panelspark.operators.dedupe import to_daily_series
from panelspark.operators.panel import WEEK, Panel
from panelspark.operators.recency import date_anchor_columns, global_max
from panelspark.operators.steps import drop_null_rows
from panelspark.plans.trends import (
    CASES,
    DEATHS,
    TESTS,
    Columns,
    Trend,
    rolling_average_columns,
    weekly_growth_columns,
)
from panelspark.sources.tables import LINE_NO, TRACKING_MEASURES, read_table

STATE = Panel(["state_abb"])

NEW_TESTS = "total_test_results_increase"
PATIENTS = "hospitalized_currently"
DAILY_COUNTS = {CASES: "positive_increase", DEATHS: "death_increase", TESTS: NEW_TESTS}

# Two known bad daily test counts, each of which would distort a week of rolling averages.
TEST_COUNT_CORRECTIONS = [
    Patch({"state_abb": "MN", "date": datetime.date(2020, 7, 31)}, 0),
    Patch({"state_abb": "NC", "date": datetime.date(2020, 8, 12)}, 0),
]

# Hospital charts compare the latest date with the date this many days earlier.
COVERAGE_DAYS = 30


def parse_report_dates(feed_df: DataFrame) -> DataFrame:
    """Parse dates, drop rows without a valid date and rename ``state`` to ``state_abb``. Duplicates are kept."""
    parsed_df = feed_df.withColumnRenamed("state", "state_abb").withColumn(
        "date", date_from_digits("date")
    )
    return drop_null_rows(parsed_df, "date")


def read_state_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tracking feed, deduplicated to the first report per state and day."""
    daily_df = to_daily_series(
        parse_report_dates(read_table(spark, data_dir, "tracking")), STATE, LINE_NO
    )
    return daily_df.select(*STATE.row_key, "fips", *TRACKING_MEASURES)


def latest_tracked_date(spark: SparkSession, data_dir: str) -> Column:
    """Return the latest valid date in the feed across all states."""
    return global_max(
        read_table(spark, data_dir, "tracking").select("date").distinct(),
        date_from_digits("date"),
    )


def corrected_test_columns() -> Columns:
    """Return the daily test count with corrections applied."""
    return {NEW_TESTS: patch_by_key(NEW_TESTS, TEST_COUNT_CORRECTIONS)}


def daily_positivity_columns() -> Columns:
    """Return the daily positivity rate. Add it before or with the corrections so that it uses the reported counts."""
    return {"pct_positive": safe_divide("positive_increase", NEW_TESTS)}


def state_average_columns(*trends: Trend, strict: bool = False) -> Columns:
    """Derive seven-day averages for the given trends from the daily counts."""
    return rolling_average_columns(
        STATE, {trend: DAILY_COUNTS[trend] for trend in trends}, strict
    )


def confirmed_case_change_columns() -> Columns:
    """Derive daily new lab-confirmed cases from the counts, since the feed only provides a cumulative total."""
    return {"positive_cases_viral_increase": STATE.difference("positive_cases_viral")}


def hospital_change_columns() -> Columns:
    """Derive the rolling average, daily changes and one-week lag of hospitalizations from the daily counts."""
    return {
        "hosp_7d_avg": STATE.moving_mean(PATIENTS),
        "change_hosp": STATE.difference(PATIENTS),
        "change_icu": STATE.difference("in_icu_cumulative"),
        "lag7_hosp": STATE.lag(PATIENTS, WEEK),
    }


def hospital_coverage_columns(latest_date: Column) -> Columns:
    """Derive a score from the daily counts: one point each for having patients on ``latest_date`` and a month earlier.

    The score is null if the state has a row for either date with a null hospitalization count.
    """
    has_patients = indicator(F.col(PATIENTS) > 0, 1, 0)
    today_flag, month_ago_flag = (
        F.when(F.datediff(latest_date, "date") == days_ago, has_patients).otherwise(0)
        for days_ago in (0, COVERAGE_DAYS)
    )
    all_non_null = (
        STATE.over_series(F.count(today_flag + month_ago_flag)) == STATE.length()
    )
    return {
        "hosp_flag_date": has_patients,
        "today_hosp_flag": today_flag,
        "month_hosp_flag": month_ago_flag,
        "hosp_include": F.when(
            all_non_null, STATE.over_series(F.sum(today_flag + month_ago_flag))
        ).cast("int"),
    }


def weekly_positivity_columns() -> Columns:
    """Derive weekly positivity from the averages, along with the daily rate minus the previous week's rate.

    Weekly totals are seven times the averages, so they are extrapolated for the first six rows of a series.
    """
    weekly_positives = F.col(CASES.average) * WEEK
    weekly_tests = F.col(TESTS.average) * WEEK
    this_week_rate = safe_divide(weekly_positives, weekly_tests)
    last_week_rate = STATE.lag(this_week_rate, WEEK)
    return {
        "totalpos_7d": weekly_positives,
        "totaltests_7d": weekly_tests,
        "thiswk_pp": this_week_rate,
        "lstwk_pp": last_week_rate,
        "pp_incr_week": F.col("pct_positive") - last_week_rate,
    }


def peak_columns() -> Columns:
    """Derive case and death peaks, days since each peak and the relative decline in deaths from the averages."""
    max_deaths = STATE.maximum(DEATHS.average)
    case_peak_date = STATE.peak_date(CASES.average)
    death_peak_date = STATE.peak_date(DEATHS.average)
    return {
        "max_pos": STATE.maximum(CASES.average),
        "max_deaths": max_deaths,
        "max_pos_date": case_peak_date,
        "max_death_date": death_peak_date,
        "days_since_peak_pos": F.datediff("date", case_peak_date),
        "days_since_peak_death": F.datediff("date", death_peak_date),
        "perc_decl_fr_death_peak": safe_divide(
            max_deaths - F.col(DEATHS.average), max_deaths
        ),
    }


def latest_case_growth_columns() -> Columns:
    """Return each state's latest case growth on all of its rows. Requires the weekly metrics."""
    return {"latest_pos_incr": STATE.latest(CASES.growth)}


def latest_positivity_change_columns() -> Columns:
    """Return each state's latest positivity change on all of its rows. Requires the weekly metrics."""
    return {"latest_pp_incr": STATE.latest("pp_incr_week")}


def latest_hospital_growth_columns() -> Columns:
    """Return each state's latest hospitalization growth (0 if unknown) on all of its rows. Requires the weekly metrics."""
    return {
        "hosp_incr_week": STATE.latest(relative_change_or_zero(PATIENTS, "lag7_hosp"))
    }


def tracking_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed with seven-day averages and week-over-week growth of cases, deaths and tests."""
    return (
        read_state_days(spark, data_dir)
        .withColumns(corrected_test_columns())
        .withColumns(
            confirmed_case_change_columns() | state_average_columns(*DAILY_COUNTS)
        )
        .withColumns(weekly_growth_columns(STATE, DAILY_COUNTS))
        .withColumns(latest_case_growth_columns())
    )


def tracking_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and weekly test positivity per state, and the change from the previous week."""
    weekly_cols = weekly_positivity_columns()
    return (
        read_state_days(spark, data_dir)
        .withColumns(daily_positivity_columns() | corrected_test_columns())
        .withColumns(state_average_columns(CASES, TESTS))
        .withColumns(weekly_cols)
        .select(*STATE.row_key, "pct_positive", *weekly_cols)
        .withColumns(latest_positivity_change_columns())
    )


def tracking_hospital_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling average, daily change and latest weekly growth of hospitalizations per state."""
    change_cols = hospital_change_columns()
    growth_cols = latest_hospital_growth_columns()
    daily_df = (
        read_state_days(spark, data_dir)
        .withColumns(change_cols)
        .withColumns(growth_cols)
    )
    return daily_df.select(*STATE.row_key, *change_cols, *growth_cols)


def state_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each state's peak case and death averages, and compare each day with those peaks."""
    daily_df = read_state_days(spark, data_dir).withColumns(
        state_average_columns(CASES, DEATHS)
    )
    return daily_df.select(*STATE.row_key, CASES.average, DEATHS.average).withColumns(
        peak_columns()
    )


def state_date_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each state's latest date, the dates one and two weeks earlier, and dates on the same weekday."""
    return (
        read_state_days(spark, data_dir)
        .select(*STATE.row_key)
        .withColumns(date_anchor_columns(STATE.maximum("date")))
    )


def state_hospital_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify states with hospital data on both the latest date and a month earlier, so charts can exclude the rest."""
    daily_df = read_state_days(spark, data_dir).withColumn(
        "latest_date", latest_tracked_date(spark, data_dir)
    )
    coverage_cols = hospital_coverage_columns(F.col("latest_date"))
    return daily_df.withColumns(coverage_cols).select(*STATE.row_key, *coverage_cols)
