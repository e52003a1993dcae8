"""The federal testing panel and the case and death panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numbers import safe_divide, row_total, sum_or_zero
from panelspark.operators.quality import log_distinct_counts
from panelspark.operators.recency import get_complete_dates, global_max
from panelspark.operators.reshape import pivot_wider
from panelspark.plans.federal.feeds import (
    OUTCOMES,
    STATE,
    parse_feed_date,
    parse_test_dates,
    latest_feed_date,
)
from panelspark.sources.tables import LINE_NO, read_table
from panelspark.workspace import stage_with_metrics

# Minimum number of reporting states for a date to count as complete.
MIN_STATES = 5

_CASE_COUNTS = ["tot_cases", "tot_death", "new_case", "new_death"]
_TEST_MEASURES = {
    "new_tests": "new_results_reported",
    "total_tests": "total_results_reported",
}


def with_test_averages(daily_df: DataFrame) -> DataFrame:
    """Add or recompute the seven-day averages of all tests and of positive tests."""
    return daily_df.withColumns(
        {
            "new_tests_7d_avg": STATE.moving_mean("new_tests"),
            "new_pos_tests_7d_avg": STATE.moving_mean("new_tests_positive"),
        }
    )


def pivot_test_results(lab_tests_df: DataFrame) -> DataFrame:
    """Pivot test results by outcome to one row per state and date. ``new_tests`` excludes inconclusive results."""
    pivoted_df = pivot_wider(
        parse_test_dates(lab_tests_df),
        STATE.row_key,
        "overall_outcome",
        OUTCOMES,
        _TEST_MEASURES,
        LINE_NO,
    )
    daily_df = pivoted_df.withColumn(
        "new_tests", row_total("new_tests_negative", "new_tests_positive")
    )
    return with_test_averages(daily_df).withColumns(
        {
            "pct_pos": safe_divide("new_tests_positive", "new_tests"),
            "last_report_date": STATE.maximum("date"),
            "test_date": latest_feed_date(lab_tests_df, "lab_tests"),
        }
    )


def deduplicate_case_reports(case_death_df: DataFrame) -> tuple[DataFrame, Row]:
    """Return the first report per state and valid date, staged, along with uniqueness metrics for the raw keys."""
    first_report_exprs = [
        F.min(LINE_NO).alias(LINE_NO),
        *(F.min_by(col_name, LINE_NO).alias(col_name) for col_name in _CASE_COUNTS),
    ]
    by_raw_key_df = case_death_df.groupBy("state", "submission_date").agg(
        *first_report_exprs, F.count("*").alias("n_rows")
    )
    by_parsed_key = by_raw_key_df.groupBy(
        "state", parse_feed_date("case_death").alias("date")
    )
    deduplicated_df, metrics = stage_with_metrics(
        by_parsed_key.agg(
            *first_report_exprs,
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_spellings"),
        ),
        "case_reports",
        n_reports=sum_or_zero("n_rows"),
        n_spellings=sum_or_zero("n_spellings"),
        n_dated=sum_or_zero(F.when(F.isnotnull("date"), F.col("n_rows"))),
        n_days=F.count("date"),
    )
    log_distinct_counts("federal case feed keys", metrics.n_dated, metrics.n_days)
    raw_key_metrics = log_distinct_counts(
        "federal case keys as spelt", metrics.n_reports, metrics.n_spellings
    )
    return (
        deduplicated_df.where(F.isnotnull("date")).select(
            *STATE.row_key, *_CASE_COUNTS
        ),
        raw_key_metrics,
    )


def smooth_cases(daily_df: DataFrame, min_states: int = MIN_STATES) -> DataFrame:
    """Add seven-day averages, then drop dates with too few reporting states. Dropped dates still count in the averages."""
    smoothed_df = daily_df.withColumns(
        {
            "new_case_7d_avg": STATE.moving_mean("new_case"),
            "new_death_7d_avg": STATE.moving_mean("new_death"),
        }
    )
    # Small enough to broadcast: one row per date, regardless of the number of states.
    complete_dates_df = get_complete_dates(daily_df, STATE, min_states, "n_states")
    filtered_df = smoothed_df.join(F.broadcast(complete_dates_df), "date")
    return filtered_df.select(
        *smoothed_df.columns,
        "n_states",
        global_max(complete_dates_df).alias("case_death_date"),
    )


def testing_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test results pivoted by outcome, with daily tests, positivity and seven-day averages."""
    return pivot_test_results(read_table(spark, data_dir, "lab_tests"))


def case_death_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smoothed federal cases and deaths per state, excluding dates with too few reporting states."""
    daily_df, _ = deduplicate_case_reports(read_table(spark, data_dir, "case_death"))
    return smooth_cases(daily_df)
