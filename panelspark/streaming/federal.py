"""Streaming jobs for the federal case, testing and hospital history feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.dates import week_start
from panelspark.functions.numbers import safe_divide, row_total, sum_or_zero
from panelspark.operators.dedupe import top_k_per_key
from panelspark.operators.joins import union_by_name
from panelspark.operators.panel import WEEK
from panelspark.plans.federal import feeds
from panelspark.plans.federal.feeds import HOSPITALIZED, NEGATIVE, POSITIVE, STATE
from panelspark.plans.federal.panels import MIN_STATES
from panelspark.sources.keyed_table import KeyedTable
from panelspark.sources.tables import LINE_NO, counts_schema, stream_table
from panelspark.streaming.runner import deduplicate_and_summarise, upsert_aggregate
from panelspark.workspace import new_folder_path

_NEW_COUNTS = ["new_case", "new_death"]
_CASE_REPORT_SCHEMA = f"state string, date date, {counts_schema(LINE_NO, *_NEW_COUNTS)}"
_DATE_SCHEMA = f"date date, n_states bigint, is_complete boolean, {counts_schema('completed_by_line', *_NEW_COUNTS)}"
_MERGED_SCHEMA = f"""
    state string, date date, {counts_schema(*_NEW_COUNTS, "new_tests_positive", "new_tests", HOSPITALIZED)}"""
_WEEK_SCHEMA = "state string, week_start date, n_days bigint, positives bigint, tests bigint, positivity double"


def _first_value(measure: str, condition: Column) -> Column:
    """Return an aggregate for ``measure`` from the row with the lowest line number that matches ``condition``."""
    return F.min_by(measure, F.when(condition, F.col(LINE_NO)))


def _compute_date_completeness(first_reports: DataFrame) -> DataFrame:
    daily_totals = first_reports.groupBy("date").agg(
        F.count("*").alias("n_states"),
        (F.count("*") >= MIN_STATES).alias("is_complete"),
        *(sum_or_zero(col_name).alias(col_name) for col_name in _NEW_COUNTS),
    )
    earliest_reports = top_k_per_key(
        first_reports, ["date"], [LINE_NO], MIN_STATES, "arrival"
    )
    threshold_rows = earliest_reports.where(F.col("arrival") == MIN_STATES)
    return daily_totals.join(
        threshold_rows.select("date", F.col(LINE_NO).alias("completed_by_line")),
        "date",
        "left",
    )


def stream_complete_dates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the case feed and mark a date complete once five states have reported it. Duplicates are ignored."""
    store_dir = store_dir or new_folder_path(spark, "stream_complete_dates")
    dedup_table = KeyedTable(
        spark, f"{store_dir}/first_reports", _CASE_REPORT_SCHEMA, STATE.row_key
    )
    dates_table = KeyedTable(spark, f"{store_dir}/dates", _DATE_SCHEMA, ["date"])
    reports = feeds.parse_case_dates(
        stream_table(spark, data_dir, "case_death", files_per_batch)
    )
    deduplicate_and_summarise(
        reports,
        [LINE_NO],
        dedup_table,
        _compute_date_completeness,
        dates_table,
        store_dir,
    )
    return dates_table.read()


def stream_federal_merge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally merge case reports with test and hospital counts by state and date, in any arrival order.

    A stream-stream outer join requires a watermark and would drop late matches. The feeds are unioned
    and aggregated instead, which keeps one small state store row per state and date.
    """
    store_dir = store_dir or new_folder_path(spark, "stream_federal_merge")
    cases = feeds.parse_case_dates(
        stream_table(spark, data_dir, "case_death", files_per_batch)
    )
    tests = feeds.parse_test_dates(
        stream_table(spark, data_dir, "lab_tests", files_per_batch)
    )
    hospitals = feeds.parse_history_dates(
        stream_table(spark, data_dir, "hospital_history", files_per_batch)
    )
    reports = union_by_name(
        cases.withColumn("is_case", F.lit(True)),
        tests,
        hospitals.withColumn("is_hospital", F.lit(True)),
    )

    positive, negative = (
        _first_value("new_results_reported", F.col("overall_outcome") == outcome)
        for outcome in (POSITIVE, NEGATIVE)
    )
    merged = reports.groupBy(*STATE.row_key).agg(
        F.bool_or("is_case").alias("has_case_report"),
        *(
            _first_value(col_name, F.col("is_case")).alias(col_name)
            for col_name in _NEW_COUNTS
        ),
        positive.alias("new_tests_positive"),
        row_total(positive, negative).alias("new_tests"),
        _first_value(HOSPITALIZED, F.col("is_hospital")).alias(HOSPITALIZED),
    )
    table = KeyedTable(spark, f"{store_dir}/merged_days", _MERGED_SCHEMA, STATE.row_key)
    upsert_aggregate(merged.where("has_case_report"), table, store_dir)
    return table.read()


def stream_weekly_positivity(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally compute the test positivity rate per state and calendar week.

    The state store holds the first report for each day and outcome, at most fourteen per group, so an earlier
    report that arrives late replaces the one already counted.
    """
    store_dir = store_dir or new_folder_path(spark, "stream_weekly_positivity")
    outcome = F.col("overall_outcome")
    weekday = F.col("weekday")
    results = feeds.parse_test_dates(
        stream_table(spark, data_dir, "lab_tests", files_per_batch)
    )
    conclusive_results = results.where(outcome.isin(POSITIVE, NEGATIVE)).withColumns(
        {"week_start": week_start("date"), "weekday": F.weekday("date")}
    )

    def sum_weekly_results(label: str) -> Column:
        counts = (
            _first_value("new_results_reported", (weekday == day) & (outcome == label))
            for day in range(WEEK)
        )
        return row_total(*(F.coalesce(count, F.lit(0)) for count in counts))

    positives = sum_weekly_results(POSITIVE)
    weekly_totals = conclusive_results.groupBy("state", "week_start").agg(
        row_total(
            *(F.bool_or(weekday == day).cast("long") for day in range(WEEK))
        ).alias("n_days"),
        positives.alias("positives"),
        (positives + sum_weekly_results(NEGATIVE)).alias("tests"),
    )
    table = KeyedTable(
        spark, f"{store_dir}/weeks", _WEEK_SCHEMA, ["state", "week_start"]
    )
    upsert_aggregate(
        weekly_totals.withColumn("positivity", safe_divide("positives", "tests")),
        table,
        store_dir,
    )
    return table.read()
