"""Date parsing for the federal feeds, shared by batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.dates import (
    ALL_DATE_FORMATS,
    MONTH_DAY_YEAR,
    YEAR_MONTH_DAY,
    parse_date,
)
from panelspark.operators.panel import Panel
from panelspark.operators.recency import global_max
from panelspark.operators.steps import drop_null_rows
from panelspark.sources.tables import ADMISSIONS, BEDS, ICU_PATIENTS

STATE = Panel(["state"])

# Each feed's date column and its accepted date formats.
FEED_DATE_FORMATS = {
    "lab_tests": ("date", ALL_DATE_FORMATS),
    "case_death": ("submission_date", (MONTH_DAY_YEAR,)),
    "hospital_history": ("date", (YEAR_MONTH_DAY,)),
    "hospital_daily": ("reporting_cutoff_start", (YEAR_MONTH_DAY,)),
}

# Days from the start of a provisional hospital row's reporting period to its report date.
CUTOFF_DAYS = 4

HOSPITALIZED = "currently_hospitalized"
HOSPITAL_MEASURES = [HOSPITALIZED, *ADMISSIONS, ICU_PATIENTS]

POSITIVE, NEGATIVE = "Positive", "Negative"
OUTCOMES = (POSITIVE, NEGATIVE, "Inconclusive")


def parse_feed_date(feed_name: str) -> Column:
    date_col, date_formats = FEED_DATE_FORMATS[feed_name]
    return parse_date(date_col, *date_formats)


def _with_valid_date(feed_df: DataFrame, feed_name: str) -> DataFrame:
    return drop_null_rows(
        feed_df.withColumn("date", parse_feed_date(feed_name)), "date"
    )


def latest_feed_date(feed_df: DataFrame, feed_name: str) -> Column:
    """Return the feed's latest valid date, or null if there is none. Each distinct date string is parsed only once."""
    date_col, _ = FEED_DATE_FORMATS[feed_name]
    return global_max(feed_df.select(date_col).distinct(), parse_feed_date(feed_name))


def parse_case_dates(case_death_df: DataFrame) -> DataFrame:
    """Parse ``date`` for case and death reports, dropping rows with an invalid date."""
    return _with_valid_date(case_death_df, "case_death").drop("submission_date")


def parse_test_dates(lab_tests_df: DataFrame) -> DataFrame:
    """Parse ``date`` for test results, dropping rows with an invalid date."""
    return _with_valid_date(lab_tests_df, "lab_tests")


def parse_history_dates(hospital_history_df: DataFrame) -> DataFrame:
    """Parse ``date`` for finalized hospital reports, dropping rows with an invalid date."""
    return _with_valid_date(hospital_history_df, "hospital_history").withColumnRenamed(
        BEDS, HOSPITALIZED
    )


def with_download_report_date(hospital_daily_df: DataFrame) -> DataFrame:
    """Add the report ``date`` to every provisional hospital row, using null where it can't be parsed."""
    report_date = F.date_add(parse_feed_date("hospital_daily"), CUTOFF_DAYS)
    return hospital_daily_df.withColumn("date", report_date).withColumnRenamed(
        BEDS, HOSPITALIZED
    )


def parse_download_dates(hospital_daily_df: DataFrame) -> DataFrame:
    """Add the report ``date`` to provisional hospital rows, dropping rows with an invalid date."""
    return drop_null_rows(with_download_report_date(hospital_daily_df), "date")
