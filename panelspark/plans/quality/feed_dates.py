"""Date format and freshness checks for the state feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.dates import COMPACT, parse_date, weekday_name
from panelspark.operators.dedupe import first_per_key
from panelspark.operators.joins import union_by_name
from panelspark.plans.federal import feeds
from panelspark.sources.tables import LINE_NO, read_table

_FEED_DATE_FORMATS = {"tracking": ("date", (COMPACT,)), **feeds.FEED_DATE_FORMATS}


def parse_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed's distinct date strings. A null date means that rows with that string get dropped."""
    parsed_dfs = []
    for feed, (column, formats) in _FEED_DATE_FORMATS.items():
        raw_dates = read_table(spark, data_dir, feed).select(column).dropna()
        value_counts = raw_dates.groupBy(column).agg(F.count("*").alias("n_rows"))
        date_text = F.col(column).cast("string")
        parsed_dfs.append(
            value_counts.select(
                F.lit(feed).alias("feed"),
                date_text.alias("date_text"),
                parse_date(date_text, *formats).alias("date"),
                "n_rows",
            )
        )
    return union_by_name(*parsed_dfs).select(
        "feed",
        "date_text",
        "date",
        weekday_name("date").alias("weekday"),
        F.unix_date("date").alias("epoch_day"),
        "n_rows",
    )


def state_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's latest non-null value per federal feed, its date, and how many days it lags the feed."""

    def select_measure(feed: str, reports: DataFrame, measure: str) -> DataFrame:
        return reports.select(
            F.lit(feed).alias("feed"),
            "state",
            "date",
            LINE_NO,
            F.col(measure).alias("value"),
        )

    lab_results = feeds.parse_test_dates(read_table(spark, data_dir, "lab_tests"))
    hospital_history = feeds.parse_history_dates(
        read_table(spark, data_dir, "hospital_history")
    )
    reports = union_by_name(
        select_measure(
            "case_death",
            feeds.parse_case_dates(read_table(spark, data_dir, "case_death")),
            "new_case",
        ),
        select_measure(
            "lab_tests",
            lab_results.where(F.col("overall_outcome") == feeds.POSITIVE),
            "new_results_reported",
        ),
        select_measure("hospital_history", hospital_history, feeds.HOSPITALIZED),
    )
    reported_date = F.when(F.col("value").isNotNull(), F.col("date"))
    latest_by_state = (
        first_per_key(reports, ["feed", "state", "date"], LINE_NO)
        .groupBy("feed", "state")
        .agg(
            F.max(reported_date).alias("last_date"),
            F.max_by("value", reported_date).alias("last_value"),
        )
    )
    # Safe to broadcast: one row for each of the three feeds.
    latest_by_feed = latest_by_state.groupBy("feed").agg(
        F.max("last_date").alias("feed_date")
    )
    return latest_by_state.join(F.broadcast(latest_by_feed), "feed").select(
        *latest_by_state.columns,
        F.datediff("feed_date", "last_date").alias("days_behind"),
    )
