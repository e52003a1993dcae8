"""The county feed as panel data, keyed by the feed's own state and county names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.codes import parse_geo_code
from panelspark.functions.labels import indicator
from panelspark.operators.dedupe import to_daily_series
from panelspark.operators.ordering import number_rows
from panelspark.operators.panel import Panel
from panelspark.operators.recency import get_latest_rows, global_max
from panelspark.sources.releases import Release
from panelspark.sources.tables import LINE_NO, read_table
from panelspark.workspace import new_folder_path

COUNTY_PANEL = Panel(["state", "county"])
REPORTED_COLUMNS = ["fips", "cases", "deaths"]


def with_daily_counts(reports: DataFrame, panel: Panel = COUNTY_PANEL) -> DataFrame:
    """Add the previous row's cumulative totals, and the new cases and deaths since that row."""
    return reports.withColumns(
        {
            "cases_prior": panel.lag("cases"),
            "new_cases": panel.increment("cases"),
            "deaths_prior": panel.lag("deaths"),
            "new_deaths": panel.increment("deaths"),
        }
    )


def read_county_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per county and day, with cumulative totals, daily counts and the ``code`` parsed from ``fips``."""
    daily_df = to_daily_series(
        read_table(spark, data_dir, "county_cases"), COUNTY_PANEL, LINE_NO
    )
    return with_daily_counts(daily_df).withColumn("code", parse_geo_code("fips"))


def county_daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each county's new cases and deaths from its cumulative totals. Downward revisions stay negative."""
    return read_county_days(spark, data_dir).select(
        *COUNTY_PANEL.row_key,
        "cases",
        "cases_prior",
        "new_cases",
        "deaths",
        "deaths_prior",
        "new_deaths",
    )


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the first row per county and day, with the number of reports and distinct versions."""
    feed_df = read_table(spark, data_dir, "county_cases")
    versions_df = feed_df.groupBy(*COUNTY_PANEL.row_key, *REPORTED_COLUMNS).agg(
        F.min(LINE_NO).alias(LINE_NO), F.count("*").alias("copies")
    )
    deduped_df = versions_df.groupBy(*COUNTY_PANEL.row_key).agg(
        F.min(F.struct(LINE_NO, *REPORTED_COLUMNS)).alias("first"),
        F.sum("copies").alias("n_reports"),
        F.count("*").alias("n_versions"),
    )
    return deduped_df.select(
        *COUNTY_PANEL.row_key, "first.*", "n_reports", "n_versions"
    )


def county_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports on each county's latest date, with the days it lags behind the feed's latest date."""
    feed_df = read_table(spark, data_dir, "county_cases")
    latest_df = get_latest_rows(feed_df, COUNTY_PANEL.keys).withColumn(
        "max_date", global_max(feed_df)
    )
    return latest_df.select(
        LINE_NO,
        *COUNTY_PANEL.row_key,
        *REPORTED_COLUMNS,
        "max_date",
        F.datediff("max_date", "date").alias("days_behind"),
        indicator(F.col("date") == F.col("max_date")).alias("max_date_ind"),
    )


def county_sorted_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full feed as the CSV table ``county_feed``, sorted by state, FIPS code, county and date.

    Reading the part files in name order yields the rows in ``sort_position`` order.
    """
    sort_cols = ["state", F.col("fips").asc_nulls_last(), "county", "date", LINE_NO]
    numbered_df = number_rows(
        read_table(spark, data_dir, "county_cases"), sort_cols, "sort_position"
    )
    export_df = numbered_df.select(
        LINE_NO, "sort_position", "state", "fips", "county", "date", "cases", "deaths"
    )
    with Release(
        spark, output_dir or new_folder_path(spark, "county_sorted_export")
    ) as release:
        release.write("county_feed", export_df)
    return export_df
