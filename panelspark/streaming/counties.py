"""Streaming jobs for the county feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.incremental import revised_rows
from panelspark.operators.panel import WEEK
from panelspark.plans.county.series import COUNTY_PANEL, REPORTED_COLUMNS
from panelspark.plans.trends import CASES, with_trends
from panelspark.sources.keyed_table import KeyedTable
from panelspark.sources.tables import LINE_NO, stream_table
from panelspark.streaming.runner import for_each_batch, upsert_aggregate
from panelspark.workspace import new_folder_path

_LATEST_SCHEMA = """
    state string, county string, date date, line_no bigint, fips string, cases bigint, deaths bigint,
    n_reports bigint, first_date date"""
_TREND_SCHEMA = """
    state string, county string, date date, line_no bigint, cases bigint,
    new_cases bigint, pos_7d_avg double, lstwk_pos_7d_avg double, pos_incr_week double"""

# The previous week's average looks back 13 rows, and its earliest daily increment needs one more.
_TREND_LOOKBACK = 2 * WEEK


def stream_county_latest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain one row per county with its latest totals. A late report for an earlier date never overwrites them."""
    store_dir = store_dir or new_folder_path(spark, "stream_county_latest")
    reports_df = stream_table(spark, data_dir, "county_cases", files_per_batch)
    newest_first = F.struct(-F.unix_date("date"), LINE_NO, "date", *REPORTED_COLUMNS)
    counties_df = reports_df.groupBy(*COUNTY_PANEL.keys).agg(
        F.min(newest_first).alias("latest"),
        F.count("*").alias("n_reports"),
        F.min("date").alias("first_date"),
    )
    table = KeyedTable(
        spark, f"{store_dir}/county_latest", _LATEST_SCHEMA, COUNTY_PANEL.keys
    )
    upsert_aggregate(counties_df.select("*", "latest.*"), table, store_dir)
    return table.read()


def _with_case_trends(days: DataFrame) -> DataFrame:
    return with_trends(
        days.withColumn("new_cases", COUNTY_PANEL.increment("cases")),
        COUNTY_PANEL,
        {CASES: "new_cases"},
    )


def stream_county_trends(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each county's new cases, seven-day average and weekly growth.

    A late report is upserted at its report date, along with the later rows it affects. The stored table is the
    only state: it retains each row's cumulative total and line number so that those rows can be recomputed.
    """
    store_dir = store_dir or new_folder_path(spark, "stream_county_trends")
    table = KeyedTable(
        spark,
        f"{store_dir}/county_trends",
        _TREND_SCHEMA,
        COUNTY_PANEL.row_key,
        dated_by=COUNTY_PANEL.order,
    )

    def upsert_batch(df: DataFrame, batch_id: int) -> None:
        table.commit(
            batch_id,
            revised_rows(
                table,
                batch_id,
                df,
                COUNTY_PANEL,
                F.asc(LINE_NO),
                _with_case_trends,
                _TREND_LOOKBACK,
            ),
        )

    reports_df = stream_table(spark, data_dir, "county_cases", files_per_batch)
    for_each_batch(
        reports_df.select(*COUNTY_PANEL.row_key, LINE_NO, "cases"),
        upsert_batch,
        store_dir,
    )
    return table.read().drop(LINE_NO, "cases")
