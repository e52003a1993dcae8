"""Hospitalization data: finalized history, extended with provisional daily downloads.

The history lags by a week or more. The daily file is current but is overwritten by its publisher, so
each download is saved as a snapshot, and the snapshots cover the days after the last history date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numbers import safe_divide, row_total, sum_or_zero
from panelspark.operators.dedupe import first_per_key
from panelspark.operators.joins import align_panels, union_by_name
from panelspark.operators.recency import filter_after_watermark, filter_trailing_days
from panelspark.operators.steps import drop_null_rows
from panelspark.plans.federal.feeds import (
    HOSPITAL_MEASURES,
    HOSPITALIZED,
    STATE,
    parse_download_dates,
    parse_history_dates,
    with_download_report_date,
    latest_feed_date,
)
from panelspark.sources.snapshots import (
    SNAPSHOT_DATE,
    assign_snapshot_dates,
    read_snapshots,
    save_snapshots,
)
from panelspark.sources.tables import ADMISSIONS, LINE_NO, counts_schema, read_table
from panelspark.workspace import new_folder_path

_SNAPSHOT_SCHEMA = f"""
    line_no bigint, state string, date date, reporting_cutoff_start string, {counts_schema(*HOSPITAL_MEASURES)}"""

# Lookback for the totals a run logs, in days before the latest provisional date.
RECENT_DAYS = 5


def resolve_download_snapshots(hospital_daily_df: DataFrame) -> DataFrame:
    """Assign each row a ``snapshot_date``, dropping downloads that are superseded by a later one."""
    return assign_snapshot_dates(
        with_download_report_date(hospital_daily_df), "downloaded_at"
    ).drop("downloaded_at")


def save_and_reload_snapshots(
    hospital_daily_df: DataFrame, store_dir: str
) -> DataFrame:
    """Save the downloads as snapshots and return all stored snapshots, including those from earlier runs."""
    snapshots_path = f"{store_dir}/hospital_snapshots"
    save_snapshots(resolve_download_snapshots(hospital_daily_df), snapshots_path)
    return read_snapshots(
        hospital_daily_df.sparkSession, snapshots_path, _SNAPSHOT_SCHEMA
    )


def deduplicate_history(history_df: DataFrame) -> DataFrame:
    """Keep the first history report for each state and date, dropping rows with an invalid date."""
    return first_per_key(parse_history_dates(history_df), STATE.row_key, LINE_NO).drop(
        LINE_NO
    )


def deduplicate_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Keep the report from the earliest snapshot for each state and date."""
    return first_per_key(snapshots_df, STATE.row_key, SNAPSHOT_DATE, LINE_NO)


def get_provisional_rows(snapshots_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return the snapshot rows after the latest history date across all states, flagged as provisional."""
    watermark = latest_feed_date(history_df, "hospital_history")
    # A snapshot is dated by its latest row, so snapshots at or before the watermark can be skipped entirely.
    recent_df = drop_null_rows(
        filter_after_watermark(snapshots_df, watermark, SNAPSHOT_DATE), "date"
    )
    return filter_after_watermark(recent_df, watermark).withColumn(
        "provisional", F.lit("Yes")
    )


def extend_history(history_df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Append provisional rows to the finalized history, returning one row per state and date.

    Dates after the history use the earliest available snapshot. Admissions are summed for finalized rows only.
    """
    finalized_df = deduplicate_history(history_df).withColumn(
        "new_admit", row_total(*ADMISSIONS)
    )
    return union_by_name(
        finalized_df,
        deduplicate_snapshots(get_provisional_rows(snapshots_df, history_df)),
    ).select(
        *STATE.row_key,
        *HOSPITAL_MEASURES,
        "new_admit",
        "reporting_cutoff_start",
        "provisional",
        STATE.difference(HOSPITALIZED).alias("hosp_change"),
    )


def compute_national_totals(
    provisional_df: DataFrame, days: int = RECENT_DAYS
) -> DataFrame:
    """Sum hospitalizations by date for the most recent days. ``n_rows > n_states`` means the sum includes duplicates."""
    totals_df = provisional_df.groupBy("date").agg(
        sum_or_zero(HOSPITALIZED).alias(HOSPITALIZED),
        F.count("*").alias("n_rows"),
        F.count_distinct("state").alias("n_states"),
    )
    return filter_trailing_days(totals_df, days)


def hospital_snapshot_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Save each hospital download under its latest date and return all stored rows, with empty strings as null."""
    store_dir = store_dir or new_folder_path(spark, "hospital_snapshot_store")
    snapshots_df = save_and_reload_snapshots(
        read_table(spark, data_dir, "hospital_daily"), store_dir
    )
    result_df = snapshots_df.select(
        LINE_NO,
        SNAPSHOT_DATE,
        *STATE.row_key,
        "reporting_cutoff_start",
        *HOSPITAL_MEASURES,
    )
    return result_df.replace("", None)


def hospital_panel(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Save the downloads, then extend the finalized history with all snapshots and add the daily change."""
    store_dir = store_dir or new_folder_path(spark, "hospital_panel")
    snapshots_df = save_and_reload_snapshots(
        read_table(spark, data_dir, "hospital_daily"), store_dir
    )
    return extend_history(read_table(spark, data_dir, "hospital_history"), snapshots_df)


def recent_hospital_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national hospital totals for the last six provisional days, as a sanity check on the downloads."""
    history_df = read_table(spark, data_dir, "hospital_history")
    snapshots_df = resolve_download_snapshots(
        read_table(spark, data_dir, "hospital_daily")
    )
    return compute_national_totals(get_provisional_rows(snapshots_df, history_df))


def provisional_vs_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-state revision statistics between the first provisional bed counts and the finalized counts."""
    downloads_df = parse_download_dates(read_table(spark, data_dir, "hospital_daily"))
    first_reports_df = first_per_key(
        downloads_df, STATE.row_key, "downloaded_at", LINE_NO
    )
    finalized_df = deduplicate_history(read_table(spark, data_dir, "hospital_history"))
    joined_df = align_panels(
        first_reports_df.select(*STATE.row_key, F.col(HOSPITALIZED).alias("first")),
        finalized_df.select(*STATE.row_key, F.col(HOSPITALIZED).alias("settled")),
        on=STATE.row_key,
        how="inner",
    ).dropna()

    provisional_error = F.col("first") - F.col("settled")
    return joined_df.groupBy("state").agg(
        F.count("*").alias("n_pairs"),
        F.count_if(provisional_error != 0).alias("n_revised"),
        F.avg(F.abs(provisional_error)).alias("mean_abs_revision"),
        safe_divide(F.sum(provisional_error), F.sum("settled")).alias("relative_bias"),
    )
