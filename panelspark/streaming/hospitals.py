"""Streaming jobs for the provisional hospital downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numbers import sum_or_zero
from panelspark.operators.recency import filter_after_watermark
from panelspark.plans.federal.feeds import (
    HOSPITAL_MEASURES,
    HOSPITALIZED,
    STATE,
    parse_download_dates,
    parse_history_dates,
)
from panelspark.sources.keyed_table import KeyedTable
from panelspark.sources.tables import (
    ICU_PATIENTS,
    LINE_NO,
    counts_schema,
    read_table,
    stream_table,
)
from panelspark.streaming.runner import (
    catch_up,
    first_reports,
    deduplicate_and_summarise,
    upsert_aggregate,
)
from panelspark.workspace import new_folder_path

_DOWNLOAD_ORDER = ["downloaded_at", LINE_NO]
_FIRST_REPORT_SCHEMA = f"""
    state string, date date, line_no bigint, downloaded_at timestamp_ntz, {counts_schema(*HOSPITAL_MEASURES)}"""
_TOTALS_SCHEMA = f"date date, {counts_schema('n_states', 'n_reporting', HOSPITALIZED, 'icu_patients')}"


def _open_first_reports_table(spark: SparkSession, store_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{store_dir}/first_reports", _FIRST_REPORT_SCHEMA, STATE.row_key
    )


def stream_provisional_rows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append downloaded rows dated after the settled history, flagged as provisional.

    The history's high-water mark is recomputed on every run. Stored rows that it now covers are not returned.
    """
    store_dir = store_dir or new_folder_path(spark, "stream_provisional_rows")
    history = parse_history_dates(read_table(spark, data_dir, "hospital_history"))
    history_end_date = F.lit(history.agg(F.max("date")).first()[0]).cast("date")

    downloads = parse_download_dates(
        stream_table(spark, data_dir, "hospital_daily", files_per_batch)
    )
    provisional = filter_after_watermark(downloads, history_end_date).select(
        LINE_NO,
        "downloaded_at",
        *STATE.row_key,
        *HOSPITAL_MEASURES,
        F.lit("Yes").alias("provisional"),
    )
    output_path = f"{store_dir}/provisional_rows"
    catch_up(
        provisional.writeStream.format("parquet").option("path", output_path), store_dir
    )
    return filter_after_watermark(
        spark.read.schema(provisional.schema).parquet(output_path), history_end_date
    )


def stream_first_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate hospital reports across downloads and runs, keeping the first per state and date."""
    store_dir = store_dir or new_folder_path(spark, "stream_first_report")
    table = _open_first_reports_table(spark, store_dir)
    downloads = parse_download_dates(
        stream_table(spark, data_dir, "hospital_daily", files_per_batch)
    )
    upsert_aggregate(first_reports(downloads, table, _DOWNLOAD_ORDER), table, store_dir)
    return table.read()


def _compute_daily_totals(first_reports: DataFrame) -> DataFrame:
    return first_reports.groupBy("date").agg(
        F.count("*").alias("n_states"),
        F.count(HOSPITALIZED).alias("n_reporting"),
        sum_or_zero(HOSPITALIZED).alias(HOSPITALIZED),
        sum_or_zero(ICU_PATIENTS).alias("icu_patients"),
    )


def stream_hospital_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally compute national daily hospital and ICU totals, counting only each state's first report."""
    store_dir = store_dir or new_folder_path(spark, "stream_hospital_totals")
    dedup_table = _open_first_reports_table(spark, store_dir)
    totals_table = KeyedTable(
        spark, f"{store_dir}/daily_totals", _TOTALS_SCHEMA, ["date"]
    )
    downloads = parse_download_dates(
        stream_table(spark, data_dir, "hospital_daily", files_per_batch)
    )
    deduplicate_and_summarise(
        downloads,
        _DOWNLOAD_ORDER,
        dedup_table,
        _compute_daily_totals,
        totals_table,
        store_dir,
    )
    return totals_table.read()
