"""Incremental upserts of new and revised reports into a stored county table, instead of a daily full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.incremental import revised_rows, split_into_loads
from panelspark.plans.county.series import COUNTY_PANEL, with_daily_counts
from panelspark.sources.keyed_table import KeyedTable
from panelspark.sources.tables import LINE_NO, read_table
from panelspark.workspace import new_folder_path

_SCHEMA = """
    state string, county string, date date, line_no bigint, fips string, cases bigint, deaths bigint,
    new_cases bigint, new_deaths bigint"""


def open_county_store(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Open the table that stores the latest report and daily counts for each county and day."""
    return KeyedTable(
        spark,
        f"{store_dir}/county_reports",
        _SCHEMA,
        COUNTY_PANEL.row_key,
        dated_by=COUNTY_PANEL.order,
    )


def apply_load(store: KeyedTable, batch_df: DataFrame) -> None:
    """Upsert a batch of feed rows, keeping the highest ``line_no`` for each county and day.

    A late-arriving or revised report also changes the daily counts of the next row. Only changed rows are
    written, so the upsert is idempotent: replaying a batch after a failure or by mistake writes no rows.
    """
    version = store.next_version()
    store.commit(
        version,
        revised_rows(
            store,
            version,
            batch_df,
            COUNTY_PANEL,
            F.desc(LINE_NO),
            with_daily_counts,
            lookback=1,
        ),
    )


def county_revision_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Upsert the county feed in ``n_loads`` separately committed batches, and return the stored table."""
    store = open_county_store(
        spark, store_dir or new_folder_path(spark, "county_revision_upsert")
    )
    for batch_df in split_into_loads(
        read_table(spark, data_dir, "county_cases"), LINE_NO, n_loads
    ):
        apply_load(store, batch_df)
    return store.read()
