"""A store of date-partitioned CSV snapshots, for a file that its publisher overwrites daily.

Each download is stored in the partition ``snapshot_date=<date>/`` for the latest date it contains. A later download
with the same latest date overwrites that entire partition and leaves the others unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.sources.landed import CsvFormat, HeaderRef, decode_csv_files
from panelspark.sources.sinks import CSV_DIALECT
from panelspark.sources.types import cast_by_name, column_names

SNAPSHOT_DATE = "snapshot_date"

# Each part file is read back into a single row, so limit it to a few megabytes.
_ROWS_PER_FILE = 200_000
_STORED_FORMAT = CsvFormat(null_values=())


def assign_snapshot_dates(
    downloads_df: DataFrame, download_col: str, date_col: str = "date"
) -> DataFrame:
    """Add ``snapshot_date``, each download's latest date, and keep only the latest download per snapshot date.

    ``download_col`` identifies and orders the downloads. Downloads with no non-null date are dropped.
    """
    snapshot_dates_df = (
        downloads_df.groupBy(download_col)
        .agg(F.max(date_col).alias(SNAPSHOT_DATE))
        .dropna()
    )
    latest_downloads_df = snapshot_dates_df.groupBy(SNAPSHOT_DATE).agg(
        F.max(download_col).alias(download_col)
    )
    # Safe to broadcast: at most one row per calendar day, regardless of download size.
    return downloads_df.join(F.broadcast(latest_downloads_df), download_col)


def save_snapshots(snapshots_df: DataFrame, store_dir: str) -> None:
    """Write the result of ``assign_snapshot_dates``, overwriting only the partitions with matching dates.

    The write is idempotent, so a restarted run can safely save the same downloads again.
    """
    writer = (
        snapshots_df.hint("rebalance", SNAPSHOT_DATE)
        .write.mode("overwrite")
        .partitionBy(SNAPSHOT_DATE)
    )
    writer.options(
        **CSV_DIALECT,
        partitionOverwriteMode="dynamic",
        maxRecordsPerFile=_ROWS_PER_FILE,
    ).csv(store_dir)


def read_snapshots(spark: SparkSession, store_dir: str, schema: str) -> DataFrame:
    """Read all snapshots, unioned by column name so that older ones can have reordered or missing columns.

    Fails on a corrupt record: this module writes the store, and skipping records would silently publish incomplete data.
    """
    columns = column_names(schema)
    # The snapshot date is a partition column, so filtering on it skips older snapshots through partition pruning.
    # An empty store has no partitions to infer the column from.
    files_df = spark.read.format("binaryFile").load(store_dir)
    if SNAPSHOT_DATE not in files_df.columns:
        files_df = files_df.withColumn(SNAPSHOT_DATE, F.lit(None).cast("date"))
    records_df = decode_csv_files(
        files_df, _STORED_FORMAT, {name: HeaderRef(name) for name in columns}
    )
    error_message = F.format_string(
        "Record %d of snapshot %s is damaged: %s", "record_no", "path", "reason"
    )
    valid_df = records_df.where(
        F.assert_true(F.col("reason").isNull(), error_message).isNull()
    )
    return cast_by_name(valid_df, schema).select(SNAPSHOT_DATE, *columns)
