"""Change data capture for the county feed, which is published as a daily full snapshot under one file name.

Each snapshot is diffed against the stored reports. Only the changes are written, to a new directory that is then
committed in the manifest. The store is append-only, so the feed can be read as of any run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.operators.dedupe import deduplicate_if_skewed
from panelspark.operators.joins import union_by_name
from panelspark.operators.quality import DataQualityError
from panelspark.plans.county.series import COUNTY_PANEL
from panelspark.plans.landing.download import validate_records, read_if_changed
from panelspark.sources import filesystem
from panelspark.sources.commits import new_attempt_name
from panelspark.sources.landed import CsvFormat
from panelspark.sources.lines import FileLines
from panelspark.sources.manifest import LOADED, Manifest
from panelspark.sources.tables import literal_table
from panelspark.workspace import (
    COMPACT_PARQUET,
    new_folder_path,
    retain_shuffle_files,
    run_concurrently,
    session_for_size,
    stage_compressed,
    temporary_stages,
    write_with_metrics,
)

log = logging.getLogger(__name__)

KEY_COLUMNS = ["state", "county", "date"]
VALUE_COLUMNS = ["fips", "cases", "deaths"]

_FEED_SCHEMA = (
    "state string, county string, date date, fips string, cases bigint, deaths bigint"
)
# An insert ``opens`` a version with these values, a delete ``retires`` an earlier run's version, an update does both.
_CHANGE_SCHEMA = f"{_FEED_SCHEMA}, run int, opens boolean, retires int"
_REJECT_SCHEMA = (
    "run int, record_no bigint, first_line bigint, outcome string, raw_text string"
)

# Disable null markers so that names are read verbatim, even a county called "NA".
_FORMAT = CsvFormat(null_values=())

# Approximate size ratio of a CSV download to the same reports in Parquet.
_TEXT_RATIO = 8


class FeedHistory:
    """Read access to the committed runs in a store."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.folder = store_dir
        self.manifest = Manifest(spark, store_dir)

    def changes(self) -> DataFrame:
        """Return the change log: one row per report and run that inserted, updated or deleted it."""
        return self._read("changes", _CHANGE_SCHEMA)

    def versions(self) -> DataFrame:
        """Return one row per report version (SCD Type 2), with the runs that loaded and, if any, retired it."""
        # A version is retired by the next change to the same report.
        window = Window.partitionBy(*COUNTY_PANEL.keys).orderBy("date", "run")
        next_run = F.when(
            F.lead("date").over(window) == F.col("date"), F.lead("run").over(window)
        )
        versions_df = self.changes().withColumn("retired_run", next_run).where("opens")
        return versions_df.select(
            *KEY_COLUMNS,
            F.col("run").alias("loaded_run"),
            "retired_run",
            *VALUE_COLUMNS,
        )

    def as_of(self, run: int) -> DataFrame:
        """Return a snapshot of the feed as of the end of ``run``."""
        is_active = F.isnull("retired_run") | (F.col("retired_run") > run)
        return (
            self.versions()
            .where((F.col("loaded_run") <= run) & is_active)
            .drop("retired_run")
        )

    def rejects(self) -> DataFrame:
        """Return the rejected records from all loaded downloads."""
        return self._read("rejects", _REJECT_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        paths = [
            f"{self.folder}/{table}/{load['folder']}"
            for load in self.manifest.loads
            if load["folder"]
        ]
        if not paths:
            return literal_table(self.spark, [], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)


def _stage_typed_records(lines: FileLines) -> DataFrame:
    """Validate and stage a download's records. Raise if it is incomplete, as it would retire valid reports."""
    validated_df = validate_records(
        lines, _FORMAT, _FEED_SCHEMA, required=KEY_COLUMNS
    ).replace("", None, "fips")
    validated_df = validated_df.select(
        *KEY_COLUMNS, *VALUE_COLUMNS, "record_no", "first_line", "outcome", "raw_text"
    )
    is_truncated = F.col("outcome").isin("too_few_cells", "unclosed_quote")
    records_df, metrics = stage_compressed(
        validated_df,
        "download",
        last_short=F.max(F.when(is_truncated, F.col("record_no"))),
    )
    if metrics.last_short == metrics.n_rows:
        raise DataQualityError(f"The download is cut off in record {metrics.n_rows}.")
    return records_df


def _changes(change_log_df: DataFrame, snapshot_df: DataFrame, run: int) -> DataFrame:
    """Compute the inserts, updates and deletes in ``snapshot_df`` relative to ``change_log_df``.

    A single shuffle by state and county sorts each report's past changes ahead of its incoming records. The first
    incoming record therefore follows the report's current state, and a final change with no record after it means
    the report is missing from the snapshot.
    """
    window = Window.partitionBy(*COUNTY_PANEL.keys).orderBy("date", "run", "record_no")
    lag_exprs = {
        name: F.lag(name).over(window)
        for name in ("date", "run", "opens", *VALUE_COLUMNS)
    }
    incoming_df = snapshot_df.select(
        *KEY_COLUMNS, *VALUE_COLUMNS, F.lit(run).alias("run"), "record_no"
    )
    combined_df = union_by_name(change_log_df.drop("retires"), incoming_df).withColumns(
        {f"_last_{name}": expr for name, expr in lag_exprs.items()}
        | {"_next_date": F.lead("date").over(window)}
    )
    is_incoming = F.col("run") == run
    has_previous = F.col("_last_date").eqNullSafe(F.col("date"))
    is_duplicate = has_previous & (F.col("_last_run") == run)
    was_active = has_previous & F.col("_last_opens").eqNullSafe(True)
    is_unchanged = was_active & F.expr(
        " AND ".join(f"{name} <=> _last_{name}" for name in VALUE_COLUMNS)
    )
    is_deleted = F.col("opens") & ~F.col("_next_date").eqNullSafe(F.col("date"))
    return combined_df.where(
        F.when(is_incoming, ~is_duplicate & ~is_unchanged).otherwise(is_deleted)
    ).select(
        *KEY_COLUMNS,
        *(F.when(is_incoming, F.col(name)).alias(name) for name in VALUE_COLUMNS),
        F.lit(run).alias("run"),
        is_incoming.alias("opens"),
        F.when(~is_incoming, F.col("run"))
        .when(was_active, F.col("_last_run"))
        .alias("retires"),
    )


def _write_run(history: FeedHistory, lines: FileLines, run: int) -> str:
    records_df = _stage_typed_records(lines)
    folder = new_attempt_name()
    valid_df = deduplicate_if_skewed(
        records_df.where(F.col("outcome") == LOADED), COUNTY_PANEL, "record_no"
    )
    rejects_df = (
        records_df.where(F.col("outcome") != LOADED)
        .withColumn("run", F.lit(run))
        .drop(*KEY_COLUMNS, *VALUE_COLUMNS)
    )
    count_exprs = dict(n_opened=F.count_if("opens"), n_retired=F.count("retires"))
    metrics, _ = run_concurrently(
        history.spark,
        lambda: write_with_metrics(
            _changes(history.changes(), valid_df, run),
            lambda changes_df: changes_df.write.options(**COMPACT_PARQUET).parquet(
                f"{history.folder}/changes/{folder}"
            ),
            **count_exprs,
        ),
        lambda: rejects_df.write.parquet(f"{history.folder}/rejects/{folder}"),
    )
    n_inserted = metrics.n_rows - metrics.n_retired
    n_deleted = metrics.n_rows - metrics.n_opened
    log.info(
        "run %d: %d reports added, %d revised, %d withdrawn",
        run,
        n_inserted,
        metrics.n_opened - n_inserted,
        n_deleted,
    )
    return folder


def reload_county_download(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str | None = None,
    file_name: str = "county_cases.csv",
) -> DataFrame:
    """Load the daily download as a full snapshot of the county feed, and return the version history of all reports.

    Reports are keyed by state, county and date; among duplicates, the first record is kept. A new report opens a
    version, a missing report retires its version, and a changed code or count does both. Runs are numbered from 1.
    An unchanged or empty file is a no-op, and ``list_deliveries`` shows which case applied. A download with a missing
    column or a detectably truncated last record is rejected. A failed run has no effect, and its number is reused.
    """
    path = f"{landing_dir}/{file_name}"
    store_dir = store_dir or new_folder_path(spark, "county_feed_history")
    downloads = [
        filesystem.get_file_info(spark, path),
        *Manifest(spark, store_dir).deliveries,
    ]
    history = FeedHistory(
        session_for_size(
            spark, max(download.n_bytes for download in downloads) // _TEXT_RATIO
        ),
        store_dir,
    )
    with temporary_stages():
        deliveries, lines = read_if_changed(history.spark, history.manifest, path)
        folder = (
            None
            if lines is None
            else _write_run(history, lines, len(history.manifest.loads) + 1)
        )
    history.manifest.commit(deliveries, folder=folder)
    return retain_shuffle_files(history.versions())
