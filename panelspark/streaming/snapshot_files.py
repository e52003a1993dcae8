"""Incrementally maintain provisional hospital rows from a stream of raw CSV snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.dedupe import first_per_key
from panelspark.operators.incremental import split_into_loads
from panelspark.operators.joins import join_lookup, union_by_name
from panelspark.plans.federal.feeds import STATE, latest_feed_date
from panelspark.plans.landing.formats import CSV_FEEDS, read_landed
from panelspark.plans.landing.loaders import SNAPSHOT_SCHEMA, snapshot_date
from panelspark.sources.keyed_table import KeyedTable
from panelspark.sources.landed import HeaderRef, decode_csv_files
from panelspark.sources.tables import read_table
from panelspark.sources.types import cast_by_name, column_names
from panelspark.streaming.inbox import Inbox
from panelspark.streaming.runner import for_each_batch
from panelspark.workspace import new_folder_path, run_concurrently, stage

FEED = "snapshot"

# Stored record statuses. Whether a first report is settled depends on the history and is resolved at read time.
REPLACED = "replaced"
UNDATED = "undated"
REPEAT = "repeat"
FIRST = "first"

_RECORD_KEY = ["file_id", "record_no"]
_ORIGIN_SCHEMA = "file_id bigint, record_no bigint, file_name string"
_RECORD_SCHEMA = (
    f"{_ORIGIN_SCHEMA}, status string, snapshot_date date, {SNAPSHOT_SCHEMA}"
)
_REJECT_SCHEMA = f"{_ORIGIN_SCHEMA}, reason string, record string"


class SnapshotStore:
    """Stores ingested snapshot files, their accepted ``records`` with a status for each, and their ``rejects``."""

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.inbox = Inbox(spark, f"{folder}/inbox", files_per_batch)
        self.records = KeyedTable(
            spark, f"{folder}/records", _RECORD_SCHEMA, _RECORD_KEY
        )
        self.rejects = KeyedTable(
            spark, f"{folder}/rejects", _REJECT_SCHEMA, _RECORD_KEY
        )

    def catch_up(self) -> None:
        """Process all files ingested into the inbox since the last run."""
        for_each_batch(self.inbox.stream(), self._apply, self.folder)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries = self.inbox.deliveries()
        files = batch_df.join(deliveries, ["intake", "file_id"]).select(
            "file_id", "file_name", "content"
        )
        header_refs = {name: HeaderRef(name) for name in column_names(SNAPSHOT_SCHEMA)}
        decoded = cast_by_name(
            decode_csv_files(files, CSV_FEEDS[FEED], header_refs), SNAPSHOT_SCHEMA
        )
        deliveries_by_name = deliveries.join(files, "file_name", "left_semi").groupBy(
            "file_name"
        )
        records, latest_files = run_concurrently(
            self.spark,
            lambda: stage(
                decoded.withColumn("snapshot_date", snapshot_date("file_name")),
                "snapshot_records",
            ),
            lambda: stage(
                deliveries_by_name.agg(F.max("file_id").alias("_newest")),
                "delivered_names",
            ),
        )
        run_concurrently(
            self.spark,
            lambda: self.rejects.commit(batch_id, records.where(F.isnotnull("reason"))),
            lambda: self.records.commit(
                batch_id,
                self._restated(
                    records.where(F.isnull("reason")), latest_files, batch_id
                ),
            ),
        )

    def _restated(
        self, new_records: DataFrame, latest_files: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return ``new_records`` with a status, plus the stored records whose status changes due to ``latest_files``.

        Only records with those file names, or on dates where records are added or replaced, are re-evaluated.
        """
        is_active = ~F.col("status").eqNullSafe(REPLACED)
        file_records = union_by_name(
            new_records,
            self.records.read(batch_id, among=latest_files.select("file_name")).where(
                is_active
            ),
        )
        file_records = stage(
            join_lookup(file_records, latest_files, "file_name"), "delivered_records"
        )
        # Safe to broadcast: one row per calendar day, regardless of record count.
        same_date_records = self.records.read(
            batch_id, among=F.broadcast(file_records.select("date").distinct())
        ).where(is_active)
        affected = union_by_name(
            file_records, same_date_records.join(latest_files, "file_name", "left_anti")
        )

        is_replaced = (F.col("file_id") < F.col("_newest")).eqNullSafe(True)
        deduped = first_per_key(
            affected.where(~is_replaced), STATE.row_key, "file_name", "record_no"
        )
        ranked = affected.join(
            deduped.select(*_RECORD_KEY, F.lit(FIRST).alias("_rank")),
            _RECORD_KEY,
            "left",
        )
        dedup_status = F.coalesce("_rank", F.lit(REPEAT))
        status = (
            F.when(is_replaced, REPLACED)
            .when(F.isnull("date"), UNDATED)
            .otherwise(dedup_status)
        )
        return ranked.where(~status.eqNullSafe(F.col("status"))).withColumn(
            "status", status
        )


def stream_snapshot_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int | None = None,
    landing_dir: str | None = None,
    n_runs: int = 3,
) -> DataFrame:
    """Stream the hospital snapshot files, parsing each by its own header, and return accepted records with a status.

    A record is ``replaced`` once a later delivery, even an empty one, has the same file name. Otherwise it is ``undated``,
    a ``repeat`` of the first record for its state and date (ordered by file name), ``settled`` if the history covers that
    date, or else ``provisional``. Records that don't match their header are written to the store's ``rejects``.

    Files are read from ``<landing_dir>/snapshot``, where they may be overwritten between runs. Without ``landing_dir``,
    the archive table is ingested in ``n_runs`` incremental loads. Load boundaries and restarts don't affect the result.
    """
    store = SnapshotStore(
        spark,
        store_dir or new_folder_path(spark, "stream_snapshot_files"),
        files_per_batch,
    )
    if landing_dir:
        store.inbox.take_folder(f"{landing_dir}/{FEED}")
        store.catch_up()
    else:
        for files in split_into_loads(
            read_landed(spark, data_dir, None, FEED), "file_id", n_runs
        ):
            store.inbox.take_archived(files)
            store.catch_up()

    history_end_date = latest_feed_date(
        read_table(spark, data_dir, "hospital_history"), "hospital_history"
    )
    first_report_status = F.when(
        F.col("date") <= history_end_date, "settled"
    ).otherwise("provisional")
    status = F.when(F.col("status") == FIRST, first_report_status).otherwise(
        F.col("status")
    )
    return store.records.read().withColumn("status", status).drop("file_name")
