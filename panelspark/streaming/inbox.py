"""A file stream over a landing directory whose files can be overwritten.

Spark's file source tracks files by path, so it misses overwrites, and it also skips empty files. An inbox copies each
delivery byte for byte and lists it under its original file name. Copies are committed through the manifest. Those left
by an interrupted ingestion attempt appear in no committed listing and are ignored.

A file stream loads every path it has ever seen onto the driver, several times per run. To limit the file count, copies
are stored in bundles: Parquet files that hold many deliveries, with one file's raw bytes per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.joins import union_by_name
from panelspark.operators.ordering import with_previous_value
from panelspark.sources import filesystem
from panelspark.sources.commits import new_attempt_name
from panelspark.sources.landed import stage_deliveries
from panelspark.sources.manifest import Delivery, Manifest
from panelspark.sources.tables import literal_table
from panelspark.workspace import stage_with_metrics, write_with_metrics

_LISTING_SCHEMA = "intake string, file_id bigint, file_name string, digest string"
_COPY_SCHEMA = "intake string, file_id bigint, content binary"

# A single row can hold a large file, so Parquet must check its buffer size after every row.
_BUNDLE_WRITE_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


class Inbox:
    """Stores one feed's deliveries, skipping any whose content matches the previous delivery of the same file name.

    ``files_per_batch`` caps the deliveries in each newly written bundle and limits the stream to one bundle per batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.manifest = Manifest(spark, folder)
        self.files_per_batch = files_per_batch

    def deliveries(self) -> DataFrame:
        """Return the ``intake`` (attempt ID), ``file_id``, ``file_name`` and ``digest`` of each committed delivery."""
        return self._listed([load["folder"] for load in self.manifest.loads])

    def take_archived(self, files: DataFrame) -> None:
        """Ingest the rows of a file archive table whose ``file_id`` is above the high-water mark."""
        last_file_id = (
            self.manifest.loads[-1]["last_file_id"] if self.manifest.loads else None
        )
        self._take(
            files
            if last_file_id is None
            else files.where(F.col("file_id") > last_file_id)
        )

    def take_folder(self, folder: str) -> None:
        """Ingest new or overwritten files from a directory, continuing the file ID sequence."""
        deliveries = self.manifest.receive(filesystem.list_files(self.spark, folder))
        file_ids = {file: delivery.number for file, delivery in deliveries.items()}
        self._take(stage_deliveries(self.spark, file_ids), list(deliveries.values()))

    def stream(self) -> DataFrame:
        """Stream the copies as ``intake, file_id, content``. Join each batch to ``deliveries`` to drop uncommitted rows."""
        reader = self.spark.readStream.schema(_COPY_SCHEMA)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", 1)
        return reader.parquet(
            f"{self.folder}/copies",
            recursiveFileLookup=True,
            pathGlobFilter="*.parquet",
        )

    def _listed(self, attempt_ids: Sequence[str]) -> DataFrame:
        if not attempt_ids:
            return literal_table(self.spark, [], _LISTING_SCHEMA).limit(0)
        return self.spark.read.schema(_LISTING_SCHEMA).parquet(
            *(f"{self.folder}/lists/{attempt_id}" for attempt_id in attempt_ids)
        )

    def _take(self, files: DataFrame, deliveries: Sequence[Delivery] = ()) -> None:
        attempt_id = new_attempt_name()
        listing_dir = f"{self.folder}/lists/{attempt_id}"
        hashed = files.select(
            F.lit(attempt_id).alias("intake"),
            "file_id",
            "file_name",
            F.sha2("content", 256),
        )
        incoming, metrics = stage_with_metrics(
            hashed.toDF(*self._listed([]).columns), "offered", last=F.max("file_id")
        )
        if self.manifest.loads and not metrics.n_rows:
            return
        history = union_by_name(
            self.deliveries().join(incoming, "file_name", "left_semi"), incoming
        )
        lagged = with_previous_value(
            history, ["file_name"], "file_id", "digest", "previous"
        )
        changed = lagged.where(
            (F.col("intake") == attempt_id)
            & ~F.col("digest").eqNullSafe(F.col("previous"))
        )
        listing_metrics = write_with_metrics(
            changed.select(*incoming.columns), lambda df: df.write.parquet(listing_dir)
        )

        # The first load must create the stream's source directory, even if there is nothing to write.
        if listing_metrics.n_rows or not self.manifest.loads:
            copies = files.join(self._listed([attempt_id]), "file_id", "left_semi")
            writer = copies.select(
                F.lit(attempt_id).alias("intake"), "file_id", "content"
            ).write.options(**_BUNDLE_WRITE_OPTIONS)
            writer.option("maxRecordsPerFile", self.files_per_batch or 0).parquet(
                f"{self.folder}/copies/{attempt_id}"
            )
        self.manifest.commit(deliveries, folder=attempt_id, last_file_id=metrics.last)
