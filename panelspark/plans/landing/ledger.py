"""Exactly-once ingestion of landed files into one table per feed, with a ledger of every record's outcome.

Each load writes a new folder under each table of the store, then commits them atomically with one manifest entry.
Uncommitted output from an interrupted load is never read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.csv_text import LATIN_1
from panelspark.functions.json_values import parse_json_map
from panelspark.functions.names import clean_names
from panelspark.operators.incremental import split_into_loads
from panelspark.operators.joins import join_lookup, union_by_name
from panelspark.operators.ordering import with_preceding_sum
from panelspark.operators.quality import DataQualityError
from panelspark.plans.landing.formats import profile_files
from panelspark.sources import filesystem
from panelspark.sources.commits import new_attempt_name
from panelspark.sources.landed import stage_deliveries, map_cells_to_header
from panelspark.sources.manifest import LOADED, UNCHANGED, Delivery, Manifest
from panelspark.sources.tables import LINE_NO, literal_table, read_table
from panelspark.sources.types import collect_columns
from panelspark.workspace import new_folder_path, run_concurrently, stage

# Outcome of a loaded record that a later delivery shows was truncated.
RETRACTED = "retracted"

_RECORD_COLUMNS = ["file_id", "record_no", LINE_NO]
_LEDGER_COLUMNS = ["file_id", "record_no", "feed", "outcome", LINE_NO, "raw_text"]


class LandingStore:
    """Storage for the ``files``, ``ledger`` and ``rejects`` tables, plus a string-typed table per feed in ``tables``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.manifest = Manifest(spark, folder)

    def parts(self, table: str) -> list[str]:
        """Return the paths of a table's committed folders."""
        return [
            f"{self.folder}/{table}/{load['folder']}"
            for load in self.manifest.loads
            if table in load["written"]
        ]

    def read(self, table: str) -> DataFrame:
        """Read a table's committed rows, merging schemas across loads."""
        df = self.spark.read.parquet(
            *map(filesystem.literal_path, self.parts(table)), mergeSchema=True
        )
        retracted_keys = [
            f"{delivery.continues}:{delivery.retracts}"
            for delivery in self.manifest.deliveries
            if delivery.retracts
        ]
        if not retracted_keys or table in ("files", "rejects"):
            return df
        is_retracted = F.concat_ws(":", "file_id", LINE_NO).isin(retracted_keys)
        if table != "ledger":
            return df.where(~is_retracted)
        outcome = F.col("outcome")
        return df.withColumn(
            "outcome",
            F.when(is_retracted & (outcome == LOADED), RETRACTED).otherwise(outcome),
        )

    def write(self, table: str, attempt: str, rows: DataFrame) -> DataFrame:
        """Write a load attempt's rows to a table and read them back, without committing."""
        folder = f"{self.folder}/{table}/{attempt}"
        rows.write.parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(
            filesystem.literal_path(folder)
        )


def feed_table_name(feed: str) -> str:
    """Return the name of a feed's table in the store."""
    return f"tables/feed={quote(feed, safe='')}"


def _decode_files(files: DataFrame) -> DataFrame:
    """Parse each CSV record or JSON object into a row of ``cells``. A file with none gets a ``record_no`` 0 row."""
    json_records = F.transform("objects", lambda obj: F.to_json(obj))
    records = F.when(F.col("status") == "ok", F.coalesce(json_records, "records"))
    parsed = map_cells_to_header(
        profile_files(files).withColumn("records", records).drop("objects"),
        null_values=(),
    )

    reject_reason = F.when(F.col("extra_cells") < 0, "too_few_cells").when(
        F.col("extra_cells") > 0, "too_many_cells"
    )
    return parsed.select(
        *(
            "file_id",
            "file_name",
            "feed",
            "digest",
            "status",
            "n_records",
            "n_known",
            "record_no",
        ),
        F.coalesce("cells", parse_json_map("record")).alias("cells"),
        F.coalesce(reject_reason, F.lit(LOADED)).alias("outcome"),
        F.when(reject_reason.isNotNull(), F.col("record")).alias("raw_text"),
        F.xxhash64("feed").alias("feed_hash"),
    )


def _classify_files(records: DataFrame, existing_files: DataFrame | None) -> DataFrame:
    """Return one row per file with its skip reason, if any (``set_aside``), and its record offset within the feed."""
    files = records.where("record_no <= 1")
    n_new = F.col("n_records") - F.col("n_known")
    deliveries = files.select("feed", "digest", F.lit(True).alias("is_new"), "file_id")
    if existing_files is not None:
        deliveries = deliveries.union(
            existing_files.select("feed", "digest", F.lit(False), "file_id")
        )
    originals = deliveries.groupBy("feed", "digest").agg(
        F.min(F.struct("is_new", "file_id")).alias("original")
    )
    skip_reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("original.file_id") != F.col("file_id"), "duplicate")
        .when(n_new <= 0, "no_records")
    )
    classified = join_lookup(files, originals, ["feed", "digest"], salt=True).select(
        *(
            "file_id",
            "file_name",
            "feed",
            "digest",
            "n_known",
            skip_reason.alias("set_aside"),
        ),
        F.when(skip_reason.isNull(), n_new).otherwise(0).alias("n_taken"),
    )
    with_offsets = with_preceding_sum(
        classified, ["feed"], ["file_id"], "n_taken", "n_before"
    )
    if existing_files is None:
        return with_offsets
    with_stored_counts = join_lookup(
        with_offsets,
        existing_files.groupBy("feed").agg(F.sum("n_taken").alias("n_stored")),
        "feed",
    )
    return with_stored_counts.withColumn(
        "n_before", F.col("n_before") + F.coalesce("n_stored", F.lit(0))
    ).drop("n_stored")


def _select_feed_rows(
    loaded_records: DataFrame, feed: str, keys: list[str]
) -> DataFrame:
    names = clean_names([*_RECORD_COLUMNS, *keys])[len(_RECORD_COLUMNS) :]
    values = [
        F.col("cells")[key].alias(name) for key, name in zip(keys, names, strict=True)
    ]
    return loaded_records.where(F.col("feed_hash") == F.xxhash64(F.lit(feed))).select(
        *_RECORD_COLUMNS, *values
    )


def _reconcile_record_counts(files: DataFrame, written_dfs: list[DataFrame]) -> None:
    decrements = (
        df.select("file_id", F.lit(-1).alias("n_taken")) for df in written_dfs
    )
    count_diffs = (
        union_by_name(files.select("file_id", "n_taken"), *decrements)
        .groupBy("file_id")
        .agg(F.sum("n_taken").alias("lost"))
    )
    if mismatch := count_diffs.where("lost != 0").first():
        raise DataQualityError(
            f"Loaded and rejected records of file {mismatch.file_id} are off by {-mismatch.lost}."
        )


def _apply_load(
    store: LandingStore, landed_files: DataFrame, deliveries: Sequence[Delivery] = ()
) -> None:
    """Ingest files into the store, skipping the first ``n_known`` records of each. File contents are read once."""
    existing_files = store.read("files") if store.parts("files") else None
    attempt = new_attempt_name()
    records = stage(
        _decode_files(landed_files), "landed_records", partition_by=["feed_hash"]
    )
    is_loaded = F.col("outcome") == LOADED
    files, columns = run_concurrently(
        store.spark,
        lambda: stage(_classify_files(records, existing_files), "landed_files"),
        lambda: collect_columns(
            records.where(is_loaded)
            .select("feed", F.explode(F.map_keys("cells")))
            .distinct()
        ),
    )
    keys_by_feed = defaultdict(list)
    for feed, key in columns:
        keys_by_feed[feed].append(key)

    new_records = join_lookup(
        records,
        files.where("n_taken > 0").select("file_id", "n_before"),
        "file_id",
        "inner",
    )
    new_records = new_records.where("record_no > n_known").withColumn(
        LINE_NO, F.expr("n_before + record_no - n_known")
    )
    skipped_files = files.where("n_taken = 0").selectExpr(
        "file_id", "0L AS record_no", "feed", "set_aside AS outcome"
    )
    tables = {
        "ledger": union_by_name(new_records.select(*_LEDGER_COLUMNS), skipped_files),
        "rejects": new_records.where(~is_loaded).select(*_LEDGER_COLUMNS, "file_name"),
        **{
            feed_table_name(feed): _select_feed_rows(
                new_records.where(is_loaded), feed, keys
            )
            for feed, keys in keys_by_feed.items()
        },
    }
    writes = (
        partial(store.write, name, attempt, df)
        for name, df in {"files": files, **tables}.items()
    )
    _, _, *written_dfs = run_concurrently(store.spark, *writes)
    _reconcile_record_counts(files, written_dfs)

    deliveries_by_number = {delivery.number: delivery for delivery in deliveries}
    for file in files.where("n_taken > 0").collect() if deliveries else ():
        delivery = deliveries_by_number[file.file_id]
        delivery.n_accounted, delivery.last_line_no = (
            file.n_known + file.n_taken,
            file.n_before + file.n_taken,
        )
    store.manifest.commit(deliveries, folder=attempt, written=["files", *tables])


def load_archived_files(store: LandingStore, landed_files: DataFrame) -> None:
    """Ingest the archived files whose ``file_id`` is not yet in the store."""
    if store.parts("files"):
        new_file_ids = stage(
            landed_files.select("file_id").join(
                store.read("files"), "file_id", "left_anti"
            ),
            "new_files",
        )
        min_new_id = new_file_ids.agg(F.min("file_id")).first()[0]
        if min_new_id is None:
            return
        landed_files = landed_files.where(F.col("file_id") >= min_new_id).join(
            new_file_ids, "file_id", "left_semi"
        )
    _apply_load(store, landed_files.withColumn("n_known", F.lit(0).cast("long")))


def _split_file_lines(files: DataFrame) -> DataFrame:
    """Split file contents into lines for the manifest. Latin-1 round-trips arbitrary bytes through the regex."""
    line_array = F.regexp_extract_all(
        F.decode("content", LATIN_1), F.lit(r"(?!\z)([^\n]*+)\n?"), 1
    )
    lines = files.select("name", F.posexplode(line_array))
    return lines.select(
        "name",
        (F.col("pos") + 1).cast("long").alias("line"),
        F.encode("col", LATIN_1).alias("bytes"),
    )


def load_landing_folder(store: LandingStore, landing_dir: str) -> None:
    """Ingest new and modified files from a landing folder. Unmodified files are not opened."""
    if not filesystem.exists(store.spark, landing_dir):
        raise FileNotFoundError(landing_dir)
    if (
        store.manifest.loads
        and not store.manifest.deliveries
        and not store.read("files").isEmpty()
    ):
        raise ValueError(
            f"{store.folder} has the ids of an archive, so it can't number the files of a landing folder."
        )
    received = store.manifest.receive(filesystem.list_files(store.spark, landing_dir))
    if not received and store.manifest.loads:
        return
    files = stage_deliveries(
        store.spark, {file: delivery.number for file, delivery in received.items()}
    )
    deliveries = list(received.values())
    store.manifest.examine(deliveries, _split_file_lines(files))

    new_deliveries = [
        asdict(delivery) for delivery in deliveries if delivery.outcome != UNCHANGED
    ]
    if deliveries and not new_deliveries:
        store.manifest.commit(deliveries, folder=None, written=[])
    else:
        known_counts = literal_table(
            store.spark, new_deliveries, "number bigint, n_known bigint"
        ).toDF("file_id", "n_known")
        _apply_load(store, files.drop("name").join(known_counts, "file_id"), deliveries)


def ingest_landing_folder(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    store_dir: str | None = None,
    n_loads: int = 3,
) -> DataFrame:
    """Ingest all deliveries not yet in the store and return the full ledger.

    Files classified as ``empty``, ``unreadable``, ``duplicate`` or ``no_records`` are skipped and get one ledger row.
    Every other record gets its feed's next ``line_no`` and is either ``loaded`` or rejected, with its raw text, as
    ``too_few_cells`` or ``too_many_cells``. Reruns are idempotent, even after an interrupted load.

    The archive table is loaded in ``n_loads`` ranges of ``file_id``. New data in ``landing_dir`` is ingested as one
    load, with ``file_id`` as the delivery number: changed content under an existing name is a new delivery, while a
    changed modification time alone is not. If a file was only appended to, just its new records are loaded, and a
    record previously loaded while truncated is marked ``retracted``. ``list_deliveries`` maps each number to its path.
    """
    store = LandingStore(spark, store_dir or new_folder_path(spark, "landing_store"))
    if store.manifest.deliveries and not landing_dir:
        raise ValueError(
            f"{store.folder} numbers the files of a landing folder, so it can't take an archive's."
        )
    if landing_dir:
        load_landing_folder(store, landing_dir)
    else:
        for batch in split_into_loads(
            read_table(spark, data_dir, "landed_files"), "file_id", n_loads
        ):
            load_archived_files(store, batch)
    return store.read("ledger")
