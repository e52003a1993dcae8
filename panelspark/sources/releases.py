"""Publish multiple tables atomically as versioned releases.

Each run writes its tables to its own folder in ``<output_dir>/releases``. It then commits a numbered pointer to
``<output_dir>/pointers``: a JSON file with the folder, format, schema and row count of every published table. The
highest number is the current release. Files referenced by a pointer are immutable, so readers see a complete old or
new release no matter where a run fails, and reads in progress are unaffected by the next release.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.sources import filesystem
from panelspark.sources.commits import (
    CommitLog,
    ConcurrentCommitError,
    new_attempt_name,
)
from panelspark.sources.sinks import (
    read_published_csv,
    read_published_lines,
    write_csv,
    write_lines,
)
from panelspark.sources.tables import literal_table
from panelspark.workspace import write_with_metrics

log = logging.getLogger(__name__)

REJECTS = "rejects"

_RELEASES = "releases"


def _read_parquet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(folder)


_READERS = {
    "csv": read_published_csv,
    "lines": read_published_lines,
    "parquet": _read_parquet,
}


def _open_pointer_log(spark: SparkSession, output_dir: str) -> CommitLog:
    return CommitLog(spark, f"{output_dir}/pointers")


@dataclass(frozen=True)
class PublishedRelease:
    """A read-only view of a release. Read all tables through the same instance for a consistent snapshot."""

    spark: SparkSession
    output_dir: str
    number: int
    tables: Mapping[str, dict]

    def folder_of(self, name: str) -> str:
        """Return the folder containing a table's files."""
        if name not in self.tables:
            raise FileNotFoundError(
                f"Release {self.number} of {self.output_dir} has no table {name}."
            )
        return f"{self.output_dir}/{self.tables[name]['folder']}"

    def read(self, name: str) -> DataFrame:
        """Read a table using the schema it was written with."""
        folder = filesystem.literal_path(self.folder_of(name))
        metadata = self.tables[name]
        schema = StructType.fromJson(metadata["schema"])
        if not metadata["n_rows"]:
            # An empty table has no partition folders for Spark to derive the partition columns from.
            return self.spark.createDataFrame([], schema).limit(0)
        return _READERS[metadata.get("format", "csv")](self.spark, folder, schema)


def open_release(
    spark: SparkSession, output_dir: str, number: int | None = None
) -> PublishedRelease:
    """Open a release, by default the current one. Until the first publish, that is release 0, which has no tables."""
    pointer_log = _open_pointer_log(spark, output_dir)
    number = pointer_log.last_number() if number is None else number
    return PublishedRelease(spark, output_dir, number, pointer_log.read(number))


class Release:
    """Context manager that builds the next release of an output folder and publishes it on successful exit.

    Tables it doesn't write carry over unchanged, including those published by concurrent runs. ``on_written`` is
    called with each table's name once its files are fully written.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        on_written: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.output_dir = output_dir
        self._on_written = on_written
        self._name = f"{_RELEASES}/{new_attempt_name()}"
        self._changes: dict[str, dict | None] = {}
        self._failure: BaseException | None = None
        self.published: PublishedRelease | None = None

    @property
    def folder(self) -> str:
        """The folder that only this release writes to."""
        return f"{self.output_dir}/{self._name}"

    def write(
        self, name: str, table: DataFrame, compress: bool = False, **metrics: Column
    ) -> Row:
        """Write a table as CSV with a header and return the metrics from ``write_with_metrics``. Thread-safe."""
        return self._add(
            name,
            table,
            "csv",
            partial(write_csv, compress=True) if compress else write_csv,
            metrics,
        )

    def write_lines(
        self, name: str, rows: DataFrame, folder_per: Sequence[str] = ()
    ) -> None:
        """Write the ``line`` column as text in the existing row order, partitioned by the ``folder_per`` columns."""
        self._add(
            name,
            rows.select(*folder_per, "line"),
            "lines",
            partial(write_lines, folder_per=folder_per),
            {},
        )

    def write_parquet(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table as Parquet and return a DataFrame that reads it back."""
        self._add(
            name, table, "parquet", lambda rows, folder: rows.write.parquet(folder), {}
        )
        return _read_parquet(
            self.spark, filesystem.literal_path(f"{self.folder}/{name}"), table.schema
        )

    def set_rejects_aside(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Write ``columns`` of rows with a non-null ``reason`` to the Parquet table ``rejects``; return the valid rows."""
        self.write_parquet(REJECTS, rows.where(F.isnotnull("reason")).select(*columns))
        return rows.where(F.isnull("reason")).drop("reason")

    def _add(
        self,
        name: str,
        table: DataFrame,
        kind: str,
        write_fn: Callable,
        metrics: Mapping[str, Column],
    ) -> Row:
        if self._failure is not None:
            raise self._failure
        try:
            observed_metrics = write_with_metrics(
                table, partial(write_fn, folder=f"{self.folder}/{name}"), **metrics
            )
            if self._on_written:
                self._on_written(name)
        except BaseException as exc:
            self._failure = exc
            raise
        folder = f"{self._name}/{name}"
        schema = table.schema.toNullable().jsonValue()
        self._changes[name] = {
            "folder": folder,
            "format": kind,
            "n_rows": observed_metrics.n_rows,
            "schema": schema,
        }
        return observed_metrics

    def withdraw(self, name: str) -> None:
        """Exclude a table from this release, even if the previous release included it."""
        self._changes[name] = None

    def __enter__(self) -> Release:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_) -> None:
        if exc_type is not None:
            return
        if self._failure is not None:
            raise self._failure
        self.published = _commit_pointer(
            self.spark, self.output_dir, lambda tables: {**tables, **self._changes}
        )


def _commit_pointer(
    spark: SparkSession, output_dir: str, change: Callable[[Mapping], Mapping]
) -> PublishedRelease:
    while True:
        current = open_release(spark, output_dir)
        tables = {
            name: table
            for name, table in sorted(change(current.tables).items())
            if table
        }
        with suppress(ConcurrentCommitError):
            _open_pointer_log(spark, output_dir).append(current.number + 1, tables)
            log.info("%s: release %d is current", output_dir, current.number + 1)
            return PublishedRelease(spark, output_dir, current.number + 1, tables)


def list_releases(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per release and table in an output folder, with the table's row count and location."""
    numbers = range(1, _open_pointer_log(spark, output_dir).last_number() + 1)
    releases = (open_release(spark, output_dir, number) for number in numbers)
    rows = (
        {"release": release.number, "table": name, **table}
        for release in releases
        for name, table in release.tables.items()
    )
    return literal_table(
        spark, rows, "release int, table string, n_rows bigint, folder string"
    )


def roll_back(spark: SparkSession, output_dir: str, release: int) -> PublishedRelease:
    """Restore an earlier release by committing a new pointer to its tables."""
    target = open_release(spark, output_dir, release)
    if missing_tables := [
        name
        for name in target.tables
        if not filesystem.exists(spark, target.folder_of(name))
    ]:
        raise FileNotFoundError(
            f"Release {release} has lost {', '.join(missing_tables)}."
        )
    return _commit_pointer(spark, output_dir, lambda _: target.tables)


def superseded_folders(
    spark: SparkSession, output_dir: str, keep: int = 2
) -> list[str]:
    """List the folders not referenced by any of the last ``keep`` releases, for use by a retention job.

    Includes folders from aborted runs, unless they are newer than all retained folders and may still be in progress.
    """
    latest = _open_pointer_log(spark, output_dir).last_number()
    retained_releases = (
        open_release(spark, output_dir, number)
        for number in range(max(latest - keep, 0) + 1, latest + 1)
    )
    referenced = {
        table["folder"].split("/")[1]
        for release in retained_releases
        for table in release.tables.values()
    }
    unreferenced = (
        set(filesystem.list_names(spark, f"{output_dir}/{_RELEASES}")) - referenced
    )
    return [
        f"{output_dir}/{_RELEASES}/{name}"
        for name in sorted(unreferenced)
        if name < max(referenced, default="")
    ]
