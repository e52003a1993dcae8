"""Commit protocol for loading the input tables, which are plain Parquet folders that also act as streaming sources.

A load is first written in full to its own staging folder, then committed to the manifest. Only then are its files
moved into the tables. The move is idempotent, so the next run completes an interrupted one. Until then, the
library's batch readers filter out the load's rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from panelspark.sources import filesystem
from panelspark.sources.commits import CommitLog, new_attempt_name

MANIFEST = "_manifest"

# Column holding each loaded row's position in its table, even if the table's schema declares no position column.
POSITION = "_position"

_MOVED_MARKER = "_MOVED"


@dataclass(frozen=True)
class TableLoad:
    """The manifest entry for a load. ``folder`` is relative to the data directory and mirrors its layout."""

    folder: str
    # The first and last row position that the load adds to each table.
    spans: dict[str, list[int]]
    # Positions of rows later found to be partial records, accumulated across all loads.
    retracted: dict[str, list[int]]

    @staticmethod
    def new_folder() -> str:
        """Return a new staging path for the next load."""
        return f"_loads/{new_attempt_name()}"

    @classmethod
    def latest(cls, spark: SparkSession, data_dir: str) -> TableLoad | None:
        """Return the latest committed load, or None if there is none."""
        commit_log = CommitLog(spark, f"{data_dir}/{MANIFEST}")
        entry = commit_log.read(commit_log.last_number())
        return cls(**entry["tables"]) if entry else None

    def is_finished(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether all of the load's files have been moved into the tables."""
        return not self.spans or filesystem.exists(
            spark, f"{data_dir}/{self.folder}/{_MOVED_MARKER}"
        )

    def finish(self, spark: SparkSession, data_dir: str) -> list[str]:
        """Move any remaining staged files and return the load's table names, or an empty list if already finished."""
        if self.is_finished(spark, data_dir):
            return []
        for file in filesystem.list_files(spark, f"{data_dir}/{self.folder}"):
            if not file.is_hidden:
                filesystem.move(spark, file.path, f"{data_dir}/{file.name}")
        filesystem.write_text(spark, f"{data_dir}/{self.folder}/{_MOVED_MARKER}", "")
        return list(self.spans)


def get_hidden_ranges(spark: SparkSession, data_dir: str, name: str) -> list[list[int]]:
    """Return the inclusive ``POSITION`` ranges to exclude from a table: unfinished loads and retracted rows."""
    load = TableLoad.latest(spark, data_dir)
    if load is None:
        return []
    pending_ranges = (
        [load.spans[name]]
        if name in load.spans and not load.is_finished(spark, data_dir)
        else []
    )
    return pending_ranges + [
        [position, position] for position in load.retracted.get(name, [])
    ]
