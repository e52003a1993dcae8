"""A commit log of numbered JSON entries, each written atomically.

Jobs use it to publish multiple files in one commit. A job writes its data to folders that are not yet visible to
readers, then appends an entry referencing them. A run that fails before then has no effect and needs no cleanup.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from panelspark.sources import filesystem

_ENTRY_NAME_PATTERN = re.compile(r"\d{12}\.json")

# HDFS rejects a rename onto an existing file. Local file systems don't, so serialize commits within the application.
_COMMIT_LOCK = threading.Lock()


class ConcurrentCommitError(RuntimeError):
    """Raised when another run has committed since this one read the log."""


def new_attempt_name() -> str:
    """Generate a unique, chronologically sortable folder name for a commit attempt."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class CommitLog:
    """A commit log stored in a folder, with entries numbered from 1."""

    spark: SparkSession
    folder: str

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if the log is empty."""
        entry_names = filter(
            _ENTRY_NAME_PATTERN.fullmatch,
            filesystem.list_names(self.spark, self.folder),
        )
        return max((int(name.removesuffix(".json")) for name in entry_names), default=0)

    def read(self, number: int) -> dict:
        """Read an entry by number. Entry 0 represents the empty initial state."""
        return (
            json.loads(filesystem.read_text(self.spark, self._path(number)))
            if number
            else {}
        )

    def append(self, number: int, entry: dict) -> None:
        """Append an entry after the last one the caller read. Fails if another run has already committed ``number``."""
        temp_path = f"{self.folder}/_{new_attempt_name()}"
        filesystem.write_text(self.spark, temp_path, json.dumps(entry) + "\n")
        with _COMMIT_LOCK:
            try:
                filesystem.move(self.spark, temp_path, self._path(number))
            except FileExistsError as exc:
                raise ConcurrentCommitError(
                    f"Another run has added entry {number} to {self.folder}."
                ) from exc

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:012d}.json"
