"""Merge-on-read upserts and deletes on plain Parquet, for the incremental and streaming jobs.

Overwriting a table in place requires a full rewrite and loses data if the job fails midway. Instead, each
commit writes only the changed rows to a versioned folder, and readers take the latest row per key. A folder
is committed once Spark has written its ``_SUCCESS`` marker. Commits are periodically compacted into a full
snapshot, which limits the number of folders to read. Folders are immutable: a retried commit writes a new
one, and the previous attempt stays visible until the retry completes.
"""

from __future__ import annotations

import datetime
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.operators.dedupe import first_per_key
from panelspark.operators.joins import union_by_name
from panelspark.sources import filesystem
from panelspark.sources.types import column_names

_FOLDER_NAME_PATTERN = re.compile(r"\d{12}(\.\d{6})?-(full|changes)")
_MONTH_PARTITION_PATTERN = re.compile(r"_month=(\d{4}-\d\d-01)")


@dataclass(frozen=True)
class KeyedTable:
    """A persistent table with one row per key. Supports one writer at a time. Keys must be non-null.

    If ``dated_by`` names a date column in the key, each version folder is partitioned by month.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    compact_after: int = 16
    dated_by: str | None = None

    def read(
        self,
        before: int | None = None,
        since: datetime.date | None = None,
        until: datetime.date | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current rows, or the table as it was just before version ``before``.

        ``since`` (inclusive) and ``until`` (exclusive) filter by date, and ``among`` filters by a semi-join on key
        columns. These filters apply to the scan, before the shuffle that selects the latest row per key.
        Without ``since``, month partitions written by only one version skip that shuffle entirely.
        """
        live_folders = self._live_folders(before)
        df = self._scan(live_folders)
        if since is not None:
            df = df.where(
                (F.col(self.dated_by) >= since)
                & _month_partition_filter(F.col("_month") >= since.replace(day=1))
            )
        if until is not None:
            df = df.where(
                (F.col(self.dated_by) < until)
                & _month_partition_filter(F.col("_month") < until)
            )
        if among is not None:
            df = df.join(among, among.columns, "left_semi")
        if len(live_folders) > 1:
            df = self._newest(
                df, self._settled_months(live_folders) if since is None else ()
            )
        return df.where(~F.col("_deleted")).select(*column_names(self.schema))

    def commit(
        self, version: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Atomically upsert the rows in ``upserts`` and delete the keys in ``deletes``.

        A key may appear at most once across both inputs. To retry an interrupted step, commit the latest
        version again with changes derived from ``read(before=version)``.
        """
        if version < self.next_version() - 1:
            raise ValueError(f"{self.folder} is already past version {version}.")
        changes_df = upserts.to(StructType.fromDDL(self.schema)).withColumn(
            "_deleted", F.lit(False)
        )
        if deletes is not None:
            changes_df = union_by_name(
                changes_df, deletes.select(*self.keys, F.lit(True).alias("_deleted"))
            )
        output_df = changes_df.withColumn("_version", F.lit(version).cast("long"))

        prior_folders = self._live_folders(before=version)
        is_full_snapshot = not prior_folders or len(prior_folders) >= self.compact_after
        if is_full_snapshot and prior_folders:
            output_df = self._newest(
                union_by_name(self._scan(prior_folders), output_df)
            ).where(~F.col("_deleted"))
        writer = output_df.write
        if self.dated_by:
            # Rebalance to split large months into evenly sized files and avoid one small file per task per month.
            rebalanced_df = output_df.withColumn(
                "_month", F.trunc(self.dated_by, "month")
            ).hint("rebalance", "_month")
            writer = rebalanced_df.write.partitionBy("_month")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(
            f"{self.folder}/{self._next_attempt(version)}-{'full' if is_full_snapshot else 'changes'}"
        )

    def written_by(self, version: int) -> DataFrame:
        """Return the keys written by a version, which may include unchanged keys."""
        return self._scan(self._live_folders(before=version + 1)[:1]).select(*self.keys)

    def changed_by(self, version: int) -> DataFrame:
        """Return the keys upserted by a version, excluding those only rewritten by compaction."""
        df = self._scan(self._live_folders(before=version + 1)[:1])
        return df.where((F.col("_version") == version) & ~F.col("_deleted")).select(
            *self.keys
        )

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if the table doesn't exist yet."""
        live_folders = self._live_folders()
        return _parse_version(live_folders[0]) + 1 if live_folders else 0

    def superseded_folders(self) -> list[str]:
        """List the folders no longer needed for reads or retries, for the table owner's retention job."""
        required_folders = self._live_folders(before=self.next_version() - 1)
        required_folders += self._live_folders()[:1]
        older_folders = (
            name
            for name in self._all_folders()
            if name < max(required_folders, default="")
        )
        return [
            f"{self.folder}/{name}"
            for name in older_folders
            if name not in required_folders
        ]

    def _next_attempt(self, version: int) -> str:
        """Return a folder name prefix for ``version`` that sorts after all of its previous attempts."""
        prior_attempts = [
            _parse_attempt(name)
            for name in self._all_folders()
            if _parse_version(name) == version
        ]
        return (
            f"{version:012d}.{max(prior_attempts) + 1:06d}"
            if prior_attempts
            else f"{version:012d}"
        )

    def _newest(
        self, df: DataFrame, single_version_months: Sequence[str] = ()
    ) -> DataFrame:
        if not single_version_months:
            return first_per_key(df, self.keys, F.desc("_version"))
        is_single_version = F.col("_month").cast("string").isin(*single_version_months)
        return union_by_name(
            df.where(is_single_version), self._newest(df.where(~is_single_version))
        )

    def _settled_months(self, folder_names: Sequence[str]) -> list[str]:
        """Return months found in exactly one folder. Empty if a folder is unpartitioned, as it could hold any month."""
        if not self.dated_by:
            return []
        listings = (
            filesystem.list_names(self.spark, f"{self.folder}/{name}")
            for name in folder_names
        )
        entry_counts = Counter(entry for listing in listings for entry in listing)
        if any(entry.endswith(".parquet") for entry in entry_counts):
            return []
        return [
            month_match[1]
            for entry, count in entry_counts.items()
            if count == 1 and (month_match := _MONTH_PARTITION_PATTERN.fullmatch(entry))
        ]

    def _scan(self, folder_names: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, _version bigint, _deleted boolean" + (
            ", _month date" if self.dated_by else ""
        )
        if not folder_names:
            # limit(0) marks the relation as empty, so the optimizer can eliminate joins against it.
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [f"{self.folder}/{name}" for name in folder_names]
        if self.dated_by:
            # Spark's partition discovery supports only one root path per read.
            return union_by_name(*map(self.spark.read.schema(schema).parquet, paths))
        return self.spark.read.schema(schema).parquet(*paths)

    def _all_folders(self) -> list[str]:
        return [
            name
            for name in filesystem.list_names(self.spark, self.folder)
            if _FOLDER_NAME_PATTERN.fullmatch(name)
        ]

    def _live_folders(self, before: int | None = None) -> list[str]:
        """Return each version's last committed folder, from the latest back to the most recent full snapshot."""
        live_folders = []
        for name in reversed(self._all_folders()):
            in_range = before is None or _parse_version(name) < before
            if in_range and filesystem.exists(
                self.spark, f"{self.folder}/{name}/_SUCCESS"
            ):
                live_folders.append(name)
                before = _parse_version(name)
                if name.endswith("full"):
                    break
        return live_folders


def _month_partition_filter(condition: Column) -> Column:
    """Extend a ``_month`` predicate to also match rows from unpartitioned folders."""
    return condition | F.isnull("_month")


def _parse_version(folder_name: str) -> int:
    return int(folder_name[:12])


def _parse_attempt(folder_name: str) -> int:
    return int(folder_name.partition("-")[0].partition(".")[2] or 0)
