"""Panel storage optimized for joins and windows: bucketed by entity, and sorted by entity and day.

Each panel is shuffled once, on write. Joins between stored panels, and windows over the result, need no further
shuffle because a task reads the same bucket of each panel. A panel whose feed hasn't changed is not rewritten.

Spark reads a table's bucketing metadata from the catalog. The store keeps this metadata in its own commit log and
registers panels in the catalog only temporarily, so it needs no metastore and any later session can open it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators.panel import Panel
from panelspark.sources import filesystem
from panelspark.sources.commits import CommitLog, new_attempt_name
from panelspark.workspace import run_concurrently, clone_session

_LAYOUT_SETTINGS = {
    "spark.sql.sources.bucketing.enabled": "true",
    # Rows co-partitioned by entity are also co-partitioned by entity and day.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Each bucket is a single file, so its sort order is reliable.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files intact."""
    name = f"panelspark_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _listed(columns: list[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)


class PanelStore:
    """Named panels sharing an entity key. The first write fixes ``n_buckets`` (default: the shuffle partition count)."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        panel: Panel,
        n_buckets: int | None = None,
    ):
        self.session = clone_session(spark, _LAYOUT_SETTINGS)
        self.folder = filesystem.qualify_path(spark, folder)
        self.panel = panel
        self._log = CommitLog(spark, f"{folder}/_panels")
        self._version = self._log.last_number()
        metadata = self._log.read(self._version)
        self.n_buckets = (
            metadata.get("n_buckets")
            or n_buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        if metadata and (
            metadata["row_key"] != panel.row_key
            or n_buckets not in (None, self.n_buckets)
        ):
            raise ValueError(
                f"{folder} is laid out by {metadata['row_key']} in {self.n_buckets} buckets."
            )
        self._panels = metadata.get("panels", {})

    def __contains__(self, name: str) -> bool:
        return name in self._panels

    def replace(self, panels: Mapping[str, DataFrame]) -> None:
        """Atomically write panels, replacing any with the same names. Each must have one row per entity and day."""
        write_tasks = (
            partial(self._write, df, f"{name}/{new_attempt_name()}")
            for name, df in panels.items()
        )
        new_entries = dict(
            zip(panels, run_concurrently(self.session, *write_tasks), strict=True)
        )
        layout = {"row_key": self.panel.row_key, "n_buckets": self.n_buckets}
        self._log.append(
            self._version + 1, {**layout, "panels": self._panels | new_entries}
        )
        self._version, self._panels = self._version + 1, self._panels | new_entries

    def read(self, name: str) -> DataFrame:
        """Read a stored panel in a session configured to use its bucketing and sort order."""
        metadata = self._panels[name]
        location = f"{self.folder}/{metadata['folder']}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with _temp_catalog_table(self.session) as table_name:
            self.session.sql(
                f"""CREATE TABLE {table_name} ({metadata["schema"]}) USING parquet
                    CLUSTERED BY ({_listed(self.panel.keys)}) SORTED BY ({_listed(self.panel.row_key)})
                    INTO {self.n_buckets} BUCKETS LOCATION '{location}'"""
            )
            return self.session.table(table_name)

    def _write(self, df: DataFrame, folder: str) -> dict[str, str]:
        writer = df.repartition(self.n_buckets, *self.panel.keys).write
        writer.bucketBy(self.n_buckets, *self.panel.keys).sortBy(*self.panel.row_key)
        with _temp_catalog_table(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, format="parquet", path=f"{self.folder}/{folder}"
            )
        return {"folder": folder, "schema": df.schema.toNullable().toDDL()}
