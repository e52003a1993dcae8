"""Utilities for staging intermediate tables, configuring sessions and running independent actions concurrently.

All data is stored under the shared directory set by ``spark.checkpoint.dir``, so intermediate results
survive executor loss.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import lru_cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from panelspark.sources import filesystem

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet v2 delta-encodes integers and strings, which suits time series and line numbers.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

# This much Parquet feed data holds up to a million rows, which need a few hundred MB in a sort or hash table.
STORED_BYTES_PER_TASK = 4 << 20

_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path:
        return path
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelspark-"))
    return sc.getCheckpointDir()


def _library_folder(spark: SparkSession) -> str:
    return f"{shared_folder(spark).rstrip('/')}/panelspark"


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory, for an output or store with no explicit location."""
    path = f"{_library_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
    log.info("%s: writing to %s", purpose, path)
    return path


class ScratchScope:
    """Tracks tables staged inside its ``with`` blocks, so a long job can delete them before the application ends.

    Scopes can be nested, in which case a table is registered with every active scope. Tables staged by other threads
    are not tracked, unless those threads were started by ``run_concurrently``.
    """

    def __init__(self) -> None:
        self.folders: list[tuple[SparkSession, str]] = []

    def __enter__(self) -> ScratchScope:
        _active_scopes.set((*_active_scopes.get(), self))
        return self

    def __exit__(self, *_) -> None:
        _active_scopes.set(_active_scopes.get()[:-1])

    def free(self) -> None:
        """Delete the staged tables. Call this only after all downstream results have been written."""
        while self.folders:
            filesystem.remove_scratch_folder(*self.folders.pop())


_active_scopes: ContextVar[tuple[ScratchScope, ...]] = ContextVar(
    "scratch_owners", default=()
)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the tables staged inside the block on exit, even if an exception is raised."""
    with ScratchScope() as scope:
        try:
            yield
        finally:
            scope.free()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared scratch directory that lasts until its ``ScratchScope`` is freed or the application ends."""
    path = filesystem.make_scratch_folder(spark, _library_folder(spark))
    for scope in _active_scopes.get():
        scope.folders.append((spark, path))
    return path


def stage(
    table: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialise ``table`` as Parquet in a scratch directory and read it back.

    Use this for tables that are read several times: each read then benefits from column and partition pruning.
    """
    spark = table.sparkSession
    path = f"{scratch_folder(spark)}/{purpose}"
    table.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(table.schema).parquet(path)


def write_with_metrics(
    table: DataFrame, write_fn: Callable[[DataFrame], None], **metrics: Column
) -> Row:
    """Write a table and return ``n_rows`` and any other aggregate ``metrics`` observed during the write.

    The metrics need no extra Spark job. Spark counts each write task once, even if it is retried.
    """
    observation = Observation()
    aggregates = {"n_rows": F.count("*"), **metrics}
    write_fn(
        table.observe(
            observation, *(metric.alias(name) for name, metric in aggregates.items())
        )
    )
    return Row(**observation.get)


def stage_with_metrics(
    table: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Like ``stage``, but also return the metrics from ``write_with_metrics``."""
    spark = table.sparkSession
    path = f"{scratch_folder(spark)}/{purpose}"
    observed_metrics = write_with_metrics(
        table, lambda df: df.write.parquet(path), **metrics
    )
    return spark.read.schema(table.schema).parquet(path), observed_metrics


def stage_compressed(
    table: DataFrame, purpose: str, **metrics: Column
) -> tuple[DataFrame, Row]:
    """Like ``stage_with_metrics``, but write with ``COMPACT_PARQUET``. Use this for tables as large as a full feed."""
    spark = table.sparkSession
    path = f"{scratch_folder(spark)}/{purpose}"
    # Counts are smaller and faster to write with delta encoding than with dictionary encoding.
    options = {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in table.dtypes
        if dtype == "bigint"
    }
    options |= COMPACT_PARQUET
    observed_metrics = write_with_metrics(
        table, lambda df: df.write.options(**options).parquet(path), **metrics
    )
    return spark.read.schema(table.schema).parquet(path), observed_metrics


def checkpoint(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` to the shared directory, preserving its partitions and the row order within them."""
    spark = table.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return table.checkpoint()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the config of ``spark``, overridden by ``settings``. The original session is unchanged."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if initial_conf.get(name) != value:
            session.conf.set(name, value)
    return session


@lru_cache(maxsize=16)
def _get_cached_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    return clone_session(spark, dict(settings))


def with_settings(table: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind ``table`` to a session with the given config overrides, which apply to all downstream operations.

    Threads that share the table's original session are unaffected.
    """
    spark = table.sparkSession
    view_name = f"moved_{uuid.uuid4().hex}"
    session = _get_cached_session(
        spark, frozenset({**spark.conf.getAll, **settings}.items())
    )
    table.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def read_with_settings(table: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Like ``with_settings``, but if the table is a plain file scan, also apply the overrides to the file reader.

    Spark takes reader settings from the session that opened the files, regardless of which session runs the query.
    """
    rebound_df = with_settings(table, settings)
    plan = table._jdf.queryExecution().analyzed()
    if (
        plan.nodeName() != "LogicalRelation"
        or plan.relation().getClass().getSimpleName() != "HadoopFsRelation"
    ):
        return rebound_df
    relation = plan.relation()
    jsession = rebound_df.sparkSession._jsparkSession
    copy_args = (
        relation.location(),
        relation.partitionSchema(),
        relation.dataSchema(),
        relation.bucketSpec(),
        relation.fileFormat(),
    )
    return DataFrame(
        jsession.baseRelationToDataFrame(
            relation.copy(*copy_args, relation.options(), jsession)
        ),
        rebound_df.sparkSession,
    )


def estimate_size_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate for a table without running a job. For a plain scan, this is the total file size."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def session_for_size(spark: SparkSession, n_bytes: int) -> SparkSession:
    """Return a session tuned for ``n_bytes`` of Parquet input, or ``spark`` itself if the input fits in one task.

    Feeds compress so well that Spark's default partition sizes give a task tens of millions of rows. This scales the task
    count with the input instead of the task size, and keeps any finer partitioning set by the caller. Shuffle files are
    deleted after each action, so call ``retain_shuffle_files`` on a table before passing it downstream.
    """
    n_tasks = -(-n_bytes // STORED_BYTES_PER_TASK)
    if n_tasks <= 1:
        return spark
    settings = spark.conf.getAll
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name, max_bytes in _TASK_BYTES.items():
        settings[name] = str(
            min(max_bytes, parse_bytes(settings.get(name, str(max_bytes))))
        )
    settings["spark.sql.shuffle.partitions"] = str(
        max(n_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    settings[_SHUFFLE_CLEANUP_SETTING] = "true"
    # The JVM won't JIT-compile methods above this size, which generated code for a wide table can easily exceed.
    settings.setdefault("spark.sql.codegen.hugeMethodLimit", "8000")
    return _get_cached_session(spark, frozenset(settings.items()))


def retain_shuffle_files(table: DataFrame) -> DataFrame:
    """Disable the shuffle file cleanup set by ``session_for_size``, so multiple actions can run on ``table``."""
    cleanup_enabled = table.sparkSession.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
    return (
        with_settings(table, {_SHUFFLE_CLEANUP_SETTING: "false"})
        if cleanup_enabled
        else table
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so straggler tasks don't leave the cluster idle.

    Results are returned in input order. If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
