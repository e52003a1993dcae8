"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.arrays import BATCH_BYTES
from panelspark.operators.skew import get_shuffle_partitions
from panelspark.workspace import read_with_settings, scratch_folder, with_settings

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SMALL_BUFFER_CONF = {
    _ARROW_BATCH_BYTES_KEY: BATCH_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 128,
    "parquet.read.allocation.size": 256 << 10,
    "parquet.page.size": 256 << 10,
    "parquet.page.size.row.check.min": 10,
    "parquet.block.size": 16 << 20,
}

# Vectored I/O reads a row group's entire column chunk at once, and each of its threads retains a buffer of that size.
_DISABLE_VECTORED_IO_CONF = {"parquet.hadoop.vectored.io.enabled": "false"}

# Approximate number of rows, or of partial sums, aggregated per task. Only the final sum is collected to the driver.
ROWS_PER_PARTIAL_SUM = 250_000
FAN_IN = 8


def resolve_column(df: DataFrame, name: str) -> Column:
    """Return the named column bound to ``df``, quoted to handle special characters and unambiguous after a join."""
    return df["`" + name.replace("`", "``") + "`"]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``id`` and ``text``, so that other input columns cannot collide with an operator's internal ones."""
    return docs.select(
        resolve_column(docs, id_column).cast("long").alias("id"),
        resolve_column(docs, text_column).cast("string").alias("text"),
    )


def hash_bucket(n_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash the columns to a bucket in ``[0, n_buckets)``. Deterministic, so retried tasks assign rows identically."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets))


def _cap_size_settings(df: DataFrame, max_sizes: Mapping[str, int]) -> dict[str, str]:
    """Return settings that use each value in ``max_sizes``, or the session's configured value if that is smaller."""
    spark = df.sparkSession
    conf = spark.conf.getAll
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        key: str(min(max_size, parse_bytes(conf.get(key, str(max_size)))))
        for key, max_size in max_sizes.items()
    }


def stage_and_clean_shuffle(df: DataFrame, stage_name: str) -> DataFrame:
    """Materialize a DataFrame to Parquet using small Arrow batches, and have Spark delete its shuffle files immediately.

    Shuffle files would otherwise remain until a later garbage collection. The session's configuration is not modified.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/{stage_name}"
    with_settings(
        df,
        _SHUFFLE_CLEANUP_CONF
        | _cap_size_settings(df, {_ARROW_BATCH_BYTES_KEY: 8 << 20}),
    ).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_small_batches(df: DataFrame) -> DataFrame:
    """Rebind a DataFrame to a session with small Parquet buffers and Arrow batches, whichever caller later executes it.

    Spark's default sizes suit narrow rows. With text columns they produce buffers of tens of MB, many of them off-heap,
    where no memory limit applies and executors do not release what they have allocated.
    """
    return read_with_settings(
        df, _DISABLE_VECTORED_IO_CONF | _cap_size_settings(df, _SMALL_BUFFER_CONF)
    )


def add_shuffled_row_number(
    df: DataFrame, group_column: str, key_columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add consecutive zero-based row numbers within each group, ordered by a hash of ``key_columns``.

    To handle skew, each group is split into hash ranges, which are numbered independently and offset by the row counts
    of the preceding ranges. The result does not depend on the partitioning. ``df`` is scanned twice.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*key_columns), 32)
    bucketed = df.withColumn(
        "_range", F.shiftright(row_hash * get_shuffle_partitions(df), 32)
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy(group_column).orderBy("_range")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy(group_column, "_range")
        .count()
        .select(group_column, "_range", preceding_count.alias("_shift"))
    )
    local_index = (
        F.row_number().over(
            Window.partitionBy(group_column, "_range").orderBy(row_hash, *key_columns)
        )
        - 1
    )
    return bucketed.join(offsets, [group_column, "_range"]).select(
        *df.columns, (F.col("_shift") + local_index).alias(output_column)
    )


def sum_over_partitions(
    df: DataFrame,
    n_rows: int,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_fn(batch)``, an array of fixed ``shape``, over all batches of ``df`` using tree aggregation."""

    def make_aggregator(batch_fn: Callable[[pa.RecordBatch], np.ndarray]) -> Callable:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"total": [sum(map(batch_fn, batches), np.zeros(shape)).tobytes()]}
            )

        return sum_partition

    def merge_partial_sums(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
        return sum(
            (np.frombuffer(total.as_py()).reshape(shape) for total in batch["total"]),
            np.zeros(shape),
        )

    n_tasks = max(ceil(n_rows / ROWS_PER_PARTIAL_SUM), FAN_IN)
    partial_sums = df.coalesce(n_tasks).mapInArrow(
        make_aggregator(batch_fn), "total binary"
    )
    while n_tasks > 1:
        n_tasks = ceil(n_tasks / FAN_IN)
        partial_sums = partial_sums.repartition(n_tasks).mapInArrow(
            make_aggregator(merge_partial_sums), "total binary"
        )
    return merge_partial_sums(partial_sums.toArrow())
