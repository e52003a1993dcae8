"""Test batch sizes for file scans and JVM-Python transfers, and memory release in Python workers."""

from __future__ import annotations

import weakref
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from panelspark.llm import arrays
from panelspark.llm.frames import with_small_batches, stage_and_clean_shuffle

VECTORED_READS_SETTING = "parquet.hadoop.vectored.io.enabled"
READER_BATCH_SIZE_SETTING = "spark.sql.parquet.columnarReaderBatchSize"


def get_reader_settings(df) -> set[tuple[str, str]]:
    """Return the (vectored I/O enabled, reader batch size) settings of the file scans in a DataFrame's plan."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    sessions = [scan.relation().sparkSession() for scan in scans]
    return {
        (
            session.conf().get(VECTORED_READS_SETTING, "true"),
            session.conf().get(READER_BATCH_SIZE_SETTING),
        )
        for session in sessions
    }


def make_long_texts(n_rows: int) -> pa.Table:
    return pa.table({"text": [f"{i:09d} " * 1000 for i in range(n_rows)]})


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_reads_small_batches_without_modifying_session_config(
    spark, sample_dir, name
):
    original_config = spark.conf.getAll
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert get_reader_settings(
        dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir)
    ) == {("false", "128")}
    assert spark.conf.getAll == original_config


def test_small_batch_scan_preserves_files_partitions_and_options(spark, tmp_path):
    path = str(tmp_path / "docs")
    source_df = spark.range(6).selectExpr("id", "id % 2 AS part")
    source_df.write.csv(f"{path}-csv", header=True, sep=";")
    source_df.write.parquet(path, partitionBy="part")
    docs = spark.read.parquet(path)
    source_df.write.parquet(path, mode="append", partitionBy="part")
    for input_df in (
        docs,
        docs.where("part = 1"),
        spark.read.csv(f"{path}-csv", header=True, sep=";"),
        source_df,
    ):
        result_df = with_small_batches(input_df)
        assert result_df.schema == input_df.schema and sorted(
            result_df.collect()
        ) == sorted(input_df.collect())


def test_staging_preserves_batch_size_limit(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})

    docs = with_small_batches(
        spark.range(0, 600, 1, 1).selectExpr("repeat(lpad(id, 10, ' '), 1000) AS text")
    )
    sizes = stage_and_clean_shuffle(
        docs.mapInArrow(measure_batches, "n_rows long, n_bytes long"), "sizes"
    ).collect()
    assert (
        sum(row.n_rows for row in sizes) == 600
        and max(row.n_bytes for row in sizes) <= 1 << 20
    )


def test_arrow_task_coalesces_input_splits_output_then_releases_memory(monkeypatch):
    texts = make_long_texts(500)
    chunk_sizes = []
    state_refs = []
    was_freed = []
    monkeypatch.setattr(
        arrays, "release_memory", lambda: was_freed.append(state_refs[0]() is None)
    )

    def process_batches(batches):
        state = np.zeros(10)
        state_refs.append(weakref.ref(state))
        for batch in batches:
            chunk_sizes.append(len(batch))
            yield batch

    output_batches = list(
        arrays.wrap_arrow_task(process_batches)(iter(texts.to_batches(50)))
    )
    assert chunk_sizes == [200, 200, 100] and was_freed == [True]
    assert (
        pa.Table.from_batches(output_batches) == texts
        and max(batch.nbytes for batch in output_batches) <= 1 << 20
    )
    assert list(arrays.wrap_arrow_task(process_batches)(iter([]))) == []


@pytest.mark.parametrize("n_rows", [0, 1, 500])
def test_group_result_is_split_into_small_batches_without_data_loss(n_rows):
    texts = make_long_texts(n_rows)
    result = arrays.finalize_group_result(texts, texts)
    assert result == texts and all(
        batch.nbytes <= 1 << 20 for batch in result.to_batches()
    )


def test_release_memory_releases_initial_arrow_pool_on_every_call(monkeypatch):
    pool = Mock()
    monkeypatch.setattr(pa, "supported_memory_backends", lambda: ["mimalloc", "system"])
    monkeypatch.setattr(pa, "mimalloc_memory_pool", lambda: pool)
    arrays.release_memory()
    arrays.release_memory()
    assert pool.release_unused.call_count == 2
