"""Tests for file scans, published CSV, the snapshot store, keyed tables and the shared workspace."""

import csv
import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from panelspark import workspace
from panelspark.functions.csv_text import LATIN_1
from panelspark.sources import sinks, snapshots
from panelspark.sources.keyed_table import KeyedTable
from panelspark.sources.landed import CsvFormat
from tests.support.awkward import FREE_TEXTS
from tests.support.tables import day

SECOND_LINE_HEADER_FORMAT = CsvFormat(encoding=LATIN_1, lines_before_header=1)


def write_files(folder: Path, encoding: str = "utf-8", **contents: str) -> str:
    for name, text in contents.items():
        (folder / name).write_bytes(text.encode(encoding))
    return str(folder)


def test_published_csv_round_trips_through_spark_and_python_readers(spark, tmp_path):
    rows = [
        (text, n)
        for n, text in enumerate(
            [*FREE_TEXTS, "\r", "a\rb", "\t", "\\N", "null", "﻿mark", ',"']
        )
    ]
    df = spark.createDataFrame(rows, "text string, n int").coalesce(2)
    folder = tmp_path / "texts"
    sinks.write_csv(df, str(folder))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        sinks.write_csv(df, str(folder))

    assert (
        sorted(
            sinks.read_published_csv(spark, str(folder), df.schema).collect(),
            key=lambda row: row.n,
        )
        == rows
    )
    parsed_rows = []
    for part_file in sorted(folder.glob("part-*")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            parsed_rows += [
                (record["text"], int(record["n"]))
                for record in csv.DictReader(csv_file)
            ]
    assert parsed_rows == [(text or "", n) for text, n in rows]


class TestSnapshots:
    SCHEMA = "download int, date date, beds bigint"

    def save(self, spark, store_dir: Path, *rows: tuple) -> list[tuple]:
        downloads_df = spark.createDataFrame(rows, self.SCHEMA)
        snapshots.save_snapshots(
            snapshots.assign_snapshot_dates(downloads_df, "download"), str(store_dir)
        )
        stored_df = snapshots.read_snapshots(spark, str(store_dir), self.SCHEMA)
        return sorted(stored_df.select("snapshot_date", "beds").collect())

    def test_later_download_overwrites_only_its_snapshot_partition(
        self, spark, tmp_path
    ):
        self.save(
            spark,
            tmp_path,
            (1, day(1), 10),
            (2, day(1), 20),
            (2, day(2), 21),
            (3, None, 30),
        )
        assert self.save(spark, tmp_path, (4, day(2), 40), (4, None, 41)) == [
            (day(1), 10),
            (day(2), 40),
            (day(2), 41),
        ]

    def test_unions_older_snapshots_by_name_and_raises_on_malformed_records(
        self, spark, tmp_path
    ):
        old_partition = tmp_path / f"snapshot_date={day(0)}"
        old_partition.mkdir()
        write_files(old_partition, part="beds,note\n5,x\n")
        assert self.save(spark, tmp_path, (1, day(1), 10)) == [
            (day(0), 5),
            (day(1), 10),
        ]

        # Synthetic snapshot with a truncated record.
        write_files(old_partition, part="beds,note\n5")
        with pytest.raises(Exception, match="damaged: cell_count"):
            self.save(spark, tmp_path, (1, day(1), 10))


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path) -> KeyedTable:
        return KeyedTable(
            spark, str(tmp_path), "k string, v int", ["k"], compact_after=2
        )

    def commit(
        self, table: KeyedTable, version: int, deletes: str = "", **upserts: int | None
    ) -> dict:
        upserts_df = table.spark.createDataFrame(upserts.items(), table.schema)
        table.commit(
            version,
            upserts_df,
            table.spark.createDataFrame([(key,) for key in deletes], "k string"),
        )
        return dict(table.read().collect())

    def test_applies_upserts_and_deletes_across_compactions(self, table):
        assert table.read().collect() == []
        assert self.commit(table, 0, a=1, b=2, c=3) == {"a": 1, "b": 2, "c": 3}
        assert self.commit(table, 1, deletes="b", a=None) == {"a": None, "c": 3}
        assert self.commit(table, 2, deletes="c", d=4) == {"a": None, "d": 4}
        assert table.superseded_folders() == []
        assert self.commit(table, 3, b=5) == {"a": None, "b": 5, "d": 4}

        assert dict(table.read(before=1).collect()) == {"a": 1, "b": 2, "c": 3}
        assert [Path(path).name for path in table.superseded_folders()] == [
            "000000000000-full",
            "000000000001-changes",
        ]

    def test_incomplete_commit_is_invisible_and_can_be_retried(self, table, tmp_path):
        self.commit(table, 0, a=1)
        with pytest.raises(Exception, match="lost"):
            table.commit(
                1,
                table.read().withColumn("v", F.raise_error(F.lit("lost")).cast("int")),
            )
        assert (table.next_version(), dict(table.read().collect())) == (1, {"a": 1})

        assert (
            self.commit(table, 1, b=2) == self.commit(table, 1, b=2) == {"a": 1, "b": 2}
        )
        with pytest.raises(ValueError, match="past version 0"):
            self.commit(table, 0, a=9)

    def test_version_stays_visible_until_recommit_completes(self, table):
        self.commit(table, 0, a=1)
        self.commit(table, 1, b=2)
        before_recommit_df = table.read()
        with pytest.raises(Exception, match="lost"):
            table.commit(
                1,
                table.read(before=1).withColumn(
                    "v", F.raise_error(F.lit("lost")).cast("int")
                ),
            )
        assert dict(table.read().collect()) == {"a": 1, "b": 2}

        assert self.commit(table, 1, c=3) == {"a": 1, "c": 3}
        assert dict(before_recommit_df.collect()) == {"a": 1, "b": 2}
        superseded = [Path(path).name for path in table.superseded_folders()]
        assert superseded == ["000000000001-changes", "000000000001.000001-changes"]


def test_staged_tables_are_written_to_session_shared_folder(spark):
    staged_df = workspace.stage(spark.range(3), "numbers")
    assert all(
        workspace.shared_folder(spark).removeprefix("file:") in file
        for file in staged_df.inputFiles()
    )
    assert staged_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_propagates_exceptions(spark):
    assert workspace.run_concurrently(
        spark, spark.range(2).count, spark.range(3).count
    ) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
