"""Tests for the disk, memory and network optimizations on large feeds, using small feeds with lowered thresholds."""

import csv
import gzip
import re
from pathlib import Path

import pytest

from panelspark import workspace
from panelspark.jobs import JOBS
from panelspark.plans.county.reload import reload_county_download
from panelspark.sources import sinks
from panelspark.sources.releases import open_release
from panelspark.sources.tables import read_table
from tests.support.tables import (
    assert_same_rows,
    day,
    get_physical_plan,
    get_release_folder,
    run_sql,
    write_tables,
)


@pytest.fixture
def session(spark, tmp_path, monkeypatch):
    """Return a session with a per-test shared folder and thresholds lowered so every feed is treated as large."""
    monkeypatch.setattr(sinks, "MAX_PLAIN_ROWS", 0)
    monkeypatch.setattr(workspace, "STORED_BYTES_PER_TASK", 2048)
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path / "shared"))
    return workspace.clone_session(spark, {"spark.sql.shuffle.partitions": "2"})


def list_staged_tables(tmp_path: Path) -> list[Path]:
    return list(tmp_path.glob("shared/*/scratch-*"))


def assert_gzipped_and_complete(session, output_dir: Path, *table_names: str) -> None:
    for name in table_names:
        n_records = 0
        for part_file in get_release_folder(output_dir, name).glob("part-*"):
            with gzip.open(part_file, "rt", encoding="utf-8", newline="") as csv_file:
                n_records += len(list(csv.DictReader(csv_file)))
        assert (
            0
            < n_records
            == open_release(session, str(output_dir)).tables[name]["n_rows"]
        )


def test_reload_cleans_up_staged_tables_and_builds_history_with_one_shuffle(
    session, tmp_path
):
    # (day offset, cases) pairs. Day 1 is duplicated and updated; day 2 is deleted for two runs, then reinserted unchanged.
    downloads = [
        [(0, 5), (1, 6), (1, 7), (2, 8)],
        [(0, 5), (1, 7), (1, 6)],
        [(1, 7), (0, "")],
        [(2, 8), (0, "")] * 2,
    ]
    for download in downloads:
        records = "".join(
            f"{day(offset)},Ash,Maine,,{cases},\n" for offset, cases in download
        )
        (tmp_path / "county_cases.csv").write_text(
            f"date,county,state,fips,cases,deaths\n{records}"
        )
        versions_df = reload_county_download(
            session, str(tmp_path), str(tmp_path / "store")
        )
    assert not list_staged_tables(tmp_path)
    assert get_physical_plan(versions_df).count(
        "Exchange"
    ) == 1 and "Join" not in get_physical_plan(versions_df)
    assert sorted(
        versions_df.select("date", "loaded_run", "retired_run", "cases").collect()
    ) == [
        (day(0), 1, 3, 5),
        (day(0), 3, None, None),
        (day(1), 1, 2, 6),
        (day(1), 2, 4, 7),
        (day(2), 1, 2, 8),
        (day(2), 4, None, 8),
    ]


@pytest.mark.parametrize(("files_per_batch", "n_bundles"), [(None, 1), (25, 2)])
def test_snapshot_stream_lists_bundles_instead_of_individual_files(
    spark, tmp_path, files_per_batch, n_bundles
):
    files = [
        {
            "feed": "snapshot",
            "file_name": f"{n}.csv",
            "content": f"state,date\nS{n},2021-01-01".encode(),
        }
        for n in range(1, 41)
    ]
    data_dir = write_tables(tmp_path / "in", landed_files=files)
    store_dir = tmp_path / "store"
    records_df = JOBS["stream_snapshot_files"](
        spark, data_dir, str(store_dir), files_per_batch, n_runs=1
    )
    assert sorted(records_df.select("file_id", "state").collect()) == [
        (n, f"S{n}") for n in range(1, 41)
    ]
    assert len(list(store_dir.glob("inbox/copies/**/part-*"))) == n_bundles
    assert len(list(store_dir.glob("checkpoint/commits/[0-9]*"))) == n_bundles


@pytest.mark.parametrize("name", ["key_uniqueness", "row_uniqueness"])
def test_uniqueness_shuffle_partitions_scale_with_feed_size(session, tmp_path, name):
    def count_shuffle_partitions(n_rows: int) -> int:
        rows = [
            {"state": "S", "county": f"C{n // 2}", "date": day(0), "cases": n // 3}
            for n in range(n_rows)
        ]
        data_dir = write_tables(tmp_path / str(n_rows), county_cases=rows)
        counts_df = JOBS[name](session, data_dir)
        max_partitions = max(
            map(
                int,
                re.findall(
                    r"hashpartitioning\(.*, (\d+)\)", get_physical_plan(counts_df)
                ),
            )
        )
        assert (
            int(counts_df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes"))
            <= 8 << 20
        )
        assert_same_rows(counts_df, run_sql(data_dir, name))
        return max_partitions

    assert count_shuffle_partitions(4000) >= 3 * count_shuffle_partitions(1000)
    assert session.conf.get("spark.sql.shuffle.partitions") == "2"
