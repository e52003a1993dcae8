"""Test that releases are atomic: readers see the complete old or new release, wherever a run fails."""

import itertools
from functools import partial

import pytest
from pyspark.sql import functions as F

from panelspark.cli import main
from panelspark.jobs import JOBS
from panelspark.sources import filesystem, releases
from panelspark.sources.releases import (
    Release,
    list_releases,
    open_release,
    superseded_folders,
)
from panelspark.workspace import run_concurrently
from tests.support.downloads import stop
from tests.support.tables import (
    release_earlier,
    read_released_records,
    get_release_folder,
)

OUTPUTS = ["counties", "states", "mobility"]
OTHER_OUTPUTS = {
    "plot_layer": ["features", "rejects"],
    "feature_collections": ["collections"],
    "csv_export_round_trip": ["map_sheets"],
    "county_sorted_export": ["county_feed"],
    "read_case_files": ["rejects"],
    "publish_mobility_files": ["mobility", "mobility_records", "rejects"],
}


def sizes(output_dir) -> list[int]:
    return [len(read_released_records(output_dir, name)) for name in OUTPUTS]


def test_concurrent_releases_preserve_all_tables(spark, tmp_path, monkeypatch):
    call_counter = itertools.count()
    original_open_release = releases.open_release

    def open_with_concurrent_commit(*args):
        current_release = original_open_release(*args)
        if next(call_counter) == 0:
            release_earlier(spark, tmp_path, "rival", "n", "1")
        return current_release

    monkeypatch.setattr(releases, "open_release", open_with_concurrent_commit)
    run_concurrently(
        spark,
        *(partial(release_earlier, spark, tmp_path, name, "n", "1") for name in "abc"),
    )
    current_release = original_open_release(spark, str(tmp_path))
    assert (current_release.number, set(current_release.tables)) == (
        4,
        {"a", "b", "c", "rival"},
    )


def test_caught_write_failure_still_blocks_release(spark, tmp_path):
    with pytest.raises(InterruptedError), Release(
        spark, str(tmp_path), on_written=stop
    ) as release:
        with pytest.raises(InterruptedError):
            release.write("a", spark.range(1))
    assert open_release(spark, str(tmp_path)).number == 0


def test_rollback_restores_release_and_superseded_folders_are_listed(spark, tmp_path):
    for value in "xyz":
        release_earlier(spark, tmp_path, "a", "n", value)
    main(["roll_back", "--output-dir", str(tmp_path), "--release", "1"])
    Release(spark, str(tmp_path)).write("a", spark.range(1))
    assert read_released_records(tmp_path, "a") == [{"n": "x"}]

    release_history = sorted(list_releases(spark, str(tmp_path)).collect())
    assert [row[:3] for row in release_history] == [
        (number, "a", 1) for number in (1, 2, 3, 4)
    ]
    assert superseded_folders(spark, str(tmp_path)) == [
        f"{tmp_path}/{release_history[1].folder.removesuffix('/a')}"
    ]


def test_layers_exports_and_rejects_are_replaced_only_on_success(
    spark, data_dirs, tmp_path, monkeypatch
):
    def run_job(job):
        JOBS[job](spark, data_dirs["awkward"], str(tmp_path / job))
        return open_release(spark, str(tmp_path / job))

    def read_part_files(release):
        folders = (
            get_release_folder(tmp_path / release.output_dir, name)
            for name in release.tables
        )
        return {
            path: path.read_bytes()
            for folder in folders
            for path in folder.rglob("part-*")
        }

    runs = [partial(run_job, job) for job in OTHER_OUTPUTS]
    first_releases = run_concurrently(spark, *runs)
    assert [sorted(first_release.tables) for first_release in first_releases] == list(
        OTHER_OUTPUTS.values()
    )
    original_files = list(map(read_part_files, first_releases))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "move", stop)
        run_concurrently(spark, *runs)
    assert list(map(read_part_files, first_releases)) == original_files

    for first_release, second_release in zip(
        first_releases, run_concurrently(spark, *runs), strict=True
    ):
        assert second_release.number == 2
        for name, metadata in second_release.tables.items():
            assert second_release.folder_of(name) != first_release.folder_of(name)
            assert (
                second_release.read(name).count()
                == metadata["n_rows"]
                == first_release.read(name).count()
            )


@pytest.mark.parametrize("n_rows", [0, 3000])
def test_text_and_parquet_round_trip_and_line_order_is_preserved(
    spark, tmp_path, n_rows
):
    df = spark.range(n_rows).select(
        F.concat(F.lit("g"), F.col("id") % 2).alias("group"), "id"
    )
    lines_df = df.withColumn("line", F.col("id").cast("string")).orderBy(
        "group", F.desc("id")
    )
    with Release(spark, str(tmp_path)) as release:
        release.write_lines("lines", lines_df, ["group"])
        release.write_parquet("rows", df)

    assert sorted(release.published.read("rows").collect()) == sorted(df.collect())
    assert sorted(release.published.read("lines").collect()) == sorted(
        lines_df.drop("id").collect()
    )
    part_files = sorted(get_release_folder(tmp_path, "lines").glob("group=g0/part-*"))
    assert [
        int(line) for path in part_files for line in path.read_text().split()
    ] == list(range(0, n_rows, 2))[::-1]
