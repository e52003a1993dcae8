"""Staged tables are cleaned up only by their owning scope, and config overrides are isolated per DataFrame."""

from concurrent.futures import ThreadPoolExecutor

from panelspark.sources import filesystem
from panelspark.workspace import (
    ScratchScope,
    run_concurrently,
    scratch_folder,
    stage,
    with_settings,
)


def test_free_removes_only_folders_created_in_scope(spark):
    before_dir = scratch_folder(spark)
    with ScratchScope() as outer_scope:
        outer_dir, (concurrent_dir,) = scratch_folder(spark), run_concurrently(
            spark, lambda: scratch_folder(spark)
        )
        with ScratchScope() as inner_scope:
            inner_dir = scratch_folder(spark)
        with ScratchScope(), ThreadPoolExecutor() as pool:
            unfreed_dir = scratch_folder(spark)
            other_thread_dir = pool.submit(scratch_folder, spark).result()
    folders = [
        before_dir,
        outer_dir,
        concurrent_dir,
        inner_dir,
        unfreed_dir,
        other_thread_dir,
        after_dir := scratch_folder(spark),
    ]

    inner_scope.free()
    assert [folder for folder in folders if not filesystem.exists(spark, folder)] == [
        inner_dir
    ]
    outer_scope.free()
    assert [folder for folder in folders if filesystem.exists(spark, folder)] == [
        before_dir,
        other_thread_dir,
        after_dir,
    ]


def test_staged_table_is_readable_after_upstream_cleanup(spark):
    with ScratchScope() as scope:
        numbers_df = stage(spark.range(5), "numbers")
    even_df = stage(numbers_df.where("id % 2 = 0"), "even")
    scope.free()
    assert sorted(row.id for row in even_df.collect()) == [0, 2, 4]


def test_unmanaged_folder_with_scratch_prefix_is_not_removed(spark, tmp_path):
    folder = tmp_path / "scratch-0123"
    folder.mkdir()
    filesystem.remove_scratch_folder(spark, str(folder))
    assert folder.is_dir()


def test_with_settings_isolates_overrides_and_inherits_session_config_updates(spark):
    session = spark.newSession()
    override_key = "spark.sql.files.maxRecordsPerFile"
    inherited_key = "spark.sql.shuffle.partitions"
    for n_partitions in ("3", "5"):
        session.conf.set(inherited_key, n_partitions)
        configured_df = with_settings(session.range(0, 6, 1, 1), {override_key: "2"})
        assert len(stage(configured_df, "numbers").inputFiles()) == 3
        assert (
            configured_df.sparkSession.conf.get(inherited_key),
            session.conf.get(override_key),
        ) == (n_partitions, "0")
