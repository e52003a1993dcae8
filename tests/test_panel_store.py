"""Test that joins and window functions over bucketed panels run without a shuffle or sort."""

import re

import pytest
from pyspark.sql import functions as F

from panelspark.operators.joins import align_panels
from panelspark.operators.panel import Panel
from panelspark.plans.federal.table import federal_table_from_store
from panelspark.sources.commits import CommitLog
from panelspark.sources.panel_store import PanelStore
from panelspark.sources.tables import SCHEMAS
from panelspark.workspace import clone_session
from tests.support.downloads import stop
from tests.support.tables import (
    assert_same_rows,
    day,
    get_physical_plan,
    read_rows,
    run_sql,
    write_tables,
)

PLACE_PANEL = Panel(["place"])


@pytest.fixture
def plain_session(spark):
    """Return a session with Spark's default co-partitioning requirement and automatic broadcast joins disabled."""
    settings = {
        "spark.sql.requireAllClusterKeysForCoPartition": "true",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return clone_session(spark, settings)


def make_time_series(spark, step: int, value_column: str):
    df = spark.range(0, 3000, step, numPartitions=5)
    date = F.date_add(F.lit(day(0)), (F.col("id") / 50).cast("int"))
    return df.select(F.concat(F.lit("P"), F.col("id") % 50), date, "id").toDF(
        *PLACE_PANEL.row_key, value_column
    )


@pytest.mark.parametrize("how", ["left", "right"])
def test_bucketed_panel_joins_and_windows_do_not_shuffle(
    spark, plain_session, tmp_path, how
):
    def compute_trend(cases_df, tests_df):
        joined_df = align_panels(cases_df, tests_df, on=PLACE_PANEL.row_key, how=how)
        return joined_df.withColumns(
            {
                "new": PLACE_PANEL.increment("cases"),
                "mean": PLACE_PANEL.moving_mean("tests"),
            }
        )

    panels = {
        "cases": make_time_series(spark, 3, "cases"),
        "tests": make_time_series(spark, 7, "tests"),
    }
    store_dir = f"{tmp_path}/it's here"
    PanelStore(spark, store_dir, PLACE_PANEL, n_buckets=6).replace(panels)
    result_df = compute_trend(
        *map(PanelStore(plain_session, store_dir, PLACE_PANEL).read, panels)
    )

    assert_same_rows(result_df, compute_trend(*panels.values()).toArrow())
    assert "SortMergeJoin" in get_physical_plan(
        result_df
    ) and "Window" in get_physical_plan(result_df)
    assert not re.search(r"Exchange|Sort \[", get_physical_plan(result_df))
    assert len(result_df.inputFiles()) == 2 * 6 and not spark.catalog.listTables()
    assert (
        plain_session.conf.get("spark.sql.requireAllClusterKeysForCoPartition")
        == "true"
    )


def test_replace_is_atomic_and_preserves_bucket_count(spark, tmp_path, monkeypatch):
    PanelStore(spark, str(tmp_path), PLACE_PANEL, n_buckets=2).replace(
        {"a": make_time_series(spark, 1000, "n")}
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "append", stop)
        PanelStore(spark, str(tmp_path), PLACE_PANEL).replace(
            dict.fromkeys("ab", make_time_series(spark, 100, "n"))
        )
    store = PanelStore(spark, str(tmp_path), PLACE_PANEL)
    assert store.read("a").count() == 3 and "b" not in store
    with pytest.raises(ValueError, match="in 2 buckets"):
        PanelStore(spark, str(tmp_path), PLACE_PANEL, n_buckets=3)


def test_refreshing_one_federal_feed_does_not_shuffle_joined_table(
    plain_session, data_dirs, tmp_path
):
    tables = {name: read_rows(data_dirs["awkward"], name) for name in SCHEMAS}
    initial_dir = write_tables(
        tmp_path / "morning", **tables | {"lab_tests": tables["lab_tests"][::2]}
    )
    refresh_dir = write_tables(
        tmp_path / "evening",
        lab_tests=tables["lab_tests"],
        state_lookups=tables["state_lookups"],
    )
    federal_table_from_store(plain_session, initial_dir, str(tmp_path / "store"))
    result_df = federal_table_from_store(
        plain_session, refresh_dir, str(tmp_path / "store"), refresh=["testing"]
    )

    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)", get_physical_plan(result_df)
    )
    assert shuffle_keys == [
        "_lookup_state",
        "state_code",
    ], "only the state lookup moves"
    assert_same_rows(result_df, run_sql(data_dirs["awkward"], "federal_table"))
