"""Query plan properties that results on small inputs would not reveal."""

import re
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from panelspark.jobs import JOBS
from panelspark.operators.dedupe import first_per_key
from panelspark.operators.joins import join_lookup
from panelspark.sources import landed
from panelspark.sources.keyed_table import KeyedTable
from panelspark.sources.tables import read_table
from panelspark.workspace import stage
from tests.support.tables import (
    assert_same_rows,
    day,
    get_physical_plan,
    run_sql,
    write_tables,
)

N_ROWS = 60_000


@pytest.fixture
def cluster_like(spark):
    """Return a session with auto-broadcast and partition coalescing disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def make_skewed_facts(session, hot_key):
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id") % 1000)
    return session.range(N_ROWS, numPartitions=8).withColumn("k", key)


def make_deduplicated_lookup(session):
    df = session.range(2000).select(
        (F.col("id") % 1000).alias("k"), F.col("id").alias("v")
    )
    return first_per_key(df, ["k"], "v")


def assert_balanced_and_complete(joined_df) -> None:
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in rows if row.k == row.v) == list(range(N_ROWS))
    assert max(Counter(row.task for row in rows).values()) < N_ROWS / 8


@pytest.mark.parametrize("hot_key", [7, None])
def test_salting_distributes_hot_key_without_aqe_skew_join(cluster_like, hot_key):
    cluster_like.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    facts_df = make_skewed_facts(cluster_like, hot_key)
    assert_balanced_and_complete(
        join_lookup(facts_df, make_deduplicated_lookup(cluster_like), "k", salt=True)
    )


def test_aqe_splits_skewed_partition_in_lookup_join(cluster_like):
    cluster_like.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    cluster_like.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts_df = make_skewed_facts(cluster_like, 7)
    assert_balanced_and_complete(
        join_lookup(facts_df, make_deduplicated_lookup(cluster_like), "k")
    )


def test_small_lookup_is_broadcast_without_salting(spark):
    plan = get_physical_plan(
        join_lookup(
            make_skewed_facts(spark, 7), make_deduplicated_lookup(spark), "k", salt=True
        )
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize("name", ["county_latest_rows", "short_series"])
def test_salted_joins_match_reference_sql(cluster_like, data_dirs, name):
    result_df = JOBS[name](cluster_like, data_dirs["awkward"])
    assert "_salt" in get_physical_plan(result_df)
    assert_same_rows(result_df, run_sql(data_dirs["awkward"], name))


@pytest.mark.parametrize(
    ("n_copies", "expected"),
    [(0, ["Exchange"]), (1000, ["WindowGroupLimit", "Exchange", "Exchange"])],
)
@pytest.mark.parametrize("name", ["county_daily_increments", "tracking_trends"])
def test_time_series_jobs_shuffle_once_unless_hot_key_needs_early_dedup(
    spark, tmp_path, name, n_copies, expected
):
    reports = [
        (f"S{state_id}", day_number)
        for state_id in range(1000)
        for day_number in (1, 2)
    ] + [("S7", 1)] * n_copies
    data_dir = write_tables(
        tmp_path,
        county_cases=[
            {"state": state, "county": "C", "date": day(n), "cases": n}
            for state, n in reports
        ],
        tracking=[
            {"state": state, "date": 20200800 + n, "positive_increase": n}
            for state, n in reports
        ],
    )
    result_df = JOBS[name](spark, data_dir)
    operators = re.findall(
        r"Exchange|WindowGroupLimit.*Partial", get_physical_plan(result_df)
    )
    assert [operator.split()[0] for operator in reversed(operators)] == expected
    assert_same_rows(result_df, run_sql(data_dir, name))


def test_landing_scan_runs_once_and_reads_only_requested_feed(spark, tmp_path):
    for feed in ("cases", "sheet"):
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "a.csv").write_text("n\n1\n")
    files_df = landed.read_landing_folder(spark, str(tmp_path), "cases")
    records_df = landed.decode_csv_files(
        files_df, landed.PLAIN_CSV, {"n": landed.HeaderRef("n")}
    )
    assert (
        get_physical_plan(records_df).count("FileScan")
        == get_physical_plan(landed.decode_json_files(files_df)).count("FileScan")
        == 1
    )
    assert [path.split("/")[-2] for path in records_df.inputFiles()] == ["cases"]


def get_shuffle_row_counts(df) -> list[int]:
    """Execute the DataFrame and return the number of rows written by each shuffle. AQE must be disabled."""

    def collect_shuffle_counts(node) -> list[int]:
        child_counts = [
            n
            for i in range(node.children().size())
            for n in collect_shuffle_counts(node.children().apply(i))
        ]
        is_shuffle = node.nodeName() == "Exchange"
        return (
            [node.metrics().apply("shuffleRecordsWritten").value(), *child_counts]
            if is_shuffle
            else child_counts
        )

    df.collect()
    return collect_shuffle_counts(df._jdf.queryExecution().executedPlan())


def test_keyed_table_read_shuffles_only_months_written_by_multiple_versions(
    cluster_like, tmp_path
):
    cluster_like.conf.set("spark.sql.adaptive.enabled", "false")
    table = KeyedTable(
        cluster_like, str(tmp_path), "date date, cases int", ["date"], dated_by="date"
    )
    history = {date(2020, 1, 1) + timedelta(n): 0 for n in range(366)}
    upserts = {date(2020, 12, 31): 1, date(2021, 1, 1): 1}
    deleted_date = date(2020, 2, 3)
    table.commit(0, cluster_like.createDataFrame(list(history.items()), table.schema))
    deletes_df = cluster_like.createDataFrame([(deleted_date,)], "date date")
    table.commit(
        1, cluster_like.createDataFrame(list(upserts.items()), table.schema), deletes_df
    )

    assert get_shuffle_row_counts(table.read()) == [29 + 31 + 2]
    assert sorted(table.read().collect()) == sorted(
        row for row in (history | upserts).items() if row[0] != deleted_date
    )


def test_all_months_are_merged_when_a_version_is_unpartitioned(spark, tmp_path):
    unpartitioned = KeyedTable(spark, str(tmp_path), "date date, cases int", ["date"])
    unpartitioned.commit(
        0, spark.createDataFrame([(day(0), 0), (day(50), 0)], unpartitioned.schema)
    )
    partitioned = replace(unpartitioned, dated_by="date")
    partitioned.commit(1, spark.createDataFrame([(day(0), 1)], partitioned.schema))
    assert sorted(partitioned.read().collect()) == [(day(0), 1), (day(50), 0)]


@pytest.mark.parametrize(
    ("name", "table", "costly_step"),
    [
        ("federal_table", "case_death", "submission_date"),
    ],
)
def test_expensive_input_transformation_runs_once(
    spark, data_dirs, monkeypatch, name, table, costly_step
):
    written_dfs = []
    original_write = type(spark.range(0)).write
    monkeypatch.setattr(
        type(spark.range(0)),
        "write",
        property(lambda df: written_dfs.append(df) or original_write.fget(df)),
    )
    written_dfs.append(JOBS[name](spark, data_dirs["awkward"]))
    consumer_dfs = [
        df for df in written_dfs if any(table in path for path in df.inputFiles())
    ]
    assert sum(costly_step in get_physical_plan(df) for df in consumer_dfs) == 1


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dirs):
    assert "ventilator" not in get_physical_plan(
        JOBS["state_scorecard"](spark, data_dirs["awkward"])
    )
    labels_plan = get_physical_plan(JOBS["plot_labels"](spark, data_dirs["awkward"]))
    assert "EqualTo(include,y)" in labels_plan and "geometry" not in labels_plan


@pytest.mark.job(*JOBS)
def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(plan):
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
