"""Test the published files and stores that jobs write, including after reruns and failures."""

import datetime

import pyarrow.parquet as pq
import pytest

from panelspark.cli import main
from panelspark.operators.quality import DataQualityError
from panelspark.plans.county.revisions import apply_load, open_county_store
from panelspark.plans.county.series import county_sorted_export
from panelspark.plans.federal.catch_up import (
    hospital_history_catch_up,
    open_hospital_store,
)
from panelspark.plans.federal.table import federal_daily_run
from panelspark.sources.tables import BEDS, SCHEMAS
from tests.support.tables import (
    to_arrow_table,
    assert_same_rows,
    day,
    published,
    read_rows,
    read_released_records,
    get_release_folder,
    run_sql,
    write_tables,
)


def test_sorted_export_preserves_row_order_across_files(spark, data_dirs, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    county_sorted_export(session, data_dirs["awkward"], str(tmp_path))

    expected = run_sql(data_dirs["awkward"], "county_sorted_export").sort_by(
        "sort_position"
    )
    assert [
        int(row["line_no"]) for row in read_released_records(tmp_path, "county_feed")
    ] == expected["line_no"].to_pylist()
    assert len(list(get_release_folder(tmp_path, "county_feed").glob("part-*"))) > 1


def test_incremental_federal_runs_match_full_run(spark, data_dirs, tmp_path):
    tables = {name: read_rows(data_dirs["awkward"], name) for name in SCHEMAS}
    # The two batches overlap, and the second starts between two downloads that have the same latest date.
    for run_index, hours in enumerate([range(0, 14), range(9, 24)]):
        downloads = [
            row
            for row in tables["hospital_daily"]
            if row["downloaded_at"].hour in hours
        ]
        input_dir = write_tables(
            tmp_path / f"in{run_index}", **tables | {"hospital_daily": downloads}
        )
        freshness_df = federal_daily_run(
            spark, input_dir, str(tmp_path / "store"), str(tmp_path / "out")
        )

    assert_same_rows(freshness_df, run_sql(data_dirs["awkward"], "federal_daily_run"))
    columns = [
        "state",
        "date",
        "currently_hospitalized",
        "provisional",
        "hosp_change",
        "last_hosp",
    ]
    expected = (
        run_sql(data_dirs["awkward"], "federal_table").select(columns).to_pylist()
    )
    assert sorted(
        [row[name] for name in columns]
        for row in read_released_records(tmp_path / "out", "federal")
    ) == sorted(
        ["" if value is None else str(value) for value in row.values()]
        for row in expected
    )


def test_revision_recomputes_next_row_and_loads_are_idempotent(spark, tmp_path):
    store = open_county_store(spark, str(tmp_path))

    def load_reports(*reports: tuple[int, int, int]) -> int:
        county_key = {"state": "S", "county": "C"}
        rows = [
            county_key | {"line_no": line, "date": day(offset), "cases": total}
            for line, offset, total in reports
        ]
        apply_load(store, spark.createDataFrame(to_arrow_table("county_cases", rows)))
        return store.written_by(store.next_version() - 1).count()

    initial_reports = [(1, 0, 10), (2, 1, 20), (3, 2, 30), (4, 3, 40)]
    revision = (5, 1, 25)
    assert [
        load_reports(*initial_reports),
        load_reports(revision),
        load_reports(revision),
        load_reports(*initial_reports),
    ] == [4, 2, 0, 0]
    assert [row.new_cases for row in sorted(store.read().collect())] == [10, 15, 5, 10]


def test_history_catch_up_supersedes_provisional_rows(spark, tmp_path):
    downloads = [
        {
            "downloaded_at": datetime.datetime(2020, 8, n),
            "reporting_cutoff_start": str(day(n - 4)),
        }
        | {"state": state, BEDS: 9}
        for n, state in [(2, "MN"), (2, "NC"), (3, "MN"), (4, "MN")]
    ]

    def run_catch_up(run_index: int, *history: tuple[str, int, int]) -> list[tuple]:
        rows = [
            {"state": state, "date": str(day(n)), BEDS: beds}
            for state, n, beds in history
        ]
        input_dir = write_tables(
            tmp_path / f"in{run_index}",
            hospital_history=rows,
            hospital_daily=downloads[: 3 + run_index],
        )
        return sorted(
            hospital_history_catch_up(
                spark, input_dir, str(tmp_path / "store")
            ).collect()
        )

    assert run_catch_up(0, ("MN", -9, 1), ("MN", 1, 2), ("MN", 2, 3)) == [
        ("MN", day(1), "added", None, 2),
        ("MN", day(2), "settled", 9, 3),
        ("NC", day(2), "withdrawn", 9, None),
    ]
    updated_history = [("MN", 1, 2), ("MN", 2, 4), ("MN", 3, 5)]
    assert run_catch_up(1, *updated_history) == [
        ("MN", day(2), "revised", 3, 4),
        ("MN", day(3), "settled", 9, 5),
    ]
    assert run_catch_up(2, *updated_history) == []

    stored_df = open_hospital_store(spark, str(tmp_path / "store")).read()
    assert sorted(
        stored_df.select("date", "currently_hospitalized", "is_provisional").collect()
    ) == [
        (day(-9), 1, False),
        (day(1), 2, False),
        (day(2), 4, False),
        (day(3), 5, False),
        (day(4), 9, True),
    ]
