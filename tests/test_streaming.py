"""Streams reach the batch result over several batches, in any order, across a stop and a repeated batch."""

import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from panelspark.jobs import JOBS_BY_CATEGORY
from panelspark.sources.keyed_table import KeyedTable
from panelspark.sources.tables import SCHEMAS, table_path
from panelspark.streaming.counties import stream_county_latest, stream_county_trends
from panelspark.streaming.hospitals import stream_first_report, stream_provisional_rows
from tests.support.tables import (
    to_arrow_table,
    assert_same_rows,
    day,
    read_rows,
    run_sql,
)


def append_input_file(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Add one more file to an input table."""
    folder = Path(table_path(str(data_dir), name))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(name, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("job", JOBS_BY_CATEGORY["streams"])
def test_a_stream_resumes_without_losing_or_doubling_rows(
    spark, data_dirs, tmp_path, monkeypatch, job
):
    """The awkward tables are in random order, so each third holds reports that are late for the one before."""

    def land_third(third: int) -> None:
        for name in SCHEMAS:
            append_input_file(
                tmp_path / "in", name, read_rows(data_dirs["awkward"], name)[third::3]
            )

    def run():
        return job(
            spark, str(tmp_path / "in"), str(tmp_path / "store"), files_per_batch=1
        )

    def commit_then_fail(table, version, *changes, commit=KeyedTable.commit):
        commit(table, version, *changes)
        if version == 1:
            raise RuntimeError("stopped before Spark could record the batch")

    land_third(0)
    land_third(1)
    with monkeypatch.context() as patched:
        patched.setattr(KeyedTable, "commit", commit_then_fail)
        if job is stream_provisional_rows:
            run()
        else:
            with pytest.raises(Exception, match="stopped before"):
                run()
    land_third(2)

    expected = run_sql(data_dirs["awkward"], job.__name__)
    assert_same_rows(run(), expected)
    assert_same_rows(run(), expected)


def test_a_long_running_stream_compacts_its_table(spark, data_dirs, tmp_path):
    n_batches = KeyedTable.compact_after + 2
    for batch in range(n_batches):
        append_input_file(
            tmp_path / "in",
            "county_cases",
            read_rows(data_dirs["awkward"], "county_cases")[batch::n_batches],
        )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")

    latest = stream_county_latest(
        session, str(tmp_path / "in"), str(tmp_path / "store"), files_per_batch=1
    )
    assert_same_rows(latest, run_sql(data_dirs["awkward"], "stream_county_latest"))
    assert len({Path(file).parent for file in latest.inputFiles()}) == 2


def read_table_version(store: Path, table: str, version: int) -> list[dict]:
    (folder,) = (store / table).glob(f"{version:012d}-*")
    return pq.read_table(list(folder.rglob("part-*"))).sort_by("date").to_pylist()


def test_a_late_report_rewrites_only_the_rows_that_it_changes(spark, tmp_path):
    def report(county: str, number: int) -> dict:
        return {
            "state": "S",
            "county": county,
            "date": day(number),
            "cases": number * number,
        }

    on_time = [
        report(county, number)
        for county in "AB"
        for number in range(60)
        if number != 20
    ]
    for rows in (
        on_time,
        [
            report("A", 20) | {"line_no": 500},
            report("B", 3) | {"line_no": 501, "cases": 0},
        ],
    ):
        append_input_file(tmp_path / "in", "county_cases", rows)
        stream_county_trends(spark, str(tmp_path / "in"), str(tmp_path / "store"))

    repaired = read_table_version(tmp_path / "store", "county_trends", 1)
    assert [(row["county"], row["date"]) for row in repaired] == [
        ("A", day(number)) for number in range(20, 35)
    ]


def test_daily_batches_are_exact_across_gaps_new_places_and_very_late_reports(
    spark, tmp_path
):
    def reports(county: str, numbers) -> list[dict]:
        return [
            {"state": "S", "county": county, "date": day(number), "cases": number**2}
            for number in numbers
        ]

    # Before day 100, the place "gap n" has only n rows in the last two months.
    history = [
        row
        for n in range(17)
        for row in reports(f"gap {n}", [*range(40), *range(100 - n, 100)])
    ]
    on_time = [row for n in range(17) for row in reports(f"gap {n}", [100, 101, 102])]
    history += reports("late", set(range(100)) - {5})
    for rows in (history, on_time + reports("late", [5, 100]) + reports("new", [100])):
        append_input_file(tmp_path / "in", "county_cases", rows)
        trends = stream_county_trends(
            spark, str(tmp_path / "in"), str(tmp_path / "store")
        )
    assert_same_rows(trends, run_sql(str(tmp_path / "in"), "stream_county_trends"))


def test_a_first_report_is_written_once_however_old_its_day(spark, tmp_path):
    for hour, cutoffs in enumerate([["2021-01-01"], ["2021-01-01", "2019-01-01"]]):
        download = {"downloaded_at": datetime.datetime(2021, 1, 5, hour), "state": "MN"}
        append_input_file(
            tmp_path / "in",
            "hospital_daily",
            [download | {"reporting_cutoff_start": cutoff} for cutoff in cutoffs],
        )
        stream_first_report(spark, str(tmp_path / "in"), str(tmp_path / "store"))

    batches = [
        read_table_version(tmp_path / "store", "first_reports", version)
        for version in (0, 1)
    ]
    assert [[str(row["date"]) for row in rows] for rows in batches] == [
        ["2021-01-05"],
        ["2019-01-05"],
    ]


def test_a_very_late_report_is_judged_by_the_state_store_and_reads_no_stored_day(
    spark, tmp_path, monkeypatch
):
    def run(hour: int, line_no: int, *cutoffs: str):
        download = {
            "downloaded_at": datetime.datetime(2021, 1, 5, hour),
            "state": "MN",
            "line_no": line_no,
        }
        append_input_file(
            tmp_path / "in",
            "hospital_daily",
            [download | {"reporting_cutoff_start": cutoff} for cutoff in cutoffs],
        )
        return stream_first_report(spark, str(tmp_path / "in"), str(tmp_path / "store"))

    run(5, 1, "2019-01-01", "2019-01-02", "2021-01-01")
    reads = []
    monkeypatch.setattr(
        KeyedTable,
        "read",
        lambda table, read=KeyedTable.read: reads.append(table) or read(table),
    )
    run(6, 2, "2019-01-01")
    firsts = run(4, 3, "2019-01-02").orderBy("date")

    assert len(reads) == 2, "only the results were read"
    assert [
        len(read_table_version(tmp_path / "store", "first_reports", version))
        for version in range(3)
    ] == [3, 0, 1]
    assert [row.line_no for row in firsts.collect()] == [1, 3, 1]
