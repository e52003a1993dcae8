"""Tests for ingesting files on disk that are overwritten, truncated or redelivered. All files are synthetic."""

import itertools
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from panelspark.operators.quality import DataQualityError
from panelspark.plans.county.reload import reload_county_download
from panelspark.plans.landing.ledger import (
    LandingStore,
    feed_table_name,
    ingest_landing_folder,
)
from panelspark.sources.commits import CommitLog
from panelspark.sources.tables import read_table
from tests.support.downloads import write_with_unique_mtime, stop
from tests.support.tables import day

HEADER = "date,county,state,fips,cases,deaths\n"


def make_cases_csv(*death_counts: int) -> str:
    return HEADER + "".join(
        f"2020-07-20,Frêne,S,01001,1,{deaths}\n" for deaths in death_counts
    )


class LedgerLoader:
    """Test harness that runs ``ingest_landing_folder`` on a single feed."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.landing = folder / "in/cases"
        self.store = folder / "store"

    def run(self) -> list[int]:
        ledger_df = ingest_landing_folder(
            self.spark, "unused", str(self.landing.parent), str(self.store)
        )
        assert dict(ledger_df.dtypes)["file_id"] == "bigint"
        self.ledger, stored_deaths = (
            sorted(ledger_df.select("file_id", "record_no", "outcome").collect()),
            self.stored(),
        )
        assert sum(row.outcome == "loaded" for row in self.ledger) == len(stored_deaths)
        return stored_deaths

    def stored(self) -> list[int]:
        store = LandingStore(self.spark, str(self.store))
        if not store.parts(feed_table_name("cases")):
            return []
        return [
            int(deaths)
            for _, deaths in sorted(
                store.read(feed_table_name("cases"))["line_no", "deaths"].collect()
            )
        ]


def test_interrupted_or_rejected_reload_does_not_retire_rows(
    spark, tmp_path, monkeypatch
):
    def reload(content: str):
        write_with_unique_mtime(tmp_path / "in/county_cases.csv", content)
        return reload_county_download(
            spark, str(tmp_path / "in"), str(tmp_path / "store")
        )

    def fail_after_writing_changes(
        writer, path, original_write=DataFrameWriter.parquet, **options
    ):
        original_write(writer, path, **options)
        return "/changes/" in path and stop()

    reload(make_cases_csv(1))
    for content, message in [
        ("<html>Try again later</html>", "no column"),
        (make_cases_csv(2) + "2020-07-21,As", "cut off"),
    ]:
        with pytest.raises(DataQualityError, match=message):
            reload(content)
    for target, method_name, stub in [
        (DataFrameWriter, "parquet", fail_after_writing_changes),
        (CommitLog, "append", stop),
    ]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(target, method_name, stub)
            reload(make_cases_csv(3))
    versions_df = reload(make_cases_csv(4)).select(
        "date", "loaded_run", "retired_run", "deaths"
    )
    assert sorted(versions_df.collect()) == [(day(0), 1, 2, 1), (day(0), 2, None, 4)]
