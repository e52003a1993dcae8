"""Test job metrics and blocking data quality checks against manually computed results."""

import datetime
import inspect
import logging

import pytest

from panelspark.jobs import JOBS
from panelspark.operators.joins import union_by_name
from panelspark.operators.quality import DataQualityError
from panelspark.plans.federal import table as federal
from panelspark.sources.tables import BEDS
from tests.support.tables import (
    day,
    release_earlier,
    read_released_records,
    write_tables,
)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    """Write three days for one place per feed, duplicating each feed's last row and the state's population row."""
    day_offsets = [0, 1, 2, 2]
    state_row = {
        "source": "population",
        "state": "23",
        "county": "000",
        "stname": "Maine",
        "ctyname": "Maine",
    }
    download = {"downloaded_at": datetime.datetime(2020, 8, 1), "state": "ME", BEDS: 4}
    return write_tables(
        tmp_path_factory.mktemp("reports"),
        county_cases=[
            {"state": "Maine", "county": "Ash", "date": day(n), "cases": 2 * 3**n}
            for n in day_offsets
        ],
        state_cases=[
            {"state": "Maine", "fips": "23", "date": day(n)} for n in day_offsets
        ],
        tracking=[{"state": "ME", "date": 20200720 + n} for n in day_offsets],
        case_death=[
            {"state": "ME", "submission_date": f"7/{20 + n}/2020" + " " * i}
            for i, n in enumerate(day_offsets)
        ],
        county_lookups=[
            state_row,
            state_row,
            *({"source": "metro", "fipscounty": code} for code in ("01001", "1001.0")),
        ],
        hospital_daily=[
            download | {"reporting_cutoff_start": str(day(n))} for n in day_offsets
        ],
    )


@pytest.mark.parametrize(
    ("name", "figures"),
    [
        (
            "case_death_panel",
            ["federal case feed keys: 4 in all, 3 distinct, share 0.75"],
        ),
        (
            "county_dimension",
            ["metro lookup: 2 rows, 1 after", "population lookup: 2 rows, 1 after"],
        ),
        (
            "federal_table",
            [
                "federal case feed keys: 4 in all, 3 distinct",
                "federal table keys: 0 in all",
            ],
        ),
    ],
)
def test_jobs_log_metrics(spark, data, caplog, name, figures):
    with caplog.at_level(logging.INFO, "panelspark"):
        JOBS[name](spark, data)
    assert [message for message in figures if message not in caplog.text] == []


@pytest.mark.parametrize("name", ["federal_table"])
def test_write_metrics_trigger_no_extra_spark_jobs(spark, data, monkeypatch, name):
    """Apart from writes, only skew detection and row numbering may trigger Spark actions."""
    dataframe_cls = type(spark.range(0))
    callers = set()

    def track_callers(action):
        def wrapper(*args):
            callers.add(
                next(
                    frame.function
                    for frame in inspect.stack()
                    if "/panelspark/" in frame.filename
                )
            )
            return action(*args)

        return wrapper

    for action_name in ("collect", "count"):
        monkeypatch.setattr(
            dataframe_cls,
            action_name,
            track_callers(getattr(dataframe_cls, action_name)),
        )
    JOBS[name](spark, data)
    assert callers <= {"is_balanced", "salt_hot_keys", "number_rows"}


def test_duplicate_key_detected_during_write_blocks_release(
    spark, data_dirs, tmp_path, monkeypatch
):
    release_earlier(spark, tmp_path, "federal", "state", "Kept")
    monkeypatch.setattr(
        federal,
        "states_by_code",
        lambda lookups_df: union_by_name(lookups_df, lookups_df),
    )
    with pytest.raises(DataQualityError, match="federal table keys"):
        federal.federal_table(spark, data_dirs["awkward"], str(tmp_path))
    assert read_released_records(tmp_path, "federal") == [{"state": "Kept"}]
