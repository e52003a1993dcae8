"""Shared fixtures for the Spark session, input directories and job results."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from panelspark.jobs import JOBS
from panelspark.session import build_session
from tests.support.awkward import write_edge_case_tables
from tests.support.tables import get_physical_plan, write_tables

DATA_SETS = ["sample", "awkward", "empty"]


def pytest_generate_tests(metafunc):
    """Parametrize tests that use the ``result`` fixture over every data set and every job in their ``job`` marker."""
    if "result" in metafunc.fixturenames:
        metafunc.parametrize("data_set", DATA_SETS)
        metafunc.parametrize("job", metafunc.definition.get_closest_marker("job").args)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            returncode=4,
        )
    return {
        "sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"),
        "awkward": write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="session")
def finished_jobs(request, spark, data_dirs):
    """Run all jobs required by the selected tests concurrently, since a single job uses only a few cores."""

    def run_job(job: str, data_set: str):
        df = JOBS[job](spark, data_dirs[data_set])
        return df.toArrow(), get_physical_plan(df)

    test_params = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    cases = dict.fromkeys((params["job"], params["data_set"]) for params in test_params)
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(run_job, *case) for case in cases}


@pytest.fixture
def data_dir(data_dirs, data_set) -> str:
    return data_dirs[data_set]


@pytest.fixture
def result(finished_jobs, job, data_set):
    """Return a job's result on one data set as an Arrow table."""
    return finished_jobs[job, data_set].result()[0]


@pytest.fixture
def plan(finished_jobs, job, data_set, result) -> str:
    """Return the physical plan that produced a job's result."""
    return finished_jobs[job, data_set].result()[1]
