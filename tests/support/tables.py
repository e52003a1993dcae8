"""Helpers for writing small test input tables and comparing results."""

from __future__ import annotations

import csv
import datetime
import json
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelspark.sources.releases import Release
from panelspark.sources.tables import SCHEMAS, literal_table, table_path
from panelspark.sql_statements import load_statement

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days after Monday, 20 July 2020."""
    return datetime.date(2020, 7, 20) + datetime.timedelta(days=offset)


def to_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named schema. Omitted columns are null; a leading ID column is numbered from 1."""
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    rows_with_ids = [
        dict.fromkeys(("line_no", "row_id", "file_id"), n) | dict(row)
        for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def write_tables(folder: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read all rows of an input table."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def published(folder: Path) -> list[dict]:
    """Read the records from an output's part files in file name order, using the standard library CSV reader."""
    records = []
    for part_file in sorted(folder.glob("part-*")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def get_release_folder(output_dir: Path, name: str) -> Path:
    """Resolve a table's folder from the latest release pointer, as a non-Spark consumer would."""
    pointer = json.loads(max((output_dir / "pointers").glob("[0-9]*.json")).read_text())
    return output_dir / pointer[name]["folder"]


def read_released_records(output_dir: Path, name: str) -> list[dict]:
    """Read the records of a CSV table in the current release."""
    return published(get_release_folder(output_dir, name))


def release_earlier(
    spark: SparkSession, output_dir: Path, name: str, column: str, value: str
) -> None:
    """Publish a one-row, one-column table to simulate the output of a previous run."""
    with Release(spark, str(output_dir)) as release:
        release.write(name, literal_table(spark, [{column: value}], f"{column} string"))


def run_sql(data_dir: str, statement_name: str) -> pa.Table:
    """Run one of the library's ``.sql`` files in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(load_statement(statement_name)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | list[dict]
) -> None:
    """Assert that columns, types and rows match, ignoring order. Doubles are compared within a tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, list):
        assert all(set(row) == set(actual.column_names) for row in expected)
        expected = pa.Table.from_pylist(
            expected, pa.schema([field.with_nullable(True) for field in actual.schema])
        )
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows

    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    exact_columns = [name for name in actual.column_names if name not in double_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + double_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist(), strict=True
            ):
                assert (
                    actual_row[name] == expected_row[name]
                ), f"{name} differs in {actual_row}"
    for name in double_columns:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"{name} is null on other rows"
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            1e-9,
            1e-11,
            err_msg=name,
        )
