"""One loader per feed. Each returns typed records and publishes invalid ones as ``rejects``.

Duplicate records and redelivered files are all loaded; deduplication is left to downstream jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.dates import date_from_digits
from panelspark.functions.json_values import as_integer, as_text, get_json_field
from panelspark.functions.names import camel_case
from panelspark.functions.numbers import safe_divide
from panelspark.plans.federal.feeds import HOSPITAL_MEASURES
from panelspark.plans.landing.formats import CSV_FEEDS, JSON_FEED, read_landed
from panelspark.sources.landed import (
    CsvFormat,
    HeaderRef,
    decode_csv_files,
    decode_json_files,
)
from panelspark.sources.releases import Release
from panelspark.sources.tables import counts_schema
from panelspark.sources.types import cast_by_name, column_names
from panelspark.workspace import new_folder_path, stage

SNAPSHOT_SCHEMA = f"state string, date date, reporting_cutoff_start string, {counts_schema(*HOSPITAL_MEASURES)}"

_FILE_COLUMNS = ["file_id", "file_name"]
_SNAPSHOT_NAME_PATTERN = r"^hosp_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"
_POPULATION_COLUMNS = [
    "sumlev",
    "region",
    "division",
    "state",
    "county",
    "stname",
    "ctyname",
    "popestimate2019",
]
_DENSITY_HEADINGS = {
    "target_geo_id2": HeaderRef("Target Geo Id2"),
    "geographic_area": HeaderRef("Geographic area"),
    "geographic_area_2": HeaderRef("Geographic area", use=2),
    "population": HeaderRef("Population"),
    "total_area": HeaderRef("Area in square miles - Total area"),
}
_TRACKING_COUNTS = [
    "positive",
    "death",
    "positive_increase",
    "death_increase",
    "total_test_results_increase",
    "hospitalized_currently",
]


def snapshot_date(file_name_col: str) -> Column:
    """Parse the date from a file name that exactly matches ``hosp_yyyy-MM-dd.csv``; return null otherwise."""
    return F.regexp_extract(file_name_col, _SNAPSHOT_NAME_PATTERN, 1).try_cast("date")


def _quarantine_rejects(
    records: DataFrame, reject_columns: Sequence[str], output_dir: str | None
) -> DataFrame:
    spark = records.sparkSession
    with Release(spark, output_dir or new_folder_path(spark, "load")) as release:
        return release.set_rejects_aside(
            stage(records, "records"), [*_FILE_COLUMNS, *reject_columns]
        )


def load_csv_files(
    files: DataFrame,
    csv_format: CsvFormat,
    schema: str,
    output_dir: str | None,
    header_overrides: Mapping[str, HeaderRef] | None = None,
) -> DataFrame:
    """Return the valid records of ``files`` cast to ``schema``, with their ``file_id`` and ``file_name``.

    Each column is matched to the header of the same name unless ``header_overrides`` maps it to another.
    """
    names = column_names(schema)
    columns = {name: HeaderRef(name) for name in names} | dict(header_overrides or {})
    records = decode_csv_files(
        files.select(*_FILE_COLUMNS, "content"), csv_format, columns
    )
    valid_records = _quarantine_rejects(
        cast_by_name(records, schema), ["record_no", "reason", "record"], output_dir
    )
    return valid_records.select(*_FILE_COLUMNS, *names)


def read_case_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Read county case files by header name, regardless of column order. FIPS codes keep their leading zeros."""
    files = read_landed(spark, data_dir, landing_dir, "cases")
    schema = "date date, county string, state string, fips string, cases bigint, deaths bigint"
    return load_csv_files(files, CSV_FEEDS["cases"], schema, output_dir).drop(
        "file_name"
    )


def read_population_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Read Latin-1 population files with all columns as strings, preserving accents and leading zeros."""
    files = read_landed(spark, data_dir, landing_dir, "population")
    schema = ", ".join(f"{name} string" for name in _POPULATION_COLUMNS)
    header_overrides = {name: HeaderRef(name.upper()) for name in _POPULATION_COLUMNS}
    return load_csv_files(
        files, CSV_FEEDS["population"], schema, output_dir, header_overrides
    ).drop("file_name")


def read_density_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Read census files and add population per square mile. The header is on line 2 and has a duplicate name."""
    files = read_landed(spark, data_dir, landing_dir, "density")
    schema = """
        target_geo_id2 string, geographic_area string, geographic_area_2 string,
        population double, total_area double"""
    areas = load_csv_files(
        files, CSV_FEEDS["density"], schema, output_dir, _DENSITY_HEADINGS
    )
    return areas.drop("file_name").withColumn(
        "pop_density", safe_divide("population", "total_area")
    )


def read_snapshot_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Read ``hosp_<date>.csv`` hospital snapshots, unioned by column name to handle schema drift."""
    files = read_landed(spark, data_dir, landing_dir, "snapshot")
    reports = load_csv_files(files, CSV_FEEDS["snapshot"], SNAPSHOT_SCHEMA, output_dir)
    return reports.select(
        "file_id",
        snapshot_date("file_name").alias("snapshot_date"),
        *reports.drop(*_FILE_COLUMNS).columns,
    )


def read_sheet_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Read spreadsheet exports, preserving cells verbatim, including embedded JSON, quotes and line breaks."""
    files = read_landed(spark, data_dir, landing_dir, "sheet")
    schema = "include string, geometry string, name string, description string"
    return load_csv_files(files, CSV_FEEDS["sheet"], schema, output_dir).drop(
        "file_name"
    )


def read_tracking_json(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Read JSON arrays of state reports. Fields of the wrong type become null; malformed files are rejected whole."""
    files = read_landed(spark, data_dir, landing_dir, JSON_FEED)
    reports = decode_json_files(files.select(*_FILE_COLUMNS, "content")).select(
        *_FILE_COLUMNS,
        date_from_digits(as_integer(get_json_field("object", "date"))).alias("date"),
        *(
            as_text(get_json_field("object", name)).alias(name)
            for name in ("state", "fips")
        ),
        *(
            as_integer(get_json_field("object", camel_case(name))).alias(name)
            for name in _TRACKING_COUNTS
        ),
        "reason",
    )
    return _quarantine_rejects(reports, ["reason"], output_dir).drop("file_name")
