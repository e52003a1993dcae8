"""Schemas and readers for the input tables.

An input folder holds ``<table>.parquet`` for each table, as a single file or a folder of files. Feeds are
stored raw: rows may be duplicated, arrive late or have unparseable dates. ``line_no``, a row's
unique position in its feed, is the tiebreaker for deduplication.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from panelspark.sources.table_loads import POSITION, get_hidden_ranges
from panelspark.workspace import session_for_size, estimate_size_bytes

LINE_NO = "line_no"

TRACKING_MEASURES = [
    "positive",
    "negative",
    "death",
    "total_test_results",
    "positive_increase",
    "negative_increase",
    "death_increase",
    "total_test_results_increase",
    "hospitalized_increase",
    "hospitalized_currently",
    "in_icu_currently",
    "in_icu_cumulative",
    "on_ventilator_currently",
    "on_ventilator_cumulative",
    "positive_cases_viral",
    "total_test_encounters_viral",
]

BEDS = "inpatient_beds_used_covid"
ADMISSIONS = [
    "previous_day_admission_adult_covid_confirmed",
    "previous_day_admission_adult_covid_suspected",
    "previous_day_admission_pediatric_covid_confirmed",
    "previous_day_admission_pediatric_covid_suspected",
]
ICU_PATIENTS = "staffed_icu_adult_patients_confirmed_and_suspected_covid"


def counts_schema(*names: str) -> str:
    """Build a DDL schema string that declares the given columns as bigint."""
    return ", ".join(f"{name} bigint" for name in names)


SCHEMAS = {
    "county_cases": "line_no bigint, date date, county string, state string, fips string, cases bigint, deaths bigint",
    "state_cases": "line_no bigint, date date, state string, fips string, cases bigint, deaths bigint",
    "tracking": f"line_no bigint, date int, state string, fips string, {counts_schema(*TRACKING_MEASURES)}",
    "mobility": """
        country_region_code string, country_region string, sub_region_1 string, sub_region_2 string,
        census_fips_code string, date date,
        retail_change bigint, transit_change bigint, workplaces_change bigint, residential_change bigint""",
    "lab_tests": """
        line_no bigint, state string, overall_outcome string, date string,
        new_results_reported bigint, total_results_reported bigint""",
    "case_death": """
        line_no bigint, submission_date string, state string,
        tot_cases bigint, tot_death bigint, new_case bigint, new_death bigint""",
    "hospital_history": f"line_no bigint, state string, date string, {counts_schema(BEDS, *ADMISSIONS, ICU_PATIENTS)}",
    "hospital_daily": f"""
        line_no bigint, downloaded_at timestamp_ntz, state string, reporting_cutoff_start string,
        {counts_schema(BEDS, *ADMISSIONS, ICU_PATIENTS)}""",
    "county_lookups": """
        line_no bigint, source string,
        sumlev string, state string, county string, stname string, ctyname string, popestimate2019 string,
        fipscounty string, cbsaname string, msaname string,
        target_geo_id2 string, geographic_area_2 string, population string, area_in_square_miles_total_area string,
        combined_fips string, votes_dem double, votes_gop double""",
    "state_lookups": """
        line_no bigint, state_name string, state_code string, region string, division string, party string,
        population bigint, votes_dem bigint, votes_gop bigint, votes_total bigint,
        tile_row int, tile_column int, hex_x double, hex_y double""",
    "map_sheets": """
        row_id bigint, map_id bigint, layer string, include string, geometry string, name string, description string,
        plot string, katha string, ab string, status string, statuscode string, zone string, road string,
        price string, image string, lat string, lon string, color string""",
    "landed_files": "file_id bigint, feed string, file_name string, content binary",
}

# Non-nullable columns, in addition to ``line_no`` and the ids. Jobs make no assumptions about the other columns.
REQUIRED_COLUMNS = {
    "county_cases": ["date", "county", "state"],
    "state_cases": ["date", "state"],
    "tracking": ["date", "state"],
    "mobility": ["country_region", "date"],
    "lab_tests": ["state"],
    "case_death": ["state"],
    "hospital_history": ["state"],
    "hospital_daily": ["downloaded_at", "state"],
    "county_lookups": ["source"],
    "state_lookups": ["state_name", "state_code"],
    "map_sheets": ["map_id", "layer"],
    "landed_files": ["feed", "file_name", "content"],
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def _read_committed(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    path = table_path(data_dir, name)
    hidden_ranges = get_hidden_ranges(spark, data_dir, name)
    if not hidden_ranges:
        return spark.read.schema(schema).parquet(path)
    df = spark.read.schema(
        StructType([*schema, StructField(POSITION, LongType())])
    ).parquet(path)
    is_hidden = F.exists(
        F.lit(hidden_ranges),
        lambda bounds: F.col(POSITION).between(bounds[0], bounds[1]),
    )
    return df.where(~is_hidden.eqNullSafe(True)).drop(POSITION)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return _read_committed(spark, data_dir, name, StructType.fromDDL(SCHEMAS[name]))


def session_for_tables(spark: SparkSession, data_dir: str, *names: str) -> SparkSession:
    """Return a session tuned by ``session_for_size`` for the largest of the given tables. Use it to read them."""
    return session_for_size(
        spark,
        max(estimate_size_bytes(read_table(spark, data_dir, name)) for name in names),
    )


def read_with_extra_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, followed by any extra columns found in its files."""
    schema = StructType.fromDDL(SCHEMAS[name])
    merged_schema = spark.read.parquet(
        table_path(data_dir, name), mergeSchema=True
    ).schema
    extra_fields = [
        field
        for field in merged_schema
        if field.name not in schema.names and not field.name.startswith("_")
    ]
    return _read_committed(spark, data_dir, name, StructType([*schema, *extra_fields]))


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from a plan literal. Unlike ``createDataFrame``, this needs no Python on the executors."""
    parsed_rows = F.from_json(
        F.lit(json.dumps(list(rows), default=str)),
        ArrayType(StructType.fromDDL(schema)),
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed_rows))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, covering both existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a plain path to be a directory. A glob can also match a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
