"""Profile landed files before loading: audit their status, normalize headers and infer column types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.csv_text import split_cells
from panelspark.functions.names import suffix_duplicate_names, snake_case
from panelspark.operators.joins import join_lookup
from panelspark.plans.landing.formats import (
    CSV_FEEDS,
    profile_files,
    read_landed,
    split_by_feed,
)
from panelspark.sources.landed import cell_value, fits_header
from panelspark.sources.types import common_type, infer_value_type
from panelspark.workspace import stage


def landed_file_audit(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Return one row per file with its status, accepted and rejected record counts, and the file it duplicates, if any.

    Each file is read once. Duplicates are then detected by digest, so file contents are never shuffled.
    """
    valid_count = F.coalesce(
        F.array_size("objects"), F.array_size(F.filter("records", fits_header))
    )
    n_accepted = (
        F.when(F.col("status") == "ok", valid_count)
        .otherwise(0)
        .cast("long")
        .alias("n_accepted")
    )
    files_df = profile_files(read_landed(spark, data_dir, landing_dir))
    profiles_df = files_df.select(
        "file_id", "feed", "digest", "status", "n_bytes", "n_records", n_accepted
    )
    staged_df = stage(profiles_df, "file_profiles")
    originals_df = staged_df.groupBy("feed", "digest").agg(
        F.min("file_id").alias("original")
    )
    return join_lookup(staged_df, originals_df, ["feed", "digest"], salt=True).select(
        "file_id",
        "feed",
        "status",
        "n_bytes",
        "n_accepted",
        (F.col("n_records") - F.col("n_accepted")).alias("n_rejected"),
        F.nullif("original", "file_id").alias("duplicate_of"),
    )


def clean_header_names(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Map each raw column name in the CSV feeds to its snake-case name, with the number of files per mapping."""
    files_df = split_by_feed(read_landed(spark, data_dir, landing_dir, *CSV_FEEDS))
    headers_df = files_df.groupBy("feed", F.col("header").alias("raw_name")).agg(
        F.count("*").alias("n_files")
    )
    normalized_df = headers_df.withColumn(
        "clean_name", F.transform("raw_name", snake_case)
    ).withColumn("clean_name", suffix_duplicate_names("clean_name"))
    name_mapping_df = normalized_df.select(
        "feed", "n_files", F.inline(F.arrays_zip("raw_name", "clean_name"))
    )
    return name_mapping_df.groupBy("feed", "raw_name", "clean_name").agg(
        F.sum("n_files").alias("n_files")
    )


def infer_column_types(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    feed: str = "mobility",
    text_columns: Sequence[str] = ("sub_region_2",),
) -> DataFrame:
    """Infer the type of each column in each file from all of its values. ``text_columns`` are forced to string.

    The mobility report's county column needs this override: it is empty for most countries, and entirely empty
    in some files.
    """
    files_df = split_by_feed(read_landed(spark, data_dir, landing_dir, feed))
    # Use explode_outer to preserve the columns of header-only files.
    records_df = files_df.withColumn(
        "record", F.explode_outer(F.filter("records", fits_header))
    )
    name_cell_pairs = F.zip_with(
        "header",
        F.coalesce(split_cells("record"), F.array()),
        lambda name, cell: F.struct(name.alias("name"), cell.alias("cell")),
    )
    cells_df = records_df.select(
        "file_id", F.posexplode(name_cell_pairs).alias("column_index", "pair")
    ).select(
        "file_id",
        "column_index",
        F.col("pair.name").alias("column_name"),
        cell_value(F.col("pair.cell"), CSV_FEEDS[feed].null_values).alias("value"),
    )
    is_text_column = F.col("column_name").isin(list(text_columns))
    return (
        cells_df.withColumn("value_type", infer_value_type("value"))
        .groupBy("file_id", "column_index", "column_name")
        .agg(
            F.when(is_text_column, "string")
            .otherwise(common_type("value_type"))
            .alias("inferred_type"),
            F.count("value").alias("n_values"),
        )
    )
