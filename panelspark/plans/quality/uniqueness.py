"""Duplicate row and key checks for the feeds and lookups. Raw values are compared, before any date parsing."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.codes import zero_pad
from panelspark.operators.joins import union_by_name
from panelspark.operators.quality import (
    approx_key_profile,
    compute_distinct_ratio,
    key_profile,
)
from panelspark.plans.county.lookups import (
    ATTRIBUTE_COLUMNS,
    SOURCES,
    select_rows_with_code,
)
from panelspark.sources.tables import LINE_NO, read_table, session_for_tables
from panelspark.workspace import retain_shuffle_files

# Expected unique key of each feed.
FEED_KEYS = {
    "county_cases": ["state", "county", "date"],
    "state_cases": ["state", "date"],
    "tracking": ["state", "date"],
    "mobility": ["country_region", "sub_region_1", "sub_region_2", "date"],
    "lab_tests": ["state", "date", "overall_outcome"],
    "case_death": ["state", "submission_date"],
    "hospital_history": ["state", "date"],
    "hospital_daily": ["downloaded_at", "state"],
}
LOOKUP_TABLES = ["county_lookups", "state_lookups"]


def _profile_tables(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    profile_fn: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Return one profile row per table, labelled with its name. Line numbers are metadata and are excluded."""
    profiles = {
        name: profile_fn(read_table(spark, data_dir, name).drop(LINE_NO), name)
        for name in table_names
    }
    return union_by_name(
        *(
            profile_df.select(F.lit(name).alias("table_name"), "*")
            for name, profile_df in profiles.items()
        )
    )


def row_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and distinct rows in every feed and lookup to detect duplicate deliveries."""
    spark = session_for_tables(spark, data_dir, *FEED_KEYS, *LOOKUP_TABLES)
    return retain_shuffle_files(
        _profile_tables(
            spark,
            data_dir,
            [*FEED_KEYS, *LOOKUP_TABLES],
            lambda df, _: compute_distinct_ratio(df),
        )
    )


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each feed has one row per key, distinguishing exact duplicates from conflicting rows."""
    # Keys are nearly unique, so each task's hash table is as large as its partition of the feed.
    spark = session_for_tables(spark, data_dir, *FEED_KEYS)
    return retain_shuffle_files(
        _profile_tables(
            spark,
            data_dir,
            FEED_KEYS,
            lambda df, name: key_profile(df, FEED_KEYS[name]),
        )
    )


def approx_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's distinct key count to catch duplicate deliveries cheaply before the exact checks run."""
    return _profile_tables(
        spark,
        data_dir,
        FEED_KEYS,
        lambda df, name: approx_key_profile(df, FEED_KEYS[name]),
    )


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lookup keys with conflicting values, and report which line the jobs use."""

    def select_entries(
        df: DataFrame, lookup_name: str, key: Column, columns: Iterable[str]
    ) -> DataFrame:
        content = F.to_json(F.struct(*columns)).alias("content")
        return df.select(
            F.lit(lookup_name).alias("lookup"), key.alias("key"), content, LINE_NO
        )

    counties_df, states_df = (
        read_table(spark, data_dir, name) for name in LOOKUP_TABLES
    )
    entries_df = union_by_name(
        *(
            select_entries(
                select_rows_with_code(counties_df, source),
                source,
                zero_pad("code"),
                ATTRIBUTE_COLUMNS[source],
            )
            for source in SOURCES
        ),
        select_entries(
            states_df, "states", F.col("state_code"), states_df.drop(LINE_NO).columns
        ),
    )
    key_stats_df = entries_df.groupBy("lookup", "key").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("content").alias("n_versions"),
        F.min(LINE_NO).alias("line_used"),
    )
    return key_stats_df.where(F.col("key").isNotNull() & (F.col("n_versions") > 1))
