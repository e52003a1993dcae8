"""Data quality checks for county feed issues that distort trends or need manual correction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.codes import parse_geo_code
from panelspark.operators.day_sets import build_day_bitmaps, explode_day_bitmaps
from panelspark.operators.dedupe import first_per_key
from panelspark.operators.joins import align_panels, join_lookup
from panelspark.plans.county.lookups import (
    SOURCES,
    build_county_profiles,
    join_profiles,
)
from panelspark.plans.county.series import COUNTY_PANEL, read_county_days
from panelspark.plans.county.table import MIN_HISTORY
from panelspark.sources.tables import LINE_NO, read_table
from panelspark.workspace import stage

_CUMULATIVE_COLUMNS = ["cases", "deaths"]


def unmatched_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched places for each lookup: those with no code or with a code missing from the lookup."""
    reports = read_table(spark, data_dir, "county_cases").withColumn(
        "code", parse_geo_code("fips")
    )
    places = reports.groupBy(*COUNTY_PANEL.keys, "code").agg(
        F.count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    profiles = build_county_profiles(
        read_table(spark, data_dir, "county_lookups"), *SOURCES
    )
    unmatched_sources = F.array_compact(
        F.array(
            *(
                F.when(~F.col(f"in_{source}").eqNullSafe(True), source)
                for source in SOURCES
            )
        )
    )
    return join_profiles(places, profiles).select(
        *COUNTY_PANEL.keys,
        "code",
        F.explode(unmatched_sources).alias("source"),
        F.when(F.col("code").isNull(), "no_code")
        .otherwise("not_listed")
        .alias("reason"),
        "n_rows",
        "first_date",
        "last_date",
    )


def short_series(
    spark: SparkSession, data_dir: str, min_history: int = MIN_HISTORY
) -> DataFrame:
    """Return places with too few days for a weekly average. Misspelt names appear here as separate places."""
    feed = read_table(spark, data_dir, "county_cases")
    date_counts = (
        build_day_bitmaps(feed, COUNTY_PANEL)
        .groupBy(*COUNTY_PANEL.keys)
        .agg(F.sum("n_days").alias("n_dates"))
    )
    # Staging gives the planner size statistics. This table is usually small enough to broadcast, avoiding a feed shuffle.
    short_places = stage(
        date_counts.where(F.col("n_dates") < min_history), "short_places"
    )
    reports = join_lookup(feed, short_places, COUNTY_PANEL.keys, "inner", salt=True)
    by_place = first_per_key(reports, COUNTY_PANEL.row_key, LINE_NO).groupBy(
        *COUNTY_PANEL.keys, "n_dates"
    )
    return by_place.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max_by("cases", "date").alias("last_cases"),
    )


def negative_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a county's cumulative cases or deaths decreased, giving a negative daily count."""
    days = read_county_days(spark, data_dir).withColumns(
        {
            f"prior_{column}": COUNTY_PANEL.lag(column)
            for column in ("date", *_CUMULATIVE_COLUMNS)
        }
    )
    has_decrease = F.greatest(
        *(F.col(measure) < F.col(f"prior_{measure}") for measure in _CUMULATIVE_COLUMNS)
    )
    measure_structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(f"prior_{measure}").alias("prior_total"),
            F.col(measure).alias("total"),
        )
        for measure in _CUMULATIVE_COLUMNS
    ]
    changes = days.where(has_decrease).select(
        *COUNTY_PANEL.row_key, "prior_date", F.inline(F.array(*measure_structs))
    )
    revision = F.col("total") - F.col("prior_total")
    return changes.where(revision < 0).select(
        *COUNTY_PANEL.row_key,
        "measure",
        "prior_date",
        "prior_total",
        "total",
        revision.alias("revision"),
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges in each county's series, where a seven-row window spans more than a week."""
    # Shuffle by place while the dates are still compact bitmaps, then explode them in the window's partitions.
    days = explode_day_bitmaps(
        build_day_bitmaps(
            read_table(spark, data_dir, "county_cases"), COUNTY_PANEL
        ).repartition(*COUNTY_PANEL.keys),
        COUNTY_PANEL,
    )
    gaps = days.withColumn("next_date", COUNTY_PANEL.lead("date")).select(
        *COUNTY_PANEL.keys,
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "date") - 1).alias("n_days"),
    )
    return gaps.where(F.col("n_days") > 0)


def county_state_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each state's published totals with the sum of its counties, for every date in either source."""
    state_day_key = ["state", "date"]
    county_totals = (
        read_county_days(spark, data_dir)
        .groupBy(*state_day_key)
        .agg(
            F.count("*").alias("n_counties"),
            F.sum("cases").alias("county_cases_sum"),
            F.sum("deaths").alias("county_deaths_sum"),
        )
    )
    state_totals = first_per_key(
        read_table(spark, data_dir, "state_cases"), state_day_key, LINE_NO
    )
    cases_diff = F.col("cases") - F.col("county_cases_sum")
    status = (
        F.when(F.col(LINE_NO).isNull(), "counties_only")
        .when(F.col("n_counties").isNull(), "state_only")
        .when(cases_diff == 0, "equal")
        .when(cases_diff != 0, "differs")
        .otherwise("unknown")
    )
    return align_panels(
        county_totals, state_totals, on=state_day_key, how="full"
    ).select(
        *state_day_key,
        F.coalesce("n_counties", F.lit(0)).alias("n_counties"),
        "county_cases_sum",
        "county_deaths_sum",
        F.col("cases").alias("state_cases_total"),
        F.col("deaths").alias("state_deaths_total"),
        cases_diff.alias("cases_gap"),
        (F.col("deaths") - F.col("county_deaths_sum")).alias("deaths_gap"),
        status.alias("status"),
    )
