"""Aggregations and rankings of the county feed for the dashboard's regional views.

Daily counts are always computed per county before aggregating. Differencing aggregated totals would make a
county's missing day look like a drop in cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.numbers import per_capita, sum_or_zero
from panelspark.functions.patches import Patch, patch_by_key
from panelspark.operators.dedupe import top_k_per_key
from panelspark.operators.joins import join_lookup
from panelspark.operators.panel import Panel
from panelspark.operators.recency import global_max
from panelspark.plans.county.enrich import NEW_YORK_CITY, NEW_YORK_CITY_METRO
from panelspark.plans.county.lookups import (
    ELECTION,
    METRO,
    POPULATION,
    build_county_profiles,
    join_profiles,
)
from panelspark.plans.county.series import COUNTY_PANEL, read_county_days
from panelspark.plans.state.lookups import states_by_name
from panelspark.plans.trends import CASES, with_trends
from panelspark.sources.tables import read_table

HIERARCHY = ["region", "division", "state"]

# Class breaks for the county map. Their relative rank error is 1 / QUANTILE_ACCURACY.
QUINTILES = {"q20": 0.2, "q40": 0.4, "q60": 0.6, "q80": 0.8}
QUANTILE_ACCURACY = 1000


def _with_profiles(daily_df: DataFrame, data_dir: str, *sources: str) -> DataFrame:
    lookups_df = read_table(daily_df.sparkSession, data_dir, "county_lookups")
    return join_profiles(daily_df, build_county_profiles(lookups_df, *sources))


def _filter_populated_counties(
    daily_df: DataFrame, data_dir: str, *other_sources: str
) -> DataFrame:
    """Join county profiles and keep only counties with a known, positive population."""
    return _with_profiles(daily_df, data_dir, POPULATION, *other_sources).where(
        F.col("pop") > 0
    )


def geographic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily totals and new cases to the state, division, region and national levels.

    States with no match in the lookup go under ``Unassigned``, so every level sums to the national total each day.
    """
    measures = ["cases", "deaths", "new_cases"]
    # Pre-aggregate by state so the grouping sets replicate one row per state at each level, not one per county.
    states_df = (
        read_county_days(spark, data_dir)
        .groupBy("state", "date")
        .agg(
            F.count("*").alias("n_places"),
            *(sum_or_zero(measure).alias(measure) for measure in measures),
        )
    )
    regions_df = states_by_name(
        read_table(spark, data_dir, "state_lookups")
    ).withColumnRenamed("state_name", "state")
    enriched_df = join_lookup(states_df, regions_df.select(*HIERARCHY), "state").fillna(
        "Unassigned", ["region", "division"]
    )

    grouping_sets = [
        ["date", *HIERARCHY[:depth]] for depth in range(len(HIERARCHY) + 1)
    ]
    totals_df = enriched_df.groupingSets(grouping_sets, "date", *HIERARCHY).agg(
        *(F.sum(measure).alias(measure) for measure in ("n_places", *measures))
    )
    level = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in reversed(HIERARCHY)),
        F.lit("nation"),
    )
    return totals_df.select(
        level.alias("level"), *HIERARCHY, "date", "n_places", *measures
    ).fillna("All", HIERARCHY)


def metro_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new cases by metro area, with their seven-day moving average and weekly growth."""
    metro_panel = Panel(["msaname"])
    counties_df = _with_profiles(
        read_county_days(spark, data_dir), data_dir, METRO
    ).withColumn(
        "msaname",
        patch_by_key(
            "msaname", [Patch({"county": NEW_YORK_CITY}, NEW_YORK_CITY_METRO)]
        ),
    )
    metro_daily_df = (
        counties_df.where(F.col("msaname").isNotNull())
        .groupBy(*metro_panel.row_key)
        .agg(
            F.count("*").alias("n_counties"),
            sum_or_zero("new_cases").alias("new_cases"),
        )
    )
    return with_trends(metro_daily_df, metro_panel, {CASES: "new_cases"}).drop(
        CASES.last_week
    )


def trends_by_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily new cases and deaths per 1,000 people by county election result (Blue, Red or Unknown)."""
    counties_df = _filter_populated_counties(
        read_county_days(spark, data_dir), data_dir, ELECTION
    ).fillna({"result2016": "Unknown"})
    totals_df = counties_df.groupBy("result2016", "date").agg(
        F.count("*").alias("n_counties"),
        *(
            sum_or_zero(measure).alias(measure)
            for measure in ("pop", "new_cases", "new_deaths")
        ),
    )
    return totals_df.withColumns(
        {
            f"{measure}_per_1k": per_capita(measure, "pop")
            for measure in ("new_cases", "new_deaths")
        }
    )


def county_hotspots(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each state's top ``k`` counties by moving average of new cases per capita on the feed's latest date."""
    rolling_df = read_county_days(spark, data_dir).withColumns(
        {
            "week_cases": COUNTY_PANEL.moving_sum("new_cases"),
            "week_rows": COUNTY_PANEL.frame_size(),
        }
    )
    latest_df = rolling_df.where(
        F.col("date") == global_max(read_table(spark, data_dir, "county_cases"))
    )
    candidates_df = _filter_populated_counties(
        latest_df.where(F.col("week_cases").isNotNull()), data_dir
    ).withColumns(
        {
            CASES.average: F.col("week_cases") / F.col("week_rows"),
            # Use a single division of whole numbers so that rounding error cannot break ties between equal rates.
            "avg_per_1k": per_capita(
                "week_cases", F.col("week_rows") * F.col("pop").cast("double")
            ),
        }
    )
    hotspots_df = top_k_per_key(
        candidates_df,
        ["state"],
        [F.col("avg_per_1k").desc(), "county"],
        k,
        "hotspot_rank",
    )
    return hotspots_df.select(
        *COUNTY_PANEL.keys, "hotspot_rank", "date", "pop", CASES.average, "avg_per_1k"
    )


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the county map's class breaks, the daily quintiles of cases per 1,000 people, from quantile sketches."""
    counties_df = _filter_populated_counties(
        read_county_days(spark, data_dir), data_dir
    ).where(F.col("cases").isNotNull())
    breaks = F.percentile_approx(
        per_capita("cases", "pop"), list(QUINTILES.values()), QUANTILE_ACCURACY
    )
    quantiles_df = counties_df.groupBy("date").agg(
        F.count("*").alias("n_counties"), breaks.alias("breaks")
    )
    return quantiles_df.select(
        "date",
        "n_counties",
        *(F.col("breaks")[i].alias(name) for i, name in enumerate(QUINTILES)),
    )
