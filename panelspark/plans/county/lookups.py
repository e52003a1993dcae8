"""Conform the four county lookup files into one row per county code."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.codes import parse_geo_code, zero_pad
from panelspark.functions.labels import label_winner
from panelspark.functions.numbers import (
    safe_divide,
    sum_or_zero,
    to_number,
    parse_integer,
)
from panelspark.operators.joins import join_lookup
from panelspark.operators.ordering import tail
from panelspark.operators.quality import log_distinct_counts
from panelspark.operators.steps import drop_null_rows
from panelspark.sources.tables import LINE_NO, read_table
from panelspark.workspace import stage_with_metrics

log = logging.getLogger(__name__)

POPULATION, METRO, DENSITY, ELECTION = SOURCES = (
    "population",
    "metro",
    "density",
    "election",
)

# Columns that make up the county code in each source.
CODE_COLUMNS = {
    POPULATION: ["state", "county"],
    METRO: ["fipscounty"],
    DENSITY: ["target_geo_id2"],
    ELECTION: ["combined_fips"],
}

# County attribute columns provided by each source.
ATTRIBUTE_COLUMNS = {
    POPULATION: ["sumlev", "stname", "ctyname", "popestimate2019"],
    METRO: ["cbsaname", "msaname"],
    DENSITY: ["population", "area_in_square_miles_total_area"],
    ELECTION: ["votes_dem", "votes_gop"],
}


def select_rows_with_code(lookups_df: DataFrame, *sources: str) -> DataFrame:
    """Select the rows from ``sources`` and add the parsed county ``code``, which is null for rows without one."""
    raw_code = F.coalesce(
        *(
            F.when(F.col("source") == source, F.concat(*CODE_COLUMNS[source]))
            for source in sources
        )
    )
    source_df = lookups_df.where(F.col("source").isin(*sources))
    return source_df.withColumn("code", raw_code).withColumn(
        "code", parse_geo_code("code")
    )


def _conform_profiles(
    lookups_df: DataFrame, sources: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    aggs = []
    for source in sources:
        source_line_no = F.when(F.col("source") == source, F.col(LINE_NO))
        aggs.append((F.count(source_line_no) > 0).alias(f"in_{source}"))
        aggs += [
            F.min_by(name, source_line_no).alias(name)
            for name in ATTRIBUTE_COLUMNS[source]
        ]
    profiles_df = lookups_df.groupBy("code").agg(*aggs, *extra_aggs)

    if POPULATION in sources:
        profiles_df = profiles_df.withColumn("pop", parse_integer("popestimate2019"))
    if DENSITY in sources:
        profiles_df = profiles_df.withColumn(
            "pop_density", safe_divide(*map(to_number, ATTRIBUTE_COLUMNS[DENSITY]))
        )
    if ELECTION in sources:
        profiles_df = profiles_df.withColumn(
            "result2016", label_winner(*ATTRIBUTE_COLUMNS[ELECTION])
        )
    return profiles_df


def build_county_profiles(lookups_df: DataFrame, *sources: str) -> DataFrame:
    """Build one row per ``code`` in any of ``sources``, with attributes from each source's first row for that code.

    ``in_<source>`` flags whether the source contains the code. The sources are conformed in one aggregation,
    so a feed needs only one join, and duplicate lookup rows cannot cause join fan-out.
    """
    return _conform_profiles(
        drop_null_rows(select_rows_with_code(lookups_df, *sources), "code"), sources
    )


def stage_profiles_with_stats(
    lookups_df: DataFrame,
) -> tuple[DataFrame, dict[str, Row]]:
    """Stage county profiles for all sources, and collect each source's distinct ratio during the same write.

    Rows are duplicates if they have the same code and attribute values.
    """
    source_filters = {source: F.col("source") == source for source in SOURCES}
    attributes = [
        F.when(source_filters[source], F.col(name)).alias(name)
        for source in SOURCES
        for name in ATTRIBUTE_COLUMNS[source]
    ]
    grouped = select_rows_with_code(lookups_df, *SOURCES).groupBy(
        "source", "code", *attributes
    )
    deduped_df = grouped.agg(
        F.min(LINE_NO).alias(LINE_NO), F.count("*").alias("n_rows")
    )
    count_exprs = {
        f"{source}_rows": F.sum(F.when(is_source, F.col("n_rows")))
        for source, is_source in source_filters.items()
    }
    count_exprs |= {
        f"{source}_distinct": F.count_if(is_source)
        for source, is_source in source_filters.items()
    }

    conformed_df = _conform_profiles(
        deduped_df, SOURCES, *(expr.alias(name) for name, expr in count_exprs.items())
    )
    profiles_df, metrics = stage_with_metrics(
        conformed_df,
        "county_profiles",
        **{name: sum_or_zero(name) for name in count_exprs},
    )
    distinct_ratios = {
        source: log_distinct_counts(
            f"{source} lookup rows",
            metrics[f"{source}_rows"],
            metrics[f"{source}_distinct"],
        )
        for source in SOURCES
    }
    return drop_null_rows(profiles_df, "code").drop(*count_exprs), distinct_ratios


def join_profiles(df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Join county profiles to ``df`` on ``code``.

    Null codes would all land in one partition. To avoid that skew, they get a negative join key hashed from
    state and county, which never matches a profile.
    """
    placeholder_code = -1 - F.abs(F.hash("state", "county").cast("long"))
    salted_df = df.withColumn("_code", F.coalesce("code", placeholder_code))
    return join_lookup(
        salted_df, profiles_df.withColumnRenamed("code", "_code"), "_code"
    ).drop("_code")


def county_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dimension table of names, population, metro area and density for each code in the population file."""
    lookups_df = read_table(spark, data_dir, "county_lookups")
    sources = (POPULATION, METRO, DENSITY)
    counts_df = (
        select_rows_with_code(lookups_df, *sources)
        .groupBy("source")
        .agg(F.count("*"), F.count_distinct("code"))
    )
    for source, n_rows, n_codes in sorted(counts_df.collect()):
        log.info(
            "%s lookup: %d rows, %d after dropping repeats and rows without a code",
            source,
            n_rows,
            n_codes,
        )

    counties_df = (
        build_county_profiles(lookups_df, *sources)
        .where("in_population")
        .withColumn("fips", zero_pad("code"))
    )
    return counties_df.select(
        "fips",
        "sumlev",
        "stname",
        "ctyname",
        "pop",
        "cbsaname",
        "msaname",
        "pop_density",
    )


def county_vote_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's vote counts and winner, keyed by zero-padded FIPS code."""
    votes_df = build_county_profiles(
        read_table(spark, data_dir, "county_lookups"), ELECTION
    )
    return votes_df.select(
        zero_pad("code").alias("fips"), "votes_dem", "votes_gop", "result2016"
    )


def lookup_tail_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows of the population file, to spot-check that it is complete and its codes parse."""
    population_df = select_rows_with_code(
        read_table(spark, data_dir, "county_lookups"), POPULATION
    )
    return tail(population_df, LINE_NO, n).select(
        LINE_NO,
        "sumlev",
        "state",
        "county",
        "stname",
        "ctyname",
        "popestimate2019",
        F.col("code").alias("fips"),
    )
