"""State lookup attributes: name, region, map tile, election result and governor's party."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.labels import label_winner
from panelspark.functions.patches import patch_by_pattern
from panelspark.operators.dedupe import first_per_key
from panelspark.operators.joins import join_lookup
from panelspark.plans.state.tracking import parse_report_dates
from panelspark.sources.tables import LINE_NO, read_table

# Overrides for governors' parties that changed after the lookup was published, keyed by state name pattern.
PARTY_CORRECTIONS = {"Maine": "democrat"}

_GEOGRAPHY_COLUMNS = ["region", "division", "tile_row", "tile_column"]
_ELECTION_COLUMNS = ["votes_dem", "votes_gop", "votes_total", "result2016", "party"]
ATTRIBUTE_COLUMNS = ["state", *_GEOGRAPHY_COLUMNS, *_ELECTION_COLUMNS]


def states_by_code(lookup_df: DataFrame) -> DataFrame:
    """Deduplicate the lookup by ``state_code``, keeping the first row."""
    return first_per_key(lookup_df, ["state_code"], LINE_NO).drop(LINE_NO)


def states_by_name(lookup_df: DataFrame) -> DataFrame:
    """Deduplicate the lookup by ``state_name``, keeping the first row."""
    return first_per_key(lookup_df, ["state_name"], LINE_NO).drop(LINE_NO)


def join_state_attributes(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add ``state_code`` and ``ATTRIBUTE_COLUMNS`` by joining on ``state_abb``, which is also the fallback state name."""
    states_df = states_by_code(lookup_df).withColumn("state_abb", F.col("state_code"))
    joined_df = join_lookup(df, states_df, "state_abb").withColumn(
        "state", F.coalesce("state_name", "state_abb")
    )
    return joined_df.withColumns(
        {
            "result2016": label_winner("votes_dem", "votes_gop"),
            "party": patch_by_pattern("party", "state", PARTY_CORRECTIONS),
        }
    ).select(*df.columns, "state_code", *ATTRIBUTE_COLUMNS)


def state_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, region, map tile, election result and governor's party of each state in the tracking feed."""
    tracked_states_df = (
        parse_report_dates(read_table(spark, data_dir, "tracking"))
        .select("state_abb")
        .distinct()
    )
    return join_state_attributes(
        tracked_states_df, read_table(spark, data_dir, "state_lookups")
    ).select("state_abb", *ATTRIBUTE_COLUMNS)
