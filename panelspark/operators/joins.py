"""Join a feed to lookup tables and to other panels.

Lookup tables grow with the number of locations, so no broadcast hints are used. Spark broadcasts a lookup
that is below its size threshold. Larger lookups use a shuffle join in which hot keys are split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.operators.skew import salt_hot_keys
from panelspark.workspace import estimate_size_bytes

SUFFIXES = ("_x", "_y")


def _suffix_conflicting_columns(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    suffixes: tuple[str, str],
) -> tuple[DataFrame, DataFrame]:
    conflicting_columns = (set(left_df.columns) & set(right_df.columns)) - set(
        join_keys
    )
    return (
        left_df.withColumnsRenamed(
            {name: name + suffixes[0] for name in conflicting_columns}
        ),
        right_df.withColumnsRenamed(
            {name: name + suffixes[1] for name in conflicting_columns}
        ),
    )


def is_broadcastable(lookup_df: DataFrame) -> bool:
    """Return whether Spark's size estimate for the DataFrame is within the session's broadcast threshold."""
    threshold = (
        lookup_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(lookup_df) <= threshold


def join_lookup(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    salt: bool = False,
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """Join a lookup table to a fact table whose join key may be heavily skewed.

    ``how`` is ``left`` to keep unmatched fact rows or ``inner`` to drop them. With ``null_safe``, null keys
    match each other. Non-key columns present on both sides are renamed with ``suffixes``.

    Adaptive query execution (AQE) detects skew by compressed size, so it misses large numbers of near-identical
    rows. Set ``salt`` for a raw feed that has not been deduplicated. Salting costs one scan of the join key and
    only applies when the lookup is too large to broadcast.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is joined 'left' or 'inner', not {how!r}.")
    join_keys = [on] if isinstance(on, str) else list(on)
    facts_df, lookup_df = _suffix_conflicting_columns(
        facts_df, lookup_df, join_keys, suffixes
    )
    if salt and not is_broadcastable(lookup_df):
        facts_df, lookup_df = salt_hot_keys(facts_df, lookup_df, join_keys, "_salt")
        join_keys.append("_salt")

    # AQE splits a skewed partition only if both join sides read directly from a shuffle. A lookup that was
    # just grouped by the join key would reuse that partitioning and disable the optimization. Wrapping the
    # key in a no-op coalesce forces a separate shuffle, and costs nothing in a broadcast join.
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    lookup_df = lookup_df.withColumns(
        {key_aliases[key]: F.coalesce(key, key) for key in join_keys}
    ).drop(*join_keys)
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) if null_safe else F.col(key) == F.col(alias)
        for key, alias in key_aliases.items()
    ]
    return facts_df.join(lookup_df, join_conditions, how).drop(
        *key_aliases.values(), "_salt"
    )


def align_panels(
    base_df: DataFrame,
    *other_dfs: DataFrame,
    on: Sequence[str],
    how: str = "left",
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """Join panels on entity and day. Each panel has one row per key, so the join is not skewed.

    ``how`` selects which rows are kept: ``left`` for the base panel's, ``right`` for the other's, ``full`` for both.
    """
    for other_df in other_dfs:
        base_df, other_df = _suffix_conflicting_columns(base_df, other_df, on, suffixes)
        base_df = base_df.join(other_df, list(on), how)
    return base_df


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
