"""Skew detection and hot key salting. Each scans the key columns once and collects a summary of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum allowed ratio of the largest shuffle partition to the mean partition size.
MAX_SKEW_FACTOR = 2

# Caps both the number of salted keys and the salts per key. Adaptive query execution splits partitions further.
MAX_SALTS = 1000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_balanced(
    df: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> bool:
    """Return whether a shuffle by ``keys`` would be roughly even, by counting rows per target partition.

    If ``df`` is pre-aggregated, ``weight_col`` names the column holding the number of rows each row represents.
    """
    n_partitions = get_shuffle_partitions(df)
    by_partition = df.groupBy(F.pmod(F.hash(*keys), F.lit(n_partitions)))
    sizes = [
        size
        for _, size in by_partition.agg(
            F.sum(weight_col) if weight_col else F.count("*")
        ).collect()
    ]
    return max(sizes, default=0) * n_partitions <= MAX_SKEW_FACTOR * sum(sizes)


def salt_hot_keys(
    fact_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_col: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col`` as an extra join key, spreading each hot key's fact rows and replicating its lookup rows.

    A key is hot if it has more than an average partition's share of rows. ``fact_df`` must be read directly
    from files, so that a retried task assigns the same salts.
    """
    n_salts = min(get_shuffle_partitions(fact_df), MAX_SALTS)
    key_hash = F.xxhash64(*keys)
    (hot_hashes,) = (
        fact_df.select(key_hash.alias("key"))
        .freqItems(["key"], support=1 / n_salts)
        .first()
    )
    salts_per_key = F.when(key_hash.isin(hot_hashes), n_salts).otherwise(1)
    return (
        fact_df.withColumn(
            salt_col, (F.monotonically_increasing_id() % salts_per_key).cast("int")
        ),
        lookup_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), salts_per_key - 1))
        ),
    )
