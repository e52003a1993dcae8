"""Incrementally update the stored hospital table, replacing provisional rows with finalized history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.operators.joins import align_panels
from panelspark.operators.panel import WEEK
from panelspark.operators.recency import global_max
from panelspark.plans.federal.feeds import HOSPITAL_MEASURES, HOSPITALIZED, STATE
from panelspark.plans.federal.hospitals import (
    deduplicate_snapshots,
    deduplicate_history,
    resolve_download_snapshots,
)
from panelspark.sources.keyed_table import KeyedTable
from panelspark.sources.tables import counts_schema, read_table
from panelspark.workspace import new_folder_path, stage

_SCHEMA = f"state string, date date, {counts_schema(*HOSPITAL_MEASURES)}, is_provisional boolean"


def open_hospital_store(spark: SparkSession, store_dir: str) -> KeyedTable:
    """Open the table of hospital reports, keyed by state and date."""
    return KeyedTable(spark, f"{store_dir}/hospital_days", _SCHEMA, STATE.row_key)


def _to_store_schema(days: DataFrame, is_provisional: bool) -> DataFrame:
    return days.select(
        *STATE.row_key,
        *HOSPITAL_MEASURES,
        F.lit(is_provisional).alias("is_provisional"),
    )


def merge_finalized_reports(store: KeyedTable, finalized_df: DataFrame) -> DataFrame:
    """Merge finalized rows, unique by state and date, into the store and return the changes.

    A provisional row is ``settled`` if the history contains its key, and ``withdrawn`` (deleted) if the history
    covers its date but lacks its key. A new key is ``added``, and a finalized row whose values changed is
    ``revised``. Provisional rows after the last history date are retained. The merge is idempotent.
    """

    def pack_values(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            *STATE.row_key,
            F.struct(*HOSPITAL_MEASURES, "is_provisional").alias(struct_name),
        )

    existing_df = store.read().where(F.col("date") <= global_max(finalized_df))
    joined_df = align_panels(
        pack_values(existing_df, "old"),
        pack_values(_to_store_schema(finalized_df, False), "new"),
        on=STATE.row_key,
        how="full",
    )
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "added")
        .when(
            old["is_provisional"],
            F.when(new.isNull(), "withdrawn").otherwise("settled"),
        )
        .when(old != new, "revised")
    )
    changes_df = stage(
        joined_df.withColumn("action", action).where(F.col("action").isNotNull()),
        "hospital_changes",
    )
    store.commit(
        store.next_version(),
        upserts=changes_df.where(new.isNotNull()).select(*STATE.row_key, "new.*"),
        deletes=changes_df.where(new.isNull()),
    )
    return changes_df.select(
        *STATE.row_key,
        "action",
        old[HOSPITALIZED].alias("old_hospitalized"),
        new[HOSPITALIZED].alias("new_hospitalized"),
    )


def hospital_history_catch_up(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, days: int = WEEK
) -> DataFrame:
    """Sync the stored hospital table with the finalized history and return the changed rows.

    A new store is seeded as of ``days`` days before the last history date, with finalized rows up to that cutoff
    and provisional rows after it. This lets the first run also report how the latest history changed provisional values.
    """
    store = open_hospital_store(
        spark, store_dir or new_folder_path(spark, "hospital_history_catch_up")
    )
    finalized_df = stage(
        deduplicate_history(read_table(spark, data_dir, "hospital_history")),
        "settled_days",
    )
    provisional_df = deduplicate_snapshots(
        resolve_download_snapshots(read_table(spark, data_dir, "hospital_daily"))
    )

    if store.next_version() == 0:
        is_recent = F.col("date") > F.date_sub(global_max(finalized_df), days)
        before_cutoff_df = _to_store_schema(finalized_df.where(~is_recent), False)
        store.commit(
            0,
            before_cutoff_df.unionByName(
                _to_store_schema(provisional_df.where(is_recent), True)
            ),
        )
    else:
        after_history_df = provisional_df.where(
            F.col("date") > global_max(finalized_df)
        )
        store.commit(
            store.next_version(),
            _to_store_schema(after_history_df, True).join(
                store.read(), STATE.row_key, "left_anti"
            ),
        )
    return merge_finalized_reports(store, finalized_df)
