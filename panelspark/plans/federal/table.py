"""The federal table, which joins the three panels, and the daily run that publishes it."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.labels import indicator
from panelspark.functions.numbers import divide_or_zero
from panelspark.functions.patches import fill_zero_until
from panelspark.operators.joins import align_panels, join_lookup
from panelspark.operators.quality import KeyUniquenessObserver
from panelspark.operators.recency import last_date_aggregates
from panelspark.plans.federal import hospitals
from panelspark.plans.federal.feeds import HOSPITALIZED, STATE
from panelspark.plans.federal.panels import (
    case_death_panel,
    deduplicate_case_reports,
    smooth_cases,
    testing_panel,
    with_test_averages,
)
from panelspark.plans.reports import save_report
from panelspark.plans.state.lookups import states_by_code
from panelspark.sources.panel_store import PanelStore
from panelspark.sources.releases import Release
from panelspark.sources.sinks import is_long
from panelspark.sources.tables import (
    literal_table,
    read_table,
    read_with_extra_columns,
    session_for_tables,
)
from panelspark.workspace import (
    new_folder_path,
    retain_shuffle_files,
    stage_compressed,
    stage_with_metrics,
)

log = logging.getLogger(__name__)

# The jobs that build the three panels. The first is the left side of the join, so it determines the table's rows.
PANELS = {
    "cases": case_death_panel,
    "testing": testing_panel,
    "hospital": hospitals.hospital_panel,
}

_LARGE_FEEDS = ["case_death", "lab_tests", "hospital_history"]
_LATEST_KNOWN = {
    "last_hosp": HOSPITALIZED,
    "last_case_7d": "new_case_7d_avg",
    "last_death_7d": "new_death_7d_avg",
}
_ADDED_COLUMNS = [
    "hosp_date",
    "state_name",
    "region",
    "population",
    "max_date_ind",
    *_LATEST_KNOWN,
]


def fill_and_smooth(
    merged_df: DataFrame, state_lookups: DataFrame, test_date: datetime.date | None
) -> DataFrame:
    """Prepare the merged panels for charting by filling nulls, smoothing and joining state attributes.

    Missing test counts are filled with zero through ``test_date``, the testing feed's last date, and the
    test averages are recomputed to include those zeros. The ``last_*`` columns are never null for a state that
    has reported the measure at least once.
    """
    filled_df = merged_df.withColumn(
        "test_date", F.lit(test_date).cast("date")
    ).withColumns(
        {
            measure: fill_zero_until(measure, "test_date")
            for measure in ("new_tests", "new_tests_positive")
        }
    )
    smoothed_df = with_test_averages(filled_df).withColumns(
        {
            "pct_pos": divide_or_zero("new_tests_positive", "new_tests"),
            # The case panel determines which rows exist, so its last date is also the as-of date for hospital data.
            "hosp_date": F.col("case_death_date"),
            "max_date_ind": indicator(F.col("date") == F.col("case_death_date")),
            **{
                name: STATE.fill_with_latest(measure)
                for name, measure in _LATEST_KNOWN.items()
            },
        }
    )
    states_df = states_by_code(state_lookups).withColumnRenamed("state_code", "state")
    hex_map_cols = [name for name in states_df.columns if name.startswith("hex_")]
    return join_lookup(smoothed_df, states_df, "state").select(
        *merged_df.columns, *_ADDED_COLUMNS, *hex_map_cols
    )


def _publish_table(
    release: Release,
    data_dir: str,
    merged_df: DataFrame,
    n_rows: int,
    test_date: datetime.date | None,
) -> tuple[DataFrame, Row]:
    """Build, write and validate the final table. Return it with the last ``cases`` and ``testing`` dates."""
    federal_df = fill_and_smooth(
        merged_df,
        read_with_extra_columns(release.spark, data_dir, "state_lookups"),
        test_date,
    )
    key_observer = KeyUniquenessObserver(STATE)
    last_date_exprs = last_date_aggregates(
        {"cases": "new_case", "testing": "new_tests"}
    )
    metrics = release.write(
        "federal",
        key_observer.on(federal_df),
        compress=is_long(n_rows),
        **last_date_exprs,
    )
    key_observer.require_unique("federal table keys")
    return federal_df, metrics


def _merge_feeds(
    spark: SparkSession, data_dir: str, snapshots: DataFrame
) -> tuple[DataFrame, Row, Row]:
    """Join and stage the three panels. Return the result, its ``n_rows`` and ``test_date``, and case key metrics."""
    cases_df, raw_key_metrics = deduplicate_case_reports(
        read_table(spark, data_dir, "case_death")
    )
    hospital_df = hospitals.extend_history(
        read_table(spark, data_dir, "hospital_history"), snapshots
    )
    joined_df = align_panels(
        smooth_cases(cases_df),
        testing_panel(spark, data_dir),
        hospital_df,
        on=STATE.row_key,
    )
    merged_df, merge_metrics = stage_compressed(
        joined_df, "federal_panels", test_date=F.max("test_date")
    )
    return merged_df, merge_metrics, raw_key_metrics


def federal_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the case, testing and hospital feeds on state and date, and publish them to ``output_dir`` as ``federal``.

    Provisional hospital rows come only from the downloads in ``data_dir``; ``federal_daily_run`` persists them across runs.
    """
    spark = session_for_tables(spark, data_dir, *_LARGE_FEEDS)
    snapshots_df = hospitals.resolve_download_snapshots(
        read_table(spark, data_dir, "hospital_daily")
    )
    merged_df, merge_metrics, raw_key_metrics = _merge_feeds(
        spark, data_dir, snapshots_df
    )
    with Release(
        spark, output_dir or new_folder_path(spark, "federal_table")
    ) as release:
        federal_df, _ = _publish_table(
            release, data_dir, merged_df, merge_metrics.n_rows, merge_metrics.test_date
        )
        save_report(release, "federal", [("case_death_keys", raw_key_metrics)])
    return retain_shuffle_files(federal_df)


def federal_table_from_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
    refresh: Sequence[str] = tuple(PANELS),
    n_buckets: int | None = None,
) -> DataFrame:
    """Publish the federal table from stored panels, rebuilding only the requested or missing ones.

    The feeds are published at different times of day. ``refresh`` lists the panels to rebuild, out of ``cases``,
    ``testing`` and ``hospital``; a panel missing from the store is always built. The panels are bucketed by state into
    ``n_buckets`` buckets, so joining and smoothing them requires no shuffle.
    """
    if unknown_panels := set(refresh) - set(PANELS):
        raise ValueError(f"There is no panel {', '.join(sorted(unknown_panels))}.")
    store = PanelStore(
        spark,
        f"{store_dir or new_folder_path(spark, 'federal_store')}/panels",
        STATE,
        n_buckets,
    )
    stale_panels = [name for name in PANELS if name in refresh or name not in store]
    store.replace({name: PANELS[name](spark, data_dir) for name in stale_panels})

    cases_df, tests_df, hospital_df = map(store.read, PANELS)
    (test_date,) = (
        tests_df.join(cases_df, STATE.row_key, "left_semi")
        .agg(F.max("test_date"))
        .first()
    )
    merged_df = align_panels(cases_df, tests_df, hospital_df, on=STATE.row_key)
    with Release(
        spark, output_dir or new_folder_path(spark, "federal_table")
    ) as release:
        federal_df, table_metrics = _publish_table(
            release, data_dir, merged_df, cases_df.count(), test_date
        )
        save_report(
            release,
            "federal",
            [
                (f"last_{feed}", Row(date=table_metrics[feed]))
                for feed in ("cases", "testing")
            ],
        )
    return federal_df


def publish_federal_run(
    release: Release, data_dir: str, store_dir: str | None
) -> dict[str, datetime.date | None]:
    """Save the hospital downloads and add ``federal`` and its report to a release. Return each feed's last date."""
    spark = session_for_tables(release.spark, data_dir, *_LARGE_FEEDS)
    store_dir = store_dir or new_folder_path(spark, "federal_store")
    snapshots_df = hospitals.save_and_reload_snapshots(
        read_table(spark, data_dir, "hospital_daily"), store_dir
    )
    provisional_df = hospitals.get_provisional_rows(
        snapshots_df, read_table(spark, data_dir, "hospital_history")
    )
    provisional_df, hospital_metrics = stage_with_metrics(
        provisional_df,
        "provisional_rows",
        **last_date_aggregates({"hospital": HOSPITALIZED}),
    )

    merged_df, merge_metrics, raw_key_metrics = _merge_feeds(
        spark, data_dir, provisional_df
    )
    _, table_metrics = _publish_table(
        release, data_dir, merged_df, merge_metrics.n_rows, merge_metrics.test_date
    )
    report_entries = [("case_death_keys", raw_key_metrics)]
    # Safe to collect: one row per date, for only a few dates.
    for row in sorted(hospitals.compute_national_totals(provisional_df).collect()):
        log.info("%s: %d patients in hospital, from %d rows of %d states", *row)
        report_entries.append(
            (
                "hospital_total",
                Row(date=row.date, currently_hospitalized=row[HOSPITALIZED]),
            )
        )
    last_dates = {
        "cases": table_metrics.cases,
        "testing": table_metrics.testing,
        "hospital": hospital_metrics.hospital,
    }
    save_report(
        release,
        "federal",
        report_entries
        + [(f"last_{feed}", Row(date=date)) for feed, date in last_dates.items()],
    )
    return last_dates


def federal_daily_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Save the hospital downloads, publish the federal table from all snapshots, and return each feed's last date.

    ``store_dir`` persists the snapshots across runs, so ``data_dir`` only needs the latest download.
    The job is idempotent: a rerun, even after an interruption, produces the same store, table and report. The report
    includes the recent national hospital totals and is published as ``reports/federal``.
    """
    with Release(
        spark, output_dir or new_folder_path(spark, "federal_daily_run")
    ) as release:
        last_dates = publish_federal_run(release, data_dir, store_dir)
    rows = ({"feed": feed, "last_date": date} for feed, date in last_dates.items())
    return literal_table(spark, rows, "feed string, last_date date")
