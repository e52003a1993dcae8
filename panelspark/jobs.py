"""Registry of all jobs by name, used by the CLI and by schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from panelspark.plans.county import enrich, revisions, series
from panelspark.plans.county import lookups as county_lookups
from panelspark.plans.county import table as county_tables
from panelspark.plans.dashboard import county_views, mobility, refresh, state_views
from panelspark.plans.federal import catch_up, hospitals, panels
from panelspark.plans.federal import table as federal_tables
from panelspark.plans.forecast import delays, model
from panelspark.plans.landing import inspection, ledger, loaders, mobility_files
from panelspark.plans.maps import exports, plots, shapes
from panelspark.plans.quality import county_checks, feed_dates, state_checks, uniqueness
from panelspark.plans.state import custom_trend, totals, tracking
from panelspark.plans.state import lookups as state_lookups
from panelspark.plans.state import table as state_tables
from panelspark.streaming import counties as county_streams
from panelspark.streaming import federal as federal_streams
from panelspark.streaming import hospitals as hospital_streams
from panelspark.streaming import snapshot_files

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, list[Job]] = {
    "daily runs": [
        refresh.daily_refresh,
        federal_tables.federal_daily_run,
        refresh.run_report,
    ],
    "counties": [
        county_tables.county_table,
        county_tables.county_table_strict,
        enrich.county_enrich,
        enrich.county_null_safe_join,
        county_lookups.county_dimension,
        county_lookups.county_vote_lookup,
        county_lookups.lookup_tail_preview,
        series.county_daily_increments,
        series.dedupe_keep_first,
        series.county_latest_rows,
        series.county_sorted_export,
        revisions.county_revision_upsert,
    ],
    "states": [
        state_tables.state_table,
        state_tables.state_table_strict,
        tracking.tracking_trends,
        tracking.tracking_positivity,
        tracking.tracking_hospital_change,
        tracking.state_peaks,
        tracking.state_date_anchors,
        tracking.state_hospital_coverage,
        totals.state_cases_per_capita,
        totals.state_feed_merge,
        totals.state_death_outlook,
        totals.state_case_rank,
        state_lookups.state_attributes,
        custom_trend.custom_step_chain,
    ],
    "federal feeds": [
        federal_tables.federal_table,
        federal_tables.federal_table_from_store,
        panels.testing_panel,
        panels.case_death_panel,
        hospitals.hospital_snapshot_store,
        hospitals.hospital_panel,
        hospitals.recent_hospital_totals,
        hospitals.provisional_vs_settled,
        catch_up.hospital_history_catch_up,
    ],
    "dashboard views": [
        mobility.mobility_table,
        mobility.mobility_case_correlation,
        county_views.geographic_rollup,
        county_views.metro_trends,
        county_views.trends_by_vote,
        county_views.county_hotspots,
        county_views.approx_rate_quantiles,
        state_views.national_testing_trend,
        state_views.state_scorecard,
    ],
    "forecasts": [
        delays.projection_backtest,
        delays.case_death_lag_fit,
        delays.death_delay_weights,
        model.death_forecast_model,
    ],
    "data quality": [
        uniqueness.row_uniqueness,
        uniqueness.key_uniqueness,
        uniqueness.approx_key_uniqueness,
        uniqueness.lookup_conflicts,
        feed_dates.parse_feed_dates,
        feed_dates.state_feed_freshness,
        county_checks.unmatched_places,
        county_checks.short_series,
        county_checks.negative_revisions,
        county_checks.reporting_gaps,
        county_checks.county_state_reconciliation,
        state_checks.daily_count_outliers,
        state_checks.outlier_corrections,
        state_checks.weekday_reporting_pattern,
        state_checks.tracking_vs_federal,
    ],
    "landed files": [
        inspection.landed_file_audit,
        inspection.clean_header_names,
        inspection.infer_column_types,
        loaders.read_case_files,
        loaders.read_population_files,
        loaders.read_density_files,
        loaders.read_snapshot_files,
        loaders.read_sheet_files,
        loaders.read_tracking_json,
        mobility_files.read_mobility_files,
        mobility_files.publish_mobility_files,
        ledger.ingest_landing_folder,
        snapshot_files.stream_snapshot_files,
    ],
    "maps": [
        plots.plot_layer,
        plots.plot_multipolygon_layer,
        plots.plot_labels,
        plots.plot_status_summary,
        shapes.shape_point_map,
        shapes.explode_features,
        shapes.geometry_rejects,
        shapes.feature_bounds_center,
        shapes.point_features,
        shapes.map_bounds,
        exports.feature_collections,
        exports.feature_collection_pages,
        exports.csv_export_round_trip,
    ],
    "streams": [
        hospital_streams.stream_provisional_rows,
        hospital_streams.stream_first_report,
        hospital_streams.stream_hospital_totals,
        federal_streams.stream_complete_dates,
        federal_streams.stream_federal_merge,
        federal_streams.stream_weekly_positivity,
        county_streams.stream_county_latest,
        county_streams.stream_county_trends,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
