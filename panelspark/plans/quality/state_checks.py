"""Data quality checks for the tracking feed: outliers, weekday seasonality and reconciliation with the federal feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.dates import week_start, weekday_name
from panelspark.functions.numbers import midpoint, safe_divide, relative_change
from panelspark.operators.dedupe import first_per_key
from panelspark.operators.joins import align_panels
from panelspark.operators.ordering import number_rows
from panelspark.operators.panel import WEEK
from panelspark.plans.federal.feeds import parse_case_dates
from panelspark.plans.state.tracking import DAILY_COUNTS, STATE, read_state_days
from panelspark.sources.tables import LINE_NO, read_table
from panelspark.workspace import stage

# Number of rows on each side of the current row in a centred seven-day window.
_HALF_WEEK = WEEK // 2


def _median(sorted_values: Column) -> Column:
    size = F.array_size(sorted_values)
    return midpoint(
        F.get(sorted_values, ((size - 1) / 2).cast("int")),
        F.get(sorted_values, (size / 2).cast("int")),
    )


def daily_count_outliers(
    spark: SparkSession, data_dir: str, factor: int = 5, floor: int = 20
) -> DataFrame:
    """Find daily counts that deviate sharply from neighbouring days, as candidates for manual correction.

    ``typical`` is the median of up to three rows on each side, at least three of which must be non-null. A count
    is an outlier if it deviates from that median by more than ``factor`` times the median. The threshold uses
    ``floor`` when the median is smaller, since small counts are noisy. The feed is read without corrections.
    """

    def sorted_neighbour_values(measure: str) -> Column:
        neighbours = [
            shift(measure, offset)
            for shift in (STATE.lag, STATE.lead)
            for offset in range(1, _HALF_WEEK + 1)
        ]
        return F.sort_array(F.array_compact(F.array(*neighbours)))

    measure_structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(measure).alias("reported"),
            sorted_neighbour_values(measure).alias("around"),
        )
        for measure in DAILY_COUNTS.values()
    ]
    counts_df = read_state_days(spark, data_dir).select(
        *STATE.row_key, F.array(*measure_structs).alias("readings")
    )
    with_median_df = counts_df.select(*STATE.row_key, F.inline("readings")).withColumn(
        "typical", _median(F.col("around"))
    )
    is_outlier = F.abs(F.col("reported") - F.col("typical")) > factor * F.greatest(
        F.abs("typical"), F.lit(floor)
    )
    return with_median_df.where(
        (F.array_size("around") >= _HALF_WEEK) & is_outlier
    ).drop("around")


def outlier_corrections(
    spark: SparkSession, data_dir: str, factor: int = 5, floor: int = 20
) -> DataFrame:
    """Build a draft corrections table that replaces each of the ``daily_count_outliers`` with its median, rounded down.

    Save it, remove the false positives, and pass the file to ``state_table`` or ``daily_refresh``.
    """
    outliers_df = stage(
        daily_count_outliers(spark, data_dir, factor, floor), "outliers"
    )
    return number_rows(outliers_df, [*STATE.row_key, "measure"], LINE_NO).select(
        LINE_NO,
        F.col("measure").alias("column_name"),
        F.col("state_abb").alias("code"),
        F.lit(None).cast("string").alias("name_fragment"),
        "date",
        F.floor("typical").cast("string").alias("value"),
        "reported",
    )


def weekday_reporting_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of reported counts to their centred seven-day average, per state and weekday.

    A state with factors far from 1 can only be compared with itself on the same weekday, or by whole weeks.
    """
    factor_sources = {
        "case_factor": "positive_increase",
        "death_factor": "death_increase",
    }
    weekly_sums = {
        f"week_{count_col}": STATE.moving_sum(count_col, strict=True)
        for count_col in factor_sources.values()
    }
    daily_df = read_state_days(spark, data_dir).withColumns(weekly_sums)
    centred_df = daily_df.withColumns(
        {sum_col: STATE.lead(sum_col, _HALF_WEEK) for sum_col in weekly_sums}
    ).dropna(subset=list(weekly_sums))
    return centred_df.groupBy("state_abb", weekday_name("date").alias("weekday")).agg(
        F.count("*").alias("n_days"),
        *(
            safe_divide(WEEK * F.sum(count_col), F.sum(f"week_{count_col}")).alias(name)
            for name, count_col in factor_sources.items()
        ),
    )


def tracking_vs_federal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile weekly new cases and deaths per state, using only days on which both feeds report both measures.

    The state and federal tables are displayed side by side, so any discrepancy here is visible to users.
    The comparison is weekly because the feeds often record the same cases on different days.
    """
    tracking_df = read_state_days(spark, data_dir).withColumnsRenamed(
        {"positive_increase": "tracking_cases", "death_increase": "tracking_deaths"}
    )
    federal_df = parse_case_dates(
        read_table(spark, data_dir, "case_death")
    ).withColumnsRenamed(
        {
            "state": "state_abb",
            "new_case": "federal_cases",
            "new_death": "federal_deaths",
        }
    )
    count_cols = [
        "tracking_cases",
        "federal_cases",
        "tracking_deaths",
        "federal_deaths",
    ]
    joined_df = align_panels(
        tracking_df,
        first_per_key(federal_df, STATE.row_key, LINE_NO),
        on=STATE.row_key,
        how="inner",
    )
    weekly_groups = joined_df.dropna(subset=count_cols).groupBy(
        "state_abb", week_start("date").alias("week_start")
    )
    return weekly_groups.agg(
        F.count("*").alias("n_days"),
        *(F.sum(count_col).alias(count_col) for count_col in count_cols),
    ).withColumns(
        {
            f"{measure}_gap": relative_change(
                f"tracking_{measure}", f"federal_{measure}"
            )
            for measure in ("cases", "deaths")
        }
    )
