"""Time-series window expressions over a panel, a table with one row per entity and day.

Offsets and frames are row-based, not date-based, so a "week" with reporting gaps spans more days rather than
fewer rows. Deduplicate a feed to one row per entity and day first (see ``dedupe``). This makes the ordering
deterministic and bounds each window partition by the number of days, however many duplicates the feed has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from panelspark.functions import ColumnOrName, as_column
from panelspark.functions.numbers import relative_change, row_total

WEEK = 7


@dataclass(frozen=True)
class Panel:
    """The entity key columns and ordering column of a panel.

    All expressions from one panel share the same partitioning and ordering, so together they need only one
    shuffle and one sort. Window expressions cannot be nested: add the inner expression as a column first,
    then reference that column.
    """

    keys: Sequence[str]
    order: str = "date"

    @property
    def row_key(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.order]

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by entity and ordered oldest first."""
        return Window.partitionBy(*self.keys).orderBy(self.order)

    def over_series(self, aggregate: Column) -> Column:
        """Evaluate an aggregate over the entity's entire series and return it on every row."""
        return aggregate.over(
            self.window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )

    def lag(self, measure: ColumnOrName, periods: int = 1) -> Column:
        """Return the value ``periods`` rows before the current row."""
        return F.lag(measure, periods).over(self.window)

    def lead(self, measure: ColumnOrName, periods: int = 1) -> Column:
        """Return the value ``periods`` rows after the current row."""
        return F.lead(measure, periods).over(self.window)

    def difference(self, measure: ColumnOrName) -> Column:
        """Return the difference from the previous row, or null if either value is null."""
        return as_column(measure) - self.lag(measure)

    def increment(self, running_total: ColumnOrName) -> Column:
        """Convert a running total to per-row deltas. A missing previous value counts as 0; deltas can be negative."""
        return as_column(running_total) - F.coalesce(self.lag(running_total), F.lit(0))

    def growth(self, measure: ColumnOrName, periods: int = WEEK) -> Column:
        """Return the relative change from the value ``periods`` rows earlier."""
        return relative_change(measure, self.lag(measure, periods))

    def frame_size(self, window_size: int = WEEK) -> Column:
        """Return the row count of the trailing frame, which is below ``window_size`` at the start of a series."""
        return F.least(F.row_number().over(self.window), F.lit(window_size))

    def moving_sum(
        self, measure: ColumnOrName, window_size: int = WEEK, strict: bool = False
    ) -> Column:
        """Sum the current row and the ``window_size - 1`` preceding rows. Return null if any value is null.

        Incomplete frames at the start of a series give a partial sum, or null if ``strict`` is set.
        """
        measure, window, lag_default = (
            as_column(measure),
            self.window,
            None if strict else 0,
        )
        if window_size <= WEEK:
            # A few lags are cheaper than a sliding frame, which Spark buffers and re-aggregates for every row.
            return row_total(
                measure,
                *(
                    F.lag(measure, offset, lag_default).over(window)
                    for offset in range(1, window_size)
                ),
            )
        frame = window.rowsBetween(1 - window_size, Window.currentRow)
        is_complete = F.count(measure).over(frame) == (
            window_size if strict else F.count("*").over(frame)
        )
        return F.when(is_complete, F.sum(measure).over(frame))

    def moving_mean(
        self, measure: ColumnOrName, window_size: int = WEEK, strict: bool = False
    ) -> Column:
        """Return the moving average over the same frame as ``moving_sum``.

        Integer counts are summed exactly and divided once, so mathematically equal means compare equal.
        """
        return self.moving_sum(measure, window_size, strict) / (
            window_size if strict else self.frame_size(window_size)
        )

    def length(self) -> Column:
        """Return the number of rows in the entity's series."""
        return self.over_series(F.count("*"))

    def maximum(self, measure: ColumnOrName) -> Column:
        """Return the entity's maximum value."""
        return self.over_series(F.max(measure))

    def peak_date(self, measure: ColumnOrName) -> Column:
        """Return the date of the entity's maximum value. Ties go to the latest date."""
        measure = as_column(measure)
        sort_key = F.when(
            measure.isNotNull(),
            F.struct(measure.alias("value"), F.col(self.order).alias("day")),
        )
        return self.over_series(F.max(sort_key))["day"]

    def latest(self, measure: ColumnOrName) -> Column:
        """Return the value from the entity's last row, even if it is null."""
        return self.over_series(F.last(measure))

    def fill_with_latest(self, measure: ColumnOrName) -> Column:
        """Replace nulls with the entity's last non-null value.

        This is not a forward fill: earlier gaps also get the latest value. It lets a dashboard show the most
        recent figure regardless of the selected date.
        """
        return F.coalesce(measure, self.over_series(F.last(measure, ignorenulls=True)))
