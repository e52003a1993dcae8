"""Numeric parsing and rate calculations."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions import ColumnOrName, as_column

_NUMBER = r"^ *[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)? *\z"
_ZERO = r"^ *[+-]?0+(?:\.0+)?(?:[eE][+-]?[0-9]+)? *\z"
_DIGITS = r"^[0-9]+\z"


def to_number(text: ColumnOrName) -> Column:
    """Parse text as a double. Stricter than a cast: ``NaN``, ``Infinity``, ``1d`` and ``.5`` return null."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_integer(text: ColumnOrName, allow_negative: bool = True) -> Column:
    """Parse text as a bigint if its value is an integer, in any notation: ``47``, ``047``, ``47.0`` or ``4.7e1``."""
    text = as_column(text)
    # A double would lose precision on large values, so the less common notations are parsed as decimals.
    decimal_value = F.trim(text).try_cast("decimal(38,19)")
    magnitude = F.abs(to_number(text)) if allow_negative else to_number(text)
    return (
        F.when(text.rlike(_DIGITS), text.try_cast("long"))
        .when(text.rlike(_ZERO), 0)
        .when(
            (magnitude >= 1) & (decimal_value % 1 == 0), decimal_value.try_cast("long")
        )
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning null instead of infinity or an error when the denominator is zero."""
    return F.try_divide(numerator, denominator)


def divide_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning 0 when the denominator is zero and null when it is null."""
    return F.when(as_column(denominator) == 0, 0.0).otherwise(
        safe_divide(numerator, denominator)
    )


def per_capita(
    amount: ColumnOrName, population: ColumnOrName, per: int = 1000
) -> Column:
    """Return ``amount`` as a rate for every ``per`` people."""
    return safe_divide(amount, population) * per


def relative_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the change as a fraction of the previous value: 0.5 is a 50% increase."""
    return safe_divide(as_column(current) - as_column(previous), previous)


def relative_change_or_zero(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the relative change, or 0 if unknown. A change from zero stays null so it isn't read as no change."""
    changed_from_zero = (as_column(previous) == 0) & (as_column(current) != 0)
    return F.when(changed_from_zero, None).otherwise(
        F.coalesce(relative_change(current, previous), F.lit(0.0))
    )


def row_total(*columns: ColumnOrName) -> Column:
    """Sum columns row-wise; null if any of them is null."""
    return reduce(operator.add, map(as_column, columns))


def midpoint(low: ColumnOrName, high: ColumnOrName) -> Column:
    """Return the midpoint of two values."""
    return (as_column(low) + as_column(high)) / 2


def sum_or_zero(measure: ColumnOrName) -> Column:
    """Aggregate function: sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(measure), F.lit(0))
