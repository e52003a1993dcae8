"""Date parsing for the formats used by source feeds, plus calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions import ColumnOrName, as_column

# Each format specifies the field order. "-" matches any supported separator.
YEAR_MONTH_DAY = "y-m-d"
MONTH_DAY_YEAR = "m-d-y"
COMPACT = "ymd"
ALL_DATE_FORMATS = (YEAR_MONTH_DAY, MONTH_DAY_YEAR, COMPACT)


def _date_format_regex(layout: str) -> str:
    month_day_pattern = "([0-9]{1,2})" if "-" in layout else "([0-9]{2})"
    patterns = {
        "y": "((?!0000)[0-9]{4})",
        "m": month_day_pattern,
        "d": month_day_pattern,
        "-": "[-/.]",
    }
    return "".join(patterns[symbol] for symbol in layout)


def parse_date(text: ColumnOrName, *formats: str) -> Column:
    """Parse a date in any of ``formats`` (default: all), ignoring surrounding spaces and any time component.

    Returns null for unmatched text and invalid dates. A single regex rewrites every format to ISO order, so
    the text is scanned once regardless of the number of formats.
    """
    formats = formats or ALL_DATE_FORMATS
    fields = "".join(formats).replace("-", "")
    # Capture groups of unmatched formats are empty, so each field is the concatenation of all its groups.
    iso_replacement = "-".join(
        "".join(
            f"${group}"
            for group, field in enumerate(fields, start=1)
            if field == iso_field
        )
        for iso_field in "ymd"
    )
    date_regex = "|".join(map(_date_format_regex, formats))
    return F.regexp_replace(
        text, rf"(?s)^(?: *(?:{date_regex})(?:[ T].*)?|.*)\z", iso_replacement
    ).try_cast("date")


def date_from_digits(number: ColumnOrName) -> Column:
    """Convert an integer such as 20200731 to a date, or null unless it is a valid eight-digit date."""
    number = as_column(number)
    digits = number.cast("string")
    iso_date = F.concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return F.when(number.between(1000_00_00, 9999_99_99), iso_date.try_cast("date"))


def weekday_name(date: ColumnOrName) -> Column:
    """Return the full English name of the weekday."""
    names = [
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    ]
    return F.get(F.lit(names), F.weekday(date))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday of the date's calendar week."""
    return F.date_sub(date, F.weekday(date))
