"""Parse and format county (FIPS) codes, whose format varies between source files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions import ColumnOrName, as_column
from panelspark.functions.numbers import parse_integer

COUNTY_CODE_WIDTH = 5


def parse_geo_code(text: ColumnOrName) -> Column:
    """Parse a geographic code as an integer: ``01001``, ``1001`` and ``1001.0`` all become 1001.

    Returns null for negative or non-integer values.
    """
    return parse_integer(text, allow_negative=False)


def zero_pad(
    code: ColumnOrName, width: int = COUNTY_CODE_WIDTH, fill_value: int | None = None
) -> Column:
    """Zero-pad a code to at least ``width`` digits without truncating. ``fill_value`` replaces null codes."""
    code = (
        as_column(code) if fill_value is None else F.coalesce(code, F.lit(fill_value))
    )
    digits = code.cast("long").cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
