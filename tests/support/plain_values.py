"""Pure-Python reference parsers for numbers, dates and JSON."""

from __future__ import annotations

import datetime
import json
import re
from fractions import Fraction


def number(text: str | None) -> float | None:
    is_number = text is not None and re.fullmatch(
        r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?", text.strip(" "), re.ASCII
    )
    return float(text) if is_number else None


def whole_number(text: str | None) -> int | None:
    if number(text) is None:
        return None
    value = Fraction(text)
    return int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None


def year_month_day(text: str | None) -> datetime.date | None:
    date_part = re.split("[ T]", (text or "").strip(" "))[0]
    match = re.fullmatch(r"(\d{4})[-/.](\d\d?)[-/.](\d\d?)", date_part, re.ASCII)
    try:
        return datetime.date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def parse_strict_json(text: str | bytes):
    """Parse JSON, rejecting the non-standard constants ``NaN`` and ``Infinity``."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)
