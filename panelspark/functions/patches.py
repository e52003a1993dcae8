"""Declarative manual overrides and null filling for a single column."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions import ColumnOrName, as_column


class Patch(NamedTuple):
    """An override that sets ``value`` on rows matching every column-value pair in ``where``."""

    where: Mapping[str, Any]
    value: Any


def patch_by_key(column: ColumnOrName, patches: Iterable[Patch]) -> Column:
    """Override ``column`` on rows that match a patch. The last matching patch takes precedence."""
    patched = as_column(column)
    for where, value in patches:
        matches = reduce(
            operator.and_, (F.col(name).eqNullSafe(key) for name, key in where.items())
        )
        patched = F.when(matches, F.lit(value)).otherwise(patched)
    return patched


def patch_by_pattern(
    column: ColumnOrName, key: ColumnOrName, rules: Mapping[str, Any]
) -> Column:
    """Override ``column`` where ``key`` contains a match for a rule's regex. The last match takes precedence."""
    patched = as_column(column)
    for pattern, value in rules.items():
        patched = F.when(as_column(key).rlike(pattern), F.lit(value)).otherwise(patched)
    return patched


def fill_zero_until(
    measure: ColumnOrName, cutoff: ColumnOrName, date: ColumnOrName = "date"
) -> Column:
    """Fill nulls with 0 through ``cutoff``. Later nulls are kept because that data hasn't arrived yet."""
    return F.coalesce(measure, F.when(as_column(date) <= as_column(cutoff), 0))
