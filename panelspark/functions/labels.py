"""Flags, labels and display strings for dashboards."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions import ColumnOrName, as_column


def indicator(
    predicate: Column, true_value: Any = "Yes", false_value: Any = "No"
) -> Column:
    """Map a predicate to one of two values, preserving nulls."""
    return F.when(predicate, true_value).when(~predicate, false_value)


def label_winner(
    first: ColumnOrName, second: ColumnOrName, labels: tuple[str, str] = ("Blue", "Red")
) -> Column:
    """Return the label of the side with more votes. Ties go to the second; null if either count is null."""
    return indicator(as_column(first) > as_column(second), *labels)


def recode(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Recode values using a small mapping. Unmapped values become ``default``, or pass through if it is None."""
    lookup = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(
        F.try_element_at(lookup, as_column(value)),
        value if default is None else F.lit(default),
    )


def fill_template(template: str, **constants: str) -> Column:
    """Replace each ``{name}`` with the matching constant, or else the column of that name. Nulls render as empty."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            parts.append(F.lit(constants[name]) if name in constants else F.col(name))
    return F.concat_ws("", *parts)
