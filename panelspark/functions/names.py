"""Snake-case column names from the headers that publishers write.

The one rule is applied in two places: to a table's own column names, and to headers held as data.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions import ColumnOrName

_WORD_BREAK = "(?<=[a-z])(?=[A-Z])|[^A-Za-z0-9]+"
_DEFAULT_COLUMN_NAME = "x"


def clean_names(names: Iterable[str]) -> list[str]:
    """Snake-case names and number the repeats: ``Geographic area`` twice ends in ``geographic_area_2``.

    That is done again until all names differ, so ``a, a, a_2`` become ``a, a_2, a_2_2``.
    """
    cleaned = [
        re.sub(_WORD_BREAK, "_", name).lower().strip("_") or _DEFAULT_COLUMN_NAME
        for name in names
    ]
    while len(set(cleaned)) < len(cleaned):
        uses: Counter[str] = Counter()
        for index, name in enumerate(cleaned):
            uses[name] += 1
            if uses[name] > 1:
                cleaned[index] = f"{name}_{uses[name]}"
    return cleaned


def camel_case(name: str) -> str:
    """The field name that JSON feeds use for one of our columns: ``positiveIncrease`` for ``positive_increase``."""
    return re.sub("_([a-z])", lambda match: match[1].upper(), name)


def snake_case(name: ColumnOrName) -> Column:
    """One header cell in snake case."""
    stem = F.btrim(F.lower(F.regexp_replace(name, _WORD_BREAK, "_")), F.lit("_"))
    return F.when(stem == "", _DEFAULT_COLUMN_NAME).otherwise(stem)


def suffix_duplicate_names(names: ColumnOrName) -> Column:
    """An array of names in which later uses of a name end in ``_2``, ``_3`` and so on, until all of them differ."""

    def number_once(current: Column, _: Column) -> Column:
        def numbered(name: Column, index: Column) -> Column:
            use = F.size(
                F.filter(
                    F.slice(current, 1, index + 1), lambda earlier: earlier == name
                )
            )
            return F.concat_ws("_", name, F.when(use > 1, use))

        all_differ = F.size(F.array_distinct(current)) == F.size(current)
        return F.when(all_differ, current).otherwise(F.transform(current, numbered))

    # Each pass settles at least one more name from the left.
    return F.aggregate(names, names, number_once)
