"""Composable transformations for building trend pipelines with custom keys, measures and formulas.

A step is any function from DataFrame to DataFrame, so user-defined steps can be combined with the ones
in this module.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Step = Callable[[DataFrame], DataFrame]


def chain_steps(*steps: Step) -> Step:
    """Compose ``steps`` into a single step that applies them in order."""

    def apply_steps(df: DataFrame) -> DataFrame:
        for step in steps:
            df = df.transform(step)
        return df

    return apply_steps


def derive_columns(**exprs: Column | str) -> Step:
    """Return a step that adds or replaces columns. Each Column or SQL expression can reference earlier ones."""

    def add_columns(df: DataFrame) -> DataFrame:
        for name, expr in exprs.items():
            df = df.withColumn(name, F.expr(expr) if isinstance(expr, str) else expr)
        return df

    return add_columns


def drop_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where an expensive derived column is null.

    Predicate pushdown moves a plain filter below the projection, so the column is recomputed for each filter
    on it, which is costly when it is parsed from text. Exploding an array of at most one element drops the
    same rows and evaluates the column once.
    """
    value = F.col(column)
    return df.withColumn(column, F.explode(F.when(value.isNotNull(), F.array(value))))
