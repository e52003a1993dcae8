"""Cast string columns to typed columns, using a declared schema or one inferred from all values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StructType,
)

from panelspark.functions import ColumnOrName, as_column
from panelspark.functions.dates import YEAR_MONTH_DAY, parse_date
from panelspark.functions.numbers import to_number, parse_integer

# Maximum number of distinct columns across all files of a table.
MAX_COLUMNS = 10_000


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string, in order."""
    return StructType.fromDDL(schema).names


def convert(text: Column, target: DataType) -> Column:
    """Parse a string column as ``target``. Invalid values become null rather than failing or dropping the row."""
    if isinstance(target, IntegralType):
        return parse_integer(text).try_cast(target)
    if isinstance(target, FractionalType):
        return to_number(text).try_cast(target)
    if isinstance(target, DateType):
        return parse_date(text, YEAR_MONTH_DAY)
    return text.try_cast(target)


def cast_by_name(df: DataFrame, schema: str, exported: bool = False) -> DataFrame:
    """Cast the string columns named in ``schema``, adding missing ones as null. Other columns are unchanged.

    Set ``exported`` for values produced by a cast to string. They are cast back directly, which also restores ``NaN``.
    """
    fields = StructType.fromDDL(schema).fields
    missing_columns = {
        field.name: F.lit(None).cast("string")
        for field in fields
        if field.name not in df.columns
    }
    cast_fn = (lambda text, target: text.try_cast(target)) if exported else convert
    typed_columns = {
        field.name: cast_fn(F.col(field.name), field.dataType) for field in fields
    }
    return df.withColumns(missing_columns).withColumns(typed_columns)


def infer_value_type(text: ColumnOrName) -> Column:
    """Return the narrowest type that can represent a value, or null for a null value."""
    return (
        F.when(parse_integer(text).isNotNull(), "bigint")
        .when(to_number(text).isNotNull(), "double")
        .when(parse_date(text, YEAR_MONTH_DAY).isNotNull(), "date")
        .when(as_column(text).isNotNull(), "string")
    )


def common_type(cell_type: ColumnOrName) -> Column:
    """Aggregate ``infer_value_type`` results to the narrowest common type, or ``empty`` if all are null."""
    cell_type = as_column(cell_type)
    return (
        F.when(F.count(cell_type) == 0, "empty")
        .when(F.bool_and(cell_type == "bigint"), "bigint")
        .when(F.bool_and(cell_type.isin("bigint", "double")), "double")
        .when(F.bool_and(cell_type == "date"), "date")
        .otherwise("string")
    )


def collect_columns(columns_df: DataFrame) -> list[Row]:
    """Collect and sort a DataFrame with one row per source column. Raises if there are more than ``MAX_COLUMNS``."""
    rows = columns_df.take(MAX_COLUMNS + 1)
    if len(rows) > MAX_COLUMNS:
        raise ValueError(
            f"The files name more than {MAX_COLUMNS} columns. Do all of them have a header?"
        )
    return sorted(rows)


def infer_types(
    cells_df: DataFrame, type_overrides: Mapping[str, str]
) -> dict[str, str]:
    """Infer each column's ``common_type`` from ``name, value`` rows. ``type_overrides`` takes precedence."""
    types_df = (
        cells_df.withColumn("value", infer_value_type("value"))
        .groupBy("name")
        .agg(common_type("value"))
    )
    return {
        name: type_overrides.get(name, dtype)
        for name, dtype in collect_columns(types_df)
    }


def build_inferred_schema(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from the result of ``infer_types``. All-null columns default to string."""
    return ", ".join(
        f"`{name}` {'string' if dtype == 'empty' else dtype}"
        for name, dtype in column_types.items()
    )
