"""Load mobility files with schema inference, so that columns added upstream reach the dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.names import clean_names
from panelspark.plans.dashboard.mobility import COUNTRY, PLACE_COLUMNS, publish_mobility
from panelspark.plans.landing.formats import read_landed, split_by_feed
from panelspark.plans.state.lookups import state_attributes
from panelspark.sources.landed import map_cells_to_header
from panelspark.sources.releases import Release
from panelspark.sources.types import cast_by_name, infer_types, build_inferred_schema
from panelspark.workspace import new_folder_path, stage

# The county column is empty for most countries, and would be inferred as numeric if it held only codes.
_TYPE_OVERRIDES = {"sub_region_2": "string"}

_RECORD_KEY = ["file_id", "record_no"]
_REGION_LEVELS = ["country_region", "sub_region_1", "sub_region_2"]
_VALUE_TYPES = ["bigint", "double", "date", "string"]


class _DiscoveredColumn(NamedTuple):
    """A source column. ``stored_as`` differs from ``name`` only if the name collides with a reserved column."""

    name: str
    stored_as: str
    kind: str

    def value_as(self, target_type: str, source_types: Sequence[str]) -> Column:
        return (
            F.col(self.stored_as) if self.kind in source_types else F.lit(None)
        ).cast(target_type)


def _write_records(
    spark: SparkSession, data_dir: str, landing_dir: str | None, release: Release
) -> tuple[DataFrame, list[_DiscoveredColumn]]:
    """Write the typed records and rejects to a release, and return the stored records and their columns."""
    parsed = map_cells_to_header(
        split_by_feed(read_landed(spark, data_dir, landing_dir, "mobility"))
    )
    reason = F.when(F.col("is_cut_off"), "unclosed_quote").when(
        F.col("extra_cells") != 0, "cell_count"
    )
    rejected_text = F.when(reason.isNotNull(), F.col("record")).alias("record")
    staged = stage(
        parsed.select(
            *_RECORD_KEY, "file_name", "cells", reason.alias("reason"), rejected_text
        ),
        "records",
    )
    types = infer_types(
        staged.select(F.explode("cells").alias("name", "value")), _TYPE_OVERRIDES
    )
    reserved_names = [*_RECORD_KEY, *PLACE_COLUMNS]
    columns = list(
        map(
            _DiscoveredColumn,
            types,
            clean_names([*reserved_names, *types])[len(reserved_names) :],
            types.values(),
        )
    )

    valid_records = release.set_rejects_aside(
        staged, [*_RECORD_KEY, "file_name", "reason", "record"]
    )
    values = [F.col("cells")[column.name].alias(column.stored_as) for column in columns]
    records = valid_records.where("record_no > 0").select(*_RECORD_KEY, *values)
    if columns:
        records = cast_by_name(
            records,
            build_inferred_schema(
                {column.stored_as: column.kind for column in columns}
            ),
        )
    return release.write_parquet("mobility_records", records), columns


def _explode_cells(cells: Sequence[Sequence[Column]], cell_schema: str) -> Column:
    cell_type = f"struct<{cell_schema}>"
    return F.inline(
        F.array(*(F.struct(*cell).cast(cell_type) for cell in cells)).cast(
            f"array<{cell_type}>"
        )
    )


def read_mobility_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Union the mobility files by normalized column name and publish them as ``mobility_records``.

    Types are inferred from all values. Columns missing from a file are null, and malformed records go to the release's
    ``rejects``. Because the schema depends on the files, the result is unpivoted to one row per cell, with a value
    column for each type.
    """
    with Release(
        spark, output_dir or new_folder_path(spark, "read_mobility_files")
    ) as release:
        records, columns = _write_records(spark, data_dir, landing_dir, release)
    cells = [
        [
            F.lit(column.name),
            F.lit(column.kind),
            *(column.value_as(dtype, [dtype]) for dtype in _VALUE_TYPES),
        ]
        for column in columns
    ]
    value_schema = ", ".join(f"{dtype}_value {dtype}" for dtype in _VALUE_TYPES)
    return records.select(
        *_RECORD_KEY,
        _explode_cells(
            cells, f"column_name string, inferred_type string, {value_schema}"
        ),
    )


def publish_mobility_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Publish the mobility records for ``COUNTRY`` as ``mobility``, keeping all source columns.

    Return the published data, read back and unpivoted to one row per cell with the record's state, county and code.
    """
    with Release(
        spark, output_dir or new_folder_path(spark, "publish_mobility_files")
    ) as release:
        records, columns = _write_records(spark, data_dir, landing_dir, release)
        region_columns = {
            name: (F.col(name) if name in records.columns else F.lit(None)).cast(
                "string"
            )
            for name in _REGION_LEVELS
        }
        country_records = records.withColumns(region_columns).where(
            F.col("country_region") == COUNTRY
        )
        publish_mobility(country_records, state_attributes(spark, data_dir), release)

    cells = [
        [
            F.lit(column.name),
            column.value_as("double", _VALUE_TYPES[:2]),
            column.value_as("string", _VALUE_TYPES[2:]),
        ]
        for column in columns
        if column.name not in _REGION_LEVELS[1:]
    ]
    exploded_cells = _explode_cells(
        cells, "column_name string, number_value double, text_value string"
    )
    published = release.published.read("mobility").select(
        *_RECORD_KEY, *PLACE_COLUMNS, exploded_cells
    )
    return published.select(
        *_RECORD_KEY, "column_name", *PLACE_COLUMNS, "number_value", "text_value"
    )
