"""Parse spreadsheet cells containing GeoJSON-like values into one row per feature."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions import geojson
from panelspark.functions.json_values import (
    allow_duplicate_json_keys,
    elements,
    is_object,
    get_json_field,
    parse_json_value,
)
from panelspark.functions.numbers import midpoint

EXTENT_COLUMNS = ["min_lon", "max_lon", "min_lat", "max_lat"]


def _parse_cells(df: DataFrame, cell_column: str) -> DataFrame:
    """Parse each cell into the variant ``_value`` and the JSON string ``_compact``. Both are null for invalid JSON."""
    allow_duplicate_json_keys(df.sparkSession)
    return df.withColumn("_value", parse_json_value(cell_column)).withColumn(
        "_compact", F.to_json("_value")
    )


def _get_geometry(feature: Column) -> Column:
    return get_json_field(feature, "geometry")


def _classify_cells(df: DataFrame, cell_column: str) -> DataFrame:
    """Parse each cell once and add ``cell_form`` and ``_geometries``, plus a rejection ``reason`` if it has none."""
    value = F.col("_value")
    compact_json = F.col("_compact")
    geojson_type = F.col("_type")
    parsed_df = _parse_cells(df, cell_column).withColumns(
        {
            "_type": geojson.get_geojson_type(value),
            "_inferred_type": geojson.infer_geometry_type(compact_json),
        }
    )
    cell_form = (
        F.when(geojson_type == "FeatureCollection", "collection")
        .when(geojson_type == "Feature", "feature")
        .when(geojson_type.isNotNull(), "geometry")
        .when(F.col("_inferred_type").isNotNull(), "coordinates")
    )
    geometries = (
        F.when(
            geojson_type == "FeatureCollection",
            F.transform(elements(get_json_field(value, "features")), _get_geometry),
        )
        .when(geojson_type == "Feature", F.array(_get_geometry(value)))
        .when(cell_form.isNotNull(), F.array(value))
    )
    reason = (
        F.when(F.size("_geometries") > 0, None)
        .when(
            F.coalesce(F.col(cell_column).rlike(r"^[ \t\r\n]*+\z"), F.lit(True)),
            "blank",
        )
        .when(value.isNull(), "bad_json")
        .when(geojson_type == "FeatureCollection", "no_features")
        .when(compact_json.startswith("{"), "no_type")
        .when(compact_json.startswith("["), "no_coordinates")
        .otherwise("scalar")
    )
    return parsed_df.withColumns(
        {"cell_form": cell_form, "_geometries": geometries}
    ).withColumn("reason", reason)


def expand_cells(df: DataFrame, cell_column: str = "geometry") -> DataFrame:
    """Explode ``cell_column`` into one row per feature. A cell without features yields one row with a ``reason``.

    A FeatureCollection yields one row per feature; a Feature, a geometry or bare coordinates yield a single row.
    Feature properties are dropped in favor of the input columns. Adds ``feature_index``, ``cell_form``,
    ``geometry_type``, ``geometry_json``, ``coordinates`` (used by ``with_extent``) and ``reason``.
    """
    # Keep the raw cell only on rejected rows, or every feature of a large collection would carry a full copy of it.
    classified_df = _classify_cells(df, cell_column).withColumn(
        cell_column, F.when(F.isnotnull("reason"), F.col(cell_column))
    )
    features_df = classified_df.select(
        *df.columns,
        "cell_form",
        "reason",
        "_inferred_type",
        F.posexplode_outer("_geometries").alias("feature_index", "_geometry"),
    )
    geometry = F.col("_geometry")
    json_text = F.col("_text")
    is_bare_coords = F.col("cell_form") == "coordinates"
    return features_df.withColumn(
        "_text", F.when(is_bare_coords | is_object(geometry), F.to_json(geometry))
    ).select(
        *df.columns,
        "feature_index",
        "cell_form",
        F.coalesce("_inferred_type", geojson.get_geojson_type(geometry)).alias(
            "geometry_type"
        ),
        F.when(is_bare_coords, geojson.to_geometry_json("_inferred_type", json_text))
        .otherwise(json_text)
        .alias("geometry_json"),
        F.when(is_bare_coords, json_text)
        .otherwise(geojson.extract_coordinates_json(geometry, json_text))
        .alias("coordinates"),
        "reason",
    )


def read_multipolygons(df: DataFrame, cell_column: str = "geometry") -> DataFrame:
    """Parse ``cell_column`` as MultiPolygon coordinates, without type inference. Other values get a ``reason``.

    Adds ``n_polygons`` and the same columns as ``expand_cells``, except for ``cell_form``.
    """
    value = F.col("_value")
    compact_json = F.col("_compact")
    parsed_df = _parse_cells(df, cell_column).withColumn(
        "coordinates", F.when(geojson.is_multipolygon(compact_json), compact_json)
    )
    is_valid = F.col("coordinates").isNotNull()
    return parsed_df.select(
        *df.columns,
        F.when(is_valid, 0).alias("feature_index"),
        F.when(is_valid, "MultiPolygon").alias("geometry_type"),
        geojson.to_geometry_json(F.lit("MultiPolygon"), "coordinates").alias(
            "geometry_json"
        ),
        "coordinates",
        F.when(is_valid, F.size(elements(value))).alias("n_polygons"),
        F.when(value.isNull(), "bad_json")
        .when(~is_valid, "not_multipolygon")
        .alias("reason"),
    )


def with_center(extents_df: DataFrame) -> DataFrame:
    """Add the bounding box center, used for label placement. This is not the centroid."""
    return extents_df.withColumns(
        {
            "center_lon": midpoint("min_lon", "max_lon"),
            "center_lat": midpoint("min_lat", "max_lat"),
        }
    )


def with_extent(features_df: DataFrame) -> DataFrame:
    """Replace ``coordinates`` with ``n_positions``, the bounding box and its center.

    Bounding boxes do not wrap around the antimeridian.
    """
    ordinates_df = features_df.withColumns(
        {
            "_lons": geojson.extract_ordinates("coordinates", 0),
            "_lats": geojson.extract_ordinates("coordinates", 1),
        }
    )
    extents_df = ordinates_df.withColumns(
        {
            "n_positions": F.coalesce(F.array_size("_lons"), F.lit(0)),
            "min_lon": F.array_min("_lons"),
            "max_lon": F.array_max("_lons"),
            "min_lat": F.array_min("_lats"),
            "max_lat": F.array_max("_lats"),
        }
    )
    return with_center(extents_df).drop("coordinates", "_lons", "_lats")


def combine_extents(extents_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the overall bounding box of each group, dropping groups that have no positions."""
    combined_df = extents_df.groupBy(*keys).agg(
        F.sum("n_positions").alias("n_positions"),
        F.min("min_lon").alias("min_lon"),
        F.max("max_lon").alias("max_lon"),
        F.min("min_lat").alias("min_lat"),
        F.max("max_lat").alias("max_lat"),
    )
    return with_center(combined_df.where(F.col("n_positions") > 0))
