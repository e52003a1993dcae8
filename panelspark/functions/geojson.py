"""Column expressions for inspecting and serializing GeoJSON geometries and features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions import ColumnOrName, as_column
from panelspark.functions.json_values import as_text, elements, get_json_field

# Geometry types inferred for bare coordinates, ordered by the nesting depth of the first number.
TYPES_BY_DEPTH = ["Point", "LineString", "Polygon", "MultiPolygon"]

FEATURE_COLLECTION_SUFFIX = "]}"

# These patterns expect compact JSON produced by ``to_json``, not raw input text.
_NUMBER = r"-?[0-9][0-9.eE+-]*+"
_POSITION = rf"\[({_NUMBER}),({_NUMBER})(?:,{_NUMBER})*+\]"
_STRING = r'"(?:[^"\\]++|\\.)*+"'


def _array_pattern(item_pattern: str) -> str:
    return rf"\[(?:{item_pattern},?+)*+\]"


def get_geojson_type(value: ColumnOrName) -> Column:
    """Return the ``type`` of a GeoJSON object, or null unless that field is a string."""
    return as_text(get_json_field(value, "type"))


def infer_geometry_type(compact_json: ColumnOrName) -> Column:
    """Infer the geometry type from coordinate nesting depth; null unless the first leaf is a number."""
    depth = F.length(F.regexp_extract(compact_json, r"^(\[++)-?[0-9]", 1))
    return F.when(
        depth > 0,
        F.get(F.lit(TYPES_BY_DEPTH), F.least(depth, F.lit(len(TYPES_BY_DEPTH))) - 1),
    )


def is_multipolygon(compact_json: ColumnOrName) -> Column:
    """Check whether JSON has MultiPolygon nesting (polygons, rings, positions) and at least one position."""
    text = as_column(compact_json)
    return text.rlike(
        rf"^{_array_pattern(_array_pattern(_array_pattern(_POSITION)))}\z"
    ) & text.rlike(_POSITION)


def extract_coordinates_json(
    geometry: ColumnOrName, compact_json: ColumnOrName
) -> Column:
    """Extract all coordinates of a geometry as JSON text, including those of nested collections.

    Only ``coordinates`` fields are read, so a ``bbox`` or a property is never mistaken for a position.
    """

    def flatten_collections(geometries: Column, _: Column) -> Column:
        def get_members(item: Column) -> Column:
            children = F.coalesce(
                elements(get_json_field(item, "geometries")), F.array()
            )
            return F.when(
                get_geojson_type(item) == "GeometryCollection", children
            ).otherwise(F.array(item))

        return F.flatten(F.transform(geometries, get_members))

    # The number of "geometries" keys is an upper bound on the nesting depth.
    levels = F.array_repeat(
        F.lit(0), F.regexp_count(compact_json, F.lit('"geometries":'))
    )
    leaves = F.aggregate(levels, F.array(geometry), flatten_collections)
    return F.array_join(
        F.transform(
            leaves, lambda leaf: F.to_json(get_json_field(leaf, "coordinates"))
        ),
        " ",
    )


def extract_ordinates(coordinates: ColumnOrName, axis: int) -> Column:
    """Extract the longitudes (axis 0) or latitudes (axis 1) of all positions in compact JSON text."""
    without_strings = F.regexp_replace(coordinates, _STRING, "null")
    return F.regexp_extract_all(without_strings, F.lit(_POSITION), axis + 1).cast(
        "array<double>"
    )


def to_geometry_json(geometry_type: ColumnOrName, coordinates: ColumnOrName) -> Column:
    """Build a GeoJSON geometry from its type and JSON-encoded coordinates."""
    return F.concat(
        F.lit('{"type":"'),
        geometry_type,
        F.lit('","coordinates":'),
        coordinates,
        F.lit("}"),
    )


def to_point_json(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """Build a GeoJSON Point, longitude first; null if either ordinate is null."""
    has_coordinates = as_column(lon).isNotNull() & as_column(lat).isNotNull()
    return F.when(
        has_coordinates, to_geometry_json(F.lit("Point"), F.to_json(F.array(lon, lat)))
    )


def _to_json_object(columns: Sequence[ColumnOrName]) -> Column:
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def _json_object_prefix(
    object_type: str, extra_fields: Sequence[ColumnOrName]
) -> Column:
    return F.regexp_replace(
        _to_json_object([F.lit(object_type).alias("type"), *extra_fields]), r"\}\z", ""
    )


def to_feature_json(
    geometry_json: ColumnOrName,
    properties: Sequence[ColumnOrName],
    extra_fields: Sequence[ColumnOrName] = (),
) -> Column:
    """Build a GeoJSON Feature with exactly the given properties. ``extra_fields`` are added at the top level."""
    return F.concat(
        _json_object_prefix("Feature", extra_fields),
        F.lit(',"geometry":'),
        F.coalesce(geometry_json, F.lit("null")),
        F.lit(',"properties":'),
        _to_json_object(properties),
        F.lit("}"),
    )


def feature_collection_prefix(extra_fields: Sequence[ColumnOrName] = ()) -> Column:
    """Build a FeatureCollection's JSON up to its first feature. ``extra_fields`` are added at the top level."""
    return F.concat(
        _json_object_prefix("FeatureCollection", extra_fields), F.lit(',"features":[')
    )


def to_feature_collection_json(features: ColumnOrName) -> Column:
    """Wrap comma-separated feature JSON in a GeoJSON FeatureCollection."""
    return F.concat(
        feature_collection_prefix(), features, F.lit(FEATURE_COLLECTION_SUFFIX)
    )
