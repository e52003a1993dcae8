"""Parse features from any sheet, compute their bounding boxes, and publish the shape and point layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.geojson import to_feature_json
from panelspark.operators.features import (
    EXTENT_COLUMNS,
    combine_extents,
    expand_cells,
    with_extent,
)
from panelspark.operators.joins import union_by_name
from panelspark.plans.maps.sheets import (
    PLOTS,
    POINT_PROPERTIES,
    SHAPE_PROPERTIES,
    SHAPES,
    SHEET_ORDER,
    keep_usable,
    publish_layer,
    read_included,
    read_points,
)
from panelspark.sources.releases import Release
from panelspark.workspace import new_folder_path


def explode_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode included rows into one row per feature, regardless of cell format. Invalid cells are rejected."""
    columns = [
        *SHEET_ORDER,
        "cell_form",
        "geometry_type",
        "geometry_json",
        *SHAPE_PROPERTIES,
    ]
    features = expand_cells(read_included(spark, data_dir))
    with Release(
        spark, output_dir or new_folder_path(spark, "explode_features")
    ) as release:
        return keep_usable(features, columns, release)


def geometry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the included plots and shapes that produce no feature, with the reject reason for sheet editors."""
    cells = expand_cells(read_included(spark, data_dir, PLOTS, SHAPES))
    return cells.where(F.col("feature_index").isNull()).select(
        "row_id", "map_id", "layer", "reason", "geometry"
    )


def feature_bounds_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each included feature's bounding box and its centre, which is used as the label position."""
    features = expand_cells(read_included(spark, data_dir)).where(
        F.col("feature_index").isNotNull()
    )
    return with_extent(features).select(
        *SHEET_ORDER, "n_positions", *EXTENT_COLUMNS, "center_lon", "center_lat"
    )


def point_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each point sheet row to a GeoJSON Feature, with a status indicating whether it can be rendered."""
    feature = F.when(
        F.col("geometry_json").isNotNull(),
        to_feature_json("geometry_json", POINT_PROPERTIES),
    )
    return read_points(spark, data_dir).select(
        "row_id",
        "map_id",
        "lon",
        "lat",
        "status",
        *POINT_PROPERTIES,
        feature.alias("feature_json"),
    )


def map_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding box of each map's included plots, included shapes and valid points, to fit the viewport."""
    areas = with_extent(expand_cells(read_included(spark, data_dir, PLOTS, SHAPES)))
    valid_points = read_points(spark, data_dir).where(F.col("status") == "ok")
    point_extent = {
        "min_lon": F.col("lon"),
        "max_lon": F.col("lon"),
        "min_lat": F.col("lat"),
        "max_lat": F.col("lat"),
    }
    points = valid_points.withColumns({"n_positions": F.lit(1), **point_extent})
    columns = ["map_id", "n_positions", *EXTENT_COLUMNS]
    return combine_extents(
        union_by_name(areas.select(*columns), points.select(*columns)), ["map_id"]
    )


def shape_point_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder_per_map: bool = False,
) -> DataFrame:
    """Publish a single layer containing the included shapes and all points that have both coordinates."""
    output_dir = output_dir or new_folder_path(spark, "shape_point_map")
    shapes = expand_cells(read_included(spark, data_dir, SHAPES)).drop(
        "color", "lon", "lat"
    )
    points = read_points(spark, data_dir).withColumns(
        {
            "feature_index": F.lit(0),
            "geometry_type": F.lit("Point"),
            "reason": F.when(F.col("status") == "missing", "no_coordinates"),
        }
    )
    columns = [
        *SHEET_ORDER,
        "map_id",
        "layer",
        "geometry_type",
        *POINT_PROPERTIES,
        "lon",
        "lat",
        "geometry_json",
    ]
    return publish_layer(
        union_by_name(shapes, points),
        columns,
        POINT_PROPERTIES,
        output_dir,
        folder_per_map,
    )
