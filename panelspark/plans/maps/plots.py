"""Maps of land plots for sale: the two plot layers, their sidebar labels and their legend."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.labels import fill_template, recode
from panelspark.functions.numbers import to_number
from panelspark.operators.features import expand_cells, read_multipolygons, with_extent
from panelspark.plans.maps.sheets import (
    PLOTS,
    SHEET_ORDER,
    publish_layer,
    read_included,
)
from panelspark.workspace import new_folder_path

# Fill colour by plot status code, and the default for any other code.
STATUS_COLORS = {0: "green", 1: "blue", 2: "red"}
NO_STATUS_COLOR = "#FFFFFF"

# Sidebar label templates. Placeholders refer to sheet columns or the caller-supplied site.
LABEL_TEMPLATES = {
    "title": "{zone} Zone, Plot: {plot}",
    "size_label": "Measurement:    {katha} Katha",
    "availability": "{ab}",
    "image_url": "https://{image}",
    "address": "Address: Plot {plot}, {road}, {zone} Zone, {site}",
    "price_label": "Price:    {price} BDT.",
}

_DISPLAY_COLUMNS = ["center_lon", "center_lat", "fill_color"]


def _sheet_properties(availability_col: str) -> list[str]:
    """Return a plot's property columns. The two layers use different columns for availability."""
    return [
        "name",
        "plot",
        "katha",
        availability_col,
        "statuscode",
        "zone",
        "road",
        "price",
        "image",
    ]


def status_color() -> Column:
    """Map a plot's status code to its fill colour. The code is parsed as a number, so `` 2`` and ``2.0`` match 2."""
    return recode(to_number("statuscode"), STATUS_COLORS, default=NO_STATUS_COLOR)


def plot_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder_per_map: bool = False,
) -> DataFrame:
    """Publish the included plots as features with their sheet properties, label position, title and colour."""
    output_dir = output_dir or new_folder_path(spark, "plot_layer")
    features = with_extent(
        expand_cells(read_included(spark, data_dir, PLOTS))
    ).withColumns(
        {"fill_color": status_color(), "title": fill_template(LABEL_TEMPLATES["title"])}
    )
    properties = [*_DISPLAY_COLUMNS, "title", *_sheet_properties("ab")]
    columns = [*SHEET_ORDER, "map_id", "geometry_type", *properties, "geometry_json"]
    return publish_layer(
        features, columns, properties, output_dir, folder_per_map
    ).drop("geometry_json")


def plot_multipolygon_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder_per_map: bool = False,
) -> DataFrame:
    """Publish the included plots whose geometry cell contains MultiPolygon coordinates, and reject the rest."""
    output_dir = output_dir or new_folder_path(spark, "plot_multipolygon_layer")
    plots = read_included(spark, data_dir, PLOTS)
    features = with_extent(read_multipolygons(plots)).withColumn(
        "fill_color", status_color()
    )
    geometry_columns = ["geometry_type", "n_polygons", "n_positions", "geometry_json"]
    properties = [*_DISPLAY_COLUMNS, *_sheet_properties("status")]
    columns = [*SHEET_ORDER, "map_id", *geometry_columns, *properties]
    layer = publish_layer(features, columns, properties, output_dir, folder_per_map)
    return layer.drop("feature_index", "geometry_json")


def plot_labels(
    spark: SparkSession,
    data_dir: str,
    site: str = "Example Estate.",
    templates: Mapping[str, str] = LABEL_TEMPLATES,
) -> DataFrame:
    """Return each included plot's sidebar labels and colour. Values are raw; escape them before rendering as HTML."""
    labels = [
        fill_template(template, site=site).alias(name)
        for name, template in templates.items()
    ]
    return read_included(spark, data_dir, PLOTS).select(
        "row_id", *labels, status_color().alias("fill_color")
    )


def plot_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plot count, land area and asking price by map, zone and status colour for the legend."""
    plots = read_included(spark, data_dir, PLOTS).withColumns(
        {
            "fill_color": status_color(),
            "katha": to_number("katha"),
            "price": to_number("price"),
        }
    )
    return plots.groupBy("map_id", "zone", "fill_color").agg(
        F.count("*").alias("n_plots"),
        F.count("price").alias("n_priced"),
        F.sum("katha").alias("total_katha"),
        F.sum("price").alias("total_price"),
    )
