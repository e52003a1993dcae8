"""Export map sheets as GeoJSON FeatureCollections and CSV for use in other tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.functions.geojson import (
    FEATURE_COLLECTION_SUFFIX,
    feature_collection_prefix,
    to_feature_collection_json,
    to_feature_json,
)
from panelspark.operators.features import expand_cells
from panelspark.operators.joins import join_lookup
from panelspark.plans.maps.sheets import SHAPE_PROPERTIES, SHEET_ORDER, read_included
from panelspark.sources.filesystem import literal_path
from panelspark.sources.releases import Release
from panelspark.sources.sinks import read_published_csv
from panelspark.sources.tables import read_table
from panelspark.workspace import new_folder_path, stage

LAYER_KEY = ["map_id", "layer"]

# Paginate within buckets of this many row ids, so that a large map is processed by many tasks in parallel.
SPAN_ROWS = 256

# Size of a FeatureCollection excluding its features.
_ENVELOPE_BYTES = len('{"type":"FeatureCollection","features":[]}')


def _serialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = expand_cells(read_included(spark, data_dir)).where(
        F.col("feature_index").isNotNull()
    )
    serialized = features.select(
        *LAYER_KEY,
        *SHEET_ORDER,
        to_feature_json("geometry_json", SHAPE_PROPERTIES).alias("feature"),
    )
    return serialized.withColumn(
        "n_bytes", F.octet_length("feature").cast("long") + len(",")
    )


def _collect_features(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each group into ``n_features``, ``feature_order`` and comma-joined ``features``, in sheet order."""
    sorted_features = F.sort_array(F.collect_list(F.struct(*SHEET_ORDER, "feature")))
    feature_ids = F.transform(
        "run",
        lambda feature: F.concat_ws(":", *(feature[name] for name in SHEET_ORDER)),
    )
    aggregated = features.groupBy(*keys).agg(
        F.count("*").alias("n_features"), sorted_features.alias("run")
    )
    string_columns = {
        "feature_order": F.array_join(feature_ids, ","),
        "features": F.array_join("run.feature", ","),
    }
    return aggregated.withColumns(string_columns)


def feature_collection_pages(
    spark: SparkSession,
    data_dir: str,
    max_features: int = 1000,
    max_bytes: int = 4 << 20,
) -> DataFrame:
    """Paginate map layers of any size into FeatureCollections of at most ``max_features`` and ``max_bytes``.

    A page exceeds ``max_bytes`` only if a single feature is too large to fit. A cell's features may be split across
    pages. Clients should load pages ordered by ``first_row_id`` and ``first_feature_index``.
    """
    max_payload_bytes = max_bytes - _ENVELOPE_BYTES
    if min(max_features, max_payload_bytes) < 1:
        raise ValueError("A page must have room for a feature.")

    # Assign pages by cumulative size, counting each feature as at least 1 / max_features of a page. Features between
    # the same two page boundaries share a page, and a feature that crosses a boundary gets its own.
    padded_size = F.greatest("n_bytes", F.lit(-(-max_payload_bytes // max_features)))
    end_offset = F.sum(padded_size).over(
        Window.partitionBy(*LAYER_KEY, "span").orderBy(*SHEET_ORDER)
    )
    features = _serialize_features(spark, data_dir).withColumn(
        "span", F.floor(F.col("row_id") / SPAN_ROWS)
    )
    paginated = features.withColumn(
        "page",
        F.floor((end_offset - padded_size) / max_payload_bytes)
        + F.floor((end_offset - 1) / max_payload_bytes),
    )
    return _collect_features(paginated, [*LAYER_KEY, "span", "page"]).select(
        *LAYER_KEY,
        *(F.col("run")[0][name].alias(f"first_{name}") for name in SHEET_ORDER),
        "n_features",
        "feature_order",
        to_feature_collection_json("features").alias("geojson"),
    )


def _build_collection_lines(features: DataFrame, max_line_bytes: int) -> DataFrame:
    """Build one output ``line`` per layer, or per feature for large layers, range-partitioned and sorted."""
    position = F.struct(*SHEET_ORDER)
    layer_stats = features.groupBy(*LAYER_KEY).agg(
        F.sum("n_bytes"), F.min(position), F.max(position)
    )
    large_layers = layer_stats.toDF(*LAYER_KEY, "layer_bytes", "first", "last").where(
        F.col("layer_bytes") > max_line_bytes
    )
    flagged = join_lookup(
        features, stage(large_layers, "large_layers"), LAYER_KEY, salt=True
    )
    line_key = [*LAYER_KEY, "own_line"]
    partitioned = flagged.withColumn(
        "own_line", F.when(F.isnotnull("first"), position)
    ).repartitionByRange(*line_key)

    prefix = F.when(
        F.expr("own_line <=> first"), feature_collection_prefix(LAYER_KEY)
    ).otherwise("")
    suffix = F.when(F.expr("own_line <=> last"), FEATURE_COLLECTION_SUFFIX).otherwise(
        ","
    )
    lines = _collect_features(partitioned, [*line_key, "first", "last"]).select(
        *line_key, F.concat(prefix, "features", suffix).alias("line")
    )
    return lines.sortWithinPartitions(*line_key)


def feature_collections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder_per_map: bool = False,
    max_line_bytes: int = 64 << 20,
) -> DataFrame:
    """Publish each map layer to ``collections`` as a single-line FeatureCollection with features in sheet order.

    Layers larger than ``max_line_bytes`` are not aggregated into one row for writing. They are written one feature per
    line and may span part files, in file name order. Only the returned ``geojson`` holds such a layer as a single
    value, which Spark limits to 2 GB.
    """
    features = stage(_serialize_features(spark, data_dir), "features")
    lines = _build_collection_lines(features, max_line_bytes)
    with Release(
        spark, output_dir or new_folder_path(spark, "feature_collections")
    ) as release:
        release.write_lines("collections", lines, LAYER_KEY if folder_per_map else [])
    return (
        _collect_features(features, LAYER_KEY)
        .withColumn("geojson", to_feature_collection_json("features"))
        .drop("run", "features")
    )


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all sheets as the CSV table ``map_sheets``, then read back and return their free-text columns.

    Whitespace, zeros, quotes and line breaks are preserved. Empty strings are read as null, as in a spreadsheet.
    """
    sheets = read_table(spark, data_dir, "map_sheets")
    with Release(spark, output_dir or new_folder_path(spark, "csv_export")) as release:
        release.write("map_sheets", sheets)
    folder = literal_path(release.published.folder_of("map_sheets"))
    return read_published_csv(spark, folder, sheets.schema, keep_empty=False).select(
        "row_id",
        *LAYER_KEY,
        "include",
        "geometry",
        *SHAPE_PROPERTIES,
        "plot",
        "price",
        "lat",
        "lon",
    )
