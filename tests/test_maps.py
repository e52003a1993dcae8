"""Test the map jobs against a plain-Python reference implementation that reads the same sheets."""

import json
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelspark.plans.maps.exports import feature_collection_pages, feature_collections
from panelspark.plans.maps.plots import plot_labels, plot_layer, plot_multipolygon_layer
from panelspark.plans.maps.shapes import (
    explode_features,
    geometry_rejects,
    shape_point_map,
)
from tests.support.plain_values import number, parse_strict_json
from tests.support.tables import (
    assert_same_rows,
    read_rows,
    get_release_folder,
    write_tables,
)

PLOT_COLUMNS = [
    "row_id",
    "map_id",
    "name",
    "plot",
    "katha",
    "statuscode",
    "zone",
    "road",
    "price",
    "image",
]
TRIANGLE = [[[0, 0], [4, 0], [4, 2], [0, 0]]]


def is_number(value) -> bool:
    return type(value) in (int, float)


def is_position(value) -> bool:
    return isinstance(value, list) and len(value) >= 2 and all(map(is_number, value))


def get_typed_member(value, key: str, expected_type: type):
    member = value.get(key) if isinstance(value, dict) else None
    return member if isinstance(member, expected_type) else None


def parse_geometry_cell(cell: str | None) -> tuple[str, list[dict | None]]:
    """Return a cell's format and feature geometries, or a rejection reason and an empty list."""
    if not (cell or "").strip(" \t\r\n"):
        return "blank", []
    try:
        value = parse_strict_json(cell)
    except ValueError:
        return "bad_json", []
    if isinstance(value, list):
        first, depth = value, 0
        while isinstance(first, list) and first:
            first, depth = first[0], depth + 1
        geom_type = {1: "Point", 2: "LineString", 3: "Polygon"}.get(
            depth, "MultiPolygon"
        )
        return (
            ("coordinates", [{"type": geom_type, "coordinates": value}])
            if is_number(first)
            else ("no_coordinates", [])
        )
    if not isinstance(value, dict):
        return "scalar", []
    match get_typed_member(value, "type", str):
        case None:
            return "no_type", []
        case "FeatureCollection":
            geometries = [
                get_typed_member(feature, "geometry", dict)
                for feature in get_typed_member(value, "features", list) or []
            ]
            return "collection" if geometries else "no_features", geometries
        case "Feature":
            return "feature", [get_typed_member(value, "geometry", dict)]
    return "geometry", [value]


def flatten_positions(value) -> list[list]:
    if isinstance(value, dict):
        return flatten_positions(
            value.get(
                "geometries"
                if value.get("type") == "GeometryCollection"
                else "coordinates"
            )
        )
    if is_position(value):
        return [value]
    return (
        [position for item in value for position in flatten_positions(item)]
        if isinstance(value, list)
        else []
    )


def compute_bounding_box(positions: list[list]) -> dict:
    bbox = {"n_positions": len(positions)}
    for axis, name in enumerate(("lon", "lat")):
        values = [float(position[axis]) for position in positions]
        low = min(values, default=None)
        high = max(values, default=None)
        bbox |= {
            f"min_{name}": low,
            f"max_{name}": high,
            f"center_{name}": (low + high) / 2 if values else None,
        }
    return bbox


def take(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


def canonicalize_json(value) -> str | None:
    """Serialize a value to JSON with sorted keys and integers as floats, so 2 and 2.0 compare equal."""
    return (
        None
        if value is None
        else json.dumps(json.loads(json.dumps(value), parse_int=float), sort_keys=True)
    )


def canonicalize_json_column(table: pa.Table, column: str) -> pa.Table:
    json_strings = [
        text and canonicalize_json(parse_strict_json(text))
        for text in table[column].to_pylist()
    ]
    return table.drop_columns(column).append_column(
        column, pa.array(json_strings, pa.string())
    )


def read_included_rows(data_dir: str, *layers: str) -> list[dict]:
    rows = sorted(read_rows(data_dir, "map_sheets"), key=lambda row: row["row_id"])
    return [
        row
        for row in rows
        if row["include"] == "y" and (not layers or row["layer"] in layers)
    ]


def features(data_dir: str, *layers: str) -> list[dict]:
    feature_rows = []
    for row in read_included_rows(data_dir, *layers):
        cell_form, geometries = parse_geometry_cell(row["geometry"])
        for index, geometry in enumerate(geometries):
            geometry_fields = {
                "shape": geometry,
                "geometry_type": get_typed_member(geometry, "type", str),
                **compute_bounding_box(flatten_positions(geometry)),
            }
            source_fields = {"feature_index": index, "cell_form": cell_form}
            feature_rows.append(
                row
                | geometry_fields
                | source_fields
                | {"geometry_json": canonicalize_json(geometry)}
            )
    return feature_rows


def read_points(data_dir: str) -> list[dict]:
    points = []
    for row in read_rows(data_dir, "map_sheets"):
        if row["layer"] == "points":
            lon, lat = number(row["lon"]), number(row["lat"])
            geometry = (
                None
                if None in (lon, lat)
                else {"type": "Point", "coordinates": [lon, lat]}
            )
            status = (
                "missing"
                if not geometry
                else "ok" if abs(lon) <= 180 and abs(lat) <= 90 else "out_of_range"
            )
            points.append(
                row | {"lon": lon, "lat": lat, "status": status, "shape": geometry}
            )
    return points


def to_geojson_feature(row: dict, *properties: str) -> dict:
    return {
        "type": "Feature",
        "geometry": row["shape"],
        "properties": take(row, *properties),
    }


def fill_color(row: dict) -> dict:
    return {
        "fill_color": {2: "red", 1: "blue", 0: "green"}.get(
            number(row["statuscode"]), "#FFFFFF"
        )
    }


def read_published_json_lines(folder: Path) -> list[dict]:
    file_contents = [
        path.read_text(encoding="utf-8") for path in sorted(folder.rglob("part-*"))
    ]
    return [
        parse_strict_json(line)
        for text in file_contents
        for line in text.split("\n")
        if line
    ]


@pytest.mark.job("explode_features")
def test_explode_features_handles_all_cell_formats(result, data_dir):
    columns = [
        "row_id",
        "feature_index",
        "cell_form",
        "geometry_type",
        "geometry_json",
        "name",
        "description",
    ]
    assert_same_rows(
        canonicalize_json_column(result, "geometry_json"),
        [take(row, *columns) for row in features(data_dir)],
    )


@pytest.mark.job("geometry_rejects")
def test_geometry_rejects_include_reason(result, data_dir):
    parsed_cells = [
        (row, *parse_geometry_cell(row["geometry"]))
        for row in read_included_rows(data_dir, "plots", "shapes")
    ]
    expected = [
        take(row, "row_id", "map_id", "layer", "geometry") | {"reason": reason}
        for row, reason, geometries in parsed_cells
        if not geometries
    ]
    assert_same_rows(result, expected)


@pytest.mark.job("feature_bounds_center")
def test_feature_bounds(result, data_dir):
    assert_same_rows(
        result,
        [
            take(row, "row_id", "feature_index", *compute_bounding_box([]))
            for row in features(data_dir)
        ],
    )


@pytest.mark.job("map_bounds")
def test_map_bounds(result, data_dir):
    positions_by_map = defaultdict(list)
    for row in features(data_dir, "plots", "shapes") + [
        row for row in read_points(data_dir) if row["status"] == "ok"
    ]:
        positions_by_map[row["map_id"]] += flatten_positions(row["shape"])
    assert_same_rows(
        result,
        [
            {"map_id": map_id, **compute_bounding_box(positions)}
            for map_id, positions in positions_by_map.items()
            if positions
        ],
    )


@pytest.mark.job("point_features")
def test_point_features(result, data_dir):
    properties = ["name", "description", "color"]
    expected = [
        take(row, "row_id", "map_id", "lon", "lat", "status", *properties)
        | {
            "feature_json": canonicalize_json(
                row["shape"] and to_geojson_feature(row, *properties)
            )
        }
        for row in read_points(data_dir)
    ]
    assert_same_rows(canonicalize_json_column(result, "feature_json"), expected)


@pytest.mark.job("plot_layer")
def test_plot_layer(result, data_dir):
    expected = [
        take(
            row,
            *PLOT_COLUMNS,
            "ab",
            "feature_index",
            "geometry_type",
            "center_lon",
            "center_lat",
        )
        | fill_color(row)
        | {"title": f"{row['zone'] or ''} Zone, Plot: {row['plot'] or ''}"}
        for row in features(data_dir, "plots")
    ]
    assert_same_rows(result, expected)


@pytest.mark.job("plot_multipolygon_layer")
def test_multipolygon_layer(result, data_dir):
    def has_positions_at_depth(value, depth: int) -> bool:
        if depth == 0:
            return is_position(value)
        return isinstance(value, list) and all(
            has_positions_at_depth(item, depth - 1) for item in value
        )

    expected = []
    for row in read_included_rows(data_dir, "plots"):
        value = (
            None
            if parse_geometry_cell(row["geometry"])[0] in ("blank", "bad_json")
            else parse_strict_json(row["geometry"])
        )
        if has_positions_at_depth(value, 3) and flatten_positions(value):
            expected.append(
                take(row, *PLOT_COLUMNS, "status")
                | take(
                    compute_bounding_box(flatten_positions(value)),
                    "n_positions",
                    "center_lon",
                    "center_lat",
                )
                | {
                    "geometry_type": "MultiPolygon",
                    "n_polygons": len(value),
                    **fill_color(row),
                }
            )
    assert_same_rows(result, expected)


@pytest.mark.job("shape_point_map")
def test_shapes_and_points(result, data_dir):
    shapes = [
        row | {"color": None, "lon": None, "lat": None}
        for row in features(data_dir, "shapes")
    ]
    points = [
        row
        | {
            "feature_index": 0,
            "geometry_type": "Point",
            "geometry_json": canonicalize_json(row["shape"]),
        }
        for row in read_points(data_dir)
        if row["shape"]
    ]
    columns = [
        "row_id",
        "feature_index",
        "map_id",
        "layer",
        "geometry_type",
        "name",
        "description",
        "color",
    ]
    expected = [
        take(row, *columns, "lon", "lat", "geometry_json") for row in shapes + points
    ]
    assert_same_rows(canonicalize_json_column(result, "geometry_json"), expected)


def merge_pages(pages: pa.Table) -> pa.Table:
    """Concatenate each layer's pages in order into one feature collection, as a map viewer would."""
    pages_by_layer = defaultdict(list)
    for page in pages.sort_by(
        [("first_row_id", "ascending"), ("first_feature_index", "ascending")]
    ).to_pylist():
        pages_by_layer[page["map_id"], page["layer"]].append(
            page | json.loads(page["geojson"])
        )
    rows = [
        layer_pages[0]
        | {"n_features": sum(page["n_features"] for page in layer_pages)}
        | {"feature_order": ",".join(page["feature_order"] for page in layer_pages)}
        | {
            "geojson": json.dumps(
                {
                    "type": layer_pages[0]["type"],
                    "features": [f for page in layer_pages for f in page["features"]],
                }
            )
        }
        for layer_pages in pages_by_layer.values()
    ]
    return pa.Table.from_pylist(
        rows, pages.drop_columns(["first_row_id", "first_feature_index"]).schema
    )


@pytest.mark.job("feature_collections", "feature_collection_pages")
def test_collections_preserve_sheet_order(result, job, data_dir):
    features_by_layer = defaultdict(list)
    for row in features(data_dir):
        features_by_layer[row["map_id"], row["layer"]].append(row)

    expected = []
    for rows in features_by_layer.values():
        collection = {
            "type": "FeatureCollection",
            "features": [
                to_geojson_feature(row, "name", "description") for row in rows
            ],
        }
        feature_order = ",".join(
            f"{row['row_id']}:{row['feature_index']}" for row in rows
        )
        summary = {
            "n_features": len(rows),
            "feature_order": feature_order,
            "geojson": canonicalize_json(collection),
        }
        expected.append(take(rows[0], "map_id", "layer") | summary)
    layers = merge_pages(result) if job == "feature_collection_pages" else result
    assert_same_rows(canonicalize_json_column(layers, "geojson"), expected)


def write_single_layer(folder: Path, *cells: str) -> str:
    rows = [
        {"map_id": 1, "layer": "shapes", "include": "y", "geometry": cell}
        for cell in cells
    ]
    return write_tables(folder, map_sheets=rows)


def test_large_cell_is_paginated_within_limits_and_published_across_lines(
    spark, tmp_path
):
    lengths = [2000 if n == 700 else n % 90 if n > 500 else 1 for n in range(1500)]
    line_features = [
        {"geometry": {"type": "LineString", "coordinates": [[n, 1]] * length}}
        for n, length in enumerate(lengths)
    ]
    input_dir = write_single_layer(
        tmp_path / "in",
        "[1, 2]",
        json.dumps({"type": "FeatureCollection", "features": line_features}),
    )
    pages = feature_collection_pages(
        spark, input_dir, max_features=40, max_bytes=8000
    ).toArrow()
    sizes = [
        (page["n_features"], len(page["geojson"].encode()))
        for page in pages.to_pylist()
    ]
    assert (
        max(sizes)[0] <= 40
        and [n for n, n_bytes in sizes if n_bytes > 8000] == [1]
        and len(sizes) < 200
    )

    layer = feature_collections(
        spark, input_dir, str(tmp_path / "out"), max_line_bytes=8000
    ).toArrow()
    assert_same_rows(
        canonicalize_json_column(merge_pages(pages), "geojson"),
        canonicalize_json_column(layer, "geojson"),
    )
    text = "".join(
        part.read_text()
        for part in sorted(
            get_release_folder(tmp_path / "out", "collections").glob("part-*")
        )
    )
    assert text.count("\n") == 1501
    assert (
        json.loads(text)["features"]
        == json.loads(layer["geojson"][0].as_py())["features"]
    )


def test_valid_json_is_parsed_or_raises_size_error_instead_of_bad_json(spark, tmp_path):
    large_cell = json.dumps(
        {"type": "Feature", "geometry": None, "properties": {"image": "x" * 21_000_000}}
    )
    # The truncated cell and the cell with trailing content are synthetic test data.
    input_dir = write_single_layer(
        tmp_path / "large", large_cell, "[" * 2000, "[1]," * 500 + "[1]"
    )
    assert [
        row.row_id
        for row in explode_features(spark, input_dir, str(tmp_path / "out")).collect()
    ] == [1]
    rejects = pq.read_table(get_release_folder(tmp_path / "out", "rejects")).to_pylist()
    assert [(row["row_id"], row["reason"]) for row in rejects] == [
        (2, "bad_json"),
        (3, "bad_json"),
    ]
    with pytest.raises(Exception, match="JSON_VALUE_TOO_LARGE"):
        geometry_rejects(
            spark, write_single_layer(tmp_path / "deep", "[" * 1200 + "]" * 1200)
        ).collect()


@pytest.fixture
def sheets(tmp_path) -> str:
    def make_row(row_id: int, map_id: int, layer: str, geometry=None, **fields) -> dict:
        cell = geometry if isinstance(geometry, str) else json.dumps(geometry)
        return {
            "row_id": row_id,
            "map_id": map_id,
            "layer": layer,
            "include": "y",
            "geometry": cell,
            **fields,
        }

    feature = {
        "type": "Feature",
        "properties": {"name": "draft"},
        "geometry": {"type": "Point", "coordinates": [1, 2]},
    }
    rows = [
        make_row(
            10,
            1,
            "plots",
            [TRIANGLE],
            name="Ten",
            statuscode="2",
            plot="7",
            zone="A",
            road="Road 1",
        ),
        make_row(
            9,
            1,
            "plots",
            {"type": "FeatureCollection", "features": [feature, feature]},
            name="Nine",
        ),
        make_row(2, 2, "plots", TRIANGLE),
        # The malformed cells are synthetic test data.
        make_row(3, 2, "plots", "[[1, 2"),
        make_row(5, 1, "shapes", feature, name="Pond"),
        make_row(4, 1, "points", lat="50", lon="-3"),
        make_row(6, 1, "points", lat="50,1", lon="-3"),
    ]
    return write_tables(tmp_path / "in", map_sheets=rows)


@pytest.mark.parametrize("folder_per_map", [False, True])
def test_plot_layer_is_published_in_sheet_order_and_replaces_previous_release(
    spark, sheets, tmp_path, folder_per_map
):
    for partition_by_map in (not folder_per_map, folder_per_map):
        plot_layer(spark, sheets, str(tmp_path / "out"), partition_by_map)

    records = read_published_json_lines(
        get_release_folder(tmp_path / "out", "features")
    )
    assert [(record["map_id"], record["id"]) for record in records] == [
        (1, "9:0"),
        (1, "9:1"),
        (1, "10:0"),
        (2, "2:0"),
    ]
    assert records[0]["properties"]["name"] == "Nine"
    assert records[2]["geometry"] == {"type": "MultiPolygon", "coordinates": [TRIANGLE]}
    assert take(records[2]["properties"], "center_lon", "fill_color") == {
        "center_lon": 2,
        "fill_color": "red",
    }
    assert (
        get_release_folder(tmp_path / "out", "features") / "map_id=2"
    ).is_dir() == folder_per_map
    assert pq.read_table(
        get_release_folder(tmp_path / "out", "rejects")
    ).to_pylist() == [
        {
            "row_id": 3,
            "map_id": 2,
            "layer": "plots",
            "reason": "bad_json",
            "cell": "[[1, 2",
        }
    ]


def test_multipolygon_layer_rejects_non_multipolygon_cells(spark, sheets, tmp_path):
    plot_multipolygon_layer(spark, sheets, str(tmp_path / "out"))
    assert [
        record["id"]
        for record in read_published_json_lines(
            get_release_folder(tmp_path / "out", "features")
        )
    ] == ["10:0"]
    rejects = pq.read_table(get_release_folder(tmp_path / "out", "rejects")).to_pylist()
    reasons_by_row_id = {row["row_id"]: row["reason"] for row in rejects}
    assert reasons_by_row_id == {
        2: "not_multipolygon",
        3: "bad_json",
        9: "not_multipolygon",
    }


def test_shapes_and_points_are_published_together(spark, sheets, tmp_path):
    shape_point_map(spark, sheets, str(tmp_path / "out"))
    records = read_published_json_lines(
        get_release_folder(tmp_path / "out", "features")
    )
    assert [
        (record["id"], record["geometry"]["coordinates"]) for record in records
    ] == [("4:0", [-3, 50]), ("5:0", [1, 2])]
    (reject,) = pq.read_table(
        get_release_folder(tmp_path / "out", "rejects")
    ).to_pylist()
    assert (reject["row_id"], json.loads(reject["cell"])) == (
        6,
        {"lat": "50,1", "lon": "-3"},
    )


def test_folder_per_map_writes_one_geojson_file_per_layer(spark, sheets, tmp_path):
    feature_collections(spark, sheets, str(tmp_path / "out"), folder_per_map=True)
    (part_file,) = (
        get_release_folder(tmp_path / "out", "collections") / "map_id=1/layer=plots"
    ).glob("part-*")
    collection = json.loads(part_file.read_text())
    assert collection["type"] == "FeatureCollection"
    assert [feature["properties"]["name"] for feature in collection["features"]] == [
        "Nine",
        "Nine",
        "Ten",
    ]


def test_labels_use_custom_site_and_templates(spark, sheets):
    labels_df = plot_labels(
        spark,
        sheets,
        site="{plot} Hill",
        templates={"where": "{road} at {site} {{sic}}"},
    )
    assert labels_df.where("row_id = 10").first().where == "Road 1 at {plot} Hill {sic}"
