"""Decode whole downloaded files, each using its own header.

The input is a DataFrame with one row per file and the raw bytes in ``content``: either a landing folder read with
``read_landing_folder`` or an archive table of one. Files are distributed across tasks and decoded with column
expressions. Each file must fit in a single row, so use ``scans`` for multi-gigabyte files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions import csv_text
from panelspark.functions.json_values import (
    allow_duplicate_json_keys,
    is_object,
    parse_json_array,
)
from panelspark.functions.names import suffix_duplicate_names, snake_case
from panelspark.sources import filesystem
from panelspark.sources.filesystem import FileInfo
from panelspark.sources.tables import literal_table
from panelspark.workspace import scratch_folder, stage_with_metrics

MAX_RECORD_BYTES = 64 << 20


@dataclass(frozen=True)
class CsvFormat:
    """Format options for a publisher's CSV files."""

    encoding: str = csv_text.UTF_8
    lines_before_header: int = 0
    null_values: tuple[str, ...] = ("", "NA")
    # When a file is split across tasks, a quote that would make a record exceed this size is treated as a stray quote.
    # Set to 0 to disallow multiline cells.
    max_record_bytes: int = MAX_RECORD_BYTES


PLAIN_CSV = CsvFormat()


class HeaderRef(NamedTuple):
    """A column's exact header text, and its 1-based occurrence if the header has duplicates."""

    text: str
    use: int = 1


def _read_binary_files(
    spark: SparkSession, folders: Sequence[str], root: str
) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(
        [filesystem.literal_path(folder) for folder in folders]
    ).where("length > 0")
    return files_df.select(
        F.substr("path", F.lit(len(filesystem.qualify_path(spark, root)) + 2)).alias(
            "name"
        ),
        "content",
    )


def read_landing_folder(spark: SparkSession, folder: str, *feeds: str) -> DataFrame:
    """Recursively read every file under ``<folder>/<feed>/``, for all feeds by default.

    ``file_id`` is the path relative to ``folder``. Spark's listing skips empty files and names that start with ``_``
    or a dot. These are found by listing the file system, and the non-empty ones are read from copies in the shared
    scratch folder.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    prefixes = (
        [f"{feed}/" for feed in feeds if filesystem.exists(spark, f"{folder}/{feed}")]
        if feeds
        else [""]
    )
    scratch_dir = scratch_folder(spark)
    skipped_files = []
    for prefix in prefixes:
        for file in filesystem.list_files(spark, f"{folder}/{prefix}"):
            if file.is_hidden or not file.n_bytes:
                skipped_files.append(
                    {"file_id": prefix + file.name, "name": str(len(skipped_files))}
                )
            if file.is_hidden and file.n_bytes:
                filesystem.copy_file(
                    spark, file.path, f"{scratch_dir}/{skipped_files[-1]['name']}"
                )

    files_df = _read_binary_files(
        spark, [f"{folder}/{prefix}" for prefix in prefixes], folder
    ).toDF("file_id", "content")
    if skipped_files:
        skipped_df = literal_table(spark, skipped_files, "file_id string, name string")
        skipped_df = skipped_df.join(
            _read_binary_files(spark, [scratch_dir], scratch_dir), "name", "left"
        )
        visible_df = files_df.where(
            ~F.col("file_id").rlike(filesystem.HIDDEN_PATH_PATTERN)
        )
        files_df = visible_df.union(
            skipped_df.select("file_id", F.coalesce("content", F.lit(b"")))
        )
    return files_df.select("file_id", *_parse_feed_and_file_name("file_id"), "content")


def _parse_feed_and_file_name(path_col: str) -> list[Column]:
    return [
        F.regexp_extract(path_col, "^([^/]*)/", 1).alias("feed"),
        F.substring_index(path_col, "/", -1).alias("file_name"),
    ]


def stage_deliveries(
    spark: SparkSession, file_ids: Mapping[FileInfo, int]
) -> DataFrame:
    """Stage the given landing folder files, with their ids as ``file_id`` and their relative paths as ``name``.

    Staging ensures that all downstream steps see the same bytes, even if the publisher overwrites a file mid-run.
    """
    scratch_dir = filesystem.qualify_path(spark, scratch_folder(spark))
    rows = []
    for file, file_id in file_ids.items():
        path = f"{scratch_dir}/{file_id}" if file.is_hidden else file.path
        if file.is_hidden and file.n_bytes:
            filesystem.copy_file(spark, file.path, path)
        rows.append(
            {
                "file_id": file_id,
                "name": file.name,
                "path": path if file.n_bytes else None,
            }
        )
    listing_df = literal_table(spark, rows, "file_id bigint, name string, path string")
    paths = [filesystem.literal_path(row["path"]) for row in rows if row["path"]]
    non_empty_df = (
        spark.read.format("binaryFile")
        .load(paths or scratch_dir)
        .join(listing_df, "path")
    )
    empty_df = listing_df.where(F.isnull("path")).select("file_id", "name", F.lit(b""))
    files_df = non_empty_df.select("file_id", "name", "content").union(empty_df)
    staged_df, metrics = stage_with_metrics(
        files_df.select("*", *_parse_feed_and_file_name("name")), "deliveries"
    )
    if metrics.n_rows != len(rows):
        raise OSError(
            f"Only {metrics.n_rows} of {len(rows)} listed files could be read. Are they being replaced?"
        )
    return staged_df


def _with_size(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn("n_bytes", F.length("content").cast("long"))


def split_csv_files(
    files_df: DataFrame, text: Column, lines_before_header: Column
) -> DataFrame:
    """Replace ``content`` with ``n_bytes``, the ``header`` cells, the data ``records`` and a ``cut_off`` flag.

    ``header`` is null if the file has none. ``cut_off`` is true if the file ends inside quotes. The
    arguments are columns, so files in different formats can be split in a single pass.
    """
    all_records = F.col("_records")
    text_df = _with_size(files_df).withColumn("content", text)
    split_df = text_df.withColumns(
        {
            "header": csv_text.get_record_at("content", lines_before_header),
            "_records": csv_text.split_records("content"),
        }
    )
    return split_df.withColumns(
        {
            "header": F.transform(csv_text.split_cells("header"), csv_text.unquote),
            "records": F.slice(
                all_records, lines_before_header + 2, F.size(all_records)
            ),
            "cut_off": F.coalesce(
                csv_text.has_unclosed_quote(F.try_element_at(all_records, F.lit(-1))),
                F.lit(False),
            ),
        }
    ).drop("content", "_records")


def fits_header(record: Column) -> Column:
    """Return whether a record has the same number of cells as its file's ``header``."""
    return F.size(csv_text.split_cells(record)) == F.size("header")


def cell_value(cell: Column, null_values: tuple[str, ...]) -> Column:
    """Return a cell's unquoted text, or null if it is in ``null_values``. An empty, unquoted cell is always null."""
    null_markers = {"", *null_values, *(f'"{value}"' for value in null_values)}
    return F.when(~cell.isin(sorted(null_markers)), csv_text.unquote(cell))


def _header_index(heading: HeaderRef) -> Column:
    matching_indices = F.transform(
        "header", lambda text, index: F.when(text == heading.text, index)
    )
    return F.get(F.array_compact(matching_indices), heading.use - 1)


def decode_csv_files(
    files_df: DataFrame, csv_format: CsvFormat, columns: Mapping[str, HeaderRef]
) -> DataFrame:
    """Return one row per CSV record, with the file metadata, ``record_no`` and ``columns`` as strings.

    Columns are resolved by header name in each file; missing ones are null. A malformed record has
    a rejection ``reason`` and its raw text in ``record``. Both are null for valid records.
    """
    file_columns = [name for name in files_df.columns if name != "content"]
    split_df = split_csv_files(
        files_df,
        csv_text.decode_text("content", csv_format.encoding),
        F.lit(csv_format.lines_before_header),
    )
    records_df = split_df.withColumns(
        {
            "_positions": F.array(*map(_header_index, columns.values())),
            "_width": F.size("header"),
            "_cut_index": F.when(F.col("cut_off"), F.size("records") - 1),
        }
    ).select("*", F.posexplode_outer("records").alias("_index", "record"))

    reason = F.when(F.col("_index") == F.col("_cut_index"), "unclosed_quote").when(
        F.size("_cells") != F.col("_width"), "cell_count"
    )
    values = F.transform(
        "_positions",
        lambda position: cell_value(F.get("_cells", position), csv_format.null_values),
    )
    return (
        records_df.where(F.col("record").isNotNull())
        .withColumn("_cells", csv_text.split_cells("record"))
        .withColumns({"_values": values, "reason": reason})
        .select(
            *file_columns,
            (F.col("_index") + 1).alias("record_no"),
            *(F.col("_values")[i].alias(name) for i, name in enumerate(columns)),
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("record")).alias("record"),
        )
    )


def map_cells_to_header(
    df: DataFrame, null_values: tuple[str, ...] = PLAIN_CSV.null_values
) -> DataFrame:
    """Explode ``split_csv_files`` output into one row per ``record``, with ``record_no`` and a ``cells`` map.

    ``cells`` is keyed by normalized header name. ``extra_cells`` is the record's cell count minus the header's, and
    ``is_cut_off`` is true if the record ends inside quotes. Malformed records have all keys but null values. So does
    the single row, with ``record_no`` 0, emitted for a file with no records.
    """
    renamed_df = df.withColumn("header", F.transform("header", snake_case)).withColumn(
        "header", suffix_duplicate_names("header")
    )
    file_columns = [
        name for name in df.columns if name not in ("header", "records", "cut_off")
    ]
    records_df = renamed_df.select(
        *file_columns, "header", F.posexplode_outer("records").alias("_index", "record")
    )
    checked_df = records_df.withColumn(
        "_cells", F.when(F.isnotnull("header"), csv_text.split_cells("record"))
    ).withColumns(
        {
            "record_no": F.coalesce(F.col("_index").cast("long") + 1, F.lit(0)),
            "extra_cells": F.array_size("_cells") - F.array_size("header"),
            "is_cut_off": csv_text.has_unclosed_quote("record"),
        }
    )
    valid_cells = F.when(
        (F.col("extra_cells") == 0) & ~F.col("is_cut_off"), F.col("_cells")
    ).otherwise(F.array())
    values = F.zip_with(
        "header", valid_cells, lambda _, cell: cell_value(cell, null_values)
    )
    return checked_df.withColumn("cells", F.map_from_arrays("header", values)).drop(
        "header", "_index", "_cells"
    )


def split_json_files(files_df: DataFrame, text: Column) -> DataFrame:
    """Add ``n_bytes`` and ``objects``, which is null unless ``text`` is a single complete JSON array of objects."""
    allow_duplicate_json_keys(files_df.sparkSession)
    parsed_df = (
        _with_size(files_df)
        .withColumn("objects", text)
        .withColumn("objects", parse_json_array("objects"))
    )
    return parsed_df.withColumn(
        "objects", F.when(F.forall("objects", is_object), F.col("objects"))
    )


def decode_json_files(files_df: DataFrame) -> DataFrame:
    """Return one row per JSON object, in the variant column ``object``, and one with a ``reason`` per unreadable file.

    A truncated file yields no objects, not even those before the truncation.
    """
    file_columns = [name for name in files_df.columns if name != "content"]
    reason = F.when(F.col("n_bytes") == 0, "empty").when(
        F.col("objects").isNull(), "unreadable"
    )
    split_df = split_json_files(files_df, csv_text.decode_text("content")).withColumn(
        "reason", reason
    )
    objects_df = split_df.withColumn("object", F.explode_outer("objects")).dropna(
        "all", subset=["object", "reason"]
    )
    return objects_df.select(*file_columns, "object", "reason")
