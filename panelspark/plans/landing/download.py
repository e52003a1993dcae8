"""Load a single CSV download of any size, with support for multiline fields."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.csv_text import UTF_8
from panelspark.functions.names import clean_names
from panelspark.operators.joins import union_by_name
from panelspark.operators.quality import DataQualityError
from panelspark.sources import filesystem
from panelspark.sources.commits import new_attempt_name
from panelspark.sources.landed import MAX_RECORD_BYTES, CsvFormat
from panelspark.sources.lines import FIRST_LINE, RECORD_NO, FileLines
from panelspark.sources.manifest import LOADED, Delivery, Manifest
from panelspark.sources.scans import (
    EXTRA_CELLS,
    ORIGIN,
    REASON,
    RECORD,
    UNCLOSED_QUOTE,
    decode_csv_lines,
)
from panelspark.sources.types import cast_by_name, column_names
from panelspark.workspace import new_folder_path, run_concurrently, stage

_METADATA_COLUMNS = ["record_no", "first_line", "outcome", "raw_text"]


def read_if_changed(
    spark: SparkSession, manifest: Manifest, path: str
) -> tuple[list[Delivery], FileLines | None]:
    """Return the deliveries for ``path`` (empty if the file is unmodified) and its lines if the content is new."""
    file_info = filesystem.get_file_info(spark, path)
    if file_info.is_hidden:
        raise ValueError(
            f"{file_info.name} can't be loaded: a name must not start with _ or a dot."
        )
    deliveries_by_file = manifest.receive([file_info])
    lines = manifest.read_and_examine(deliveries_by_file)
    return list(deliveries_by_file.values()), (
        lines
        if deliveries_by_file and deliveries_by_file[file_info].outcome == LOADED
        else None
    )


def validate_records(
    lines: FileLines,
    csv_format: CsvFormat,
    schema: str | None = None,
    required: Sequence[str] = (),
) -> DataFrame:
    """Return each record's ``record_no``, ``first_line``, ``outcome`` and fields, plus ``raw_text`` if it is rejected.

    Columns in ``schema`` must be in the header and are cast to their types. Records missing a ``required`` value are rejected.
    """
    records_df = decode_csv_lines(lines, csv_format)
    data_cols = clean_names([*_METADATA_COLUMNS, *records_df.drop(*ORIGIN).columns])[
        len(_METADATA_COLUMNS) :
    ]
    records_df = records_df.toDF(*data_cols, *records_df.columns[len(data_cols) :])
    if schema:
        if missing_cols := [
            name for name in column_names(schema) if name not in data_cols
        ]:
            raise DataQualityError(
                f"The download has no column {', '.join(missing_cols)}."
            )
        records_df = cast_by_name(records_df, schema)
    parse_error = (
        F.when(F.col(REASON) == UNCLOSED_QUOTE, UNCLOSED_QUOTE)
        .when(F.col(EXTRA_CELLS) > 0, "too_many_cells")
        .when(F.col(EXTRA_CELLS) < 0, "too_few_cells")
    )
    reject_reason = F.coalesce(
        parse_error, *(F.when(F.isnull(name), f"no_{name}") for name in required)
    )
    return records_df.select(
        F.col(RECORD_NO).alias("record_no"),
        F.col(FIRST_LINE).alias("first_line"),
        F.coalesce(reject_reason, F.lit(LOADED)).alias("outcome"),
        *data_cols,
        F.when(reject_reason.isNotNull(), F.col(RECORD)).alias("raw_text"),
    )


def load_download(
    spark: SparkSession,
    path: str,
    store_dir: str | None = None,
    schema: str | None = None,
    encoding: str = UTF_8,
    null_values: Sequence[str] = ("",),
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Load a CSV file with a header row into a store's ``records`` and ``rejects`` tables, and return their union.

    The file is read in parallel, even if quoted fields contain line breaks. Each record has a ``record_no`` and the
    ``first_line`` on which it starts. It is either ``loaded``, as strings except for the columns in ``schema``, or
    rejected with its ``raw_text`` for ``too_few_cells``, ``too_many_cells`` or an ``unclosed_quote``.

    Both tables are replaced atomically, and only when the content is new: an unchanged or empty file leaves them as is.
    """
    store_dir = store_dir or new_folder_path(spark, "download_store")
    manifest = Manifest(spark, store_dir)
    deliveries, lines = read_if_changed(spark, manifest, path)
    folder = manifest.loads[-1]["folder"] if manifest.loads else None
    if lines is not None:
        csv_format = CsvFormat(encoding, 0, tuple(null_values), max_record_bytes)
        records_df, folder = (
            stage(validate_records(lines, csv_format, schema), "records"),
            new_attempt_name(),
        )
        tables = {
            "records": records_df.where(F.col("outcome") == LOADED).drop("raw_text"),
            "rejects": records_df.where(F.col("outcome") != LOADED).select(
                *_METADATA_COLUMNS
            ),
        }
        writes = (
            partial(df.write.parquet, f"{store_dir}/{name}/{folder}")
            for name, df in tables.items()
        )
        run_concurrently(spark, *writes)
    if deliveries:
        manifest.commit(deliveries, folder=folder)
    if folder is None:
        raise ValueError(f"{path} is empty, and {store_dir} holds no earlier download.")
    return union_by_name(
        *(
            spark.read.parquet(f"{store_dir}/{name}/{folder}")
            for name in ("records", "rejects")
        )
    )
