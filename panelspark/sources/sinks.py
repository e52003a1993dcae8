"""Writers and readers for the published file formats: CSV with a header, and line-delimited text.

Each output is a folder of part files written in parallel. Writing to an existing folder fails, so data is never
overwritten. Use ``releases`` to replace an earlier output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Standard CSV that preserves every character. Spark's defaults escape with backslashes and trim whitespace.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Higher compression levels take twice as long for only slightly smaller files.
GZIP = {"compression": "gzip", "zlib.compress.level": "THREE"}

# Row count above which a table is worth compressing. Smaller tables stay plain text, which any tool can open.
MAX_PLAIN_ROWS = 250_000

# Spark reads both an empty cell and "" as null unless nullValue is set to something else. This sentinel uses a
# Unicode noncharacter, which never appears in published data.
_UNUSED_NULL_MARKER = "﷐"


def is_long(n_rows: int) -> bool:
    """Return whether a table with this many rows should be compressed."""
    return n_rows > MAX_PLAIN_ROWS


def write_csv(table: DataFrame, folder: str, compress: bool = False) -> None:
    """Write UTF-8 CSV with a header, optionally gzipped. Nulls become empty cells, and empty strings are quoted."""
    table.write.options(**CSV_DIALECT, **(GZIP if compress else {})).csv(folder)


def read_published_csv(
    spark: SparkSession, folder: str, schema: StructType, keep_empty: bool = True
) -> DataFrame:
    """Read the output of ``write_csv``. Fails if a file's header doesn't match the columns of ``schema``.

    If ``keep_empty`` is false, empty strings are read as null, as most CSV consumers would read them.
    """
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(folder, nullValue=_UNUSED_NULL_MARKER if keep_empty else "")


def write_lines(rows: DataFrame, folder: str, folder_per: Sequence[str] = ()) -> None:
    """Write the ``line`` column as text in the existing row order, partitioned by the ``folder_per`` columns."""
    rows.select(*folder_per, "line").write.partitionBy(*folder_per).text(folder)


def read_published_lines(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the output of ``write_lines``: the ``line`` column and any partition columns."""
    return spark.read.schema(schema).text(folder, lineSep="\n").select(*schema.names)
