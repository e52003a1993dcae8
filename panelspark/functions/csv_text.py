"""Parse CSV text stored in a column into records and cells.

Spark's CSV source uses one header for all files and binds columns by position. These expressions cover
the cases it can't handle: a directory with header drift, or bytes already stored in a table. The dialect is
comma-delimited, with optional double quotes, inner quotes escaped by doubling, and LF or CRLF line endings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions import ColumnOrName, as_column

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Possessive quantifiers keep matching linear and avoid stack overflows for cells of any length.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_TEXT}'
_CLOSED_CELL = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_TEXT}'
_RECORD = rf"(?!\r?\n|\z){_CELL}(?:,{_CELL})*+"


def decode_text(content: ColumnOrName, encoding: str = UTF_8) -> Column:
    """Decode file bytes to a string, stripping any byte-order mark. Invalid UTF-8 becomes U+FFFD."""
    content = as_column(content)
    bom_length = len(_BYTE_ORDER_MARK)
    has_bom = F.substring(content, 1, bom_length) == F.lit(_BYTE_ORDER_MARK)
    body = F.when(has_bom, F.substr(content, F.lit(bom_length + 1))).otherwise(content)
    return (
        F.make_valid_utf8(body.cast("string"))
        if encoding == UTF_8
        else F.decode(body, encoding)
    )


def split_records(text: ColumnOrName) -> Column:
    """Split CSV text into an array of records, preserving quoted line breaks and skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def get_record_at(text: ColumnOrName, index: Column) -> Column:
    """Return the record at zero-based ``index`` without splitting the remaining text, or null if out of range."""
    pattern = F.concat(
        F.lit(rf"^(?:(?:\r?\n)*+({_RECORD})){{"), (index + 1).cast("string"), F.lit("}")
    )
    return F.get(F.regexp_extract_all(text, pattern, 1), 0)


def split_cells(record: ColumnOrName) -> Column:
    """Split a record into an array of raw cells, quotes included."""
    record = as_column(record)
    quote_aware_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1
    )
    return F.when(record.contains('"'), quote_aware_cells).otherwise(
        F.split(record, ",")
    )


def unquote(cell: ColumnOrName) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes."""
    cell = as_column(cell)
    quoted, suffix = (
        F.regexp_extract(cell, f'(?s)^"({_QUOTED_CONTENT})"?(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        cell.startswith('"'),
        F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(cell)


def has_unclosed_quote(record: ColumnOrName) -> Column:
    """Check whether a record was truncated inside a quoted cell."""
    record = as_column(record)
    return record.contains('"') & ~record.rlike(
        rf"^{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+\z"
    )
