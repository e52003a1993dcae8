"""Shared test helpers: small DataFrame builders and pure-Python reference implementations."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id size count n key doc row group bytes tokens block score spans start length turn part label vector position"
).split()

# Synthetic tokenizer edge cases: whitespace, non-Latin scripts, combining marks and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    " leading and trailing  ",
    "It's  what they'RE\tdoing,\r\nisn't it?\n\n  Yes \n no",
    "ΟΔΟΣ İstanbul STRAßE café ́ e ́",
    "a  b  c  d 　 e\x85 f \x1c g\x0b h",
    "漢字 かな 한국어 😀👍🏽 ١٢٣ 12345 x²",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|><|endoftext|>",
    "nul\x00byte \x7f",
    "a" * 47 + " " + "a" * 48 + " " + "a" * 49 + " " + "ab" * 2000 + "!" * 300,
    "many words " * 30_000,
    "漢字かな、文。。「語」！12，a。書\n\n本.ガ?" * 400,
]


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows."""
    return table(spark, "doc_id long, text string", rows)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add string columns whose names are likely to collide with internal columns or require quoting."""
    extra_cols = [
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]
        if name not in rows.columns
    ]
    return rows.withColumns({name: F.lit("extra") for name in extra_cols})


def collect_sorted_tuples(rows: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, rows.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Return each node's component ID (the smallest reachable node ID) and degree, using union-find."""
    parent = {node: node for node in nodes}
    degree = Counter()

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        degree.update((src, dst))
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: (find_root(node), degree[node]) for node in parent}
