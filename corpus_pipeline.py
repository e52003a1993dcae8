"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve their input columns.
Every stage handles texts of any length without truncation, accepts extra columns with any name, and returns an empty
result for empty input.

Run as a script to write the packed sequences: ``corpus_pipeline.py <data folder> <new output folder>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.frames import (
    with_small_batches,
    unique_column_name,
    stage_and_clean_shuffle,
)
from panelspark.llm.jaccard_join import drop_near_duplicates
from panelspark.llm.language_id import fit_language_model, filter_by_language
from panelspark.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from panelspark.llm.quality import fit_quality_model, filter_by_quality
from panelspark.llm.queries import PACKING_TOKENIZER, SEQUENCE_TOKENS, read_corpus_table
from panelspark.llm.secret_scan import redact_secrets
from panelspark.session import build_session
from panelspark.workspace import ScratchScope


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labeled rows and drop texts that don't confidently match any of its languages.

    Texts that are null, empty or contain no letters are dropped. Rows without ``lang`` are scored like any other, the
    threshold is inclusive, and duplicate rows are kept or dropped together. If no row has a language label, every text
    that contains a letter is kept.
    """
    docs = with_small_batches(docs)
    model = fit_language_model(docs)
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.where(F.col("text").rlike(r"\p{L}"))
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier using the ``labels`` table and drop documents that are more likely bad than good.

    Null texts are scored as empty strings, ties are kept, and duplicate rows are kept or dropped together. If no
    document is labeled, all are kept.
    """
    docs = with_small_batches(docs)
    return filter_by_quality(
        docs, fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    The similarity threshold is inclusive. Null and empty texts are never clustered and are kept, as are rows without
    an id. If several rows share an id, only one is kept.
    """
    return drop_near_duplicates(with_small_batches(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and adjust ``n_chars`` by the change in text length.

    All rows are kept, including duplicates. Null and empty texts are unchanged, and a null ``n_chars`` stays null. The
    column is not added if the input lacks it.
    """
    docs = with_small_batches(docs)
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    original_length_col = unique_column_name(docs, "length_before")
    redacted = redact_secrets(docs.withColumn(original_length_col, F.length("text")))
    length_delta = F.coalesce(F.length("text") - F.col(original_length_col), F.lit(0))
    return redacted.withColumn("n_chars", F.col("n_chars") + length_delta).drop(
        original_length_col
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, their checksum and its position in a sequence.

    Every row is packed, including duplicates and rows without an id. A null or empty text yields only the end token,
    and a text longer than a sequence is split into pieces. Pieces of equal length are ordered by a hash of their ids.
    """
    pieces = tokenize_and_split(
        with_small_batches(docs), SEQUENCE_TOKENS, PACKING_TOKENIZER
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", filter_languages),
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory.

    Each stage's input and scratch tables are then freed, so at most two copies of the corpus are stored there at once.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    input_scope = ScratchScope()
    for name, apply_stage in STAGES:
        with input_scope:
            result = apply_stage(spark, docs, sf_dir)
        with ScratchScope() as output_scope:
            docs = stage_and_clean_shuffle(result, name)
        input_scope.free()
        input_scope = output_scope
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Write the training sequences of a corpus as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    options = parser.parse_args(arguments)
    assemble_sequences(run(build_session(), options.data_dir)).write.parquet(
        options.output_dir
    )


if __name__ == "__main__":
    main()
