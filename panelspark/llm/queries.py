"""Queries that run each corpus operator on a full table from a data directory, using production settings."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.bpe import bpe_encode
from panelspark.llm.chat import format_chats
from panelspark.llm.embedding_dedup import find_embedding_near_duplicates
from panelspark.llm.frames import stage_and_clean_shuffle
from panelspark.llm.hamming_search import hamming_top_k, sign_code
from panelspark.llm.jaccard_join import jaccard_join
from panelspark.llm.language_id import fit_language_model, identify_languages
from panelspark.llm.packing import tokenize_and_split, pack_pieces
from panelspark.llm.quality import fit_quality_model, score_quality
from panelspark.llm.secret_scan import (
    STRONG_PATTERN_NAMES,
    SECRET_PATTERNS,
    find_secrets,
)
from panelspark.llm.sharding import assign_shards
from panelspark.llm.substring_dedup import remove_repeated_passages
from panelspark.llm.token_spans import ID_TYPE
from panelspark.llm.vector_codes import encode_vectors, fit_codebooks
from panelspark.operators.joins import join_lookup
from panelspark.sources.tables import table_path

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``conversations`` table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def nearest_codes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the ``k`` nearest embeddings by Hamming distance on sign bits, for each id divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    codes = embeddings.select("vec_id", sign_code(F.col("embedding")).alias("code"))
    return hamming_top_k(codes, codes.where("vec_id % 100 = 0"), k)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(4, 2), "text", "lang"
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def balanced_shards(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign every document a shard and slot, balancing by text bytes plus a separator and co-locating equal texts.

    A null text is treated as an empty string.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    return assign_shards(docs, n_shards, "size", "digest").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(docs, SEQUENCE_TOKENS, PACKING_TOKENIZER, tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~_is_held_out(3, 1))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", _is_held_out(3, 1), "score", predicted
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with assistant spans, dropping any that are snapshots of a longer one."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strong findings, along with a list of all its findings.

    Strong findings are reported with the offsets of the full match, so an assignment starts at its key name.
    """

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def to_sortable_entry(span: Column) -> Column:
        start = F.when(
            span["kind"].isin(*STRONG_PATTERN_NAMES), span["match_start"]
        ).otherwise(span["start"])
        rank = F.array_position(
            F.lit([spec.name for spec in SECRET_PATTERNS]), span["kind"]
        )
        text = F.concat_ws(":", span["kind"], start, span["end"])
        return F.struct(start.alias("start"), rank.alias("rank"), text.alias("text"))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
        )

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_PATTERN_NAMES
        ),
        F.sha2(serialize_spans(filter_spans_by_kind(*STRONG_PATTERN_NAMES)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe_encode(docs, WORD_TOKENIZER, tokenizer_dir, round_trip=True).select(
        "doc_id",
        F.expr(f"length(ids) div {ID_TYPE.itemsize}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count, at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's component and link count, at a cosine similarity threshold of 0.95."""
    return find_embedding_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-byte code and quantization error, its label's total error, and a codebook digest."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(embeddings)
    encoded = stage_and_clean_shuffle(
        encode_vectors(embeddings, codebooks).select(
            "vec_id", "label", "code", "error"
        ),
        "codes",
    )
    label_errors = encoded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, codebooks.entries.flat)).encode()).hexdigest()
    return join_lookup(
        encoded, label_errors, "label", null_safe=True, salt=True
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicated 35-word passages and a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x09-\x0D]\s*+|\x20\s++", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
