"""Word shingle sets, globally ordered by exact document frequency, rarest first.

A shingle that occurs in only one document cannot be part of an intersection. It counts towards the set size and is
then dropped, so only shared shingles are stored, as ``tokens``. A token is a 64-bit integer that sorts by frequency:
the upper bits hold the log frequency and the lower bits hold the shingle id.

Texts are scanned twice and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.arrays import (
    CHUNK_BYTES,
    from_list_array,
    hash_texts,
    hash_windows,
    finalize_group_result,
    wrap_arrow_task,
    lengths_to_offsets,
    ranges,
    run_offsets,
    split_words,
    iter_text_chunks,
    to_list_array,
)
from panelspark.llm.frames import stage_and_clean_shuffle
from panelspark.llm.links import ExactDuplicateGroups
from panelspark.operators.skew import get_shuffle_partitions

# Target number of postings (shingle occurrences) per hash bucket when counting shingles.
POSTINGS_PER_BUCKET = 1 << 20

# A hot shingle must account for at least 1 / MAX_HOT_SHINGLES of all postings, which bounds their number.
MAX_HOT_SHINGLES = 1 << 22

# For hot shingle detection, a chunk reports only the shingles that occur in at least this many of its documents.
_MIN_REPORTED_COUNT = 3

_POSTINGS_SCHEMA = "bucket int, values array<long>, ids array<long>"

_NUMBER_BITS = 48
_HOT_FLAG = 1 << (_NUMBER_BITS - 1)
_LEVELS_PER_DOUBLING = 512


def _sorted_distinct(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each flattened list in place and return the deduplicated values and their offsets."""
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text as flat values and offsets."""
    vocabulary, word_ids, word_offsets = split_words(pc.ascii_lower(texts))
    lengths = np.diff(word_offsets)

    # Zero-pad short texts to the length of one shingle.
    padded_offsets = lengths_to_offsets(np.maximum(lengths, n_words))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], lengths)] = hash_texts(vocabulary)[word_ids]
    counts = np.where(lengths > 0, np.maximum(lengths - n_words + 1, 1), 0)
    hashes = hash_windows(padded, n_words)[ranges(padded_offsets[:-1], counts)].view(
        np.int64
    )
    return _sorted_distinct(hashes, lengths_to_offsets(counts))


def decode_frequencies(tokens: np.ndarray) -> np.ndarray:
    """Return each token's document frequency to about three significant digits (a lower bound for hot tokens)."""
    return np.exp2((tokens >> _NUMBER_BITS) / _LEVELS_PER_DOUBLING)


def token_frequency(token_column: str) -> Column:
    """Return the column expression equivalent of ``decode_frequencies``."""
    return F.pow(
        F.lit(2), F.shiftright(token_column, _NUMBER_BITS) / _LEVELS_PER_DOUBLING
    )


def _encode_tokens(frequencies: np.ndarray, shingle_ids: np.ndarray) -> np.ndarray:
    return (
        np.rint(np.log2(frequencies) * _LEVELS_PER_DOUBLING).astype(np.int64)
        << _NUMBER_BITS
        | shingle_ids
    )


def _profile_shingle_sets(texts: DataFrame, n_words: int) -> DataFrame:
    """Compute each set's size and fingerprint. The first row of each chunk also holds its common shingle counts."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"], 2 * CHUNK_BYTES):
                hashes, offsets = shingle_sets(chunk, n_words)
                hash_sets = np.split(hashes, offsets[1:-1])
                fingerprints = [
                    (
                        blake2b(hash_set, digest_size=16).digest()
                        if len(hash_set)
                        else None
                    )
                    for hash_set in hash_sets
                ]
                shingles, counts = np.unique(hashes, return_counts=True)
                is_common = counts >= _MIN_REPORTED_COUNT
                common = pa.StructArray.from_arrays(
                    [shingles[is_common], counts[is_common]], ["shingle", "n"]
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"][rows],
                        "size": np.diff(offsets),
                        "fingerprint": pa.array(fingerprints, pa.binary()),
                        "common": to_list_array(
                            common, np.array([0] + [len(common)] * len(chunk))
                        ),
                    }
                )

    schema = "id long, size long, fingerprint binary, common array<struct<shingle:long,n:long>>"
    return texts.mapInArrow(wrap_arrow_task(profile_batches, 2 * CHUNK_BYTES), schema)


def _find_hot_tokens(profiles: DataFrame, min_frequency: int) -> pd.Series:
    """Return the tokens of shingles reported in at least ``min_frequency`` documents, indexed by shingle."""
    counts = (
        profiles.select(F.inline("common"))
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    hot_shingles = (
        counts.where(F.col("n") >= min_frequency).toArrow().sort_by("shingle")
    )
    return pd.Series(
        _encode_tokens(
            hot_shingles["n"].to_numpy(), _HOT_FLAG | np.arange(len(hot_shingles))
        ),
        hot_shingles["shingle"].to_numpy(),
    )


def _bucket_postings(
    values: np.ndarray, ids: np.ndarray, keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack postings into one row per bucket of ``keys``, so that the shuffle moves arrays instead of scalars."""
    buckets = (keys % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    offsets = run_offsets(buckets[order])
    columns = [
        buckets[order[offsets[:-1]]].astype(np.int32),
        to_list_array(values[order], offsets),
        to_list_array(ids[order], offsets),
    ]
    return pa.record_batch(columns, names=["bucket", "values", "ids"])


def _build_shared_postings(
    texts: DataFrame, n_words: int, hot_tokens: pd.Series, n_buckets: int
) -> DataFrame:
    """Build token postings for shared shingles: bucket by shingle to count them, then rebucket by document id."""

    def bucket_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"], 2 * CHUNK_BYTES):
                shingles, offsets = shingle_sets(chunk, n_words)
                ids = np.repeat(batch["id"][rows].to_numpy(), np.diff(offsets))

                # Hot shingles need no further counting, so their postings are salted across all buckets.
                keys = shingles.astype(np.uint64)
                is_hot = hot_tokens.index.get_indexer(shingles) >= 0
                keys[is_hot] = pd.util.hash_array(ids[is_hot])
                yield _bucket_postings(shingles, ids, keys, n_buckets)

    def encode_shared_shingles(postings: pa.Table) -> pa.Table:
        shingles, _ = from_list_array(postings["values"])
        sorted_shingles = np.sort(shingles)
        repeated, n_repeats = np.unique(
            sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]],
            return_counts=True,
        )
        shingle_ids = (
            np.arange(len(repeated)) * n_buckets + postings["bucket"][0].as_py()
        )
        is_cold = hot_tokens.index.get_indexer(repeated) < 0
        shared_index = pd.Index(np.concatenate((hot_tokens.index, repeated[is_cold])))
        tokens = np.concatenate(
            (hot_tokens, _encode_tokens(n_repeats + 1, shingle_ids)[is_cold])
        )

        token_indices = shared_index.get_indexer(shingles)
        is_shared = token_indices >= 0
        ids = pc.list_flatten(postings["ids"]).filter(is_shared).to_numpy()
        return pa.table(
            _bucket_postings(
                tokens[token_indices[is_shared]],
                ids,
                pd.util.hash_array(ids),
                n_buckets,
            )
        )

    # Assign buckets to tasks round-robin. Hash partitioning so few keys would leave some tasks idle and overload others.
    n_tasks = min(n_buckets, 2 * get_shuffle_partitions(texts))
    postings = texts.mapInArrow(
        wrap_arrow_task(bucket_by_shingle, 2 * CHUNK_BYTES), _POSTINGS_SCHEMA
    )
    buckets = postings.repartitionById(n_tasks, "bucket").groupBy("bucket")
    return buckets.applyInArrow(
        lambda bucket: finalize_group_result(encode_shared_shingles(bucket), bucket),
        _POSTINGS_SCHEMA,
    )


def _collect_token_sets(
    postings: DataFrame,
    representatives: DataFrame,
    n_buckets: int,
    min_shared: Fraction,
) -> DataFrame:
    """Collect each representative's sorted ``tokens``, dropping sets whose shared fraction is below ``min_shared``."""

    @F.arrow_udf("int")
    def hash_id_to_bucket(ids: pa.Array) -> pa.Array:
        return pa.array(
            pd.util.hash_array(ids.to_numpy()) % np.uint64(n_buckets), pa.int32()
        )

    def collect_tokens(sets: pa.Table, bucket_postings: pa.Table) -> pa.Table:
        (tokens, _), (ids, _) = from_list_array(
            bucket_postings["values"]
        ), from_list_array(bucket_postings["ids"])
        set_indices = pd.Index(sets["id"].to_numpy()).get_indexer(ids)
        tokens = tokens[set_indices >= 0]
        set_indices = set_indices[set_indices >= 0]
        offsets = lengths_to_offsets(np.bincount(set_indices, minlength=len(sets)))
        tokens, offsets = _sorted_distinct(
            tokens[np.argsort(set_indices, kind="stable")], offsets
        )
        sets = sets.select(["id", "size", "n_copies"]).append_column(
            "tokens", to_list_array(tokens, offsets)
        )
        return sets.filter(
            np.diff(offsets) * min_shared.denominator
            >= sets["size"].to_numpy() * min_shared.numerator
        )

    grouped_sets = representatives.select(
        "id", "size", "n_copies", hash_id_to_bucket("id").alias("bucket")
    ).groupBy("bucket")
    schema = "id long, size long, n_copies long, tokens array<long>"
    buckets = grouped_sets.cogroup(postings.groupBy("bucket"))
    return buckets.applyInArrow(
        lambda sets, bucket_postings: finalize_group_result(
            collect_tokens(sets, bucket_postings), bucket_postings
        ),
        schema,
    )


def build_ordered_sets(
    texts: DataFrame, n_words: int, min_shared: Fraction, hot_from: int
) -> tuple[ExactDuplicateGroups, DataFrame]:
    """Deduplicate ``id, text`` rows by shingle set and build ``id, size, n_copies, tokens`` for the representatives.

    A set is omitted if the fraction of its shingles found in other documents is below ``min_shared``, since no other
    set can reach that overlap. Shingles in at least ``hot_from`` documents are salted, which only affects token order.
    """
    texts = texts.where(F.col("id").isNotNull())
    profiles = stage_and_clean_shuffle(
        _profile_shingle_sets(texts, n_words), "shingle-profiles"
    )
    duplicate_groups = ExactDuplicateGroups.of(profiles.drop("common"))
    n_postings = profiles.agg(F.sum("size")).first()[0] or 0
    hot_tokens = _find_hot_tokens(
        profiles, max(hot_from, ceil(n_postings / MAX_HOT_SHINGLES))
    )
    n_buckets = max(
        ceil(n_postings / POSTINGS_PER_BUCKET), get_shuffle_partitions(texts)
    )
    postings = _build_shared_postings(texts, n_words, hot_tokens, n_buckets)
    return duplicate_groups, _collect_token_sets(
        postings, duplicate_groups.representatives, n_buckets, min_shared
    )
