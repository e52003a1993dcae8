"""Exact substring deduplication: remove every passage that occurs more than once, using super-k-mer partitioning.

A window's minimiser is its short word n-gram with the smallest hash. Equal windows have equal minimisers, and adjacent
windows usually share one. A run of windows is therefore shuffled as a single string, a super-k-mer, to the bucket of
its minimiser, where sorting finds the duplicate windows (Deorowicz, Kokot, Grabowski and Debudaj-Grabysz, "KMC 2",
2015). Hashes are used only for partitioning and pre-filtering. Duplicates are confirmed by comparing the words.

Two measures limit bucket skew. A string that a task has already seen is a known duplicate, so only its location is
shuffled. If a bucket is still skewed, because a common phrase occurs in many different contexts, its windows are
redistributed individually.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.arrays import (
    from_binary_array,
    from_list_array,
    hash_texts,
    hash_windows,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
    split_words,
    iter_text_chunks,
    to_binary_array,
)
from panelspark.llm.frames import (
    resolve_column,
    unique_column_name,
    stage_and_clean_shuffle,
)
from panelspark.operators.skew import get_shuffle_partitions

MINIMISER_WORDS = 5

# Target string bytes per bucket, and the multiple of the expected size above which a bucket counts as skewed.
BUCKET_BYTES = 12 << 20
SKEW_FACTOR = 2

# The list of skewed buckets is sent to every task. Fewer than half can be skewed, so the list stays under 32 MB.
MAX_BUCKETS = 1 << 24

# Maximum windows per super-k-mer. Runs need a limit because the minimiser never changes in repetitive text.
_MAX_RUN = 64

# Size limit for a task's cache of duplicate strings already emitted. Eviction only causes them to be emitted again.
_CACHE_BYTES = 16 << 20

_WINDOWS_PER_BATCH = 1 << 14
_DOCUMENT_KEYS = ["id", "text_hash"]

# The source location of a string, and whether the entire string is a known duplicate.
_LOCATION_DTYPE = np.dtype(
    [
        ("id", "<i8"),
        ("text_hash", "<i8"),
        ("start", "<i4"),
        ("n_words", "<i4"),
        ("repeats", "?"),
    ]
)


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _hash_at(values: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash the window of ``size`` values beginning at each index in ``starts``."""
    weights = pd.util.hash_array(np.arange(1, size + 1)) | np.uint64(1)
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        hashes[batch] = sliding_window_view(values, size)[starts[batch]] @ weights
    return hashes


@dataclass(frozen=True)
class WindowPartitioner:
    """Assigns equal windows to the same bucket.

    Windows in the skewed buckets listed in ``crowded`` are rehashed individually into ``n_spare`` overflow buckets.
    """

    window: int
    n_buckets: int
    crowded: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    n_spare: int = 1

    def _runs(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first word index, window count and bucket of each super-k-mer, given the texts' word hashes."""
        ngram_size = min(MINIMISER_WORDS, self.window)
        starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - self.window + 1, 0))
        minimisers = _sliding_min(
            hash_windows(hashes, ngram_size), self.window - ngram_size + 1
        )[starts]
        buckets = (minimisers % np.uint64(self.n_buckets)).astype(np.int32)

        is_run_start = np.isin(buckets, self.crowded)
        buckets[is_run_start] = self.n_buckets + _hash_at(
            hashes, starts[is_run_start], self.window
        ) % np.uint64(self.n_spare)
        is_run_start |= np.isin(starts, offsets, kind="table")
        is_run_start[1:] |= minimisers[1:] != minimisers[:-1]
        indices = np.arange(len(starts))
        run_starts = np.flatnonzero(
            (indices - np.maximum.accumulate(indices * is_run_start)) % _MAX_RUN == 0
        )
        return (
            starts[run_starts],
            np.diff(run_starts, append=len(starts)),
            buckets[run_starts],
        )

    def cut(
        self, docs: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, pa.BinaryArray]]:
        """Yield the buckets, locations and strings of each chunk's super-k-mers. Each word is followed by a space."""
        for rows, texts in iter_text_chunks(docs["text"]):
            vocabulary, word_ids, offsets = split_words(texts)
            run_starts, n_windows, buckets = self._runs(
                hash_texts(vocabulary)[word_ids], offsets
            )
            if not len(run_starts):
                continue
            doc_indices = np.searchsorted(offsets, run_starts, "right") - 1
            locations = np.zeros(len(run_starts), _LOCATION_DTYPE)
            for name in _DOCUMENT_KEYS:
                locations[name] = docs[name][rows].to_numpy()[doc_indices]
            locations["start"], locations["n_words"] = (
                run_starts - offsets[doc_indices],
                n_windows + self.window - 1,
            )

            delimited_words = pc.binary_join_element_wise(
                vocabulary.cast(pa.binary()), b"", b" "
            )
            data, byte_offsets = from_binary_array(delimited_words.take(word_ids))
            buffer, byte_ranges = data.tobytes(), (
                byte_offsets[run_starts].tolist(),
                byte_offsets[run_starts + locations["n_words"]].tolist(),
            )
            yield buckets, locations, pa.array(
                [buffer[start:end] for start, end in zip(*byte_ranges, strict=True)],
                pa.binary(),
            )

    def weigh(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Estimate each bucket's size in bytes, both as super-k-mers and as individual windows."""
        for batch in batches:
            for buckets, locations, strings in self.cut(batch):
                n_bytes = pc.binary_length(strings).to_numpy() * _copies(strings)[
                    0
                ].astype(np.int64)
                expanded_bytes = (
                    n_bytes
                    * (locations["n_words"] - self.window + 1)
                    * self.window
                    // locations["n_words"]
                )
                loads = pa.table(
                    {"bucket": buckets, "bytes": n_bytes, "apart": expanded_bytes}
                )
                totals = loads.group_by("bucket", use_threads=False).aggregate(
                    [("bytes", "sum"), ("apart", "sum")]
                )
                yield from totals.to_batches()

    def send(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one shuffle payload per chunk and bucket.

        Duplicate strings are emitted once. The locations of the other copies are spread evenly across the buckets.
        """
        emitted, cached_bytes = set(), 0
        for batch in batches:
            for buckets, locations, strings in self.cut(batch):
                should_emit, locations["repeats"] = _copies(strings)
                if cached_bytes > _CACHE_BYTES:
                    emitted, cached_bytes = set(), 0
                first_copies = np.flatnonzero(should_emit & locations["repeats"])
                for index, string in zip(
                    first_copies, strings.take(first_copies).to_pylist(), strict=True
                ):
                    should_emit[index] = is_new = string not in emitted
                    cached_bytes += is_new * len(string)
                    emitted.add(string)
                doc_buckets = (
                    locations["id"] ^ locations["text_hash"]
                ) % self.n_buckets
                yield _pack_bucket_payloads(
                    np.where(should_emit, buckets, doc_buckets),
                    locations,
                    pc.if_else(should_emit, strings, b""),
                )


def _copies(strings: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each string is a first occurrence, and whether it occurs more than once."""
    codes = strings.dictionary_encode().indices.to_numpy()
    return ~pd.Index(codes).duplicated(), np.bincount(codes)[codes] > 1


def _pack_bucket_payloads(
    buckets: np.ndarray, places: np.ndarray, strings: pa.BinaryArray
) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    (data, byte_offsets), bucket_offsets = from_binary_array(
        strings.take(order)
    ), run_offsets(buckets[order])
    codec = pa.Codec("zstd", compression_level=1)
    return pa.record_batch(
        {
            "bucket": buckets[order][bucket_offsets[:-1]].astype(np.int32),
            "places": to_binary_array(
                places[order].view(np.uint8), bucket_offsets * _LOCATION_DTYPE.itemsize
            ),
            "sizes": to_binary_array(
                np.diff(byte_offsets).astype("<i4"), bucket_offsets
            ),
            "strings": [
                codec.compress(data[start:end], asbytes=True)
                for start, end in pairwise(byte_offsets[bucket_offsets])
            ],
        }
    )


def _unpack_bucket_payloads(payloads: pa.Table) -> tuple[np.ndarray, pa.StringArray]:
    locations, sizes, strings = (
        payloads[name].to_pylist() for name in ("places", "sizes", "strings")
    )
    codec, sizes = pa.Codec("zstd"), [np.frombuffer(buffer, "<i4") for buffer in sizes]
    data = b"".join(
        codec.decompress(compressed, lengths.sum())
        for compressed, lengths in zip(strings, sizes, strict=True)
    )
    texts = to_binary_array(
        np.frombuffer(data, np.uint8), lengths_to_offsets(np.concatenate(sizes))
    ).view(pa.string())
    return np.frombuffer(b"".join(locations), _LOCATION_DTYPE), texts


def _is_duplicated(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    is_duplicate = np.zeros(len(keys), bool)
    sorted_keys = keys[order]
    equals_next = sorted_keys[1:] == sorted_keys[:-1]
    is_duplicate[order[1:][equals_next]] = is_duplicate[order[:-1][equals_next]] = True
    return is_duplicate


def find_repeated_windows(
    word_ids: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return the ``starts`` of duplicate windows. Only windows with matching hashes are sorted by full content."""
    candidates = starts[
        _is_duplicated(_hash_at(word_ids.astype(np.uint64), starts, window))
    ]
    if not len(candidates):
        return candidates
    full_windows = (
        sliding_window_view(word_ids, window)[candidates]
        .view(f"V{window * word_ids.itemsize}")
        .ravel()
    )
    return candidates[_is_duplicated(full_windows)]


def _find_bucket_repeats(payloads: pa.Table, window: int) -> pa.Table:
    """Return the word spans covered by duplicate windows in one bucket. Spans may overlap."""
    locations, strings = _unpack_bucket_payloads(payloads)
    _, word_ids, offsets = split_words(strings)
    duplicate_starts = find_repeated_windows(
        word_ids,
        ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)),
        window,
    )
    string_indices = np.searchsorted(offsets, duplicate_starts, "right") - 1
    runs = run_offsets(
        duplicate_starts - np.arange(len(duplicate_starts)) + string_indices
    )
    run_starts = duplicate_starts[runs[:-1]]
    string_indices = string_indices[runs[:-1]]
    known_duplicates = np.flatnonzero(locations["repeats"])

    span_locations = locations[np.concatenate((string_indices, known_duplicates))]
    starts = span_locations["start"] + np.concatenate(
        (run_starts - offsets[string_indices], np.zeros_like(known_duplicates))
    )
    lengths = np.concatenate(
        (np.diff(runs) + window - 1, locations["n_words"][known_duplicates])
    )
    return pa.table(
        {name: span_locations[name].copy() for name in _DOCUMENT_KEYS}
        | {"start": starts, "end": starts + lengths}
    )


def build_window_partitioner(
    texts: DataFrame, window: int, bucket_bytes: int
) -> WindowPartitioner:
    """Choose the bucket count for ``id, text_hash, text`` rows and detect skew with a dry run over all texts."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    expected_run_length = (max(window - MINIMISER_WORDS, 0) + 2) / 2
    n_bytes = ceil(n_bytes * (expected_run_length + window - 1) / expected_run_length)
    partitioner = WindowPartitioner(
        window,
        min(
            max(ceil(n_bytes / bucket_bytes), 2 * get_shuffle_partitions(texts)),
            MAX_BUCKETS,
        ),
    )

    expected_bucket_bytes = n_bytes / partitioner.n_buckets
    loads = texts.mapInArrow(
        partitioner.weigh, "bucket int, bytes_sum long, apart_sum long"
    ).groupBy("bucket")
    loads = loads.agg(
        F.sum("bytes_sum").alias("bytes"), F.sum("apart_sum").alias("apart")
    )
    skewed_buckets = loads.where(
        F.col("bytes") > SKEW_FACTOR * expected_bucket_bytes
    ).toArrow()
    if not skewed_buckets.num_rows:
        return partitioner
    n_overflow_buckets = min(
        ceil(pc.sum(skewed_buckets["apart"]).as_py() / expected_bucket_bytes),
        MAX_BUCKETS,
    )
    return replace(
        partitioner,
        crowded=skewed_buckets["bucket"].to_numpy(),
        n_spare=n_overflow_buckets,
    )


def _find_repeated_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Return ``id, text_hash, spans`` for each text that contains a repeated passage."""
    partitioner = build_window_partitioner(texts, window, bucket_bytes)
    payloads = texts.mapInArrow(
        partitioner.send, "bucket int, places binary, sizes binary, strings binary"
    )
    n_tasks = max(
        (partitioner.n_buckets + partitioner.n_spare) // 4,
        get_shuffle_partitions(texts),
    )

    def find_repeats(bucket: pa.Table) -> pa.Table:
        return _find_bucket_repeats(bucket, window)

    buckets = payloads.repartitionById(n_tasks, "bucket").groupBy("bucket")
    raw_spans = buckets.applyInArrow(
        find_repeats, "id long, text_hash long, start long, end long"
    ).distinct()

    window_spec = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = raw_spans.withColumn(
        "opens",
        F.when(prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")),
    )
    grouped_spans = flagged_spans.withColumn(
        "start", F.max("opens").over(window_spec)
    ).groupBy(*_DOCUMENT_KEYS, "start")
    merged_spans = grouped_spans.agg(F.max("end").alias("end")).groupBy(*_DOCUMENT_KEYS)
    return merged_spans.agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(texts: pa.Array, boundaries: pa.ListArray) -> pa.StructArray:
    """Remove word spans and their trailing whitespace, returning each new ``text`` and its original ``n_words``.

    ``boundaries`` holds alternating start and end word positions for each text.
    """
    (data, byte_offsets), (boundaries, boundary_offsets) = from_binary_array(
        texts
    ), from_list_array(boundaries)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    follows_separator = np.concatenate(([True], ~is_word_byte))
    follows_separator[byte_offsets] = True
    word_starts = np.append(
        np.flatnonzero(is_word_byte & follows_separator[:-1]), len(data)
    )
    word_offsets = np.searchsorted(word_starts, byte_offsets)
    doc_indices = offsets_to_parent_indices(boundary_offsets)

    split_points = np.minimum(
        word_starts[word_offsets[doc_indices] + boundaries],
        byte_offsets[doc_indices + 1],
    )
    segment_lengths = np.diff(split_points, prepend=0, append=len(data))
    n_removed_bytes = np.bincount(
        doc_indices[::2], segment_lengths[1::2], len(texts)
    ).astype(np.int64)
    retained_data = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    cleaned_texts = to_binary_array(
        retained_data, lengths_to_offsets(np.diff(byte_offsets) - n_removed_bytes)
    )
    return pa.StructArray.from_arrays(
        [cleaned_texts, np.diff(word_offsets)], ["text", "n_words"]
    )


def _document_key_columns(
    docs: DataFrame, id_column: str, text: Column
) -> list[Column]:
    """Return the document key columns: the id, and a text hash to distinguish rows with null or duplicate ids."""
    non_null_id = F.coalesce(resolve_column(docs, id_column).cast("long"), F.lit(0))
    return [non_null_id.alias("id"), F.xxhash64(text).alias("text_hash")]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in ``docs``.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the first one and
    repeats within a single text. Whitespace after a removed word is also removed, and the rest is unchanged. Adds or
    replaces ``n_words``, ``n_removed`` and ``removed_spans`` (zero-based word positions, end-exclusive).

    Every row is a document, even if its id is null or duplicated, so identical rows count as duplicates of each other.
    Null texts stay null and have no words, and texts with fewer than ``window`` words are unchanged. Texts are not
    truncated. Other columns are preserved regardless of their names. Empty input returns an empty DataFrame. Results do
    not depend on ``bucket_bytes``.
    """
    if window < 1:
        raise ValueError("A window must hold at least one word.")
    text = resolve_column(docs, text_column).cast("string")
    join_keys = _document_key_columns(docs, id_column, text)
    texts = docs.select(*join_keys, text.alias("text"))
    spans_df = stage_and_clean_shuffle(
        _find_repeated_spans(texts, window, bucket_bytes), "repeated-spans"
    )
    spans_df = spans_df.toDF(
        *(unique_column_name(docs, name) for name in spans_df.columns)
    )

    @F.arrow_udf("text binary, n_words long")
    def remove_spans_udf(texts: pa.Array, boundaries: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(chunk, boundaries[rows])
                for rows, chunk in iter_text_chunks(texts)
            ]
        )

    spans = F.coalesce(spans_df[2], F.array())
    cleaned = remove_spans_udf(
        text, F.sort_array(F.concat(spans["start"], spans["end"]))
    )
    output_columns = {
        text_column: F.when(text.isNotNull(), cleaned["text"].cast("string")),
        "n_words": cleaned["n_words"],
        "n_removed": F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        "removed_spans": spans,
    }
    joined_df = docs.join(
        spans_df,
        [key == spans_df[index] for index, key in enumerate(join_keys)],
        "left",
    )
    return joined_df.withColumns(output_columns).drop(*spans_df.columns)
