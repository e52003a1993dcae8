"""Pack documents into training sequences with best-two-fit bin packing.

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then swapped for two unpacked
pieces if they fill the space better (Friesen and Langston, "Analysis of a compound bin packing algorithm", 1991).

Pieces of equal length are interchangeable, so the algorithm runs on a length histogram, whose size is bounded by the
sequence length. Each step yields a packing pattern, repeated for as long as the algorithm would choose it again. Spark
numbers the pieces of each length and joins them to a placement table. The result matches a single global pass over all
pieces, regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelspark.llm.arrays import (
    slice_by_weight,
    wrap_arrow_task,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    iter_text_chunks,
    to_binary_array,
    to_list_array,
)
from panelspark.llm.bpe import BpeCodec, is_plain_bpe
from panelspark.llm.frames import (
    resolve_column,
    select_id_and_text,
    add_shuffled_row_number,
    stage_and_clean_shuffle,
)
from panelspark.llm.token_spans import SpanEncoder, read_tokenizer

# Approximate batch size in characters. The tokenizer uses a few hundred bytes of memory per token.
_CHARACTERS_PER_CALL = 1 << 14

# Spans longer than this many characters are encoded in windows, which is slower but produces the same ids.
_MAX_CALL_LENGTH = 1 << 17


def _build_span_encoder(tokenizer_json: str) -> SpanEncoder:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    @cache
    def get_windowed_codec() -> BpeCodec | None:
        return BpeCodec(tokenizer_json) if is_plain_bpe(tokenizer_json) else None

    def encode_batch(spans: list[str]) -> pa.ListArray:
        if (
            spans
            and len(spans[0]) > _MAX_CALL_LENGTH
            and (codec := get_windowed_codec())
        ):
            return codec.encode_spans(spans)
        encoding = tokenizer.encode(
            spans, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(spans) + 1))
        return to_list_array(np.array(encoding.ids, np.uint32), offsets)

    def encode_spans(spans: list[str]) -> pa.ListArray:
        batch_slices = list(
            slice_by_weight(
                np.fromiter(map(len, spans), np.int64), _CHARACTERS_PER_CALL
            )
        )
        return pa.concat_arrays(
            [
                encode_batch(spans[batch_slice])
                for batch_slice in batch_slices or [slice(0)]
            ]
        )

    return SpanEncoder(encode_spans)


def tokenize_and_split(
    docs: DataFrame,
    capacity: int,
    tokenizer_file: str,
    tokenizer_dir: str | None = None,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split documents longer than ``capacity`` into pieces.

    Returns the id, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and binary ``ids``.
    Only a document's first piece can be shorter than ``capacity``. A null or empty text yields just ``end_id``. Every
    row is treated as a document, including duplicates and rows with a null id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenizer_json = read_tokenizer(tokenizer_file, tokenizer_dir)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _build_span_encoder(tokenizer_json)
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                ids, offsets = encoder.encode(chunk)
                n_full, remainders = np.divmod(np.diff(offsets), capacity)
                doc_indices = offsets_to_parent_indices(lengths_to_offsets(n_full + 1))
                piece_indices = ranges(np.zeros_like(n_full), n_full + 1)
                first_lengths = remainders[doc_indices] + 1
                lengths = np.where(piece_indices == 0, first_lengths, capacity)
                yield pa.record_batch(
                    {
                        "id": batch["id"][rows].take(doc_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": first_lengths + piece_indices * capacity - lengths,
                        "length": lengths,
                        "ids": to_binary_array(
                            np.insert(ids, offsets[1:], end_id),
                            lengths_to_offsets(lengths),
                        ),
                    }
                )

    schema = "id long, piece int, start long, length long, ids binary"
    pieces = select_id_and_text(docs, id_column, text_column).mapInArrow(
        wrap_arrow_task(tokenize_partition), schema
    )
    return pieces.withColumnRenamed("id", id_column)


def _find_best_fit_pair(unpacked: np.ndarray, gap: int) -> list[int]:
    """Return the lengths of the unpacked pair that best fills ``gap``, or ``[]``. Ties go to the most balanced pair."""
    lengths = np.flatnonzero(unpacked[:gap])
    candidates = np.repeat(lengths, np.minimum(unpacked[lengths], 2))
    partner_indices = np.searchsorted(candidates, gap - candidates, "right") - 1
    shorter_indices = np.flatnonzero(partner_indices > np.arange(len(candidates)))[::-1]
    if not len(shorter_indices):
        return []
    best = shorter_indices[
        np.argmax(
            candidates[shorter_indices] + candidates[partner_indices[shorter_indices]]
        )
    ]
    return [candidates[best], candidates[partner_indices[best]]]


def best_two_fit(histogram: np.ndarray) -> Iterator[tuple[dict[int, int], int]]:
    """Pack ``histogram[n]`` pieces of each length ``n >= 1`` into sequences of capacity ``len(histogram) - 1``.

    Yields ``(pattern, repeats)``: a mapping from length to piece count, and the number of sequences that use it.
    """
    unpacked = histogram.copy()
    while unpacked.any():
        available = unpacked.copy()
        free_space = len(histogram) - 1
        while len(fitting_lengths := np.flatnonzero(unpacked[: free_space + 1])):
            shortest = fitting_lengths[-1]
            n_packed = min(unpacked[shortest], free_space // shortest)
            unpacked[shortest] -= n_packed
            free_space -= n_packed * shortest
        greedy_counts = available - unpacked

        if (
            free_space
            and greedy_counts.sum() > 1
            and sum(pair := _find_best_fit_pair(unpacked, free_space + shortest))
            > shortest
        ):
            unpacked[shortest] += 1
            np.subtract.at(unpacked, pair, 1)

        used = available - unpacked
        lengths = np.flatnonzero(used)[::-1]
        repeats = (
            int(
                (
                    (available - np.maximum(greedy_counts, used))[lengths]
                    // used[lengths]
                ).min()
            )
            + 1
        )
        unpacked = available - repeats * used
        yield dict(zip(lengths.tolist(), used[lengths].tolist(), strict=True)), repeats


def _build_placement_table(histogram: np.ndarray) -> pa.Table:
    """Return one row per pattern and length, with its range of piece numbers and the position of the first piece."""
    rows = []
    n_placed = np.zeros_like(histogram)
    n_sequences = 0
    for pattern, repeats in best_two_fit(histogram):
        offset = 0
        for length, count in pattern.items():
            rows.append(
                (
                    length,
                    n_placed[length],
                    n_placed[length] + count * repeats,
                    count,
                    n_sequences,
                    offset,
                )
            )
            n_placed[length] += count * repeats
            offset += count * length
        n_sequences += repeats
    names = [
        "length",
        "first_number",
        "stop_number",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(names)).T), names=names
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, id_column: str = "doc_id"
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a DataFrame of pieces with id, ``piece`` and ``length`` columns.

    Sequences are numbered from 0 and hold at most ``capacity`` tokens, without gaps. Ties between pieces of equal
    length are broken by a hash of id and piece, so the result doesn't depend on the partitioning. Duplicate rows and
    rows with a null id are all packed. A length that is null or outside 1 to ``capacity`` raises ``ValueError``. Other
    columns pass through one shuffle, but existing ``sequence_id`` and ``offset`` columns are replaced. Empty input
    returns no rows.
    """
    payload = F.struct(
        *(
            resolve_column(pieces, name)
            for name in pieces.drop("sequence_id", "offset").columns
        )
    )
    pieces = pieces.select(
        resolve_column(pieces, id_column).alias("id"),
        "piece",
        "length",
        payload.alias("row"),
    )
    pieces = stage_and_clean_shuffle(pieces, "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    for length, count in pieces.groupBy(valid_length).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces don't have a length from 1 to {capacity}."
        )

    # Safe to broadcast: each pattern nearly exhausts some length, so the table scales with capacity, not corpus size.
    placements = F.broadcast(
        pieces.sparkSession.createDataFrame(_build_placement_table(histogram))
    )
    joined = add_shuffled_row_number(pieces, "length", ["id", "piece"], "number").join(
        placements, "length"
    )
    return joined.where("first_number <= number AND number < stop_number").selectExpr(
        "row.*",
        "first_sequence + (number - first_number) div per_sequence AS sequence_id",
        "first_offset + (number - first_number) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with its binary ``ids``, ``doc_ids`` and ``offsets``.

    The input must have an ``ids`` column. Pieces of duplicate documents are all kept. Empty input returns no rows.
    """
    piece_struct = F.struct(
        "offset", resolve_column(packed, id_column).alias("id"), "ids"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece_struct)).alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
