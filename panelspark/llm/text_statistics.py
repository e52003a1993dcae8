"""Compute a fixed-length vector of language-agnostic text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.llm.arrays import (
    from_binary_array,
    dictionary_encode_lists,
    offsets_to_parent_indices,
    split_words,
    iter_text_chunks,
    to_list_array,
)

# Bytes outside these classes are lowercase letters or belong to non-ASCII characters.
_BYTE_CLASSES = {
    "control": "".join(map(chr, [*range(9), *range(14, 32), 127])),
    "symbol": "#$%&*+/<=>@[\\]^_`{|}~",
    "punctuation": "\"'(),-.:;",
    "exclamation": "!?",
    "digit": string.digits,
    "capital": string.ascii_uppercase,
    "space": string.whitespace,
}

STATISTICS = (
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "log_words",
    "log_word_length",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "log_words_per_line",
    "repeated_line_share",
    "repeated_line_byte_share",
)


def _byte_class_fractions(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_BYTE_CLASSES.values(), start=1):
        byte_to_class[list(chars.encode())] = class_id
    data, offsets = from_binary_array(texts)
    n_classes = len(_BYTE_CLASSES) + 1
    counts = [
        np.bincount(ids, minlength=n_classes)[1:]
        for ids in np.split(byte_to_class[data], offsets[1:-1])
    ]
    return np.array(counts) / np.maximum(np.diff(offsets), 1)[:, None]


class _TermCounts:
    """Per-text frequencies of distinct terms (words or lines)."""

    def __init__(self, term_ids: np.ndarray, offsets: np.ndarray):
        packed_keys, self.counts = np.unique(
            offsets_to_parent_indices(offsets) << 32 | term_ids, return_counts=True
        )
        self.texts = packed_keys >> 32
        self.pieces = packed_keys & 0xFFFFFFFF
        self.n_pieces = np.diff(offsets)

    def per_piece(self, weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(self.texts, weights, len(self.n_pieces)) / np.maximum(
            self.n_pieces, 1
        )

    def mean_of(self, values: pa.Array) -> np.ndarray:
        return self.per_piece(
            self.counts * values.to_numpy(zero_copy_only=False)[self.pieces]
        )

    def top_share(self) -> np.ndarray:
        max_counts = np.zeros(len(self.n_pieces), np.int64)
        np.maximum.at(max_counts, self.texts, self.counts)
        return max_counts / np.maximum(self.n_pieces, 1)


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    vocabulary, *encoded_words = split_words(texts)
    distinct_lines, *encoded_lines = dictionary_encode_lists(
        pc.split_pattern(texts, "\n")
    )
    words = _TermCounts(*encoded_words)
    lines = _TermCounts(*encoded_lines)
    word_lengths = pc.utf8_length(vocabulary)
    line_bytes = pc.binary_length(distinct_lines)
    repeated_bytes = lines.per_piece(
        (lines.counts - 1) * line_bytes.to_numpy()[lines.pieces]
    )
    return np.column_stack(
        (
            _byte_class_fractions(texts),
            np.log1p(words.n_pieces),
            np.log1p(words.mean_of(word_lengths)),
            words.mean_of(pc.less_equal(word_lengths, 3)),
            words.mean_of(pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))),
            words.per_piece(None),
            words.top_share(),
            np.log1p(words.n_pieces / np.maximum(lines.n_pieces, 1)),
            lines.per_piece(lines.counts - 1),
            repeated_bytes / np.maximum(lines.mean_of(line_bytes), 1),
        )
    )


def statistics_matrix(statistics: pa.Array) -> np.ndarray:
    """Convert a ``text_statistics`` column to a matrix with one row per text."""
    return pc.list_flatten(statistics).to_numpy().reshape(-1, len(STATISTICS))


def text_statistics(text: Column) -> Column:
    """Compute ``STATISTICS`` over the full text as an array of doubles. Null or empty text yields all zeros."""

    @F.arrow_udf("array<double>")
    def describe_text(texts: pa.Array) -> pa.Array:
        matrix = np.vstack(
            [_compute_statistics(chunk) for _, chunk in iter_text_chunks(texts)]
        )
        return to_list_array(
            matrix.ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
        )

    return describe_text(text.cast("string"))
