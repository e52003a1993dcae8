"""Tokenization with a per-task cache, so that each distinct text span is tokenized only once.

The supported tokenizers never emit a token that extends from a word into the following whitespace or punctuation. Texts
can therefore be split into spans at those boundaries, and most spans are cache hits. Token ids are little-endian
unsigned 32-bit integers stored in a binary column, which is the layout that trainers memory-map.
"""

from __future__ import annotations

import json
import os
import re
import string
import unicodedata
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa

from panelspark.llm.arrays import from_binary_array, from_list_array, to_binary_array

ID_TYPE = np.dtype("<u4")

# A task clears its cache once the cached spans and token ids exceed this size.
MAX_KNOWN_BYTES = 32 << 20

# Punctuation that marks a span boundary after a word. Special tokens do not contain these characters.
_CLOSING_PUNCTUATION = '.,;:!?")*&%$#'

# Chinese and Japanese have no spaces, so spans over this size are also split between a letter and punctuation.
_LONG_SPAN_BYTES = 1024
_CJK_PUNCTUATION = "、。，！？；："
_CJK_SPLIT_PATTERN = re.compile(
    f"(?<=[ぁ-ゖァ-ヺ一-龥])(?=[\n{_CLOSING_PUNCTUATION}{_CJK_PUNCTUATION}])"
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Pre-tokenizer regex used by tokenizers that drop whitespace. Its matches never contain whitespace.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Every supported pre-tokenizer regex looks fewer than this many characters past the end of a match.
_LOOKAHEAD = 4


def _can_split_on_whitespace(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    pre_tokenizers = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if (
        pre_tokenizers[-1].get("type") != "ByteLevel"
        or pre_tokenizers[-1]["add_prefix_space"]
    ):
        return False
    safe_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}]
    if pre_tokenizers[:-1] == [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_SPLIT_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
    ]:
        safe_normalizers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    elif pre_tokenizers[:-1] or not pre_tokenizers[-1]["use_regex"]:
        return False
    unsafe_flags = ("single_word", "lstrip", "rstrip", "normalized")
    return all(step in safe_normalizers for step in normalizers) and all(
        not re.search(
            rf"[\s{_CLOSING_PUNCTUATION}{_CJK_PUNCTUATION}]", token["content"]
        )
        and not any(map(token.get, unsafe_flags))
        for token in config["added_tokens"]
    )


def read_tokenizer(filename: str, folder: str | None = None) -> str:
    """Read a byte-level tokenizer's JSON text from ``folder`` (default: ``$TOKENIZER_DIR``).

    The file does not need to exist on the executors.
    """
    path = (
        Path(filename)
        if os.path.isabs(filename)
        else Path(folder or os.environ["TOKENIZER_DIR"], filename)
    )
    tokenizer_json = path.read_text(encoding="utf-8")
    if not _can_split_on_whitespace(json.loads(tokenizer_json)):
        raise ValueError(
            f"{path} is not a byte-level tokenizer whose words are known to end at white space."
        )
    return tokenizer_json


def _byte_isin(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))[data]


def _find_cjk_split_points(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    clauses = _CJK_SPLIT_PATTERN.split(
        data[start:stop].tobytes().decode(errors="surrogateescape")
    )
    return start + np.cumsum(
        [len(clause.encode(errors="surrogateescape")) for clause in clauses]
    )


def split_into_spans(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word ends and at the last space before a word. Return the spans and per-text span offsets."""
    data, text_offsets = from_binary_array(texts)
    candidates = (
        np.flatnonzero(_byte_isin(data[1:-1], f" \n{_CLOSING_PUNCTUATION}".encode()))
        + 1
    )
    prev_byte = data[candidates - 1]
    curr_byte = data[candidates]
    next_byte = data[candidates + 1]
    is_printable = (prev_byte > ord(" ")) & (prev_byte < 0x7F)
    ends_word = np.where(
        curr_byte <= ord(" "),
        is_printable,
        _byte_isin(prev_byte, string.ascii_letters.encode()),
    )
    starts_word = (
        (curr_byte == ord(" "))
        & (next_byte > ord(" "))
        & ~_byte_isin(next_byte, _UNICODE_SPACE_LEAD_BYTES)
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[ends_word | starts_word]] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    if cjk_boundaries := [
        _find_cjk_split_points(data, *boundaries[i : i + 2])
        for i in np.flatnonzero(np.diff(boundaries) > _LONG_SPAN_BYTES)
    ]:
        is_boundary[np.concatenate(cjk_boundaries)] = True
        boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _is_nfc_boundary(character: str) -> bool:
    """Return whether NFC never combines the character with preceding ones, as it can with marks and Hangul jamo."""
    category = unicodedata.category(character)
    if character > "\uffff":
        return category == "So" or "\U00020000" <= character <= "\U0003ffff"
    return (
        category[0] != "M"
        and category != "Cn"
        and not "\u1100" <= character <= "\u11ff"
    )


def _iter_normalization_windows(text: str, size: int) -> Iterator[str]:
    """Yield windows of about ``size`` characters that can be normalized independently."""
    start = 0
    while start < len(text):
        stop = next(
            (i for i in range(start + size, len(text)) if _is_nfc_boundary(text[i])),
            len(text),
        )
        yield text[start:stop]
        start = stop


def iter_words_by_window(
    text: str, normalize: Callable[[str], str], pre_tokenize: Callable, size: int
) -> Iterator[list[str]]:
    """Yield the words of ``pre_tokenize(normalize(text))`` in one or more batches, processing one window at a time.

    ``pre_tokenize`` returns byte-level words (one character per byte) with their offsets. Words that end near the end of
    a window are split again with the next window. A long word is a run of a single character class, so only its last
    few characters need to be carried over to find where it ends.
    """
    buffer, prefix_parts = "", []

    def prepend_prefix(words: list[str]) -> list[str]:
        if words:
            words[0] = "".join([*prefix_parts, words[0]])
            prefix_parts.clear()
        return words

    for window in _iter_normalization_windows(text, size):
        buffer += normalize(window)
        matches, resume_offset = pre_tokenize(buffer), max(len(buffer) - _LOOKAHEAD, 0)
        if complete_words := [
            word for word, (_, end) in matches if end <= resume_offset
        ]:
            yield prepend_prefix(complete_words)
        if len(complete_words) < len(matches):
            word, (resume_offset, end) = matches[len(complete_words)]
            if end - resume_offset > 2 * _LOOKAHEAD:
                resume_offset = end - _LOOKAHEAD
                prefix_parts.append(word[: -len(buffer[resume_offset:end].encode())])
        buffer = buffer[resume_offset:]
    yield prepend_prefix([word for word, _ in pre_tokenize(buffer)])


class SpanEncoder:
    """Caching text encoder that wraps a function mapping a list of spans to lists of token ids."""

    def __init__(self, encode_spans: Callable[[list[str]], pa.ListArray]):
        self.encode_spans = encode_spans
        self.forget()

    def forget(self) -> None:
        """Clear the span cache."""
        self.spans, self.ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        if self.spans.nbytes + self.ids.nbytes > MAX_KNOWN_BYTES:
            self.forget()
        spans, span_offsets = split_into_spans(texts)
        n_cached = len(self.spans)

        # Dictionary indices are assigned in order of first appearance, so cached spans keep their indices.
        dict_array = pa.concat_arrays([self.spans, spans]).dictionary_encode()
        self.spans = dict_array.dictionary
        new_spans = [
            span.decode(errors="replace")
            for span in self.spans[n_cached:].to_numpy(zero_copy_only=False)
        ]
        self.ids = pa.concat_arrays([self.ids, self.encode_spans(new_spans)])
        ids, id_offsets = from_list_array(self.ids.take(dict_array.indices[n_cached:]))
        return ids.astype(ID_TYPE, copy=False), id_offsets[span_offsets]
