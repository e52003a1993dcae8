"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizers`` file, matching that library's output.

A short word is stored as a row in two contiguous arrays: its current tokens and the merge rank of each adjacent pair.
Each merge step finds the lowest rank, merges that pair and recomputes the two neighbouring ranks. Steps are vectorized
across words with the same token count. The file's normalizer and pre-tokenizer determine the word boundaries.

No shuffle is needed: each task processes its own texts. Long unbroken spans and very long words are processed in
windows, which keeps memory use to tens of bytes per input byte rather than hundreds.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from panelspark.llm.arrays import (
    CHUNK_BYTES,
    slice_by_weight,
    from_binary_array,
    lengths_to_offsets,
    ranges,
    iter_text_chunks,
    to_binary_array,
    to_list_array,
)
from panelspark.llm.frames import resolve_column, select_id_and_text
from panelspark.llm.token_spans import (
    ID_TYPE,
    SpanEncoder,
    read_tokenizer,
    iter_words_by_window,
)

# Scanning for the lowest rank is quadratic in word length, so longer words use a heap instead.
MAX_SHORT_WORD_LENGTH = 48

# Window size, in characters for a long span or tokens for a long word. Does not affect the output.
WINDOW = 1 << 14

# Number of characters per batch of short spans whose merge steps are vectorized together.
_GROUP_CHARACTERS = 1 << 18

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class MergeTable:
    """BPE merge rules of a vocabulary, indexed by rank."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str] | str]):
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        keys = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in pairs],
            np.int64,
        )
        keep_mask = ~keys.duplicated(keep="last")
        self.pairs = keys[keep_mask]
        self.merged = np.array(
            [vocabulary[left + right] for left, right in pairs], np.int64
        )[keep_mask]
        self.never = len(self.pairs)
        self.rank_of = {key: rank for rank, key in enumerate(self.pairs.tolist())}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or the sentinel ``never`` if it has no merge rule."""
        indices = self.pairs.get_indexer((left << 32 | right).ravel()).reshape(
            left.shape
        )
        return np.where(indices < 0, self.never, indices)

    def merge_words(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to words given as flat tokens and offsets: lowest rank first, leftmost on a tie."""
        merged = np.full_like(tokens, -1)
        starts = offsets[:-1]
        input_lengths = np.diff(offsets)
        lengths = input_lengths.copy()
        for word in np.flatnonzero(input_lengths > MAX_SHORT_WORD_LENGTH):
            word_slice = slice(offsets[word], offsets[word + 1])
            self._merge_long_word(tokens[word_slice], merged[word_slice])
            lengths[word] = np.count_nonzero(merged[word_slice] >= 0)

        words = np.zeros(0, np.int64)
        parts = np.zeros((0, MAX_SHORT_WORD_LENGTH), np.int64)
        ranks = np.zeros((0, MAX_SHORT_WORD_LENGTH - 1), np.int64)
        for width in range(MAX_SHORT_WORD_LENGTH, 0, -1):
            new_words = np.flatnonzero(input_lengths == width)
            new_parts = tokens[starts[new_words, None] + np.arange(width)].astype(
                np.int64
            )
            words = np.concatenate((words, new_words))
            parts = np.vstack((parts, new_parts))
            ranks = np.vstack((ranks, self.ranks(new_parts[:, :-1], new_parts[:, 1:])))

            done = ranks.min(axis=1, initial=self.never) == self.never
            (
                merged[starts[words[done], None] + np.arange(width)],
                lengths[words[done]],
            ) = (parts[done], width)
            if width > 1:
                words, (parts, ranks) = words[~done], self._delete_boundary(
                    parts[~done], ranks[~done]
                )
        return merged[merged >= 0], lengths_to_offsets(lengths)

    def _delete_boundary(
        self, parts: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_words, n_pairs = ranks.shape
        rows = np.arange(n_words)
        merge_pos = ranks.argmin(axis=1)
        parts[rows, merge_pos] = self.merged[ranks[rows, merge_pos]]
        parts = np.where(
            np.arange(n_pairs) <= merge_pos[:, None], parts[:, :-1], parts[:, 1:]
        )
        ranks = np.where(
            np.arange(n_pairs - 1) < merge_pos[:, None], ranks[:, :-1], ranks[:, 1:]
        )
        for neighbour in (merge_pos - 1, merge_pos):
            in_bounds = (neighbour >= 0) & (neighbour < n_pairs - 1)
            row, pair = rows[in_bounds], neighbour[in_bounds]
            ranks[row, pair] = self.ranks(parts[row, pair], parts[row, pair + 1])
        return parts, ranks

    def _merge_long_word(self, parts: np.ndarray, merged: np.ndarray) -> None:
        """Write each merged token to ``merged`` at the index of its first part, and -1 elsewhere.

        A token sequence is a word's encoding if and only if every adjacent pair is the encoding of its own parts.
        Each window therefore starts at a previously found token and is accepted if it reproduces that token.
        Otherwise it is retried from an earlier position.
        """
        for offset in range(0, len(parts), WINDOW):
            start = offset
            while True:
                start = max(2 * start - offset - 1, 0)
                while start and merged[start] < 0:
                    start -= 1
                window = self._merge_by_heap(parts[start : offset + WINDOW].tolist())
                if not start or window[0] == merged[start]:
                    break
            merged[start : offset + WINDOW] = window

    def _merge_by_heap(self, parts: list[int]) -> list[int]:
        end = len(parts)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))

        def get_rank(pos: int) -> int:
            if pos < 0 or parts[pos] < 0 or next_pos[pos] == end:
                return self.never
            return self.rank_of.get(parts[pos] << 32 | parts[next_pos[pos]], self.never)

        heap = [get_rank(pos) * end + pos for pos in range(end)]
        heapq.heapify(heap)
        while heap[0] < self.never * end:
            rank, pos = divmod(heapq.heappop(heap), end)
            if rank == get_rank(pos):
                removed_pos = next_pos[pos]
                parts[pos], parts[removed_pos] = int(self.merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for neighbour in (prev_pos[pos], pos):
                    if (rank := get_rank(neighbour)) < self.never:
                        heapq.heappush(heap, rank * end + neighbour)
        return parts


class BpeCodec:
    """BPE encoder and decoder, instantiated once per task."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = config["model"]
        self.normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.decoder = tokenizer.decoder
        self.merges = MergeTable(model["vocab"], model["merges"])
        self.added = {token["content"]: token["id"] for token in config["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # The byte-level alphabet lies in the first 512 code points. Word-final characters have separate ids.
        suffixes = ("", model["end_of_word_suffix"] or "")
        char_ids = [
            [model["vocab"].get(chr(code) + suffix, -1) for code in range(512)]
            for suffix in suffixes
        ]
        self.letters = np.array(char_ids, np.int32)
        id_to_token = {
            token_id: token for token, token_id in (model["vocab"] | self.added).items()
        }
        self.token_texts = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        )

    def encode_spans(self, spans: list[str]) -> pa.ListArray:
        """Return the token ids of each span."""
        lengths = np.fromiter(map(len, spans), np.int64, len(spans))
        groups = slice_by_weight(
            np.where(lengths > WINDOW, _GROUP_CHARACTERS + 1, lengths),
            _GROUP_CHARACTERS,
        )
        encoded = [
            (
                self._encode_long_span(*spans[group])
                if lengths[group.start] > WINDOW
                else self._encode_group(spans[group])
            )
            for group in groups
        ]
        return pa.concat_arrays(encoded or [self._encode_group([])])

    def _encode_long_span(self, span: str) -> pa.ListArray:
        if (
            len(
                segments := [
                    segment for segment in self.added_pattern.split(span) if segment
                ]
            )
            > 1
        ):
            ids = self.encode_spans(segments).flatten()
        elif span in self.added:
            return self._encode_group([span])
        else:
            windows = iter_words_by_window(span, self.normalize, self.split, WINDOW)
            ids = np.concatenate(
                [self._encode_words(words, {})[0] for words in windows]
            )
        return to_list_array(ids, np.array([0, len(ids)]))

    def _encode_group(self, spans: list[str]) -> pa.ListArray:
        words, word_offsets, added_ids = [], [0], {}
        for span in spans:
            for index, segment in enumerate(self.added_pattern.split(span)):
                if index % 2:
                    # Represent an added token as a one-character placeholder word so it is never merged.
                    added_ids[len(words)] = self.added[segment]
                    words.append("?")
                else:
                    words += [word for word, _ in self.split(self.normalize(segment))]
            word_offsets.append(len(words))
        tokens, offsets = self._encode_words(words, added_ids)
        return to_list_array(tokens, offsets[word_offsets])

    def _encode_words(
        self, words: list[str], added_ids: dict[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        tokens = self.letters[0, codes]
        last_indices = offsets[1:] - 1
        tokens[last_indices] = self.letters[1, codes[last_indices]]
        tokens[offsets[list(added_ids)]] = list(added_ids.values())
        if len(unknown := np.flatnonzero(tokens < 0)):
            tokens = np.delete(tokens, unknown)
            offsets = offsets - np.searchsorted(unknown, offsets)
        tokens, offsets = self.merges.merge_words(tokens, offsets)
        return tokens.view(np.uint32), offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of token ids to text, skipping out-of-vocabulary ids."""
        tokens = self.token_texts.take(np.minimum(ids, len(self.token_texts) - 1))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            tokens = tokens.drop_null()
        token_lists = to_list_array(tokens, offsets)
        if self.decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            [self.decoder.decode(token_list.as_py()) for token_list in token_lists],
            pa.string(),
        )


def is_plain_bpe(tokenizer_json: str) -> bool:
    """Return whether the tokenizer's model is a BPE model whose ids ``BpeCodec`` can reproduce."""
    model = json.loads(tokenizer_json)["model"]
    return model.get("type") == "BPE" and not any(map(model.get, _UNSUPPORTED_OPTIONS))


def _read_bpe_tokenizer(file: str, folder: str | None) -> str:
    tokenizer_json = read_tokenizer(file, folder)
    if not is_plain_bpe(tokenizer_json):
        raise ValueError(
            f"{file} must be a BPE model without {', '.join(_UNSUPPORTED_OPTIONS)}."
        )
    return tokenizer_json


def bpe_encode(
    docs: DataFrame,
    tokenizer_file: str,
    tokenizer_dir: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each text, returning the id column and ``ids``, a binary column of four little-endian bytes per token.

    No special tokens are inserted and no truncation or padding is applied. Special tokens that appear in the text are
    encoded as such. With ``round_trip``, the same task also decodes the ids into a ``decoded`` column. Null text is
    treated as empty and produces no tokens. Each input row yields one output row, including duplicates and rows with
    a null id. Other columns are ignored, and empty input gives an empty result.
    """
    tokenizer_json = _read_bpe_tokenizer(tokenizer_file, tokenizer_dir)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(tokenizer_json)
        encoder = SpanEncoder(codec.encode_spans)
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                ids, offsets = encoder.encode(chunk)
                encoded = pa.record_batch(
                    {"id": batch["id"][rows], "ids": to_binary_array(ids, offsets)}
                )
                yield (
                    encoded.append_column("decoded", codec.decode(ids, offsets))
                    if round_trip
                    else encoded
                )

    schema = "id long, ids binary" + (", decoded string" if round_trip else "")
    return (
        select_id_and_text(docs, id_column, text_column)
        .mapInArrow(encode_batches, schema)
        .withColumnRenamed("id", id_column)
    )


def bpe_decode(
    encoded: DataFrame,
    tokenizer_file: str,
    tokenizer_dir: str | None = None,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode each row's binary token ids, returning the id column and ``decoded``.

    Special tokens are kept. If the tokenizer has no decoder, tokens are joined with spaces. Null ids decode to an
    empty string. Unknown ids and trailing bytes after the last complete id are skipped. Duplicate rows are preserved,
    and empty input gives an empty result.
    """
    tokenizer_json = _read_bpe_tokenizer(tokenizer_file, tokenizer_dir)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(tokenizer_json)
        for batch in batches:
            data, offsets = from_binary_array(batch["ids"].fill_null(b""))
            counts = np.diff(offsets) // ID_TYPE.itemsize
            for rows in slice_by_weight(np.diff(offsets), CHUNK_BYTES):
                ids = data[ranges(offsets[rows], counts[rows] * ID_TYPE.itemsize)].view(
                    ID_TYPE
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"][rows],
                        "decoded": codec.decode(ids, lengths_to_offsets(counts[rows])),
                    }
                )

    ids_df = encoded.select(
        resolve_column(encoded, id_column).cast("long"),
        resolve_column(encoded, ids_column),
    ).toDF("id", "ids")
    return ids_df.mapInArrow(
        decode_batches, "id long, decoded string"
    ).withColumnRenamed("id", id_column)
