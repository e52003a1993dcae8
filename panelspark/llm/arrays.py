"""NumPy and Arrow helpers for code that runs on executors.

Nested lists are stored as flat values plus offsets: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in chunks of this size to bound task memory regardless of Spark's batch size.
CHUNK_BYTES = 2 << 20

# Target size of batches transferred between the JVM and Python. The JVM stores them off-heap and retains the memory
# allocated for its largest batches.
BATCH_BYTES = 1_000_000

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, so each allocator would otherwise retain its peak usage.

    Also switches Arrow to the system allocator used by NumPy, so each can reuse memory freed by the other. Parts of
    Arrow keep using the original pool, so every call releases unused memory from all pools.
    """
    for backend in pa.supported_memory_backends():
        getattr(pa, f"{backend}_memory_pool")().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffered, n_bytes = [], 0
    for batch in batches:
        if buffered and n_bytes + batch.nbytes > max_bytes:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered, n_bytes = [], 0
        buffered.append(batch)
        n_bytes += batch.nbytes
    if buffered:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def _split_batches(rows: pa.RecordBatch | pa.Table) -> list[pa.RecordBatch]:
    return pa.table(rows).to_batches(
        max(len(rows) * BATCH_BYTES // max(rows.nbytes, 1), 1)
    )


def wrap_arrow_task(func: Callable, max_bytes: int = CHUNK_BYTES) -> Callable:
    """Wrap ``func`` for ``mapInArrow`` so that it yields small batches and releases memory when it finishes.

    Small input batches are coalesced up to ``max_bytes``, so ``func`` still receives full-size chunks.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from chain.from_iterable(
            map(_split_batches, func(_coalesce_batches(batches, max_bytes)))
        )
        release_memory()

    return task


def finalize_group_result(result: pa.Table, group: pa.Table) -> pa.Table:
    """Split an ``applyInArrow`` result into small batches, releasing working memory if ``group`` is large."""
    if group.nbytes > BATCH_BYTES:
        release_memory()
    return pa.Table.from_batches(_split_batches(result), result.schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        ([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices covering all items, each totaling at most ``max_weight`` unless it is a single item."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, which must not contain nulls."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the bytes of each list, without copying the values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary_array(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_padded_matrix(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Build a zero-padded matrix with one row per list."""
    matrix = np.zeros((len(offsets) - 1, width), values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) chunks of about ``chunk_bytes``, never splitting a text. Nulls become empty strings."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    is_large = lengths.sum() > CHUNK_BYTES
    if is_large:
        release_memory()
    for rows in slice_by_weight(lengths, chunk_bytes):
        yield rows, texts[rows].fill_null("")
    if is_large:
        release_memory()


def dictionary_encode_lists(
    lists: pa.ListArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode lists of strings as (dictionary, indices, offsets), dropping empty strings."""
    values = lists.flatten()
    is_nonempty = pc.binary_length(values).to_numpy() > 0
    encoded = values.filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[
        lengths_to_offsets(lists.value_lengths().to_numpy())
    ]
    return encoded.dictionary, encoded.indices.to_numpy(), offsets


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and encode the words with ``dictionary_encode_lists``."""
    return dictionary_encode_lists(pc.ascii_split_whitespace(texts))


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text that is deterministic across processes."""
    return pd.util.hash_array(
        texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False), categorize=False
    )


def hash_windows(values: np.ndarray, size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``size`` values."""
    n_windows = max(len(values) - size + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for shift in range(size):
        hashes += values[shift : shift + n_windows]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes
