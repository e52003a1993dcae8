"""Compare sequence packing with a reference bin packer, and tokenization with the tokenizers library."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import combinations
from math import ceil

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelspark.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_and_split,
    pack_pieces,
)
from panelspark.llm.queries import PACKING_TOKENIZER, packed_pieces
from panelspark.llm.token_spans import read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    with_conflicting_columns,
)


def reference_token_bytes(texts: list[str | None]) -> list[bytes]:
    tokenizer = Tokenizer.from_str(read_tokenizer(PACKING_TOKENIZER))
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [np.array([*encoding.ids, 0], "<u4").tobytes() for encoding in encodings]


def validate_and_group_sequences(pieces, capacity: int) -> dict[int, list]:
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert piece.offset + piece.length <= capacity
        sequences[piece.sequence_id].append(piece)
    return sequences


def reference_bin_packing(lengths: list[int], capacity: int) -> list[Counter]:
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if len(current_bin) > 1 and pairs:
            unpacked = sorted([*unpacked, current_bin.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                unpacked.remove(length)
        bins.append(Counter(current_bin))
    return bins


def planned_bins(lengths: list[int], capacity: int) -> list[dict]:
    patterns = best_two_fit(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    return [pattern for pattern, repeats in patterns for _ in range(repeats)]


@settings(deadline=None, database=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=8))
def test_patterns_match_reference_bin_packing(counts):
    lengths = list(Counter(counts).elements())
    assert planned_bins(lengths, 30) == reference_bin_packing(lengths, 30)


def test_pair_swap_uses_fewer_bins_than_greedy_packing():
    assert planned_bins([5, 4, 3, 3, 3, 2], 10) == [{5: 1, 3: 1, 2: 1}, {4: 1, 3: 2}]


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_dir, sample_docs):
    tokens = reference_token_bytes([row["text"] for row in sample_docs])
    tokens = dict(zip((row["doc_id"] for row in sample_docs), tokens, strict=True))
    pieces = sorted(packed_pieces(spark, sample_dir).collect())
    token_counts = Counter()
    for piece in pieces:
        assert piece.start == token_counts[piece.doc_id] and (
            piece.length == 2048 or piece.piece == 0
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens[piece.doc_id][4 * piece.start : 4 * (piece.start + piece.length)]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(token_bytes) // 4 for doc_id, token_bytes in tokens.items()
    }
    assert len(validate_and_group_sequences(pieces, 2048)) <= 1.01 * ceil(
        token_counts.total() / 2048
    )


def test_edge_case_documents_round_trip_through_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, "x" + " x" * 14, "x" + " x" * 15]
    docs = with_conflicting_columns(
        make_documents(spark, [*enumerate(texts), (None, "twice"), (None, "twice")])
    )
    packed_df = pack_pieces(
        with_conflicting_columns(tokenize_and_split(docs, 16, PACKING_TOKENIZER)), 16
    )
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.piece)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(
        range(len(validate_and_group_sequences(pieces, 16)))
    )

    reconstructed = defaultdict(bytes)
    for piece in pieces:
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
    assert reconstructed == dict(enumerate(reference_token_bytes(texts))) | {
        None: reference_token_bytes(["twice"])[0] * 2
    }
    lengths = [
        [
            piece.length
            for piece in pieces
            if piece.doc_id == len(texts) - offset_from_end
        ]
        for offset_from_end in (2, 1)
    ]
    assert lengths == [[16], [1, 16]]


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    assert (
        pack_pieces(
            tokenize_and_split(make_documents(spark, []), 16, PACKING_TOKENIZER), 16
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(
                spark,
                "doc_id long, piece int, length long",
                [(1, 0, None), (2, 0, 17), (3, 0, 16)],
            ),
            16,
        )


def test_very_long_word_tokenization_matches_reference(spark):
    # Synthetic input: an unbroken DNA sequence between ordinary words, too long to tokenize in one call.
    texts = [
        "before "
        + "".join(np.random.default_rng(0).choice(list("ACGT"), 140_000))
        + " after",
        "short",
    ]
    pieces = sorted(
        tokenize_and_split(
            make_documents(spark, enumerate(texts)), 2048, PACKING_TOKENIZER
        ).collect()
    )
    assert [
        b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id)
        for doc_id in (0, 1)
    ] == reference_token_bytes(texts)
