"""Compare byte-pair encoding and decoding with the tokenizers library."""

from __future__ import annotations

import json
import tracemalloc
from functools import cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelspark.llm import bpe, token_spans
from panelspark.llm.bpe import BpeCodec, bpe_decode, bpe_encode
from panelspark.llm.queries import PACKING_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from panelspark.llm.token_spans import SpanEncoder, read_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)

TOKENIZER_FILES = [WORD_TOKENIZER, PACKING_TOKENIZER]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "'s",
    "'",
    "The",
    "é",
    "́",
    "1",
    ".",
    "<|endoftext|>",
    "an" * 30,
]
FRAGMENTS += ["word", ",", "!", "%", '"']
FRAGMENTS += ["漢字、かな。" * 60, "語", "。", "？"]

# Alphabets for generating synthetic texts with no span boundaries.
UNBROKEN_TEXT_ALPHABETS = {
    "one letter": "a",
    "bases": "ACGT",
    "ideographs": "".join(map(chr, range(0x4E00, 0x4E00 + 90))),
    "encoded data": "abcXYZ0189+/='",
    "symbols": "=-'😀",
    "white space": " \t\n\u2003",
    "marks and jamo": "eİ\u0301\u0323\u1100\u1161\u11a8",
}


@cache
def codecs(file: str) -> tuple[Tokenizer, BpeCodec]:
    return Tokenizer.from_str(read_tokenizer(file)), BpeCodec(read_tokenizer(file))


def reference_encode_decode(file: str, text: str | None) -> tuple[bytes, str]:
    tokenizer, _ = codecs(file)
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), tokenizer.decode(
        ids, skip_special_tokens=False
    )


def test_sample_round_trip_matches_reference(spark, sample_dir, sample_docs):
    expected = [
        (row["doc_id"], *reference_encode_decode(WORD_TOKENIZER, row["text"]))
        for row in sample_docs
    ]
    digests = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids, text in expected
    ]
    assert collect_sorted_tuples(bpe_round_trip(spark, sample_dir)) == sorted(digests)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_edge_case_rows_match_reference(spark, file):
    rows = [(None, "twice"), (None, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    expected = [(doc_id, *reference_encode_decode(file, text)) for doc_id, text in rows]
    encoded_df = bpe_encode(with_conflicting_columns(make_documents(spark, rows)), file)
    assert collect_sorted_tuples(encoded_df) == [
        (doc_id, ids) for doc_id, ids, _ in expected
    ]
    assert collect_sorted_tuples(
        bpe_decode(with_conflicting_columns(encoded_df), file)
    ) == [(doc_id, text) for doc_id, _, text in expected]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=20).map(
            "".join
        ),
        min_size=1,
    )
)
def test_arbitrary_text_encoding_matches_reference(file, texts):
    ids, offsets = SpanEncoder(codecs(file)[1].encode_spans).encode(pa.array(texts))
    assert [token_ids.tobytes() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_encode_decode(file, text)[0] for text in texts
    ]
    if file == PACKING_TOKENIZER:
        assert codecs(file)[1].decode(ids, offsets).to_pylist() == texts


def test_span_cache_is_reused_and_bounded(monkeypatch):
    monkeypatch.setattr(token_spans, "MAX_KNOWN_BYTES", 50)
    encoder = SpanEncoder(codecs(WORD_TOKENIZER)[1].encode_spans)
    for text, n_cached in [("one two", 2), ("one more two three", 4), ("three", 1)]:
        assert (
            encoder.encode(pa.array([text]))[0].tobytes()
            == reference_encode_decode(WORD_TOKENIZER, text)[0]
        )
        assert len(encoder.spans) == n_cached


def test_decode_skips_null_unknown_and_truncated_ids(spark):
    rows = [(1, None), (2, np.array([0, 999_999, 1], "<u4").tobytes() + b"\x01")]
    assert collect_sorted_tuples(
        bpe_decode(table(spark, "doc_id long, ids binary", rows), WORD_TOKENIZER)
    ) == [(1, ""), (2, '! "')]


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe_decode(
            bpe_encode(make_documents(spark, []), WORD_TOKENIZER), WORD_TOKENIZER
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("part", "option"), [("model", "dropout"), ("pre_tokenizer", "add_prefix_space")]
)
def test_rejects_unsupported_tokenizer_options(spark, tmp_path, part, option):
    config = json.loads(read_tokenizer(PACKING_TOKENIZER))
    config[part][option] = 1
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="other.json"):
        bpe_encode(make_documents(spark, []), "other.json", str(tmp_path))


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_long_cjk_text_is_split_at_punctuation(file):
    rng = np.random.default_rng(0)
    alphabet = [*map(chr, range(0x4E00, 0x4E00 + 90)), *"かなカナ、。，！？；"]
    texts = pa.array(["".join(rng.choice(alphabet, 100_000))])
    assert max(map(len, token_spans.split_into_spans(texts)[0].to_pylist())) < 1024
    tokenizer, codec = codecs(file)
    ids, _ = SpanEncoder(codec.encode_spans).encode(texts)
    assert (
        ids.tolist() == tokenizer.encode(texts[0].as_py(), add_special_tokens=False).ids
    )


def make_unbroken_text(kind: str, length: int) -> str:
    return "".join(
        np.random.default_rng(1).choice(list(UNBROKEN_TEXT_ALPHABETS[kind]), length)
    )


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@pytest.mark.parametrize("kind", UNBROKEN_TEXT_ALPHABETS)
def test_windowed_encoding_of_unbroken_text_matches_reference(monkeypatch, file, kind):
    monkeypatch.setattr(bpe, "WINDOW", 101)
    text, (tokenizer, codec) = make_unbroken_text(kind, 2500), codecs(file)
    assert codec.encode_spans([text]).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@settings(deadline=None, database=None, max_examples=300)
@given(
    runs=st.lists(
        st.tuples(
            st.sampled_from(FRAGMENTS[:20]) | st.text(max_size=2), st.integers(1, 12)
        )
    ),
    size=st.integers(1, 30),
)
def test_pre_tokenization_is_independent_of_window_size(file, runs, size):
    text, (_, codec) = "".join(fragment * n for fragment, n in runs), codecs(file)
    word_batches = token_spans.iter_words_by_window(
        text, codec.normalize, codec.split, size
    )
    assert [word for words in word_batches for word in words] == [
        word for word, _ in codec.split(codec.normalize(text))
    ]


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_special_tokens_are_not_split_across_windows(monkeypatch, file):
    monkeypatch.setattr(bpe, "WINDOW", 7)
    tokenizer, codec = codecs(file)
    spans = [
        "a",
        "<|endoftext|>",
        "",
        "banana" * 12 + "<|endoftext|>" * 2 + "x<|endof",
        "b",
    ]
    expected = [tokenizer.encode(span, add_special_tokens=False).ids for span in spans]
    assert codec.encode_spans(spans).to_pylist() == expected


def test_merge_of_last_character_cascades_across_all_windows(monkeypatch):
    monkeypatch.setattr(bpe, "WINDOW", 10)
    letters = [chr(0x100 + i) for i in range(121)]
    right_to_left_merges = list(pairwise(letters))[::-1]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(
            [*letters, *map("".join, right_to_left_merges)]
        )
    }
    tokens, _ = bpe.MergeTable(vocabulary, right_to_left_merges).merge_words(
        np.arange(121), np.array([0, 121])
    )
    assert tokens.tolist() == [
        0,
        *(vocabulary[letters[i] + letters[i + 1]] for i in range(1, 121, 2)),
    ]


def test_peak_memory_is_bounded_for_very_long_word(monkeypatch):
    monkeypatch.setattr(bpe, "WINDOW", 1024)
    texts, (_, codec) = pa.array([make_unbroken_text("ideographs", 60_000)]), codecs(
        WORD_TOKENIZER
    )
    input_lengths, original_split = [], codec.split
    monkeypatch.setattr(
        codec,
        "split",
        lambda text: input_lengths.append(len(text)) or original_split(text),
    )
    codec.encode_spans(["warm"])
    tracemalloc.start()
    try:
        SpanEncoder(codec.encode_spans).encode(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 30 * texts.nbytes and max(input_lengths) < 2 * 1024
