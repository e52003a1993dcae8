"""Tests for substring deduplication against a reference that counts every sliding window."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm import substring_dedup
from panelspark.llm.queries import texts_without_repeats
from panelspark.llm.substring_dedup import (
    build_window_partitioner,
    remove_repeated_passages,
    find_repeated_windows,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, run_sql

_BUCKET_BATCH_SCHEMA = "bucket int, places binary, sizes binary, strings binary"


def reference_substring_dedup(rows, window):
    doc_words = [
        list(re.finditer(r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]*", text or ""))
        for _, text in rows
    ]
    doc_ngrams = [
        [
            tuple(w[1] for w in words[i : i + window])
            for i in range(len(words) - window + 1)
        ]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    results = []
    for (doc_id, text), words, ngrams in zip(rows, doc_words, doc_ngrams, strict=True):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        if removed:
            text = text[: words[0].start()] + "".join(
                word[0] for i, word in enumerate(words) if i not in removed
            )
        starts = sorted(i for i in removed if i - 1 not in removed)
        ends = sorted(i + 1 for i in removed if i + 1 not in removed)
        results.append(
            (
                doc_id,
                text,
                len(words),
                len(removed),
                list(zip(starts, ends, strict=True)),
            )
        )
    return sorted(
        results, key=lambda row: [(value is not None, value) for value in row]
    )


def generate_random_text(rng, n_words, vocab_size=10**9):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def compute_bucket_loads(spark, rows):
    texts = make_documents(spark, rows).select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), "text"
    )
    partitioner = build_window_partitioner(texts, 35, 50_000)
    loads = Counter()
    for batch in texts.mapInArrow(partitioner.send, _BUCKET_BATCH_SCHEMA).collect():
        loads[batch.bucket] += int(np.frombuffer(batch.sizes, "<i4").sum())
    return partitioner, loads


def test_sample_corpus_matches_sql_reference(spark, sample_dir):
    expected = run_sql(sample_dir, "texts_without_repeats")
    assert_same_rows(texts_without_repeats(spark, sample_dir), expected)
    assert (
        0
        < sum(expected["n_removed"].to_pylist())
        < sum(expected["n_words"].to_pylist())
    )


@pytest.mark.parametrize(("window", "n_kinds"), [(1, 9000), (3, 25), (9, 3), (35, 2)])
def test_removes_shared_passages_from_random_texts(spark, window, n_kinds):
    rng = random.Random(window)
    passages = [
        generate_random_text(rng, n_words)
        for n_words in (window - 1, window, window + 1, 3 * window)
    ]
    doc_parts = [
        [
            generate_random_text(rng, rng.randrange(60), n_kinds),
            rng.choice(passages),
            generate_random_text(rng, 2),
        ]
        for _ in range(200)
    ]
    rows = [
        (n, rng.choice([" ", "\n\n", " \t"]).join(parts[: rng.randint(1, 3)]))
        for n, parts in enumerate(doc_parts)
    ]
    actual = remove_repeated_passages(
        make_documents(spark, rows), window, bucket_bytes=2000
    )
    assert collect_sorted_tuples(actual) == reference_substring_dedup(rows, window)


def test_edge_case_rows_match_reference(spark):
    rng = random.Random(1)
    passage = generate_random_text(rng, 40)
    duplicate = generate_random_text(rng, 50)
    unique = generate_random_text(rng, 80)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, f" {passage} between {passage}\n"),
        (101, duplicate),
        (101, duplicate),
    ]
    rows += [
        (101, unique),
        (None, duplicate.replace(" ", "\r\n")),
        (None, generate_random_text(rng, 60)),
        (102, duplicate.upper()),
    ]
    rows += [
        (103, "x " * 35),
        (104, "y " * 36),
        (105, duplicate.replace(" ", "\xa0")),
        (-(2**63), duplicate),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows)).withColumn(
        "text_hash", F.lit("extra")
    )
    actual = remove_repeated_passages(docs)
    assert actual.columns == [*docs.columns, "n_words", "n_removed", "removed_spans"]
    assert collect_sorted_tuples(
        actual.select("doc_id", "text", "n_words", "n_removed", "removed_spans")
    ) == reference_substring_dedup(rows, 35)
    assert collect_sorted_tuples(
        actual.select("id", "text_hash", "spans").distinct()
    ) == [("extra",) * 3]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, ""), (2, " ")]])
def test_handles_input_without_words(spark, rows):
    assert collect_sorted_tuples(
        remove_repeated_passages(make_documents(spark, rows))
    ) == reference_substring_dedup(rows, 35)


def test_hash_collisions_are_not_treated_as_duplicates(monkeypatch):
    monkeypatch.setattr(
        substring_dedup,
        "_hash_at",
        lambda values, starts, size: np.zeros(len(starts), np.uint64),
    )
    words = np.array([1, 2, 3, 1, 2, 4, 1, 2, 3], np.int32)
    assert find_repeated_windows(words, np.arange(7), 3).tolist() == [0, 6]


def test_shuffle_batches_windows_and_deduplicates_identical_texts(spark):
    rng = random.Random(2)
    rows = [(n, generate_random_text(rng, 400)) for n in range(100)]
    n_bytes = sum(len(text) for _, text in rows)
    assert sum(compute_bucket_loads(spark, rows)[1].values()) < 3.3 * n_bytes
    assert (
        sum(
            compute_bucket_loads(
                spark, rows + [(100 + n, rows[0][1]) for n in range(1000)]
            )[1].values()
        )
        < 3.6 * n_bytes
    )


def test_frequent_phrase_in_varying_contexts_does_not_skew_buckets(spark):
    rng = random.Random(3)
    phrase = generate_random_text(rng, 34)
    partitioner, loads = compute_bucket_loads(
        spark,
        [
            (
                n,
                f"{generate_random_text(rng, 3)} {phrase} {generate_random_text(rng, 3)}",
            )
            for n in range(2000)
        ],
    )
    assert len(partitioner.crowded)
    assert max(loads.values()) < 2 * 50_000
