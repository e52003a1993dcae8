"""Tests for spelling variant grouping against a reference that enumerates all single-character edits."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelspark.llm.spelling import (
    build_edit_distance_blocks,
    group_spellings,
    extract_words,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def reference_spelling_groups(counts, min_length=7, min_count=2, min_count_ratio=10):
    counts = {
        word: n
        for word, n in counts.items()
        if word and len(word) >= min_length and n >= min_count
    }
    alphabet = {"", *"".join(counts)}
    neighbours = {}
    parents = {}
    for word, n in counts.items():
        edits = (
            word[:i] + char + word[i + skip :]
            for i in range(len(word) + 1)
            for char in alphabet
            for skip in (0, 1)
        )
        neighbours[word] = {edit for edit in edits if edit in counts} - {word}
        most_frequent = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        parents[word] = (
            most_frequent
            if most_frequent and counts[most_frequent] >= min_count_ratio * n
            else None
        )

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return sorted(
        (w, parents[w], find_root(w), n, len(neighbours[w]), counts.get(parents[w]))
        for w, n in counts.items()
    )


def explode_word_counts(spark, counts):
    counts_df = table(spark, "word string, times int", counts.items())
    return counts_df.select(
        F.explode(F.array_repeat("word", F.col("times"))).alias("word")
    )


def test_sample_corpus_matches_reference(spark, sample_docs):
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_docs] + [
        (None, text) for text in EDGE_CASE_TEXTS * 2
    ]
    tokens = (
        token for _, text in rows for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    words = extract_words(with_conflicting_columns(make_documents(spark, rows)))
    assert dict(words.groupBy("word").count().collect()) == counts
    expected = reference_spelling_groups(counts)
    assert collect_sorted_tuples(group_spellings(words)) == expected
    assert any(parent for _, parent, *_ in expected)


@pytest.mark.parametrize("block_words", [3, 40, 4096])
def test_dense_vocabulary_matches_reference_across_block_sizes(spark, block_words):
    rng = random.Random(0)
    counts = {
        "".join(rng.choices("abÿ", k=rng.randint(1, 9))): rng.choice(
            [1, 2, 2, 4, 9, 40]
        )
        for _ in range(4000)
    }
    actual = group_spellings(
        explode_word_counts(spark, counts), 1, 1, 2, block_words=block_words
    )
    assert collect_sorted_tuples(actual) == reference_spelling_groups(counts, 1, 1, 2)


def test_handles_variant_chains_ties_and_edge_cases(spark):
    # Synthetic misspellings of a few words.
    chain = {
        "spelling": 200_000,
        "speling": 20_000,
        "spelinng": 2000,
        "spelinnk": 200,
        "spalinnk": 20,
        "spalinn": 2,
    }
    ties = {
        "variantz": 2,
        "varianté": 20,
        "variants": 20,
        "variantx": 3,
        "varaints": 2,
        "variantq": 1,
    }
    long_words = {"ab" * 1500: 30, "ab" * 1500 + "a": 3, "ba" * 1500: 2, "a" * 3000: 2}
    counts = (
        chain
        | ties
        | long_words
        | {None: 5, "": 5, "short": 9, "nul\x00😀byte": 2, "nul😀byte": 20}
    )
    actual = collect_sorted_tuples(
        group_spellings(with_conflicting_columns(explode_word_counts(spark, counts)))
    )
    assert actual == reference_spelling_groups(counts)
    assert ("spalinn", "spalinnk", "spelling", 2, 1, 20) in actual
    assert ("variantz", "variants", "variants", 2, 3, 20) in actual


def test_handles_large_alphabet(spark):
    letters = [chr(0x4E00 + offset) for offset in range(300)]
    counts = {
        word: 2 for letter in letters for word in (f"ab{letter}", f"ab{letter}{letter}")
    } | {"ab": 20}
    assert collect_sorted_tuples(
        group_spellings(explode_word_counts(spark, counts), 2)
    ) == reference_spelling_groups(counts, 2)


def test_words_with_long_common_prefix_respect_block_size_limit(spark):
    rng = random.Random(1)
    words = {
        "commonbeginning" + "".join(rng.choices("abcdefghij", k=6)) for _ in range(5000)
    }
    blocks = build_edit_distance_blocks(
        table(spark, "word string, n long", [(word, 2) for word in words]), 7, 150
    )
    assert (
        blocks.groupBy("length", "low", "high", "frame")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 150
    )


@pytest.mark.parametrize("counts", [{}, {"lonesome": 2}, {"singular": 1}])
def test_handles_input_without_word_pairs(spark, counts):
    assert collect_sorted_tuples(
        group_spellings(explode_word_counts(spark, counts))
    ) == reference_spelling_groups(counts)
