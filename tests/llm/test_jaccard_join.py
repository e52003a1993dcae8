"""Compare the Jaccard similarity join with a brute-force all-pairs implementation."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from panelspark.llm.jaccard_join import (
    adaptive_prefix,
    drop_near_duplicates,
    jaccard_join,
    build_set_comparison_groups,
)
from panelspark.llm.queries import near_duplicate_documents
from panelspark.llm.shingles import build_ordered_sets
from tests.llm.support import (
    reference_connected_components,
    make_documents,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support.tables import assert_same_rows, run_sql


def shingles(text: str | None, n_words: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + n_words]) for i in range(max(len(words) - n_words + 1, 1))
    } - {()}


def brute_force_dedup(
    texts: dict[int, str | None], threshold: str = "0.75", n_words: int = 5
) -> list[dict]:
    sets = {doc_id: shingles(text, n_words) for doc_id, text in texts.items()}
    min_similarity = Fraction(threshold)

    def is_match(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= min_similarity * (
            len(left) + len(right) - overlap
        )

    components = reference_connected_components(
        sets, [(a, b) for a, b in combinations(sets, 2) if is_match(sets[a], sets[b])]
    )
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(sets[doc_id]),
            "component_id": root,
            "n_links": degree,
        }
        for doc_id, (root, degree) in components.items()
    ]


def make_synthetic_corpus() -> dict[int, str | None]:
    """Build a skewed corpus in which a third of the documents are near duplicates of one text.

    The rest cover chains of successive edits, shared templates, exact duplicates,
    pairs exactly at the similarity threshold and texts without words.
    """
    rng = random.Random(5)

    def sample_words(count: int) -> list[str]:
        return [f"w{rng.randrange(5000)}" for _ in range(count)]

    def apply_random_edits(words: list[str], n_edits: int) -> list[str]:
        words = list(words)
        for _ in range(n_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = rng.choice(
                [[], ["the"], sample_words(1)]
            )
        return words

    original, template, chain_doc, threshold_doc = (
        sample_words(70),
        sample_words(40),
        sample_words(90),
        sample_words(12),
    )
    word_lists = [apply_random_edits(original, rng.randrange(6)) for _ in range(150)]
    word_lists += [template + sample_words(rng.randrange(30)) for _ in range(100)]
    word_lists += [chain_doc := apply_random_edits(chain_doc, 2) for _ in range(40)]
    for length in range(1, 41):
        base_doc = sample_words(length * 2)
        word_lists += [
            base_doc,
            apply_random_edits(base_doc, 1),
            base_doc + sample_words(length // 2),
        ]
    word_lists += [
        threshold_doc,
        threshold_doc[:10],
        threshold_doc[:8],
        *[template[:20]] * 15,
        ["very", "long", *sample_words(60_000)],
    ]
    texts = [" ".join(words) for words in word_lists]
    texts += [None, None, "", "", " \t\n", "Ab  cd", "aB\x0bCD\n", "ab cd ab"]
    texts += ["É", "é", "a b", "a b", "x " * 9, "x " * 5]
    return dict(zip(rng.sample(range(-500, 10**12, 7), len(texts)), texts, strict=True))


def test_sample_matches_brute_force(spark, sample_dir, sample_docs):
    expected = brute_force_dedup({row["doc_id"]: row["text"] for row in sample_docs})
    actual = near_duplicate_documents(spark, sample_dir).toArrow()
    assert_same_rows(actual, expected)
    assert_same_rows(actual, run_sql(sample_dir, "near_duplicate_documents"))


@pytest.mark.parametrize(
    ("threshold", "n_words", "layout"),
    [
        ("0.75", 5, {}),
        ("0.75", 5, {"block_tokens": 1024, "hot_from": 10}),
        ("0.4", 2, {"block_tokens": 4096}),
    ],
)
def test_finds_all_matches_regardless_of_group_splitting(
    spark, threshold, n_words, layout
):
    texts = make_synthetic_corpus()
    result_df = jaccard_join(
        with_conflicting_columns(make_documents(spark, texts.items())),
        float(threshold),
        n_words,
        **layout,
    )
    assert_same_rows(result_df, brute_force_dedup(texts, threshold, n_words))


def make_hard_negatives(kind: str, n_documents: int) -> dict[int, str]:
    """Generate dissimilar texts that share many shingles, plus a near duplicate of every twentieth text."""
    rng = random.Random(6)
    passages = [
        " ".join(f"w{rng.randrange(10**6)}" for _ in range(15)) for _ in range(200)
    ]
    fragments, count = ("0123456789", 300) if kind == "digits" else (passages, 12)
    texts = [" ".join(rng.choices(fragments, k=count)) for _ in range(n_documents)]
    return dict(enumerate(texts + [f"{text} and more" for text in texts[::20]]))


@pytest.mark.parametrize("kind", ["digits", "passages"])
def test_shuffle_includes_only_candidate_sets_and_scales_linearly(spark, kind):
    def measure_shuffle_ratio(n_documents: int) -> float:
        texts_df = make_documents(
            spark, make_hard_negatives(kind, n_documents).items()
        ).toDF("id", "text")
        _, sets_df = build_ordered_sets(texts_df, 5, Fraction(3, 4), hot_from=1024)
        return (
            build_set_comparison_groups(
                sets_df, Fraction(3, 4), block_tokens=1 << 19
            ).count()
            / n_documents
        )

    ratios = [measure_shuffle_ratio(4000), measure_shuffle_ratio(8000)]
    assert (
        0.1 <= min(ratios) and max(ratios) < 0.2
    ), "the near copies and their originals make a tenth"
    texts = make_hard_negatives(kind, 700)
    assert_same_rows(
        jaccard_join(make_documents(spark, texts.items())), brute_force_dedup(texts)
    )


def test_adaptive_prefix_extends_over_rare_tokens_only():
    assert (
        adaptive_prefix(np.array([2.0] * 120 + [5000.0] * 280), min_overlap=300) == 120
    )
    assert (
        adaptive_prefix(np.array([2.0] * 101 + [5000.0] * 299), min_overlap=300) == 101
    )
    assert adaptive_prefix(np.array([2.0]), min_overlap=1) == 1


def test_duplicate_rows_count_once_and_ambiguous_ids_are_unmatched(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (3, "a b"),
        (3, "c d"),
        (4, "c d"),
        (None, "a b"),
    ]
    assert collect_sorted_tuples(jaccard_join(make_documents(spark, rows))) == [
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (3, 1, 3, 0),
        (4, 1, 4, 0),
    ]


def test_dedup_keeps_one_document_per_component_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (3, None),
        (4, None),
        (5, "c"),
        (None, "a b"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == [
        (None, "a b"),
        (1, "a b"),
        (3, None),
        (4, None),
        (5, "c"),
    ]


def test_dedup_breaks_ties_using_remaining_columns(spark):
    rows = [(1, "a b", "z"), (1, "a b", "m"), (1, "a b", "x"), (2, "c", "z")]
    deduplicated_df = drop_near_duplicates(
        table(spark, "doc_id long, text string, source string", rows)
    )
    assert collect_sorted_tuples(deduplicated_df) == [(1, "a b", "m"), (2, "c", "z")]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents(spark, [])).collect() == []
