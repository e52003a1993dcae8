"""Test the corpus pipeline stages individually and end to end."""

from __future__ import annotations

import shutil
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from panelspark.sources import filesystem
from panelspark.workspace import ScratchScope, stage
from tests.llm.support import table, collect_sorted_tuples, with_conflicting_columns
from tests.llm.test_jaccard_join import brute_force_dedup
from tests.llm.test_packing import validate_and_group_sequences, reference_token_bytes
from tests.llm.test_secret_scan import reference_secret_spans
from tests.support.tables import read_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# These IDs have no quality labels. The password is a dummy test value.
EDGE_CASE_ROWS = [
    (None, "no id here", "en", "src", 10),
    (-6, "many more words " * 20_000, "en", "src", 320_000),
    (-5, "here the password=made-up-1", "en", None, None),
    (-4, "said twice", "en", "src", 10),
    (-4, "said twice", "en", "src", 10),
    (-3, "Said twice", None, "src", 10),
    (-2, "", "en", "src", 0),
    (-1, None, None, None, None),
]


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, sample_dir, sample_docs
):
    rows = [tuple(row.values()) for row in sample_docs]
    rows += [
        *rows[:20],
        (-1, None, None, None, None),
        (-2, "", "en", None, 0),
        (None, "12 34", "en", "src", 5),
    ]
    docs = input_df = with_conflicting_columns(table(spark, SCHEMA, rows))
    stage_outputs = []
    for name, apply_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(apply_stage(spark, docs, sample_dir), name)
        stage_outputs.append(docs.collect())
    *doc_outputs, pieces = stage_outputs
    language_filtered, quality_filtered, deduplicated, redacted = (
        {row.doc_id: row.text for row in output} for output in doc_outputs
    )

    assert not {-1, -2, None} & set(language_filtered) and len(
        language_filtered
    ) >= 0.99 * len(sample_docs)
    label_matches = [
        (row["doc_id"] in quality_filtered) == row["quality"]
        for row in read_rows(sample_dir, "labels")
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
    assert sorted(row.doc_id for row in doc_outputs[2]) == sorted(
        {row["component_id"] for row in brute_force_dedup(quality_filtered)}
    )
    changed_ids = {
        doc_id for doc_id, text in deduplicated.items() if redacted[doc_id] != text
    }
    assert changed_ids and changed_ids == {
        doc_id for doc_id, text in deduplicated.items() if reference_secret_spans(text)
    }
    assert all(
        not reference_secret_spans(row.text) and row.n_chars == len(row.text)
        for row in doc_outputs[3]
    )

    validate_and_group_sequences(pieces, 2048)
    tokens = defaultdict(bytes)
    for piece in sorted(pieces):
        tokens[piece.doc_id] += piece.ids
    assert tokens == dict(
        zip(redacted, reference_token_bytes(list(redacted.values())), strict=True)
    )


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("language_id", [None, -6, -5, -4, -4, -3]),
        ("quality_classifier", [None, -6, -5, -4, -4, -3, -2, -1]),
        ("jaccard_join", [None, -6, -5, -4, -2, -1]),
        ("secret_scan", [None, -6, -5, -4, -4, -3, -2, -1]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, sample_dir, name, kept_ids):
    docs = with_conflicting_columns(table(spark, SCHEMA, EDGE_CASE_ROWS))
    expected = {row[0]: row for row in collect_sorted_tuples(docs)}
    if name == "secret_scan":
        expected[-5] = (-5, "here the password=[REDACTED]", *expected[-5][2:])
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir)
    assert result_df.dtypes == docs.dtypes
    assert collect_sorted_tuples(result_df) == [expected[doc_id] for doc_id in kept_ids]


def test_packing_stage_packs_all_edge_case_rows(spark, sample_dir):
    expected, actual = Counter(), Counter()
    for row, ids in zip(
        EDGE_CASE_ROWS,
        reference_token_bytes([row[1] for row in EDGE_CASE_ROWS]),
        strict=True,
    ):
        expected[row[0]] += len(ids)
    pieces = corpus_pipeline.pack(
        spark,
        with_conflicting_columns(table(spark, SCHEMA, EDGE_CASE_ROWS)),
        sample_dir,
    ).collect()
    for piece in pieces:
        actual[piece.doc_id] += len(piece.ids)
    validate_and_group_sequences(pieces, 2048)
    assert actual == expected


def test_language_filter_keeps_texts_when_corpus_has_no_language_labels(
    spark, sample_dir
):
    rows = [
        (doc_id, text, None, "src", 0)
        for doc_id, text in enumerate(["some words", "漢字", "12 34", "", None])
    ]
    assert (
        collect_sorted_tuples(
            corpus_pipeline.filter_languages(
                spark, table(spark, SCHEMA, rows), sample_dir
            )
        )
        == rows[:2]
    )


def test_run_cleans_up_intermediate_outputs(spark, sample_dir):
    with ScratchScope() as scope:
        pieces_df = corpus_pipeline.run(spark, sample_dir)
    assert [
        name for folder in scope.folders for name in filesystem.list_names(*folder)
    ] == ["best_fit_packing"]
    assert validate_and_group_sequences(pieces_df.collect(), 2048)


def test_empty_corpus_produces_no_sequences(spark, sample_dir, tmp_path):
    table(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    shutil.copy(f"{sample_dir}/labels.parquet", tmp_path)
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "sequences.parquet")])
    assert read_rows(str(tmp_path), "sequences") == []
