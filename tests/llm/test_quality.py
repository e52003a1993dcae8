"""Test the quality classifier: held-out accuracy, agreement with reference formulas, and edge cases."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelspark.llm.quality import (
    FourierFeatures,
    fit_on_statistics,
    fit_quality_model,
    fit_isotonic_knots,
    filter_by_quality,
    score_quality,
)
from panelspark.llm.queries import quality_scores
from panelspark.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support.tables import read_rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, sample_dir, sample_docs):
    predictions = {
        row.doc_id: row for row in quality_scores(spark, sample_dir).collect()
    }
    assert len(predictions) == len(sample_docs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions.values()
    )
    held_out = [
        row
        for row in read_rows(sample_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        label_matches = [
            predictions[row["doc_id"]].predicted == label
            for row in held_out
            if row["quality"] == label
        ]
        assert sum(label_matches) >= 0.9 * len(label_matches)


def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_dir, sample_docs, tmp_path
):
    labels = read_rows(sample_dir, "labels")
    for row in labels:
        row["quality"] ^= zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    for name, rows in {"documents": sample_docs, "labels": labels}.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    np.testing.assert_allclose(
        *(
            collect_sorted_tuples(quality_scores(spark, str(data_dir)))
            for data_dir in (sample_dir, tmp_path)
        ),
        atol=1e-6,
    )


def test_calibration_matches_isotonic_regression_min_max_formula():
    rng = np.random.default_rng(3)
    counts = rng.integers(1, 9, 40)
    scores = np.arange(40.0)
    positives = rng.binomial(counts, np.linspace(0.1, 0.9, 40))
    means = {
        (i, j): positives[i:j].sum() / counts[i:j].sum()
        for j in range(41)
        for i in range(j)
    }
    expected = np.array(
        [
            max(min(means[i, j] for j in range(k + 1, 41)) for i in range(k + 1))
            for k in range(40)
        ]
    )
    knots, probabilities = fit_isotonic_knots(
        list(zip(counts, counts * scores, positives, strict=True))
    )
    assert (
        set(probabilities) == set(expected)
        and probabilities.tolist() == expected[knots.astype(int)].tolist()
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    features = FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=0)(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    np.testing.assert_allclose(features @ features.T, kernel, atol=0.03)


def test_distributed_fit_matches_ridge_solution_and_learns_circular_boundary(spark):
    points = np.zeros((900, len(STATISTICS)))
    points[:, :2] = np.random.default_rng(2).normal(size=(900, 2))
    labels = (np.linalg.norm(points, axis=1) < 1.2).astype(int)
    rows = zip(points[:600].tolist(), labels[:600].tolist(), strict=True)
    model = fit_on_statistics(
        table(spark, "statistics array<double>, label int", rows),
        64,
        bandwidth=1.0,
        penalty=0.5,
    )
    design = model.features(points[:600])
    expected_weights = np.linalg.solve(
        design.T @ design + 0.5 * np.eye(64),
        design.T @ (labels[:600] - labels[:600].mean()),
    )
    np.testing.assert_allclose(model.weights, expected_weights, atol=1e-9)
    assert np.mean((model.probability(points[600:]) - labels[600:]) ** 2) < 0.04


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    knots, probabilities = fit_isotonic_knots(
        [(1, 0.0, 0), (1, 1.0, 1), (3, 6.0, 0), (2, 6.0, 2)]
    )
    assert (knots.tolist(), probabilities.tolist()) == ([0, 1.75, 3], [0, 0.25, 1])


def test_text_statistics_match_expected_values(spark):
    ((values,),) = (
        make_documents(spark, [(1, "Go go!\n42\nGo go!")])
        .select(text_statistics(F.col("text")))
        .collect()
    )
    expected = dict.fromkeys(STATISTICS, 0)
    expected |= dict.fromkeys(
        ("exclamation_share", "digit_share", "capital_share"), 2 / 16
    )
    expected |= {
        "space_share": 4 / 16,
        "log_words": np.log(6),
        "log_word_length": np.log(3.4),
        "short_word_share": 1,
    }
    expected |= {
        "letterless_word_share": 0.2,
        "distinct_word_share": 0.6,
        "top_word_share": 0.4,
    }
    expected |= {
        "log_words_per_line": np.log(8 / 3),
        "repeated_line_share": 1 / 3,
        "repeated_line_byte_share": 6 / 14,
    }
    assert dict(zip(STATISTICS, values, strict=True)) == pytest.approx(expected)


def test_scores_and_filters_edge_case_rows(spark):
    # The low-quality texts are synthetic test data.
    texts = [
        *("plain words here. " * n for n in range(1, 21)),
        *("$$$ ### | " * n for n in range(1, 21)),
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, texts[0])],
        )
    )
    labels_df = table(
        spark,
        LABEL_SCHEMA,
        [
            *((n, int(n < 20)) for n in range(40)),
            (0, 1),
            (41, None),
            (42, 7),
            (None, 0),
        ],
    )
    model = fit_quality_model(docs, with_conflicting_columns(labels_df))
    scores = collect_sorted_tuples(score_quality(docs, model).select("doc_id", "score"))
    score_by_id = dict(scores)
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert [score_by_id[n] >= 0.5 for n in range(40)] == [True] * 20 + [False] * 20
    assert score_by_id[40] == pytest.approx(score_by_id[41]) and score_by_id[
        None
    ] == pytest.approx(score_by_id[0])
    assert collect_sorted_tuples(filter_by_quality(docs, model)) == [
        row for row in collect_sorted_tuples(docs) if score_by_id[row[0]] >= 0.5
    ]


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0)], 0.0), ([(1, 0), (1, 1)], 0.5)]
)
def test_insufficient_labels_produce_constant_score(spark, labels, score):
    docs = make_documents(spark, [(1, "one"), (2, "2 2")])
    model = fit_quality_model(docs, table(spark, LABEL_SCHEMA, labels))
    assert [row.score for row in score_quality(docs, model).collect()] == [score, score]
    assert score_quality(make_documents(spark, []), model).collect() == []
