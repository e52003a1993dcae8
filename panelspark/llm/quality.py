"""A quality classifier: kernel ridge regression on text statistics, calibrated into probabilities.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random features for large-scale kernel
machines", 2007), so training needs only fixed-size normal equations, accumulated across partitions. They are summed
per fold, which provides out-of-fold scores for isotonic calibration without another training pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.frames import (
    hash_bucket,
    resolve_column,
    select_id_and_text,
    stage_and_clean_shuffle,
    sum_over_partitions,
)
from panelspark.llm.text_statistics import (
    STATISTICS,
    statistics_matrix,
    text_statistics,
)

N_FOLDS = 5

# For calibration, ridge scores are clipped to this range and grouped into bins of this width.
_SCORE_RANGE = (-1.0, 2.0)
_SCORE_STEP = 1 / 1024


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose dot products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample a feature map for the kernel ``exp(-|(x - y) / length_scales|^2 / 2)``."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return np.cos(points @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights on Fourier features, and the knots of the isotonic curve that maps scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    knots: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row of statistics."""
        return np.interp(
            self.base_rate + self.features(statistics) @ self.weights,
            self.knots,
            self.probabilities,
        )


def fit_isotonic_knots(
    bins: list[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on bins of (row count, score sum, label sum), sorted by ascending score.

    Returns each pool's mean score and mean label. Interpolating linearly between them preserves ranking within a pool.
    """
    pools: list[np.ndarray] = []
    for pool in np.array(bins, float):
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    n_rows, score_sums, label_sums = np.transpose(pools)
    return score_sums / n_rows, label_sums / n_rows


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    gram = equations[:, :-1]
    moments = equations[:, -1]
    return np.linalg.solve(gram + penalty * np.eye(len(gram)), moments)


def fit_on_statistics(
    examples: DataFrame,
    n_features: int = 256,
    bandwidth: float = 6.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on ``statistics, label`` rows, ignoring those whose label is neither 0 nor 1.

    ``bandwidth`` is the kernel length scale in standard deviations, and ``penalty`` is the L2 regularization strength.
    With only one class, every score equals that label; with no examples, every score is 0.5.
    """
    # Hash on the statistics so that duplicates share a fold and can't leak into their own out-of-fold scores.
    examples = examples.where(F.col("label").isin(0, 1)).select(
        "statistics", F.col("label").cast("double")
    )
    examples = stage_and_clean_shuffle(
        examples.withColumn("fold", hash_bucket(N_FOLDS, "statistics")),
        "quality-examples",
    )
    stddevs = F.array(
        *(F.stddev_pop(F.col("statistics")[index]) for index in range(len(STATISTICS)))
    )
    n_examples, base_rate, stddevs = examples.agg(
        F.count("*"), F.avg("label"), stddevs
    ).first()
    stddevs = np.array([value if value and value > 1e-9 else 1.0 for value in stddevs])
    features = FourierFeatures.draw(bandwidth * stddevs, n_features, seed)
    if not n_examples:
        return QualityModel(
            features, np.zeros(n_features), 0.5, np.array([0.5]), np.array([0.5])
        )

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        points = statistics_matrix(batch["statistics"])
        targets = batch["label"].to_numpy() - base_rate
        fold_masks = (batch["fold"].to_numpy() == fold for fold in range(N_FOLDS))
        designs = (
            np.column_stack((features(points[mask]), targets[mask]))
            for mask in fold_masks
        )
        return np.stack([design[:, :-1].T @ design for design in designs])

    fold_equations = sum_over_partitions(
        examples,
        n_examples,
        compute_normal_equations,
        (N_FOLDS, n_features, n_features + 1),
    )
    total_equations = fold_equations.sum(axis=0)
    out_of_fold_weights = np.column_stack(
        [
            _solve_ridge(total_equations - held_out, penalty)
            for held_out in fold_equations
        ]
    )

    @F.arrow_udf("double")
    def score_out_of_fold(statistics: pa.Array, folds: pa.Array) -> pa.Array:
        scores = (
            base_rate + features(statistics_matrix(statistics)) @ out_of_fold_weights
        )
        return pa.array(
            np.clip(scores[np.arange(len(folds)), folds.to_numpy()], *_SCORE_RANGE)
        )

    scored = examples.select(
        score_out_of_fold("statistics", "fold").alias("score"), "label"
    )
    bins = scored.groupBy(F.floor(F.col("score") / _SCORE_STEP)).agg(
        F.count("*"), F.sum("score"), F.sum("label")
    )
    knots, probabilities = fit_isotonic_knots(
        [row[1:] for row in sorted(bins.collect())]
    )
    return QualityModel(
        features,
        _solve_ridge(total_equations, penalty),
        base_rate,
        knots,
        probabilities,
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a model on every document labeled 0 or 1. The join with ``labels`` shuffles only statistics, not texts.

    Null ids and labels are ignored. Duplicate rows count once, and a document with both labels counts in both classes.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    doc_stats = texts.select("id", text_statistics(F.col("text")).alias("statistics"))
    doc_labels = labels.select(
        resolve_column(labels, id_column).cast("long"),
        resolve_column(labels, label_column).cast("double"),
    )
    return fit_on_statistics(
        doc_stats.join(doc_labels.toDF("id", "label").distinct(), "id").distinct()
    )


def _quality_score_column(
    docs: DataFrame, model: QualityModel, text_column: str
) -> Column:
    @F.arrow_udf("double")
    def score_statistics(statistics: pa.Array) -> pa.Array:
        return pa.array(model.probability(statistics_matrix(statistics)))

    return score_statistics(text_statistics(resolve_column(docs, text_column)))


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``score``, the probability of label 1, computed only from each row's full text.

    A null text is scored as an empty string. Duplicate rows get equal scores. Empty input returns no rows.
    """
    return docs.withColumn("score", _quality_score_column(docs, model, text_column))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return docs.where(_quality_score_column(docs, model, text_column) >= min_score)
