"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training reduces to a
fixed-size linear system whose normal equations are summed over the partitions of all labelled
documents. Isotonic regression then maps scores to probabilities. It is fitted on leave-one-out
scores, which have a closed form for ridge regression, so no separate calibration set is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, stddev_pop

from slot_planner.arguments import require_columns, require_integer
from slot_planner.llm.batches import chunks, map_texts
from slot_planner.llm.columns import text_or_empty
from slot_planner.llm.selection import probably_listed
from slot_planner.llm.sums import sum_over_partitions
from slot_planner.llm.text_statistics import STATISTICS, compute_text_statistics
from slot_planner.operators.joins import lookup_join
from slot_planner.scratch import workspace

QUALITY_THRESHOLD = 0.5
# The regression targets are -1 and 1. For calibration, scores are clipped to +/- SCORE_REACH and binned.
SCORE_REACH, BINS_PER_UNIT = 2.0, 250
# Floor the standard deviation so that near-constant training features do not amplify small differences.
MIN_STDDEV = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, length_scales: np.ndarray, count: int, seed: int) -> FourierFeatures:
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), count)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosine_features = np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )
        return np.column_stack([cosine_features, np.ones(len(statistics))])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> np.ndarray:
        return np.interp(
            self.features(compute_text_statistics(texts)) @ self.weights,
            self.knots,
            self.probabilities,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    bandwidth: float = 1.5,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Train the classifier on every document that has a ``quality`` of 0 or 1 in ``labels``.

    ``bandwidth`` is the kernel width, as a multiple of a typical document's distance from the
    mean. Null ids and other label values are ignored, multiple labels for an id are averaged, and
    documents are not deduplicated. With no labelled documents every text scores 0.5; if all labels
    have the same value, every text scores that value.
    """
    require_columns(docs, ["doc_id", "text"])
    require_columns(labels, ["doc_id", "quality"])
    require_integer(n_features, "n_features", minimum=1)
    if bandwidth <= 0 or ridge <= 0:
        raise ValueError("bandwidth and ridge must be positive")

    with workspace(docs.sparkSession, "quality") as materialize:
        doc_id = col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
        labels = materialize(
            labels.filter("quality IN (0, 1)")
            .groupBy(doc_id)
            .agg(avg("quality").alias("label"))
        )
        doc_stats = _compute_text_statistics(
            probably_listed(docs.select("doc_id", "text"), labels, ["doc_id"])
        )
        examples = materialize(lookup_join(doc_stats, labels, "doc_id").drop("doc_id"))

        stddevs = np.array(
            [
                value or 0.0
                for value in examples.agg(*map(stddev_pop, STATISTICS)).first()
            ]
        )
        length_scales = (
            np.maximum(stddevs, MIN_STDDEV) * bandwidth * np.sqrt(len(STATISTICS))
        )
        features = FourierFeatures.draw(length_scales, n_features, seed)
        gram_inverse, weights = _solve_ridge(examples, features, ridge)
        bins = _binned_leave_one_out(examples, features, gram_inverse, weights)
    return QualityModel(
        features, weights, *isotonic_fit(bins or [(0.0, QUALITY_THRESHOLD, 1)])
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (probability of good quality) and ``predicted`` (1 if score >= 0.5) per row.

    The score depends only on the full text, with null treated as empty. Duplicate rows and null ids
    are preserved, and other columns are ignored. Empty input produces empty output.
    """
    scored = map_texts(docs, lambda texts: [model.predict(texts)], "score double")
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``threshold``, with all columns unchanged."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [
            model.predict(chunk["text"])
            for chunk in chunks([pa.record_batch({"text": texts})])
        ]
        return pa.array(np.concatenate([[], *scores]))

    return docs.filter(score(text_or_empty()) >= threshold)


def isotonic_fit(
    points: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to (x, y, weight) points and return knots and values for interpolation.

    Uses the pool adjacent violators algorithm (PAVA); each pool contributes a knot at both ends.
    """
    pools: list[tuple[float, float, float, int]] = []
    for end, mean, weight in sorted(points):
        start = end
        while pools and pools[-1][2] >= mean:
            start, _, prev_mean, prev_weight = pools.pop()
            mean = (mean * weight + prev_mean * prev_weight) / (weight + prev_weight)
            weight += prev_weight
        pools.append((start, end, mean, weight))
    knot_values = {knot: mean for start, end, mean, _ in pools for knot in (start, end)}
    return np.array(list(knot_values)), np.array(list(knot_values.values()))


def _compute_text_statistics(docs: DataFrame) -> DataFrame:
    schema = ", ".join(f"{name} double" for name in STATISTICS)
    return map_texts(docs, lambda texts: list(compute_text_statistics(texts).T), schema)


def _solve_ridge(
    examples: DataFrame, features: FourierFeatures, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the normal equations and return the inverse of the regularised Gram matrix and the weights."""

    def accumulate(equations: np.ndarray, batch: pa.RecordBatch) -> None:
        design_matrix = features(np.column_stack([batch[name] for name in STATISTICS]))
        equations += design_matrix.T @ np.column_stack(
            [design_matrix, 2 * batch["label"].to_numpy() - 1]
        )

    n_weights = len(features.phases) + 1
    equations = sum_over_partitions(examples, (n_weights, n_weights + 1), accumulate)
    # Avoid ``inv``: OpenBLAS's threaded LU can deadlock in a process that has forked, as PySpark's has.
    gram_inverse = np.linalg.pinv(
        equations[:, :-1] + ridge * np.eye(n_weights), hermitian=True
    )
    return gram_inverse, gram_inverse @ equations[:, -1]


def _binned_leave_one_out(
    examples: DataFrame,
    features: FourierFeatures,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Bin the examples by leave-one-out score and return (score, mean label, count) for each bin."""

    @arrow_udf("double")
    def leave_one_out_score(label: pa.Array, *statistics: pa.Array) -> pa.Array:
        design_matrix = features(np.column_stack(statistics))
        leverage = np.einsum("ij,ij->i", design_matrix @ gram_inverse, design_matrix)
        scores = (design_matrix @ weights - leverage * (2 * label.to_numpy() - 1)) / (
            1 - leverage
        )
        return pa.array(np.clip(scores, -SCORE_REACH, SCORE_REACH))

    score_bin = (
        F.round(leave_one_out_score("label", *STATISTICS) * BINS_PER_UNIT)
        / BINS_PER_UNIT
    )
    bins = (
        examples.select(score_bin.alias("bin"), "label")
        .groupBy("bin")
        .agg(avg("label"), F.count("*"))
    )
    return [tuple(row) for row in bins.collect()]
