"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-size
linear model. Its normal equations are additive, so each task aggregates its own partition and only
one small system is solved, regardless of the number of examples. No downsampling is applied.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import Batches, to_matrix
from tidemill.llm.text_statistics import STATISTICS, text_statistics
from tidemill.operators.columns import column
from tidemill.operators.joins import lookup_join
from tidemill.plans.workspace import materialize, materialize_to_files

KEEP_THRESHOLD = 0.3

# Ridge scores are binned at 0.001 resolution over this range, which bounds the calibration size.
_SCORE_RANGE = (-1.0, 2.0)
_BINS_PER_UNIT = 1_000

# Lower bound on the standard deviation, so scaling does not amplify near-constant statistics.
_MIN_SPREAD = 0.02

# Beyond this precision, scores would depend on floating-point summation order.
_DECIMALS = 6


@dataclass(frozen=True)
class FourierFeatures:
    """A random Fourier feature map whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample features for a Gaussian kernel with the given length scale for each input."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(length_scales), n_features))
            / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        """Return one feature row per input, with a trailing column of ones for the intercept."""
        angles = (
            to_matrix(statistics, len(self.frequencies)) @ self.frequencies
            + self.phases
        )
        features = np.cos(angles) * np.sqrt(2 / len(self.phases))
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights and an isotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the probability, from 0 to 1, that a text with these statistics is high quality."""

        def predict_proba(values: pa.Array) -> pa.Array:
            raw_scores = self.features(values) @ self.weights
            calibrated = np.interp(raw_scores, self.ridge_scores, self.probabilities)
            return pa.array(calibrated.round(_DECIMALS))

        return F.arrow_udf(predict_proba, "double")(statistics)


def compute_document_statistics(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Materialize ``doc_id`` and ``statistics`` for every row, so the texts are read only once."""
    statistics = text_statistics(column(text_column)).alias("statistics")
    return materialize_to_files(
        docs.select(column(id_column).alias("doc_id"), statistics), "statistics"
    )


def fit_quality_model(
    statistics_df: DataFrame,
    labels_df: DataFrame,
    *,
    id_column: str = "doc_id",
    label_column: str = "quality",
    n_features: int = 256,
    bandwidth: float = 1.0,
    l2_penalty: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Train on the rows from :func:`compute_document_statistics` labelled 1 (high quality) or 0.

    Statistics are scaled by their standard deviation. At a ``bandwidth`` of 1, the kernel width
    matches the overall spread of the training data. Calibration is fitted to leave-one-out scores,
    which ridge regression gives in closed form, so no holdout set is needed.

    Null ids and labels other than 0 and 1 are ignored. Examples are deduplicated per label, so
    duplicate texts are not overweighted and do not leak into each other's leave-one-out scores. If
    all labels are the same, every text scores that label. With no labels, every text scores 0.5.
    """
    valid_labels_df = labels_df.select(
        column(id_column).alias("doc_id"),
        column(label_column).cast("double").alias("label"),
    ).filter(F.col("label").isin(0, 1))
    labelled_df = lookup_join(
        statistics_df, valid_labels_df.distinct(), ["doc_id"], "inner"
    )
    train_df = materialize(labelled_df.select("statistics", "label").distinct())

    length_scales = _compute_spread(train_df) * bandwidth * np.sqrt(len(STATISTICS))
    feature_map = FourierFeatures.draw(length_scales, n_features, seed)
    gram, moments = _compute_normal_equations(train_df, feature_map)
    # The intercept is barely regularized, so out-of-distribution texts score the base rate.
    regularized_gram = gram + np.diag([*[l2_penalty] * n_features, 1e-6])
    # Use eigendecomposition: this process has forked, so OpenBLAS's threaded LU can deadlock.
    inverse_gram = np.linalg.pinv(regularized_gram, hermitian=True)
    weights = inverse_gram @ moments
    bin_counts = _compute_leave_one_out_counts(
        train_df, feature_map, weights, inverse_gram
    )
    ridge_scores, positives, totals = np.array(bin_counts or [(0.0, 1.0, 2.0)]).T
    return QualityModel(
        feature_map, weights, ridge_scores, fit_isotonic_regression(positives, totals)
    )


def filter_by_quality_score(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    keep_from: float = KEEP_THRESHOLD,
) -> DataFrame:
    """Return the rows that score at least ``keep_from``, unchanged and without a shuffle.

    A score depends only on the row's full text, so duplicates are all kept or all dropped. Null
    text is scored as an empty string.
    """
    return docs.filter(model.score(text_statistics(column(text_column))) >= keep_from)


def fit_isotonic_regression(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Fit non-decreasing rates to ``successes / trials`` by pooling adjacent violators (PAVA)."""
    pools: list[tuple[float, float, int]] = []
    for positives, total in zip(successes, trials, strict=True):
        size = 1
        while pools and pools[-1][0] * total >= positives * pools[-1][1]:
            prev_positives, prev_total, prev_size = pools.pop()
            positives, total, size = (
                positives + prev_positives,
                total + prev_total,
                size + prev_size,
            )
        pools.append((positives, total, size))
    return np.concatenate(
        [np.full(size, positives / total) for positives, total, size in pools]
    )


def _compute_spread(train_df: DataFrame) -> np.ndarray:
    stddev_exprs = (
        F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS))
    )
    stddevs = np.array([value or 0.0 for value in train_df.agg(*stddev_exprs).first()])
    return np.maximum(stddevs.round(4), _MIN_SPREAD)


def _compute_normal_equations(
    train_df: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y``, merging partial sums by row so only one matrix is collected."""
    size = len(feature_map.phases) + 2

    def sum_partition(batches: Batches) -> Batches:
        products = np.zeros((size, size))
        for batch in batches:
            augmented = np.column_stack(
                [feature_map(batch["statistics"]), batch["label"].to_numpy()]
            )
            products += augmented.T @ augmented
        if products.any():
            upper_triangle = [products[row, row:] for row in range(size)]
            yield pa.record_batch({"row": np.arange(size), "sums": upper_triangle})

    def merge_partial_sums(batches: Batches) -> Batches:
        totals = defaultdict(float)
        for batch in batches:
            for row, sums in zip(batch["row"].to_pylist(), batch["sums"], strict=True):
                totals[row] = totals[row] + sums.values.to_numpy()
        if totals:
            yield pa.record_batch({"row": list(totals), "sums": list(totals.values())})

    schema = "row bigint, sums array<double>"
    partial_sums_df = train_df.mapInArrow(sum_partition, schema)
    products = np.zeros((size, size))
    for row, sums in (
        partial_sums_df.repartition("row")
        .mapInArrow(merge_partial_sums, schema)
        .collect()
    ):
        products[row, row:] = products[row:, row] = sums
    return products[:-1, :-1], products[:-1, -1]


def _compute_leave_one_out_counts(
    train_df: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    inverse_gram: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Return the score, positive count and total count for each leave-one-out score bin."""

    def compute_score_bins(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        features = feature_map(statistics)
        leverage = np.minimum(
            ((features @ inverse_gram) * features).sum(axis=1), 1 - 1e-9
        )
        loo_scores = (features @ weights - leverage * labels.to_numpy()) / (
            1 - leverage
        )
        return pa.array(
            np.rint(loo_scores.clip(*_SCORE_RANGE) * _BINS_PER_UNIT).astype(np.int32)
        )

    binned_df = train_df.select(
        F.arrow_udf(compute_score_bins, "int")("statistics", "label").alias("step"),
        "label",
    )
    bin_counts = binned_df.groupBy("step").agg(F.sum("label"), F.count("*")).collect()
    return [
        (score_bin / _BINS_PER_UNIT, positives, total)
        for score_bin, positives, total in sorted(bin_counts)
    ]
