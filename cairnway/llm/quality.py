"""A quality classifier: kernel ridge regression on document statistics with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing the fit to
a linear problem. The normal equations are accumulated per partition and aggregated by Spark, so
the driver only solves a fixed-size system. All labelled rows are used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.values import column_named
from cairnway.llm.text_statistics import STATISTICS, document_statistics
from cairnway.llm.texts import select_id_and_text
from cairnway.operators.joins import salted_join
from cairnway.session import checkpoint, ship_package

N_FOLDS = 5
EXAMPLES_PER_TASK = 25_000

# Ridge scores (fitted to 0/1 targets) are binned with this step and range for calibration.
_SCORE_STEP = 1e-3
_SCORE_RANGE = (-2.0, 3.0)
# Floor the standard deviation so small changes in a near-constant statistic are not outliers.
_MIN_SPREAD = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on standardised inputs."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        centre: np.ndarray,
        length_scales: np.ndarray,
        n_frequencies: int,
        seed: int,
    ) -> FourierFeatures:
        """Sample random features for the kernel ``exp(-|(x - y) / length_scales|^2 / 2)``."""
        samples = np.random.default_rng(seed).standard_normal(
            (len(centre), n_frequencies)
        )
        return cls(centre, samples / length_scales[:, None])

    @property
    def size(self) -> int:
        """The number of features: one cosine and one sine per frequency."""
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        phases = (statistics - self.centre) @ self.frequencies
        return np.hstack([np.cos(phases), np.sin(phases)]) * math.sqrt(2 / self.size)


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with ``weights``, intercept ``prior`` and probability calibration ``curve``."""

    features: FourierFeatures
    weights: np.ndarray
    prior: float
    curve: tuple[np.ndarray, np.ndarray]

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row of statistics."""
        ridge_scores = self.prior + (self.features(statistics) * self.weights).sum(
            axis=1
        )
        return np.interp(ridge_scores, *self.curve)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    n_frequencies: int = 128,
    bandwidth: float = 4.0,
    ridge: float = 0.03,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a binary classifier on document text only, joining 0/1 ``labels`` on document id.

    ``bandwidth`` is the kernel width in standard deviations of each statistic. Calibration uses
    out-of-fold scores, with duplicate texts in the same fold, so overfitting does not bias it.

    Null text is treated as empty. Labels that are not 0 or 1, or have a null or unmatched id, are
    ignored. Multiple labels for one id are averaged, and duplicate documents are all counted. With
    no training examples every score is 0.5; with a single class every score equals that class.
    Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    examples = _build_training_examples(
        docs, labels, label_column, id_column, text_column
    )
    stat_columns = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    n_examples, prior, means, stddevs = examples.agg(
        F.count("*"),
        F.coalesce(F.avg("label"), F.lit(0.5)),
        F.array(*(F.coalesce(F.avg(column), F.lit(0.0)) for column in stat_columns)),
        F.array(
            *(
                F.greatest(F.stddev_pop(column), F.lit(_MIN_SPREAD))
                for column in stat_columns
            )
        ),
    ).first()
    length_scales = bandwidth * np.array(stddevs)
    features = FourierFeatures.draw(np.array(means), length_scales, n_frequencies, seed)
    if n_examples == 0:
        return QualityModel(
            features, np.zeros(features.size), prior, (np.zeros(1), np.r_[prior])
        )

    examples = examples.repartition(math.ceil(n_examples / EXAMPLES_PER_TASK))
    fold_equations = _normal_equations(examples, features, prior)
    total = fold_equations.sum(axis=0)
    out_of_fold_weights = np.array(
        [_solve_ridge(total - held_out, ridge) for held_out in fold_equations]
    )
    curve = _fit_calibration(examples, features, out_of_fold_weights, prior)
    return QualityModel(features, _solve_ridge(total, ridge), prior, curve)


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text", out: str = "score"
) -> DataFrame:
    """Add the probability that each row's full text is high quality, without a shuffle.

    Null text is scored as empty text. An existing ``out`` column is replaced; all others are kept.
    """
    ship_package(docs.sparkSession)
    return docs.withColumn(out, _predict_probability(model, text_column))


def keep_good_documents(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows with a quality score of at least ``threshold``, leaving columns unchanged."""
    ship_package(docs.sparkSession)
    return docs.filter(_predict_probability(model, text_column) >= threshold)


def fit_isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression to ascending scores with the pool adjacent violators algorithm.

    Returns each pool's mean score and positive rate as interpolation points.
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, positives, counts = np.transpose(pools)
    return score_sums / counts, positives / counts


def _build_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Join document statistics to labels, computing them first to keep text out of the join."""
    label = column_named(label_column).try_cast("double")
    mean_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(column_named(id_column).alias("doc_id"))
        .agg(F.avg(label).alias("label"))
    )
    doc_stats = select_id_and_text(docs, id_column, text_column).select(
        "doc_id", document_statistics("text").alias("statistics")
    )
    fold = F.pmod(F.xxhash64("statistics"), F.lit(N_FOLDS)).alias("fold")
    return checkpoint(
        salted_join(doc_stats, mean_labels, "doc_id").select(
            "statistics", "label", fold
        )
    )


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _predict_probability(model: QualityModel, text_column: str) -> Column:
    @F.arrow_udf("double")
    def predict(statistics: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(statistics)))

    return predict(document_statistics(text_column))


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> np.ndarray:
    """Compute ``Z'Z`` for each fold, with ``Z'(y - prior)`` appended as the last column."""
    entries = (
        examples.mapInArrow(
            partial(_partition_sums, features, prior), "cell long, value double"
        )
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    return (
        entries.sort_by("cell")["value"].to_numpy().reshape(N_FOLDS, features.size, -1)
    )


def _partition_sums(
    features: FourierFeatures, prior: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((N_FOLDS, features.size, features.size + 1))
    for batch in batches:
        rows = np.c_[
            features(_to_feature_matrix(batch["statistics"])),
            batch["label"].to_numpy() - prior,
        ]
        for fold in range(N_FOLDS):
            fold_rows = rows[batch["fold"].to_numpy() == fold]
            sums[fold] += fold_rows[:, :-1].T @ fold_rows
    yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _fit_calibration(
    examples: DataFrame,
    features: FourierFeatures,
    out_of_fold_weights: np.ndarray,
    prior: float,
) -> tuple[np.ndarray, np.ndarray]:
    @F.arrow_udf("double")
    def score_out_of_fold(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        scores = prior + (
            features(_to_feature_matrix(statistics))
            * out_of_fold_weights[fold.to_numpy()]
        ).sum(axis=1)
        return pa.array(
            np.round(scores.clip(*_SCORE_RANGE) / _SCORE_STEP) * _SCORE_STEP
        )

    score_bins = (
        examples.groupBy(score_out_of_fold("statistics", "fold").alias("score"))
        .agg(F.sum("label"), F.count("*"))
        .collect()
    )
    return fit_isotonic_curve(*np.array(sorted(score_bins)).T)
