"""Document quality classification using regularised quadratic discriminant analysis.

Based on Friedman, "Regularized discriminant analysis", 1989. Each class is a Gaussian over text
statistics, with its covariance shrunk toward the pooled covariance and a spherical target. Spark
aggregates all labelled rows into means and covariances, and tasks score documents using the
Cholesky factors cached during fitting.
"""

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sojourn.llm import texts
from sojourn.llm.workspace import Workspace

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "symbols",
    "digits",
    "sentence_marks",
    "upper_case_words",
    "short_words",
    "commonest_word",
    "repeated_words",
    "repeated_lines",
)
_NUM_FEATURES = len(STATISTICS)
# Pseudocount for smoothing repetition ratios: add this many words or lines, 10% of them repeats,
# so that a single repeat does not heavily penalise a short text.
_UNSEEN = 10
_SYMBOLS = string.punctuation.replace(".", "").replace(",", "").encode()


class ClassDensity(NamedTuple):
    """Per-class Gaussian: mean, inverse Cholesky factor, and log prior minus log volume."""

    mean: np.ndarray
    whitening: np.ndarray
    offset: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the offset minus half the squared Mahalanobis distance for each row."""
        return self.offset - 0.5 * np.square(
            (features - self.mean) @ self.whitening.T
        ).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier defined by the class densities of bad and good documents."""

    bad: ClassDensity
    good: ClassDensity

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each feature row."""
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` in [0, 1] based only on the full text. Null text is treated as empty."""

        @F.arrow_udf("double")
        def score_batch(values: pa.Array) -> pa.Array:
            return pa.array(self.probability(_transform_features(values)))

        return docs.withColumn("score", score_batch(texts.text().cast("binary")))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.3,
    shrinkage: float = 0.05,
    refits: int = 1,
) -> QualityModel:
    """Fit a model on all documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    ``pooling`` weights the pooled covariance and ``shrinkage`` weights the spherical target. Label
    noise greatly inflates class covariance, so each of the ``refits`` excludes rows misclassified
    by the previous fit. Ids with null or conflicting labels are ignored. If either class is
    missing, the model always predicts the smoothed fraction of good labels (0.5 with no labels).
    """
    consistent_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("label"),
            F.max("quality").alias("highest"),
        )
        .filter("label = highest")
    )
    with Workspace(docs.sparkSession) as workspace:
        features = docs.select("doc_id", text_features().alias("features"))
        examples = workspace.store(
            features.join(consistent_labels, "doc_id").select("label", "features")
        )
        model = _fit_discriminant(
            _compute_class_moments(examples, None), pooling, shrinkage
        )
        for _ in range(refits):
            moments = _compute_class_moments(examples, model)
            if moments[:, 0, 0].all():
                model = _fit_discriminant(moments, pooling, shrinkage)
    return model


def text_features() -> Column:
    """Return the transformed ``STATISTICS`` of the ``text`` column as a feature array."""

    @F.arrow_udf("array<double>")
    def extract_features(values: pa.Array) -> pa.Array:
        return pa.array(list(_transform_features(values)), pa.list_(pa.float64()))

    return extract_features(texts.text().cast("binary"))


def _transform_features(values: pa.Array) -> np.ndarray:
    """Compute features, using log1p on sizes and arcsine-sqrt on ratios to improve normality."""
    raw = np.array(
        [_compute_text_statistics(value.as_py()) for value in values]
    ).reshape(-1, _NUM_FEATURES)
    return np.hstack([np.log1p(raw[:, :3]), np.arcsin(np.sqrt(raw[:, 3:]))])


def _compute_text_statistics(text: bytes) -> tuple[float, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    n_words = len(words) or 1
    n_bytes = int(lengths.sum()) or 1
    n_lines = len(lines) or 1
    return (
        len(words),
        n_bytes / n_words,
        len(words) / n_lines,
        (len(text) - len(text.translate(None, _SYMBOLS))) / n_bytes,
        (len(text) - len(text.translate(None, string.digits.encode()))) / n_bytes,
        (text.count(b".") + text.count(b",")) / n_bytes,
        sum(map(bytes.isupper, words)) / n_words,
        np.count_nonzero(lengths <= 3) / n_words,
        (max(counts.values(), default=0) - 1 + _UNSEEN / 10) / (n_words + _UNSEEN),
        (len(words) - len(counts) + _UNSEEN / 10) / (n_words + _UNSEEN),
        (len(lines) - len(set(lines)) + _UNSEEN / 10) / (n_lines + _UNSEEN),
    )


def _compute_class_moments(
    examples: DataFrame, model: QualityModel | None
) -> np.ndarray:
    """Sum outer products of (1, features) per class, skipping rows that ``model`` misclassifies."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, _NUM_FEATURES)
            labels = batch["label"].to_numpy()
            predicted = labels if model is None else model.probability(features) >= 0.5
            for label in (0, 1):
                rows = np.insert(
                    features[(labels == label) & (predicted == label)], 0, 1, axis=1
                )
                sums[label] += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = examples.mapInArrow(
        compute_partial_sums, "cell bigint, value double"
    ).groupBy("cell")
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for cell, value in cells.sum("value").collect():
        moments.flat[cell] = value
    return moments


def _fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    counts = moments[:, 0, 0]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        zero_params = np.zeros(_NUM_FEATURES), np.zeros((_NUM_FEATURES, _NUM_FEATURES))
        return QualityModel(
            *(ClassDensity(*zero_params, prior) for prior in log_priors)
        )

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    # The shrinkage target is spherical in standardised feature space. The variance floor prevents
    # a constant feature from making the covariance singular.
    target_cov = np.diag(
        np.maximum(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), 1e-4)
    )
    densities = []
    for mean, class_cov, log_prior in zip(means, covariances, log_priors):
        blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
        factor = np.linalg.cholesky(
            (1 - shrinkage) * blended_cov + max(shrinkage, 1e-6) * target_cov
        )
        offset = log_prior - np.log(np.diag(factor)).sum()
        densities.append(ClassDensity(mean, np.linalg.inv(factor), offset))
    return QualityModel(*densities)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
