"""Quality classifier: kernel ridge regression on document statistics with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training solves
a fixed-size linear system. The normal equations are summed per partition and aggregated by Spark.
All labelled rows are used, and only that system and a score histogram are collected to the driver.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, stddev_pop

from tardygrade.functions.isotonic import fit_isotonic_curve
from tardygrade.llm.tasks import can_broadcast, materialize, python_column
from tardygrade.llm.words import terms, utf8

ACCEPT_THRESHOLD = 0.7
UNTRAINED_SCORE = 0.5

# Byte classes whose relative frequencies are used as features. Non-ASCII bytes count as
# lowercase letters so that non-Latin scripts are not mistaken for noise.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b" \t",
    b"\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[code in byte_class for code in range(256)] for byte_class in _BYTE_CLASSES], float
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 9
_CALIBRATION_BINS = 500
_BATCH_ROWS = 2048
_MODEL_SCHEMA = (
    "centre array<double>, directions array<array<double>>, phases array<double>, "
    "weights array<double>, curve_scores array<double>, curve_shares array<double>, "
    "training_rows bigint"
)


def document_statistics(text: bytes) -> np.ndarray:
    """Compute character class ratios and length and repetition statistics over the full text."""
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words = terms(text)
    frequencies = Counter(words)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_words = max(len(words), 1)
    line_bytes = max(sum(map(len, lines)), 1)
    ratios = [
        *(_BYTE_CLASS_MATRIX @ byte_counts / max(len(text), 1)),
        max(frequencies.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        sum(map(len, set(lines))) / line_bytes,
        sum(len(line) for line in lines if line.endswith((b".", b"?", b'"')))
        / line_bytes,
    ]
    # The square root transform spreads out small ratios, where most of the variation lies.
    return np.array(
        [
            *np.sqrt(ratios),
            len(frequencies) / n_words,
            len(set(zip(words, words[1:]))) / max(n_words - 1, 1),
            sum(count for word, count in frequencies.items() if len(word) <= 3)
            / n_words,
            math.log1p(sum(map(len, words)) / n_words),
            math.log1p(len(words)),
        ]
    )


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel, plus a bias term."""

    centre: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, widths: np.ndarray, count: int, seed: int
    ) -> FourierFeatures:
        """Sample features for the kernel ``exp(-|(x - y) / widths|^2 / 2)``."""
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((len(centre), count)) / widths[:, None]
        return cls(centre, directions, rng.uniform(0, 2 * np.pi, count))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos((statistics - self.centre) @ self.directions + self.phases)
        return np.hstack(
            [cosines * math.sqrt(2 / len(self.phases)), np.ones((len(cosines), 1))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and an isotonic curve that calibrates scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_shares: np.ndarray
    training_rows: int

    def probability(self, text: bytes) -> float:
        """Return the calibrated probability that ``text`` is high quality."""
        score = self.features(document_statistics(text)[None, :])[0] @ self.weights
        return float(np.interp(score, self.curve_scores, self.curve_shares))

    def score(self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD) -> DataFrame:
        """Return doc_id, score (0 to 1) and predicted (0 or 1) for every row, regardless of id.

        Scores use the full text and no other columns. Null text is treated as empty.
        """
        scored = docs.select("doc_id", self._score_column().alias("score"))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def accepted(
        self, docs: DataFrame, threshold: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Return the full rows scoring at least ``threshold``, or every row if untrained."""
        return (
            docs.filter(self._score_column() >= threshold)
            if self.training_rows
            else docs
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table to ``path``, which must not exist."""
        arrays = (
            *astuple(self.features),
            self.weights,
            self.curve_scores,
            self.curve_shares,
        )
        row = (
            *(np.asarray(array, float).tolist() for array in arrays),
            self.training_rows,
        )
        spark.createDataFrame([row], _MODEL_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by ``save``."""
        *arrays, training_rows = spark.read.parquet(path).first()
        centre, directions, phases, *model_params = map(np.array, arrays)
        return cls(
            FourierFeatures(centre, directions, phases), *model_params, training_rows
        )

    def _score_column(self) -> Column:
        return python_column(self.probability, "double", utf8())


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    feature_count: int = 256,
    bandwidth: float = 1.0,
    ridge: float = 0.1,
    seed: int = 42,
) -> QualityModel:
    """Train on all ``docs`` (doc_id, text) that have ``labels`` (doc_id, quality 0 or 1).

    Rows with a null id or label are ignored, and duplicate rows count as separate examples. If
    there are no labelled rows, the model returns ``UNTRAINED_SCORE`` for every text.

    Args:
        bandwidth: Kernel width, as a multiple of a document's typical distance from the mean.
    """
    examples = materialize(_build_training_examples(docs, labels), "quality-examples")
    count, centre, scale = _compute_moments(examples)
    widths = scale * bandwidth * math.sqrt(_NUM_STATISTICS)
    features = FourierFeatures.draw(centre, widths, feature_count, seed)
    if count == 0:
        constant_curve = np.zeros(1), np.full(1, UNTRAINED_SCORE)
        return QualityModel(
            features, np.zeros(feature_count + 1), *constant_curve, training_rows=0
        )

    gram, moments = _build_normal_equations(examples, features)
    # Avoid ``inv``: multithreaded LU decomposition hangs after a fork in some OpenBLAS builds.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = (eigenvectors / (eigenvalues + ridge)) @ eigenvectors.T
    weights = inverse @ moments
    histogram = _leave_one_out_histogram(examples, features, weights, inverse)
    return QualityModel(
        features, weights, *fit_isotonic_curve(histogram), training_rows=count
    )


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return statistics (x) and label (y) for each labelled document. Text is never shuffled."""
    label = col("quality").cast("double").alias("y")
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", label)
    statistics = python_column(document_statistics, "array<double>", utf8()).alias("x")
    texts = docs.select("doc_id", "text")
    if can_broadcast(docs.sparkSession, valid_labels.count()):
        return texts.join(broadcast(valid_labels), "doc_id").select(statistics, "y")
    return (
        texts.select("doc_id", statistics).join(valid_labels, "doc_id").select("x", "y")
    )


def _compute_moments(examples: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    stat_cols = [col("x")[idx] for idx in range(_NUM_STATISTICS)]
    count, means, stddevs = examples.agg(
        F.count("*"),
        F.array(*map(avg, stat_cols)),
        F.array(*map(stddev_pop, stat_cols)),
    ).first()
    centre, scale = np.nan_to_num(np.array([means, stddevs], float))
    # Floor the scale so that low-variance statistics do not dominate distances at inference time.
    return count, centre, np.maximum(scale, 0.05)


def _iter_feature_batches(
    batches, features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            chunk = batch.slice(start, _BATCH_ROWS)
            statistics = chunk["x"].flatten().to_numpy().reshape(-1, _NUM_STATISTICS)
            yield features(statistics), chunk["y"].to_numpy()


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    size = len(features.phases) + 1

    def compute_partial_sums(batches):
        sums = np.zeros((size, size + 1))
        for z, y in _iter_feature_batches(batches, features):
            sums += z.T @ np.column_stack([z, y])
        if sums.any():
            yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = examples.mapInArrow(compute_partial_sums, "cell bigint, value double")
    totals = (
        cells.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    system = totals["value"].to_numpy().reshape(size, size + 1)
    return system[:, :-1], system[:, -1]


def _leave_one_out_histogram(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Return a histogram of leave-one-out scores, computed in closed form."""

    def compute_loo_scores(batches):
        for z, y in _iter_feature_batches(batches, features):
            leverage = ((z @ inverse) * z).sum(axis=1)
            scores = np.clip((z @ weights - leverage * y) / (1 - leverage), -1, 2)
            binned = np.round(scores * _CALIBRATION_BINS) / _CALIBRATION_BINS
            yield pa.record_batch({"score": binned, "y": y})

    scores = examples.mapInArrow(compute_loo_scores, "score double, y double")
    return sorted(scores.groupBy("score").agg(F.sum("y"), F.count("*")).collect())
