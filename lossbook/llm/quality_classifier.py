"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, which reduces the fit to a
fixed-size linear system. Each partition computes partial sums of the normal equations over all its labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossbook.llm.text_counts import text_counts
from lossbook.sources.scratch import materialize
from lossbook.sources.sizes import prefilter_by_keys

# For calibration, ridge scores are clipped to these limits and binned in steps of 1/500, leaving at most 1,001 points.
_SCORE_STEPS = 500
_SCORE_LIMITS = (-0.5, 1.5)

# Ratio features, as (numerator, denominator) pairs of text count fields.
_RATIO_FEATURES = (
    ("n_distinct_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_echo_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_lines", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_upper", "word_chars"),
    ("n_lower", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_pauses", "word_chars"),
    ("n_exclamations", "word_chars"),
)
_NUM_STATISTICS = 1 + len(_RATIO_FEATURES)

# Floor the standard deviation so that a ratio that is nearly constant in the training data cannot dominate distances.
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class KernelSettings:
    """``bandwidth`` is the kernel width in standard deviations of the statistics; ``ridge`` is the L2 penalty."""

    features: int = 256
    bandwidth: float = 4.0
    ridge: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatureMap:
    """Maps statistics to features whose inner products approximate the Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, stddevs: np.ndarray, settings: KernelSettings) -> FourierFeatureMap:
        rng = np.random.default_rng(settings.seed)
        frequencies = rng.normal(size=(len(stddevs), settings.features))
        phases = rng.uniform(0, 2 * np.pi, settings.features)
        return cls(frequencies / (settings.bandwidth * stddevs[:, None]), phases)

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        points = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        return np.sqrt(2 / len(self.phases)) * np.cos(
            points @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights with the positive ``base_rate`` as intercept, and a monotonic score-to-probability curve."""

    fourier: FourierFeatureMap
    base_rate: float
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_rates: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, computed only from each row's full text.

        Null and empty texts are scored normally, with all statistics 0. Identical texts and duplicate rows get
        the same score. No shuffle is needed, and empty input returns an empty result.
        """

        @F.arrow_udf("double")
        def predict_probability(statistics: pa.Array) -> pa.Array:
            scores = self.base_rate + self.fourier(statistics) @ self.weights
            return pa.array(
                np.interp(scores, self.curve_scores, self.curve_rates).round(9)
            )

        return docs.withColumn("score", predict_probability(document_statistics()))


def document_statistics() -> Column:
    """Return the classifier's input vector: the log word count followed by the ``_RATIO_FEATURES``."""

    @F.arrow_udf("array<double>")
    def compute_statistics(counts: pa.Array) -> pa.Array:
        fields = {
            field.name: counts.field(field.name).to_numpy() for field in counts.type
        }
        ratios = [
            fields[numerator] / np.maximum(fields[denominator], 1)
            for numerator, denominator in _RATIO_FEATURES
        ]
        values = np.column_stack([np.log1p(fields["n_words"]), *ratios]).ravel()
        return pa.FixedSizeListArray.from_arrays(values, _NUM_STATISTICS).cast(
            pa.list_(pa.float64())
        )

    return compute_statistics(text_counts())


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: KernelSettings = KernelSettings()
) -> QualityModel:
    """Fit the model on every document labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Other labels and null ids are ignored. Multiple labels for one id are averaged, and duplicate documents count
    once per row. With a single class the model always predicts that class; with no examples it predicts 0.5.
    """
    mean_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    doc_stats = prefilter_by_keys(docs, mean_labels, ["doc_id"]).select(
        "doc_id", document_statistics().alias("statistics")
    )
    examples = materialize(doc_stats.join(mean_labels, "doc_id").drop("doc_id"))

    stddev_exprs = (
        F.stddev_pop(F.col("statistics")[index]) for index in range(_NUM_STATISTICS)
    )
    base_rate, *stddevs = examples.agg(F.avg("label"), *stddev_exprs).first()
    feature_map = FourierFeatureMap.draw(
        np.array([max(value or 0, _MIN_STDDEV) for value in stddevs]), settings
    )
    if base_rate is None:
        return QualityModel(
            feature_map,
            0.5,
            np.zeros(settings.features),
            np.array([0.5]),
            np.array([0.5]),
        )

    equations = _build_normal_equations(examples, feature_map, base_rate)
    # Avoid LU decomposition: in OpenBLAS 0.3.30 it can hang after the process has forked, as it does to start Spark.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = (eigenvectors / (eigenvalues + settings.ridge)) @ eigenvectors.T
    weights = inverse @ equations[:, -1]
    calibration_points = _compute_leave_one_out_scores(
        examples, feature_map, base_rate, weights, inverse
    )
    return QualityModel(
        feature_map, base_rate, weights, *fit_isotonic_curve(calibration_points)
    )


def fit_isotonic_curve(
    points: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators among (score, sum of labels, count); return each pool's mean score and mean label."""
    pools: list[np.ndarray] = []
    for score, positives, count in sorted(points):
        pool = np.array([score * count, positives, count])
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    scores, positives, counts = np.transpose(pools)
    return scores / counts, positives / counts


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatureMap, base_rate: float
) -> np.ndarray:
    """Return the Gram matrix of the features, augmented with the right-hand side as its last column."""
    shape = (len(feature_map.phases), len(feature_map.phases) + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = feature_map(batch["statistics"])
            sums += features.T @ np.column_stack(
                [features, batch["label"].to_numpy() - base_rate]
            )
        yield pa.record_batch({"cell": np.arange(sums.size), "share": sums.ravel()})

    cells = examples.mapInArrow(sum_partition, "cell long, share double").groupBy(
        "cell"
    )
    return (
        cells.agg(F.sum("share").alias("total"))
        .toArrow()
        .sort_by("cell")["total"]
        .to_numpy()
        .reshape(shape)
    )


def _compute_leave_one_out_scores(
    examples: DataFrame,
    feature_map: FourierFeatureMap,
    base_rate: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Return (score, sum of labels, count) per bin of leave-one-out scores, derived from each example's leverage.

    Calibrating on these avoids leakage just as a held-out set would, without setting any labels aside.
    """

    @F.arrow_udf("double")
    def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        features = feature_map(statistics)
        leverage = ((features @ inverse) * features).sum(axis=1)
        scores = base_rate + (
            features @ weights - leverage * (labels.to_numpy() - base_rate)
        ) / (1 - leverage)
        return pa.array(
            np.round(np.clip(scores, *_SCORE_LIMITS) * _SCORE_STEPS) / _SCORE_STEPS
        )

    scored = examples.select(
        score_leave_one_out("statistics", "label").alias("score"), "label"
    )
    return [
        tuple(row)
        for row in scored.groupBy("score").agg(F.sum("label"), F.count("*")).collect()
    ]
