"""A calibrated kernel classifier for document quality.

Random Fourier features (Rahimi and Recht, 2007) of a few text statistics approximate a Gaussian
kernel. Each partition computes partial sums of the ridge normal equations, and isotonic regression
maps ridge scores to probabilities. Training uses every labelled row and collects only fixed-size
aggregates to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, greatest, lit, stddev_pop

from shoalcast.llm.frames import make_text_udf
from shoalcast.llm.measures import TextMetrics
from shoalcast.sources.scratch import freeze, scratch_scope

THRESHOLD = 0.7

# Number of calibration bins per unit of ridge score. The regression targets are 0 and 1.
CALIBRATION_STEPS = 1024
CALIBRATION_RANGE = (-1.0, 2.0)

_PER_WORD_METRICS = (
    "word_chars",
    "n_distinct_words",
    "n_lettered_words",
    "n_upper_words",
    "n_repeat_words",
    "n_symbols",
    "n_digits",
    "n_stops",
    "n_lines",
)
N_STATISTICS = len(_PER_WORD_METRICS) + 2

# Lower bound on the scale of each log-transformed statistic. Without it, a feature with near-zero
# training variance would turn small differences into large distances.
MIN_FEATURE_SCALE = 0.1


def text_statistics(text: Column | str) -> Column:
    """Compute the input features: log1p of word count, duplicate line ratio and per-word rates."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        metrics = TextMetrics(texts)
        rates = [
            getattr(metrics, name) / np.maximum(metrics.n_words, 1)
            for name in _PER_WORD_METRICS
        ]
        dup_line_ratio = metrics.n_dup_lines / np.maximum(metrics.n_lines, 1)
        values = np.log1p(np.stack([metrics.n_words, dup_line_ratio, *rates], axis=1))
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * N_STATISTICS, values.ravel()
        )

    return make_text_udf(compute_statistics, "array<double>")(text)


@dataclass(frozen=True)
class FourierFeatures:
    """Cosines of random projections, whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample random features for the kernel exp(-|(x - y) / length_scales|^2 / 2)."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        points = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        return np.sqrt(2 / len(self.phases)) * np.cos(
            points @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted ridge model with an isotonic calibration curve from score to probability."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def probability(self, statistics: Column | str) -> Column:
        """Predict the probability of label 1 from a `text_statistics` column."""

        def predict(values: pa.Array) -> pa.Array:
            # Round because the low-order bits of a matrix product depend on the batch size.
            ridge_scores = (self.features(values) @ self.weights).round(9)
            return pa.array(np.interp(ridge_scores, self.knots, self.probabilities))

        return arrow_udf(predict, "double")(statistics)

    def score(
        self,
        docs: DataFrame,
        statistics: Column | str | None = None,
        threshold: float = THRESHOLD,
    ) -> DataFrame:
        """Add `score` (0 to 1) and `predicted` (1 if `score >= threshold`) without a shuffle.

        By default, statistics are computed on the full `text`, with null treated as empty. Scores
        depend only on the statistics, so duplicate rows get the same result. Empty input gives
        empty output. Existing columns with the same names as the output columns are overwritten.
        """
        statistics = text_statistics("text") if statistics is None else statistics
        scored = docs.withColumn("score", self.probability(statistics))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_classifier(
    examples: DataFrame,
    n_features: int = 256,
    bandwidth: float = 3.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityClassifier:
    """Fit a classifier on the `statistics` (from `text_statistics`) and `label` (0 or 1) columns.

    `bandwidth` is the kernel's length scale in standard deviations of each statistic. The ridge
    model has no intercept, so out-of-distribution texts get low scores. Calibration uses exact
    leave-one-out scores, which avoids in-sample bias without a separate calibration set.

    Rows with null statistics or any other label are ignored, and rows are not deduplicated. With a
    single class every score equals that label; with no examples every score is 0.5.
    """
    is_valid = col("statistics").isNotNull() & col("label").isin(0, 1)
    with scratch_scope(examples.sparkSession):
        examples = freeze(
            examples.filter(is_valid).select("statistics", col("label").cast("int"))
        )
        features = FourierFeatures.draw(
            bandwidth * _compute_feature_scales(examples), n_features, seed
        )
        gram, moments = _compute_normal_equations(examples, features)
        # OpenBLAS 0.3.30 deadlocks in `inv` and `solve` once the process has forked to start Spark.
        inverse = np.linalg.pinv(gram + penalty * np.eye(n_features), hermitian=True)
        weights = inverse @ moments
        score_bins = _leave_one_out_scores(examples, features, inverse, weights)
    return QualityClassifier(features, weights, *fit_isotonic_curve(score_bins))


def fit_isotonic_curve(
    score_bins: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression to (score, count, positives) bins by pooling adjacent violators."""
    pools: list[tuple[float, float, int, int]] = []
    for score, count, positives in sorted(score_bins):
        min_score = score
        while pools and pools[-1][3] * count >= positives * pools[-1][2]:
            min_score, _, prev_count, prev_positives = pools.pop()
            count, positives = count + prev_count, positives + prev_positives
        pools.append((min_score, score, count, positives))
    curve = {
        knot: positives / count
        for *bounds, count, positives in pools
        for knot in bounds
    } or {0: 0.5}
    return np.array(list(curve), float), np.array(list(curve.values()))


def _compute_feature_scales(examples: DataFrame) -> np.ndarray:
    stddevs = (stddev_pop(col("statistics")[index]) for index in range(N_STATISTICS))
    return np.array(
        examples.agg(*(greatest(s, lit(MIN_FEATURE_SCALE)) for s in stddevs)).first()
    )


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z^T Z and Z^T y per partition, then sum them element-wise across partitions."""
    shape = len(features.phases), len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            design = features(batch["statistics"])
            total += design.T @ np.column_stack([design, batch["label"].to_numpy()])
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total.ravel()[cells]})

    partial_sums = examples.mapInArrow(sum_partition, "cell long, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    augmented = np.zeros(shape)
    augmented.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return augmented[:, :-1], augmented[:, -1]


def _leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    inverse: np.ndarray,
    weights: np.ndarray,
) -> list[tuple[float, int, int]]:
    """Bin examples by leave-one-out score and return (score, count, positives) for each bin."""

    def compute_score_bin(statistics: pa.Array, label: pa.Array) -> pa.Array:
        design = features(statistics)
        leverage = ((design @ inverse) * design).sum(axis=1)
        score = (design @ weights - leverage * label.to_numpy()) / (1 - leverage)
        return pa.array(
            np.rint(score.clip(*CALIBRATION_RANGE) * CALIBRATION_STEPS).astype(int)
        )

    score_bin = arrow_udf(compute_score_bin, "long")("statistics", "label").alias(
        "step"
    )
    counts = (
        examples.select(score_bin, "label")
        .groupBy("step")
        .agg(F.count("*"), F.sum("label"))
    )
    return [
        (score_bin / CALIBRATION_STEPS, count, positives)
        for score_bin, count, positives in counts.collect()
    ]
