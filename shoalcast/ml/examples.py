"""Labelled datasets and their input representations for training and MLlib."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from threading import Lock, Semaphore

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, avg, col, count, expr, lit, pmod, var_pop

from shoalcast.functions.expressions import quoted
from shoalcast.ml.trees import compute_bin_borders
from shoalcast.operators.dedup import fingerprint
from shoalcast.operators.splits import (
    TemporalSplit,
    filter_date_range,
    filter_labelled_rows,
)
from shoalcast.sources.scratch import freeze

VECTOR = "_vector"

# Each level of each tree launches one task per partition, so use just enough partitions
# to keep the cores busy, within these size limits.
MIN_ROWS_PER_PARTITION = 125_000
MAX_ROWS_PER_PARTITION = 2_000_000

# Each running fit caches two versions of its training state, at about 35 bytes per row each.
CACHED_ROWS_PER_CORE = 4_000_000

# As in MLlib, bin borders are quantiles of a sample. Binning and training still use all rows.
BORDER_SAMPLE_ROWS = 65_536

# MLlib rejects infinities. Trees only compare values, so a large finite value splits the same way.
_MAX_FEATURE_MAGNITUDE = 1e300

_slots_lock = Lock()
_sample_lock = Lock()


def feature_array(feature_cols: Sequence[str]) -> Column:
    """Assemble the features into an array of doubles, in order and unscaled."""
    return array(*feature_cols).cast("array<double>")


def feature_vector(feature_cols: Sequence[str]) -> Column:
    """Assemble the features into an MLlib vector."""
    return array_to_vector(
        expr(f"array({', '.join(_clip_features_sql(feature_cols))})")
    )


def _clip_features_sql(feature_cols: Sequence[str]) -> list[str]:
    return [
        f"if(abs({column}) > {_MAX_FEATURE_MAGNITUDE}, sign({column}) * {_MAX_FEATURE_MAGNITUDE}, {column})"
        for column in map(quoted, feature_cols)
    ]


def bounded_values(values: np.ndarray) -> np.ndarray:
    """Clip feature values to the finite range used by the trees."""
    return values.clip(-_MAX_FEATURE_MAGNITUDE, _MAX_FEATURE_MAGNITUDE)


def extract_validated_arrays(
    batch: pa.RecordBatch | pa.Table,
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the clipped features and the labels of an `Examples.numbers` batch.

    Raises ValueError on null or NaN values.
    """
    *features, labels = columns = [np.asarray(column) for column in batch.columns[:-1]]
    if any(np.isnan(column).any() for column in columns):
        raise ValueError("features and labels must not be null or NaN")
    return list(map(bounded_values, features)), labels


@dataclass(frozen=True)
class Examples:
    """A dataset with feature, label and date columns and no missing values."""

    rows: DataFrame
    features: Sequence[str]
    label: str
    time: str

    @classmethod
    def frozen(
        cls, df: DataFrame, feature_cols: Sequence[str], label_col: str, time_col: str
    ) -> Examples:
        """Materialise the labelled rows once so that training and scoring always read the same data.

        Each file is sorted by date, so date range scans can skip pages outside the range.
        """
        sorted_df = filter_labelled_rows(df, time_col, label_col).sortWithinPartitions(
            time_col, label_col
        )
        return cls(freeze(sorted_df), feature_cols, label_col, time_col)

    def fingerprint(self) -> str:
        """Hash the dates, features and labels, ignoring order-dependent floating-point noise."""
        float_cols = [col(name).cast("float") for name in (*self.features, self.label)]
        return fingerprint(self.rows.select(self.time, *float_cols))

    def period(
        self, after: date | None = None, through: date | None = None
    ) -> Examples:
        """Return the examples with after < date <= through."""
        return replace(
            self, rows=filter_date_range(self.rows, self.time, after, through)
        )

    @cached_property
    def labels(self) -> Row:
        """Label statistics: count `n`, `mean` and population `variance`."""
        return self.rows.agg(
            count("*").alias("n"),
            avg(self.label).alias("mean"),
            var_pop(self.label).alias("variance"),
        ).first()

    @cached_property
    def partitions(self) -> int:
        """The number of partitions used for each training pass."""
        parallelism = min(
            self._cores, math.ceil(self.labels.n / MIN_ROWS_PER_PARTITION)
        )
        return max(1, parallelism, math.ceil(self.labels.n / MAX_ROWS_PER_PARTITION))

    @cached_property
    def vectors(self) -> DataFrame:
        """The feature vector and label columns."""
        return self.rows.select(feature_vector(self.features).alias(VECTOR), self.label)

    @cached_property
    def numbers(self) -> DataFrame:
        """The features and label cast to double, followed by the row hash column `lot`.

        Read with `extract_validated_arrays`. Validating in this projection would make its generated
        method too large for the JVM to compile.
        """
        columns = [*self.features, self.label]
        cast_exprs = [
            f"double({quoted(name)}) AS x{i}" for i, name in enumerate(columns)
        ]
        return self.rows.selectExpr(*cast_exprs, "xxhash64(*) AS lot")

    def borders(self, max_bins: int) -> list[np.ndarray]:
        """Compute the borders that divide each feature into at most `max_bins` bins."""
        with _sample_lock:
            sample = self._border_sample
        return [compute_bin_borders(values, max_bins) for values in sample]

    @cached_property
    def _border_sample(self) -> list[np.ndarray]:
        if not self.labels.n:
            raise ValueError("there are no rows to fit")
        is_sampled = pmod("lot", lit(self.labels.n)) < BORDER_SAMPLE_ROWS
        features, _ = extract_validated_arrays(
            self.numbers.filter(is_sampled).toArrow()
        )
        return list(map(np.sort, features))

    @property
    def fit_slots(self) -> Semaphore:
        """A semaphore limiting concurrent fits on this dataset to what the cluster can cache.

        Small fits mostly wait on job scheduling, so many can share the cores. A large fit
        saturates the cores, and concurrent fits would only make its cache spill to disk.
        """
        with _slots_lock:
            return self._fit_slots

    @cached_property
    def _fit_slots(self) -> Semaphore:
        return Semaphore(
            max(1, self._cores * CACHED_ROWS_PER_CORE // max(1, self.labels.n))
        )

    @property
    def _cores(self) -> int:
        return self.rows.sparkSession.sparkContext.defaultParallelism

    def baseline_rmse(self, train: Examples) -> float:
        """Return this dataset's RMSE for a baseline that predicts the mean label of `train`."""
        return math.sqrt(
            self.labels.variance + (self.labels.mean - train.labels.mean) ** 2
        )


def can_cache(datasets: Sequence[Examples]) -> bool:
    """Return whether the cluster can cache one fit per dataset at the same time."""
    cores = datasets[0].rows.sparkSession.sparkContext.defaultParallelism
    return (
        sum(examples.labels.n for examples in datasets) <= cores * CACHED_ROWS_PER_CORE
    )


@dataclass(frozen=True)
class ExampleSplits:
    """Chronological dataset splits. `refit` is the union of `train` and `valid`."""

    train: Examples
    valid: Examples
    refit: Examples
    test: Examples

    @classmethod
    def of(cls, examples: Examples) -> ExampleSplits:
        """Split by distinct date. Requires at least three dates so that no split is empty."""
        split = TemporalSplit.of(examples.rows, examples.time)
        return cls(
            train=examples.period(through=split.train_end),
            valid=examples.period(after=split.train_end, through=split.valid_end),
            refit=examples.period(through=split.valid_end),
            test=examples.period(after=split.valid_end),
        )
