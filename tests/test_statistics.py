"""Tests for profiling, splits and drift metrics against hand-computed and brute-force results."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col
from shoalcast.operators.medians import approx_median
from shoalcast.operators.splits import TemporalSplit, date_blocks
from tests.compare import assert_same_rows, ks_distance
from tests.frames import INF, NAN, frame, week_start

VALUES = "feature string, value double"


def create_long_format_df(spark, samples: dict[str, list]):
    return frame(
        spark,
        VALUES,
        [(feature, x) for feature, values in samples.items() for x in values],
    )


def create_skewed_weekly_df(spark, n_dates: int):
    """Create a DataFrame of consecutive weekly dates, skewed toward the first week."""
    return frame(
        spark, "day date", [(week_start(n),) for n in [*range(n_dates), *[0] * n_dates]]
    )


def test_approx_median_orders_nan_above_infinity(spark):
    samples = {
        "a": [1, 2, NAN, NAN],
        "b": [1, NAN, NAN],
        "c": [1, INF, NAN],
        "d": [None],
    }
    medians_df = (
        create_long_format_df(spark, samples)
        .groupBy("feature")
        .agg(approx_median("value"))
    )
    assert_same_rows(medians_df, [("a", 2.0), ("b", NAN), ("c", INF), ("d", None)])


def test_approx_median_is_within_tolerance_on_large_input(spark):
    df = spark.range(200_001, numPartitions=8).select(
        col("id").cast("double").alias("x")
    )
    assert abs(df.agg(approx_median("x")).first()[0] - 100_000) <= 0.001 * 200_001


@pytest.mark.parametrize(
    "sizes", [(1, 1, 1), (2, 1, 1), (7, 1, 2), (14, 3, 3), (62, 14, 14), (249, 54, 54)]
)
def test_temporal_split_counts_distinct_dates_not_rows(spark, sizes):
    df = create_skewed_weekly_df(spark, sum(sizes))
    split_counts_df = (
        df.distinct().groupBy(TemporalSplit.of(df, "day").label("day")).count()
    )
    assert_same_rows(split_counts_df, zip(["train", "valid", "test"], sizes))


@pytest.mark.parametrize("n_dates", [0, 2])
def test_temporal_split_requires_three_distinct_dates(spark, n_dates):
    with pytest.raises(ValueError, match="at least 3 distinct dates"):
        TemporalSplit.of(create_skewed_weekly_df(spark, n_dates), "day")


def test_date_blocks(spark):
    week_ranges = [(0, 1), (2, 2), (3, 4), (5, 5), (6, 6)]
    assert date_blocks(create_skewed_weekly_df(spark, 7), "day", 5) == [
        (week_start(start), week_start(end)) for start, end in week_ranges
    ]
    with pytest.raises(ValueError, match="at least 5 distinct dates"):
        date_blocks(create_skewed_weekly_df(spark, 4), "day", 5)


@pytest.fixture(scope="module")
def tied_samples():
    """Return train and batch samples with many ties, and their Kolmogorov-Smirnov distances."""
    rng = random.Random(3)
    population = [-INF, -1.0, -0.0, 0.0, 0.5, 2.0, 3.0, 9.0, INF]
    train = {str(n): rng.choices(population, k=rng.randint(1, 16)) for n in range(40)}
    batch = {
        feature: rng.choices(population, k=rng.randint(1, 30)) for feature in train
    }
    return (
        train,
        batch,
        {feature: ks_distance(train[feature], batch[feature]) for feature in train},
    )
