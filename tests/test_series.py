"""Compare series functions with pure-Python reference implementations across slice sizes."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta
from itertools import groupby
from statistics import median_low

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from shoalcast.operators import series_functions as sf
from shoalcast.operators.filling import backfill
from shoalcast.operators.medians import with_group_medians
from shoalcast.operators.series import Series
from shoalcast.operators.slicing import SLICE
from tests.compare import assert_same_rows, collect_rows
from tests.frames import INF, NAN, frame

SCHEMA = "g string, t bigint, v double"


def non_null(values):
    return [value for value in values if value is not None]


def mean(values):
    return sum(non_null(values)) / len(non_null(values)) if non_null(values) else None


def first(values):
    return next(iter(non_null(values)), None)


# Pair each function with a reference implementation that returns the result at index i of values v.
FUNCTION_CASES = {
    "running_sum": (sf.RunningSum("v"), lambda v, i: float(sum(non_null(v[: i + 1])))),
    "total": (sf.Total("v"), lambda v, i: float(sum(non_null(v)))),
    "mean": (sf.Mean("v"), lambda v, i: mean(v)),
    "running_mean": (sf.RunningMean("v"), lambda v, i: mean(v[: i + 1])),
    "previous": (sf.PreviousNonNull("v"), lambda v, i: first(reversed(v[:i]))),
    "next": (sf.NextNonNull("v"), lambda v, i: first(v[i + 1 :])),
    "backfill": (sf.Backfill("v"), lambda v, i: first(v[i:])),
    "lag_1": (sf.Lag("v"), lambda v, i: v[i - 1] if i >= 1 else None),
    "lag_5": (sf.Lag("v", 5), lambda v, i: v[i - 5] if i >= 5 else None),
    "rolling_1": (sf.RollingMean("v", 1), lambda v, i: v[i]),
    "rolling_4": (sf.RollingMean("v", 4), lambda v, i: mean(v[max(0, i - 3) : i + 1])),
}
FUNCTIONS = {name: function for name, (function, _) in FUNCTION_CASES.items()}


def reference_series_results(rows, grouped: bool):
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1]))
    for _, group_rows in groupby(
        sorted_rows, key=lambda row: row[0] if grouped else None
    ):
        series = list(group_rows)
        values = [row[2] for row in series]
        for i, row in enumerate(series):
            yield *row, *(
                reference_fn(values, i) for _, reference_fn in FUNCTION_CASES.values()
            )


def generate_skewed_rows(count: int):
    rng = random.Random(count)
    groups = ["hot"] * 6 + [None, None, "", "C10", "C9", "￮", "😀"]
    values = [None] * 8 + [float(number) for number in range(-5, 15)]
    return [(rng.choice(groups), t, rng.choice(values)) for t in range(count)]


@pytest.mark.parametrize("grouped", [True, False])
@pytest.mark.parametrize("slice_rows", [1, 7, 1000])
def test_results_are_independent_of_slice_size(
    spark, rows_per_slice, slice_rows, grouped
):
    rows_per_slice(slice_rows)
    rows = generate_skewed_rows(90)
    series = Series.of(frame(spark, SCHEMA, rows), ["g"], ["t"])
    result = (series if grouped else series.ungrouped()).with_columns(FUNCTIONS).rows()
    assert series.is_split == (slice_rows < len(rows))
    assert_same_rows(result, reference_series_results(rows, grouped))


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    cells=st.lists(
        st.tuples(
            st.sampled_from("aab"), st.sampled_from([None, NAN, INF, -1.5, 2.0, 7.25])
        ),
        max_size=25,
    ),
    slice_rows=st.integers(1, 5),
)
def test_short_series_with_nan_and_infinity_match_reference(
    spark, rows_per_slice, cells, slice_rows
):
    rows_per_slice(slice_rows)
    rows = [(group, t, value) for t, (group, value) in enumerate(cells)]
    result = (
        Series.of(frame(spark, SCHEMA, rows), ["g"], ["t"])
        .with_columns(FUNCTIONS)
        .rows()
    )
    assert_same_rows(result, reference_series_results(rows, grouped=True))


def test_skewed_group_is_spread_across_partitions(spark, rows_per_slice):
    rows_per_slice(2_000)
    group_key = when(col("id") % 3 == 0, "hot").otherwise(
        (col("id") % 500).cast("string")
    )
    series = Series.of(spark.range(60_000).withColumn("g", group_key), ["g"], ["id"])
    partition_sizes = series.placed().frame.groupBy(spark_partition_id()).count()
    assert partition_sizes.agg(F.max("count")).first()[0] < 2 * 2_000


def test_results_are_unchanged_when_slices_exceed_broadcast_limit(
    spark, rows_per_slice, monkeypatch
):
    monkeypatch.setattr("shoalcast.operators.slicing.MAX_BROADCAST_SLICES", 2)
    rows_per_slice(7)
    rows = generate_skewed_rows(90)
    series = Series.of(frame(spark, SCHEMA, rows), ["g"], ["t"])
    result = series.with_columns(FUNCTIONS).sorted_rows().collect()
    assert series.slices.count > 2
    assert [row[:2] for row in result] == [
        row[:2] for row in series.sorted_rows().collect()
    ]
    assert_same_rows(result, reference_series_results(rows, grouped=True))


def test_wide_rows_reduce_rows_per_slice(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    narrow_df = spark.range(1_000_000).withColumn("g", col("id") % 10_000)
    wide_df = narrow_df.withColumns({f"v{n}": lit(0.0) for n in range(78)})
    assert [
        Series.of(df, ["g"], ["id"]).slices.count for df in (narrow_df, wide_df)
    ] == [2, 6]


def test_small_groups_are_never_split(spark, rows_per_slice):
    rows_per_slice(2_000)
    series = Series.of(
        spark.range(60_000).withColumn("g", col("id") % 1000), ["g"], ["id"]
    )
    assert series.slices.count > 20 and not series.is_split
    assert series.frame.select("g", SLICE).distinct().count() == 1000


def test_plan_stays_small_with_thousands_of_slices(spark, rows_per_slice):
    rows_per_slice(10)
    df = spark.range(40_000).select(lit("hot").alias("g"), "id", col("id").alias("v"))
    series = Series.of(df, ["g"], ["id"])
    plan = (
        series.with_columns({"lag": sf.Lag("v")})
        .rows()
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert series.slices.count == 4_000
    assert plan.toString().count("CASE WHEN") < 50


def test_sorted_rows_are_globally_ordered(spark, rows_per_slice):
    rows_per_slice(3)
    start = datetime(2021, 1, 1, tzinfo=UTC)
    times = [start + timedelta(microseconds=n) for n in range(9)]
    rows = [(group, time) for group in ["😀", "￮", "C9", "C10"] for time in times]
    series = Series.of(frame(spark, "g string, t timestamp", rows), ["g"], ["t"])
    assert collect_rows(series.sorted_rows()) == sorted(rows)


@pytest.mark.parametrize(
    ("scope", "filled"),
    [("global", [1, 2, 2, 2, 2, None]), ("entity", [1, None, None, 2, 2, None])],
)
def test_backfill_crosses_groups_only_in_global_scope(
    spark, rows_per_slice, scope, filled
):
    rows_per_slice(2)
    rows = list(zip("aabccd", range(6), [1, None, None, None, 2, None]))
    result = backfill(
        Series.of(frame(spark, SCHEMA, rows), ["g"], ["t"]), ["v"], scope
    ).rows()
    assert_same_rows(result.select("t", "v"), enumerate(filled))


@pytest.mark.parametrize("slice_rows", [10, 1000])
def test_group_medians_use_lower_median(spark, rows_per_slice, slice_rows):
    rows_per_slice(slice_rows)
    rows = generate_skewed_rows(120)
    expected = {
        g: median_low(non_null(v for key, _, v in rows if key == g)) for g, _, _ in rows
    }
    rows += [("empty", t, None) for t in range(30)] + [
        ("nan", t, NAN) for t in range(20)
    ]
    rows += [("nan", -t, 1.0) for t in range(1, 20)]
    expected |= {"empty": None, "nan": NAN}
    result = with_group_medians(
        Series.of(frame(spark, SCHEMA, rows), ["g"], ["t"]), {"m": "v"}
    )
    assert_same_rows(result, [(*row, expected[row[0]]) for row in rows])
