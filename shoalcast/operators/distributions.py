"""Exact empirical distributions: value counts, cumulative counts and quantiles.

Values are counted before sorting, so even a heavily skewed value is reduced to a single row. The
distinct values are then ranked slice by slice, so no task holds an entire column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count_if, expr, lit

from shoalcast.functions.values import null_if_nan
from shoalcast.operators.series import Series
from shoalcast.operators.series_functions import RunningSum, SeriesFunction, Total
from shoalcast.sources.scratch import freeze
from shoalcast.sources.tables import create_small_dataframe

FEATURE = "feature"
VALUE = "value"


def unpivot_features(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    nan_is_missing: bool = True,
) -> DataFrame:
    """Unpivot `columns` to long format: `id_cols`, the `feature` name and its `value`.

    Values are cast to double, and missing values are null.
    """
    value = col(VALUE).cast("double")
    long_df = df.unpivot(list(id_cols), list(columns), FEATURE, VALUE)
    return long_df.withColumn(VALUE, null_if_nan(value) if nan_is_missing else value)


def add_missing_features(
    df: DataFrame, features: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add missing features, with zero counts, to a report with at most one row per feature."""
    features_df = create_small_dataframe(
        df.sparkSession, [{FEATURE: name} for name in features], "feature string"
    )
    return features_df.join(broadcast(df), FEATURE, "left").fillna(0, list(count_cols))


def cumulative_counts(
    samples: Mapping[str, DataFrame],
    group_cols: Sequence[str],
    **extra_functions: SeriesFunction,
) -> DataFrame:
    """Compute each sample's counts and cumulative counts per group and distinct `value`.

    For a sample named s, the result has `s` (occurrences of the value), `s_through` (count of
    values less than or equal to it) and `s_total`. Null gets its own row but is excluded from the
    last two. Any `extra_functions` are computed over these rows in the same pass.
    """
    tagged_dfs = [
        sample_df.select(*group_cols, VALUE, lit(index).alias("_sample"))
        for index, sample_df in enumerate(samples.values())
    ]
    count_exprs = [
        count_if(col("_sample") == i).alias(name) for i, name in enumerate(samples)
    ]
    counts_df = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*group_cols, VALUE)
        .agg(*count_exprs)
    )
    totals = {}
    for name in samples:
        non_null_count = expr(f"if({VALUE} IS NULL, 0, {name})")
        totals |= {
            f"{name}_through": RunningSum(non_null_count),
            f"{name}_total": Total(non_null_count),
        }
    return (
        Series.of(freeze(counts_df), group_cols, [VALUE])
        .with_columns(totals | extra_functions)
        .rows()
    )


def contains_rank_sql(sample: str, rank: str) -> str:
    """Build a SQL predicate for whether a `cumulative_counts` row covers a 1-based sample rank."""
    return f"({rank} BETWEEN {sample}_through - {sample} + 1 AND {sample}_through)"


def percentile_rank_sql(sample: str, percent: int) -> str:
    """Build SQL for the rank ceil(percent * n / 100) among n values, using integer arithmetic."""
    return f"({percent} * {sample}_total + 99) div 100"


def discrete_quantile(sample: str, percent: int) -> Column:
    """Aggregate `cumulative_counts` to the value at `percentile_rank_sql`, without interpolating."""
    return expr(value_at_rank_sql(sample, percentile_rank_sql(sample, percent)))


def interpolated_quantile(sample: str, quantile: float) -> Column:
    """Aggregate `cumulative_counts` to the `value` at zero-based position quantile * (n - 1).

    The returned struct also holds `low` and `high`, the sample values it interpolates between.
    """
    position = f"({sample}_total - 1) * {quantile!r}D"
    low, high = (
        value_at_rank_sql(sample, f"{func}({position}) + 1")
        for func in ("floor", "ceil")
    )
    fraction = f"max({position} - floor({position}))"
    value = f"if({low} = {high}, {low}, {low} * (1 - {fraction}) + {high} * {fraction})"
    return expr(f"struct({value} AS value, {low} AS low, {high} AS high)")


def value_at_rank_sql(sample: str, rank: str) -> str:
    """Build SQL aggregating `cumulative_counts` to the value at `rank`, or null if out of range."""
    return f"max(if({contains_rank_sql(sample, rank)}, {VALUE}, NULL))"
