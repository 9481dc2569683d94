"""Lower medians per group. NaN sorts above all numbers, and nulls are ignored."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    expr,
    isnan,
    least,
    lit,
    nanvl,
    percentile_approx,
    when,
)

from shoalcast.functions.expressions import quoted
from shoalcast.functions.values import null_if_nan
from shoalcast.operators.distributions import (
    FEATURE,
    cumulative_counts,
    discrete_quantile,
    unpivot_features,
)
from shoalcast.operators.joins import join_null_safe
from shoalcast.operators.series import Series


def with_group_medians(series: Series, median_cols: Mapping[str, str]) -> DataFrame:
    """Add exact group medians to each row, using the value at rank ceil(n / 2) of n values.

    `median_cols` maps each output column to its source column. Groups within a single slice need
    no additional shuffle. Groups that span multiple slices are ranked across tasks instead.
    """
    window = Window.partitionBy(*series.part)

    def local_median(value_sql: str) -> Column:
        return expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {value_sql})").over(
            window
        )

    def add_medians(df: DataFrame) -> DataFrame:
        if not series.is_split:
            return df.withColumns(
                {name: local_median(quoted(c)) for name, c in median_cols.items()}
            )
        # There are fewer split groups than slices.
        split_medians_df = series.slices.for_join(
            _medians_of_split_groups(series, median_cols)
        )
        return join_null_safe(df, split_medians_df, series.group, "left").withColumns(
            {
                name: coalesce(
                    name, local_median(f"nvl2({quoted(name)}, NULL, {quoted(column)})")
                )
                for name, column in median_cols.items()
            }
        )

    return series.placed().transform(add_medians).rows()


def _medians_of_split_groups(
    series: Series, median_cols: Mapping[str, str]
) -> DataFrame:
    group_cols = list(series.group)
    source_cols = list(median_cols.values())
    values_df = unpivot_features(
        series.split_rows(), source_cols, group_cols, nan_is_missing=False
    )
    return (
        cumulative_counts({"n": values_df}, [*group_cols, FEATURE])
        .groupBy(group_cols)
        .pivot(FEATURE, source_cols)
        .agg(discrete_quantile("n", 50))
        .toDF(*group_cols, *median_cols)
    )


def approx_median(column: str, rank_error: float = 0.001) -> Column:
    """Estimate the median in bounded memory: one of the n values, within rank_error * n ranks."""
    # The sketch cannot order NaN, so map NaN to infinity and distinguish the two afterwards.
    estimate = percentile_approx(
        nanvl(column, lit(math.inf)), 0.5, math.ceil(1 / rank_error)
    )
    mostly_nan = count_if(isnan(column)) * 2 > count(column)
    return when(mostly_nan, math.nan).otherwise(
        least(estimate, F.max(null_if_nan(column)))
    )
