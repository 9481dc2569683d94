"""Regression metrics and test statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bool_and,
    count,
    exp,
    expm1,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from shoalcast.functions.values import null_if_nan

# Metrics stored with every evaluated model.
TEST_METRICS = ["rmse", "mae_log", "r2_log", "mae_real_ton_km2"]

# Below this scaled statistic the p-value is 1 to twelve digits and the truncated series is unreliable.
KOLMOGOROV_MIN_STATISTIC = 0.2
KOLMOGOROV_TERMS = 100


def regression_metrics(
    label: Column | str, prediction: Column | str
) -> dict[str, Column]:
    """Return `error_metrics` over the rows where label and prediction are neither null nor NaN."""
    is_scored = null_if_nan(label).isNotNull() & null_if_nan(prediction).isNotNull()
    return error_metrics(
        when(is_scored, null_if_nan(label)), when(is_scored, null_if_nan(prediction))
    )


def error_metrics(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return aggregate expressions for the prediction error metrics, keyed by name.

    Both inputs are on the ln(1 + density) scale; `mae_real_ton_km2` inverts that transform first.
    R-squared is undefined when all labels are equal, so it is then set to 1 for a perfect fit and
    0 otherwise.
    """
    error = predicted - actual
    mse = avg(error * error)
    is_perfect = bool_and(error == 0).cast("double")
    metrics = {
        "n_scored": count(error),
        "bias": avg(error),
        "rmse": sqrt(mse),
        "mae_log": avg(F.abs(error)),
        "r2_log": when(F.min(actual) == F.max(actual), is_perfect).otherwise(
            1 - try_divide(mse, var_pop(actual))
        ),
        "mae_real_ton_km2": avg(F.abs(expm1(predicted) - expm1(actual))),
    }
    return {name: metric.alias(name) for name, metric in metrics.items()}


def ks_p_value(statistic: Column, size_a: Column, size_b: Column) -> Column:
    """Return the asymptotic p-value of a two-sample Kolmogorov-Smirnov statistic (Smirnov, 1948)."""
    scaled_statistic = statistic * sqrt(
        try_divide(size_a.cast("double") * size_b, size_a + size_b)
    )
    series_sum = aggregate(
        sequence(lit(1), lit(KOLMOGOROV_TERMS)),
        lit(0.0),
        lambda acc, k: acc
        + 2 * F.pow(-1.0, k - 1) * exp(-2 * F.pow(k * scaled_statistic, 2)),
    )
    return when(scaled_statistic < KOLMOGOROV_MIN_STATISTIC, 1.0).otherwise(series_sum)
