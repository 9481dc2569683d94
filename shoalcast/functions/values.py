"""Validate and clean numeric values. A value is missing if it is null or NaN."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, nanvl, when

from shoalcast.functions.expressions import quoted


def null_if_nan(value: Column | str) -> Column:
    """Replace NaN with null, so that aggregates and coalesce skip it."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite. Null, NaN and infinity all give false."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def sentinel_to_null(value: Column, threshold: float) -> Column:
    """Replace sensor error codes (values strictly below `threshold`) with null."""
    return when(value >= threshold, value)


def is_out_of_range(value: Column, low: float, high: float) -> Column:
    """Return whether the value is out of bounds. NaN is not flagged, though Spark sorts it highest."""
    return (value < low) | (null_if_nan(value) > high)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to [low, high]. Unlike least(greatest(...)), this preserves null and NaN."""
    return when(value < low, low).when(null_if_nan(value) > high, high).otherwise(value)


def round_for_comparison(column: str) -> Column:
    """Round to nine decimal places, so that summation order does not affect comparisons."""
    # Spark's round() allocates a decimal per value. From 9e6 up, doubles are coarser than 1e-9 anyway.
    value = quoted(column)
    return expr(
        f"if(abs({value}) < 9e6, sign({value}) * floor(abs({value}) * 1e9 + 0.5) / 1e9, {value})"
    )
