"""Filling missing values in ordered rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from shoalcast.functions.expressions import quoted, with_expressions
from shoalcast.operators.series import Series
from shoalcast.operators.series_functions import Backfill

type Scope = Literal["global", "entity"]


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN with null in the given columns, or in all columns by default."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    target_cols = [name for name in float_cols if columns is None or name in columns]
    return with_expressions(
        df, {name: f"nanvl({quoted(name)}, NULL)" for name in target_cols}
    )


def backfill(series: Series, columns: Sequence[str], scope: Scope = "global") -> Series:
    """Replace each null with the next non-null value in its column, if there is one.

    With scope "entity", the value must come from the same series. With "global", the series are
    concatenated in key order, so trailing nulls in one series are filled from the next.
    """
    if scope not in ("global", "entity"):
        raise ValueError(f"unknown scope {scope!r}")
    if scope == "global":
        series = series.ungrouped()
    return series.with_columns({name: Backfill(name) for name in columns})
