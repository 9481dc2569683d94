"""Helpers for comparing query results with DuckDB reference results on the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoalcast.schemas import TABLE_SCHEMAS

TOLERANCE = 1e-9


@cache
def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with every known table in `data_dir` loaded.

    Views would not work: DuckDB evaluates `isnan` from Parquet statistics, which exclude NaN.
    """
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in TABLE_SCHEMAS:
            connection.read_parquet(str(path)).create(path.stem)
    return connection


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that the rows match in any order, including duplicates. Null is distinct from NaN."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if a != e and not _values_match(a, e)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def query_duckdb_columns(sql: str, data_dir: str) -> dict[str, np.ndarray]:
    """Run a DuckDB query and return its columns as NumPy arrays, with nulls as NaN."""
    return {
        name: column.to_numpy()
        for name, column in connect(data_dir).sql(sql).df().items()
    }


def ks_distance(a, b) -> float:
    """Compute the two-sample Kolmogorov-Smirnov distance by brute force."""
    points = np.concatenate([a, b])
    ecdf_a, ecdf_b = (
        np.searchsorted(np.sort(s), points, "right") / len(s) for s in (a, b)
    )
    return float(np.abs(ecdf_a - ecdf_b).max())


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {normalize_type(dtype.value_type)}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _values_match(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, (float, int)):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return a == b


def _row_sort_key(value):
    if isinstance(value, (list, tuple)):
        return 0, [_row_sort_key(item) for item in value]
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (0, round(value, 6))
    return (2, 0) if value is None else (0, value)
