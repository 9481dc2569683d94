"""Helpers that build expressions from strings, which is lossless and needs few JVM calls."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, DataType

# Options for to_json and from_json that preserve microsecond precision in timestamps.
EXACT_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Apply SQL expressions like `withColumns`: replace existing columns in place, append new ones."""
    columns = {name: quoted(name) for name in df.columns}
    columns |= {name: f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
    return df.selectExpr(*columns.values())


def aggregate_to_rows(df: DataFrame, struct_exprs: Iterable[str]) -> DataFrame:
    """Return one row per SQL struct of aggregates, computed in a single pass over the DataFrame.

    For a report with a row per column, this avoids unpivoting the input first, and it returns
    every report row even if the input is empty.
    """
    return df.selectExpr(f"array({', '.join(struct_exprs)}) AS rows").select(
        inline("rows")
    )


def safe_lit(value: object) -> Column:
    """Build a literal. Dates are passed as strings, because `lit` fails on years before 1000."""
    return lit(value.isoformat()).cast("date") if type(value) is date else lit(value)


def array_lit(json_items: Iterable[str], item_type: DataType) -> Column:
    """Build an array literal, sent to the JVM as one JSON string instead of item by item."""
    return from_json(lit(f"[{','.join(json_items)}]"), ArrayType(item_type), EXACT_JSON)


def any_of(conditions: list[str]) -> str:
    """Combine SQL conditions into a balanced OR tree; a long chain would overflow the stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    mid = len(conditions) // 2
    return f"({any_of(conditions[:mid])} OR {any_of(conditions[mid:])})"
