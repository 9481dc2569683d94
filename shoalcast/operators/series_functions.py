"""Window functions that return the same result when a series is split across multiple tasks.

Each function is a set of Spark SQL templates rendered by `Series`:

- `local`: the result for a single-part series, using `{value}` and the `window_frames` definitions.
- `partial`: the partial result computed within one part; defaults to `local`.
- `summary`: a bounded-size aggregate over one part. `_from_start` and `_from_end` hold 1-based row
  numbers counted from either end of the part.
- `carry`: the state a part needs from the other parts' `{summary}`, as a window over the parts.
- `combine`: the result from `{partial}` and `{carried}`; the latter is null in an unsplit series.

Using SQL strings instead of `Column` calls keeps plan construction fast with dozens of columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column

from shoalcast.functions.expressions import quoted


def window_frames(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> dict[str, str]:
    """Build the window definitions that templates can reference.

    Forward-looking frames use descending order. Spark evaluates such a frame incrementally,
    whereas it recomputes a frame that ends at UNBOUNDED FOLLOWING for every row.
    """
    partition_by = (
        f"PARTITION BY {', '.join(map(quoted, partition_cols))}"
        if partition_cols
        else ""
    )
    ascending = f"{partition_by} ORDER BY {', '.join(map(quoted, order_cols))}"
    descending = f"{partition_by} ORDER BY {', '.join(f'{quoted(name)} DESC' for name in order_cols)}"
    return {
        "ascending": ascending,
        "whole": f"{ascending} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
        "up_to_here": f"{ascending} ROWS UNBOUNDED PRECEDING",
        "earlier": f"{ascending} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        "from_here": f"{descending} ROWS UNBOUNDED PRECEDING",
        "later": f"{descending} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    }


@dataclass(frozen=True)
class SeriesFunction:
    """A window function over a series. `value` is the input column name or expression."""

    value: Column | str

    local: ClassVar[str]
    summary: ClassVar[str]
    carry: ClassVar[str]
    combine: ClassVar[str] = "coalesce({partial}, {carried})"

    @property
    def partial(self) -> str:
        return self.local


class RunningSum(SeriesFunction):
    """The sum of the non-null values up to and including the current row; 0 if there are none."""

    local = "coalesce(sum({value}) OVER ({up_to_here}), 0)"
    summary = "sum({value})"
    carry = "sum({summary}) OVER ({earlier})"
    combine = "{partial} + coalesce({carried}, 0)"


class Total(SeriesFunction):
    """The sum of the series' non-null values; 0 if there are none."""

    local = "coalesce(sum({value}) OVER ({whole}), 0)"
    summary = "sum({value})"
    carry = "sum({summary}) OVER ({whole})"
    combine = "coalesce({carried}, {partial})"


class Mean(SeriesFunction):
    """The mean of the series' non-null values."""

    local = "avg({value}) OVER ({whole})"
    summary = "struct(sum({value}) AS total, count({value}) AS n)"
    carry = "try_divide(sum({summary}.total) OVER ({whole}), sum({summary}.n) OVER ({whole}))"
    combine = "coalesce({carried}, {partial})"


class RunningMean(SeriesFunction):
    """The mean of the non-null values up to and including the current row."""

    local = "avg({value}) OVER ({up_to_here})"
    partial = """struct(
        sum({value}) OVER ({up_to_here}) AS total, count({value}) OVER ({up_to_here}) AS n
    )"""
    summary = Mean.summary
    carry = """struct(
        sum({summary}.total) OVER ({earlier}) AS total, sum({summary}.n) OVER ({earlier}) AS n
    )"""
    combine = """try_divide(
        coalesce({carried}.total, 0) + coalesce({partial}.total, 0),
        coalesce({carried}.n, 0) + {partial}.n
    )"""


class PreviousNonNull(SeriesFunction):
    """The last non-null value before the current row."""

    local = "last({value}) IGNORE NULLS OVER ({earlier})"
    summary = "max_by({value}, _from_start) FILTER (WHERE {value} IS NOT NULL)"
    carry = "last({summary}) IGNORE NULLS OVER ({earlier})"


class NextNonNull(SeriesFunction):
    """The first non-null value after the current row."""

    local = "last({value}) IGNORE NULLS OVER ({later})"
    summary = "min_by({value}, _from_start) FILTER (WHERE {value} IS NOT NULL)"
    carry = "last({summary}) IGNORE NULLS OVER ({later})"


class Backfill(NextNonNull):
    """The first non-null value at or after the current row."""

    local = "last({value}) IGNORE NULLS OVER ({from_here})"


@dataclass(frozen=True)
class _TrailingWindowFunction(SeriesFunction):
    """A function with a lookback of at most `rows` rows. `carry` lists their values, latest first."""

    rows: int = 1

    summary = """sort_array(
        collect_list(struct(_from_end, {value} AS item)) FILTER (WHERE _from_end <= {rows})
    ).item"""
    carry = """slice(flatten(reverse(
        collect_list({summary}) OVER ({ascending} ROWS BETWEEN {rows} PRECEDING AND 1 PRECEDING)
    )), 1, {rows})"""


class Lag(_TrailingWindowFunction):
    """The value `rows` rows earlier, even if it is null; null if there is no such row."""

    local = "lag({value}, {rows}) OVER ({ascending})"
    partial = f"struct({local} AS item, row_number() OVER ({{ascending}}) AS position)"
    combine = "coalesce({partial}.item, get({carried}, {rows} - {partial}.position))"


class RollingMean(_TrailingWindowFunction):
    """The mean of the non-null values in the current row and up to `rows - 1` preceding rows.

    Element k of `carry` holds the sum and count of the k values preceding the part. Each row
    indexes it by how far its window extends before the part, which keeps per-row evaluation in
    generated code.
    """

    local = "avg({value}) OVER ({ascending} ROWS {rows} - 1 PRECEDING)"
    partial = """struct(
        sum({value}) OVER ({ascending} ROWS {rows} - 1 PRECEDING) AS total,
        count({value}) OVER ({ascending} ROWS {rows} - 1 PRECEDING) AS n,
        {rows} - row_number() OVER ({ascending}) AS lacking
    )"""
    carry = f"""transform(
        array_repeat({_TrailingWindowFunction.carry}, {{rows}}),
        (items, k) -> aggregate(
            array_compact(slice(items, 1, k)),
            struct(0D AS total, 0 AS n),
            (so_far, item) -> struct(so_far.total + item AS total, so_far.n + 1 AS n)
        )
    )"""
    combine = """try_divide(
        coalesce({partial}.total, 0) + coalesce(get({carried}, {partial}.lacking).total, 0),
        {partial}.n + coalesce(get({carried}, {partial}.lacking).n, 0)
    )"""
