"""Window functions that scale to series of any length, including one spanning the whole table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shoalcast.functions.expressions import quoted, with_expressions
from shoalcast.operators.joins import join_null_safe
from shoalcast.operators.series_functions import SeriesFunction, window_frames
from shoalcast.operators.slicing import SLICE, SliceBoundaries


@dataclass(frozen=True)
class _NamedFunction:
    """A series function and its output column name, from which helper column names are derived."""

    name: str
    function: SeriesFunction

    def helper(self, role: str) -> str:
        return f"_{role}_{self.name}"

    def sql(self, template: str, windows: Mapping[str, str]) -> str:
        """Render one of the function's SQL templates."""
        fields = {**vars(self.function), **windows}
        fields |= {
            role: quoted(self.helper(role)) for role in ("value", "summary", "carried")
        }
        if isinstance(self.function.value, str):
            fields["value"] = quoted(self.function.value)
        return template.format(partial=quoted(self.name), **fields)


@dataclass(frozen=True)
class Series:
    """A DataFrame viewed as one series of rows per `group`, each ordered by `order`.

    Rows are shuffled once, into one partition per slice, and later steps reuse that partitioning.
    A series within a single slice uses a regular window. For a series split across slices, each
    part is aggregated to one summary row, which supplies the state that the other parts need.
    """

    frame: DataFrame
    group: Sequence[str]
    order: Sequence[str]
    slices: SliceBoundaries
    is_placed: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Series:
        """Slice a DataFrame in which `group_cols` and `order_cols` together form a unique key.

        The keys are read eagerly, so call `freeze` first if the DataFrame is expensive to compute.
        """
        slices = SliceBoundaries.of(df, group_cols, order_cols)
        return cls(slices.assign(df), group_cols, order_cols, slices)

    def ungrouped(self) -> Series:
        """Return the same rows as a single series, ordered by group first, without a shuffle."""
        return replace(self, group=[], order=[*self.group, *self.order])

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply `func`, which may filter rows or add columns but must not modify the keys."""
        return replace(self, frame=func(self.frame))

    def with_columns(self, functions: Mapping[str, SeriesFunction]) -> Series:
        """Add or replace columns, evaluating every function against the original columns."""
        outputs = [
            _NamedFunction(name, function) for name, function in functions.items()
        ]
        inputs = {
            o.helper("value"): o.function.value
            for o in outputs
            if isinstance(o.function.value, Column)
        }
        series = self.transform(lambda df: df.withColumns(inputs)) if inputs else self
        result_df = (
            series._across_parts(outputs) if self.is_split else series._locally(outputs)
        )
        is_placed = self.slices.are_few or not self.is_split
        return replace(self, frame=result_df.drop(*inputs), is_placed=is_placed)

    def rows(self) -> DataFrame:
        return self.frame.drop(SLICE)

    def sorted_rows(self) -> DataFrame:
        """Return the rows globally sorted: ascending across and within partitions."""
        return (
            self.placed()
            .frame.sortWithinPartitions(*self.part, *self.order)
            .drop(SLICE)
        )

    @property
    def part(self) -> list[str]:
        """The columns that identify a part: the rows of one series within one slice.

        The slice comes last because Spark sorts fastest when the first column has high cardinality.
        """
        return [*self.group, SLICE]

    @property
    def is_split(self) -> bool:
        """Whether any series spans multiple slices."""
        return bool(self.slices.split_groups) if self.group else self.slices.count > 1

    def split_rows(self) -> DataFrame:
        """Return the rows of the series that span multiple slices."""
        return (
            self.frame.filter(self.slices.in_split_group())
            if self.group
            else self.frame
        )

    def placed(self) -> Series:
        """Return the series with one partition per slice, repartitioning if needed."""
        if self.is_placed:
            return self
        partitioned_df = self.frame.repartitionById(self.slices.count, SLICE)
        return replace(self, frame=partitioned_df, is_placed=True)

    def _locally(self, outputs: Sequence[_NamedFunction]) -> DataFrame:
        row_windows = window_frames(self.part, self.order)
        result_exprs = {o.name: o.sql(o.function.local, row_windows) for o in outputs}
        return with_expressions(self.placed().frame, result_exprs)

    def _across_parts(self, outputs: Sequence[_NamedFunction]) -> DataFrame:
        row_windows = window_frames(self.part, self.order)
        partial_exprs = {
            o.name: o.sql(o.function.partial, row_windows) for o in outputs
        }
        result_exprs = {o.name: o.sql(o.function.combine, row_windows) for o in outputs}
        # A slice holds parts of at most two split series.
        carry_df = self.slices.for_join(self._carry(outputs))
        partial_df = with_expressions(self.placed().frame, partial_exprs)
        joined_df = join_null_safe(partial_df, carry_df, self.part, "left")
        return with_expressions(joined_df, result_exprs).drop(
            *[o.helper("carried") for o in outputs]
        )

    def _carry(self, outputs: Sequence[_NamedFunction]) -> DataFrame:
        """Return one row per part of a split series, with the state carried from other parts."""
        row_windows = window_frames(self.part, self.order)
        part_windows = window_frames(self.group, [SLICE])
        row_number = f"row_number() OVER ({row_windows['ascending']})"
        numbered_df = self.split_rows().selectExpr(
            "*",
            f"{row_number} AS _from_start",
            f"count(*) OVER ({row_windows['whole']}) + 1 - {row_number} AS _from_end",
        )
        summary_exprs = [
            expr(o.sql(o.function.summary + " AS {summary}", row_windows))
            for o in outputs
        ]
        carry_exprs = [
            o.sql(o.function.carry + " AS {carried}", part_windows) for o in outputs
        ]
        summary_df = numbered_df.groupBy(self.part).agg(*summary_exprs)
        return summary_df.selectExpr(*map(quoted, self.part), *carry_exprs)
