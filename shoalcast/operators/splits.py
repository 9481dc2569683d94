"""Temporal splits based on the position of each row's date among the distinct dates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    when,
)

from shoalcast.functions.expressions import safe_lit
from shoalcast.functions.values import null_if_nan

SPLIT = "split"
TRAIN, VALID, TEST = "train", "valid", "test"

# Cumulative fractions of the distinct dates at which the training and validation periods end.
SPLIT_FRACTIONS = (0.70, 0.85)


def filter_labelled_rows(df: DataFrame, date_col: str, label_col: str) -> DataFrame:
    """Keep rows that have a non-null date and a label that is neither null nor NaN."""
    return df.filter(col(date_col).isNotNull() & null_if_nan(label_col).isNotNull())


def filter_date_range(
    df: DataFrame, date_col: str, after: date | None = None, through: date | None = None
) -> DataFrame:
    """Keep rows where after < date_col <= through. A bound of None is ignored."""
    if after is not None:
        df = df.filter(col(date_col) > safe_lit(after))
    return df if through is None else df.filter(col(date_col) <= safe_lit(through))


def distinct_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Return each distinct date with its zero-based `position` and the date count, `n_dates`.

    The unpartitioned window only processes one row per calendar day, regardless of input size.
    """
    date_window = Window.orderBy(date_col)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.select(date_col)
        .dropna()
        .distinct()
        .withColumn("position", row_number().over(date_window).cast("long") - 1)
        .withColumn("n_dates", count("*").over(full_window))
    )


@dataclass(frozen=True)
class TemporalSplit:
    """The last training date and the last validation date; later dates form the test set."""

    train_end: date
    valid_end: date

    @classmethod
    def of(
        cls,
        df: DataFrame,
        date_col: str,
        fractions: tuple[float, float] = SPLIT_FRACTIONS,
    ) -> TemporalSplit:
        """Split the distinct dates at two cumulative fractions, with at least one date per split."""
        n_dates = col("n_dates")

        def end_position(fraction: float, lower: Column, upper: Column) -> Column:
            return greatest(lower, least(upper, floor(n_dates * float(fraction)) - 1))

        train_end = end_position(fractions[0], lit(0), n_dates - 3)
        valid_end = end_position(fractions[1], train_end + 1, n_dates - 2)
        end_exprs = [
            F.max(when(col("position") == p, col(date_col)))
            for p in (train_end, valid_end)
        ]
        date_count, *end_dates = (
            distinct_dates(df, date_col).agg(count("*"), *end_exprs).first()
        )
        if date_count < 3:
            raise ValueError(
                f"a temporal split needs at least 3 distinct dates, found {date_count}"
            )
        return cls(*end_dates)

    def label(self, date_col: str) -> Column:
        """Return the name of the split that each row's date falls in."""
        row_date = col(date_col)
        return (
            when(row_date <= safe_lit(self.train_end), TRAIN)
            .when(row_date <= safe_lit(self.valid_end), VALID)
            .when(row_date.isNotNull(), TEST)
        )


def date_blocks(df: DataFrame, date_col: str, n_blocks: int) -> list[tuple[date, date]]:
    """Divide the distinct dates evenly into `n_blocks` consecutive (first, last) date ranges."""
    block_id = expr(f"({n_blocks} * position) div n_dates")
    ranges = (
        distinct_dates(df, date_col)
        .groupBy(block_id)
        .agg(F.min(date_col), F.max(date_col))
        .collect()
    )
    if len(ranges) < n_blocks:
        raise ValueError(
            f"{n_blocks} blocks need at least {n_blocks} distinct dates, found {len(ranges)}"
        )
    return sorted((first, last) for _, first, last in ranges)
