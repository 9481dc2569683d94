"""Calendar expressions for dates and timestamps."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    date_from_unix_date,
    floor,
    month,
    sin,
    trunc,
    unix_seconds,
    weekofyear,
    year,
)


def calendar_parts(date: Column | str) -> tuple[Column, Column, Column]:
    """Return the calendar year, month and ISO week: 2021-01-01 gives 2021, 1 and 53."""
    return (
        year(date).cast("long"),
        month(date).cast("long"),
        weekofyear(date).cast("long"),
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))


def cyclic_encode(position: Column, period: int = 12) -> tuple[Column, Column]:
    """Encode a cyclic value as sine and cosine, so that December is adjacent to January."""
    angle = position * math.tau / period
    return sin(angle), cos(angle)
