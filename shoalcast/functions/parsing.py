"""Parse raw strings as dates and numbers.

Spark's casts accept more formats than the feeds allow (`1.5d`, hexadecimal floats, a date with a
time, a bare year), so strings are validated against the allowed format first. Surrounding spaces
are ignored and invalid input becomes null, regardless of the session's ANSI and time-parser settings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, lit, raise_error, when
from pyspark.sql.types import DoubleType, LongType

from shoalcast.functions.expressions import quoted

_YEAR = "(?!0000)[0-9]{4}"
_YEAR_MONTH_DAY = _YEAR + "-[0-9]{1,2}-[0-9]{1,2}"
_DAY_MONTH_YEAR = "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR

# Possessive quantifiers keep matching linear on long runs of digits.
_INTEGER = "[+-]?+[0-9]++"
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMBER = _DECIMAL + "|(?i:nan|[+-]?inf(?:inity)?)"


def parse_date(column: str) -> Column:
    """Parse a year-month-day or day/month/year string; return null if it is not a valid date."""
    column_sql = quoted(column)
    normalized_sql = f"""CASE
        WHEN {_matches_pattern_sql(column_sql, _YEAR_MONTH_DAY)} THEN {column_sql}
        WHEN {_matches_pattern_sql(column_sql, _DAY_MONTH_YEAR)}
            THEN concat_ws('-', reverse(split(trim({column_sql}), '/')))
    END"""
    return expr(f"try_cast({normalized_sql} AS DATE)")


def safe_cast(column: str, dtype: DoubleType | LongType) -> Column:
    """Cast a string column to double or long, returning null for invalid values."""
    column_sql = quoted(column)
    if isinstance(dtype, LongType):
        is_castable = _matches_pattern_sql(column_sql, _INTEGER)
    else:
        is_castable = f"{_is_plain_number_sql(column_sql)} OR {_matches_pattern_sql(column_sql, _NUMBER)}"
    return expr(
        f"try_cast(if({is_castable}, {column_sql}, NULL) AS {dtype.simpleString()})"
    )


def parse_date_strict(column: str) -> Column:
    """Parse a date exported as year-month-day; any other non-null value fails the job."""
    text = col(quoted(column))
    date = when(
        expr(_matches_pattern_sql(quoted(column), _YEAR_MONTH_DAY)),
        text.try_cast("date"),
    )
    parse_error = raise_error(concat(lit("not a date: "), text))
    return coalesce(date, when(text.isNotNull(), parse_error))


def _matches_pattern_sql(column_sql: str, pattern: str) -> str:
    return rf"{column_sql} RLIKE r'^ *+(?:{pattern}) *+\z'"


def _is_plain_number_sql(column_sql: str) -> str:
    """Build a fast-path SQL predicate that lets nearly all readings skip the regex.

    The regex costs more than the cast itself. A string that starts like a number, ends in a digit
    and is not hexadecimal cannot be in any of the extra formats that the cast accepts. Decimal
    commas are excluded because a failing cast is slow.
    """
    has_numeric_prefix = f"{column_sql} >= '-' AND {column_sql} < ':'"
    # Unlike the last character, the last byte can be read without decoding the string.
    ends_with_digit = (
        f"substr(binary({column_sql}), -1) BETWEEN binary('0') AND binary('9')"
    )
    may_be_hex = (
        f"{column_sql} BETWEEN '0X' AND '0y' OR {column_sql} BETWEEN '-0X' AND '-0y'"
    )
    has_hex_or_comma = f"{may_be_hex} OR contains({column_sql}, ',')"
    return f"({has_numeric_prefix} AND {ends_with_digit} AND NOT ({has_hex_or_comma}))"
