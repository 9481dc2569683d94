"""Tests for column expressions against hand-computed cases. All malformed inputs are synthetic."""

from __future__ import annotations

import math
import re
from datetime import UTC, date, datetime
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, inline, lit
from pyspark.sql.types import DoubleType, LongType

from shoalcast.functions import json_objects
from shoalcast.functions.curves import early_stopping
from shoalcast.functions.dates import calendar_parts, utc_date
from shoalcast.functions.expressions import safe_lit
from shoalcast.functions.metrics import TEST_METRICS, ks_p_value, regression_metrics
from shoalcast.functions.parsing import parse_date, safe_cast, parse_date_strict
from shoalcast.functions.values import clamp, sentinel_to_null, round_for_comparison
from tests.compare import assert_same_rows
from tests.frames import INF, NAN, frame

INPUT_COLUMN = "x"


def assert_expression_results(spark, dtype: str, expression, cases) -> None:
    """Assert that an expression over column x satisfies each (input, expected) pair."""
    inputs = frame(
        spark, f"case int, x {dtype}", [(n, x) for n, (x, _) in enumerate(cases)]
    )
    assert_same_rows(
        inputs.select("case", expression), [(n, y) for n, (_, y) in enumerate(cases)]
    )


def test_parse_date_accepts_only_iso_and_day_first_formats(spark):
    valid = [
        "2021-03-07",
        "2021-3-7",
        "07/03/2021",
        "7/3/2021",
        "  2021-03-07 ",
        " 7/03/2021",
    ]
    invalid = [
        "31/02/2021",
        "20210307",
        "2021-03-07 10:00:00",
        "07/03/21",
        "2021",
        "2021-03",
    ]
    invalid += [
        "",
        None,
        "2021-03-07\n",
        "\t2021-03-07",
        "0000-01-01",
        "1/1/0000",
        "+2021-3-7",
    ]
    cases = [(text, date(2021, 3, 7)) for text in valid] + [(t, None) for t in invalid]
    cases += [
        ("1/1/0001", date(1, 1, 1)),
        ("1582-10-10", date(1582, 10, 10)),
        ("29/2/1900", None),
    ]
    assert_expression_results(spark, "string", parse_date(INPUT_COLUMN), cases)


def test_safe_cast_to_double_accepts_only_decimals_nan_and_infinity(spark):
    cases = [
        ("1e2", 100.0),
        (" -1.5 ", -1.5),
        ("+.5", 0.5),
        ("2.", 2.0),
        ("1e999", INF),
    ]
    cases += [("nAn", NAN), (" inf ", INF), ("-Infinity", -INF), ("+INF", INF)]
    invalid = [
        "1,5",
        "",
        " ",
        ".",
        "1.5d",
        "1f",
        "0x1p3",
        "1_000",
        "-NaN",
        "1\n",
        "\t1",
        "1e",
    ]
    cases += [(text, None) for text in [*invalid, "١", "9" * 50_000 + "x", None]]
    assert_expression_results(
        spark, "string", safe_cast(INPUT_COLUMN, DoubleType()), cases
    )


def test_safe_cast_to_double_matches_regex_for_all_short_strings(spark):
    pattern = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)? *")
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("0-.exp d\t", repeat=size)
    ]
    cases = [(text, float(text) if pattern.fullmatch(text) else None) for text in texts]
    assert_expression_results(
        spark, "string", safe_cast(INPUT_COLUMN, DoubleType()), cases
    )


def test_safe_cast_to_double_rejects_hex_and_non_ascii_suffixes(spark):
    cases = [
        (text, None)
        for text in ["0X1P3", "-0X1p3", "-0x1p3", "+0x1p3", "1x3", "1°", "1١"]
    ]
    cases += [("0e3", 0.0), ("-0.5", -0.5), ("10", 10.0)]
    assert_expression_results(
        spark, "string", safe_cast(INPUT_COLUMN, DoubleType()), cases
    )


def test_safe_cast_to_long_rejects_non_integers_and_overflow(spark):
    cases = [("3", 3), (" +3 ", 3), ("-03", -3), (str(2**63 - 1), 2**63 - 1)]
    cases += [
        (text, None) for text in ["3.0", "1e2", "Z3", "3L", "3\n", str(2**63), ""]
    ]
    assert_expression_results(
        spark, "string", safe_cast(INPUT_COLUMN, LongType()), cases
    )


@pytest.mark.parametrize("text", ["07/03/2021", "2021-02-31", "2021", ""])
def test_parse_date_strict_raises_on_invalid_input(spark, setting, text):
    setting("spark.sql.ansi.enabled", False)
    with pytest.raises(SparkRuntimeException, match="not a date"):
        frame(spark, "x string", [(text,)]).select(
            parse_date_strict(INPUT_COLUMN)
        ).collect()


def test_sentinel_to_null_replaces_only_values_strictly_below_threshold(spark):
    cases = [(-999.0, None), (-INF, None), (-50.0, -50.0), (NAN, NAN), (None, None)]
    assert_expression_results(
        spark, "double", sentinel_to_null(col(INPUT_COLUMN), -50), cases
    )


def test_clamp_preserves_null_and_nan(spark):
    cases = [
        (5.0, 10.0),
        (20.0, 20.0),
        (35.0, 30.0),
        (INF, 30.0),
        (NAN, NAN),
        (None, None),
    ]
    assert_expression_results(spark, "double", clamp(col(INPUT_COLUMN), 10, 30), cases)


def test_round_for_comparison_matches_builtin_round(spark):
    values = [
        0.1 + 0.2,
        -1 / 3,
        2 / 3,
        1e-10,
        -2.4e-16,
        8.9e6 + 1 / 7,
        1e300,
        INF,
        NAN,
        None,
    ]
    df = frame(spark, "x double", [(value,) for value in values])
    assert (
        df.filter(
            ~round_for_comparison(INPUT_COLUMN).eqNullSafe(F.round(INPUT_COLUMN, 9))
        ).collect()
        == []
    )


def test_calendar_parts_uses_calendar_year_and_iso_week(spark):
    cases = [(date(2021, 1, 1), [2021, 1, 53]), (date(2019, 12, 30), [2019, 12, 1])]
    assert_expression_results(
        spark, "date", array(*calendar_parts(INPUT_COLUMN)), cases
    )


def test_utc_date_ignores_session_time_zone(spark, setting):
    setting("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamps = [
        datetime(2021, 3, 7, 23, 59, 0, 0, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    assert_expression_results(
        spark,
        "timestamp",
        utc_date(INPUT_COLUMN),
        [(ts, ts.date()) for ts in timestamps],
    )


@pytest.mark.parametrize("day", [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)])
def test_safe_lit_supports_full_date_range(spark, day):
    assert_same_rows(spark.range(1).select(safe_lit(day)), [(day,)])


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(1, 1), (2, 2), (3, 4), (None, 1), (1, NAN)],
            (0.577350, 0.333333, 0.5, 11.504204),
        ),
        ([(0.1, 0.1)] * 3, (0, 0, 1, 0)),
        ([(1, 2), (1, 1)], (math.sqrt(0.5), 0.5, 0, (math.e**2 - math.e) / 2)),
        ([(None, 1)], (None, None, None, None)),
    ],
)
def test_regression_metrics(spark, pairs, expected):
    metrics = regression_metrics("y", "p")
    result = frame(spark, "y double, p double", pairs).agg(
        *[metrics[n] for n in TEST_METRICS]
    )
    assert tuple(result.first()) == pytest.approx(expected, abs=1e-6)


def test_ks_p_value_is_one_for_identical_and_small_for_disjoint_samples(spark):
    cases = [(0.0, 1.0), (1.0, 2 * math.exp(-4) - 2 * math.exp(-16)), (None, None)]
    assert_expression_results(
        spark, "double", ks_p_value(col(INPUT_COLUMN), lit(4), lit(4)), cases
    )


def test_ks_p_value_does_not_overflow_with_large_sample_sizes(spark):
    assert_expression_results(
        spark,
        "double",
        ks_p_value(col(INPUT_COLUMN), lit(10**12), lit(10**12)),
        [(0.1, 0.0)],
    )


def test_early_stopping(spark):
    cases = [
        ([5, 4, 4.5, 4.2, 3], (2, 4.0, 4, True)),
        ([5, 4, 4.5, 3], (4, 3.0, 4, False)),
        ([2, 2, 2], (1, 2.0, 3, True)),
        ([NAN, INF, None], (2, INF, 3, False)),
        ([None, NAN, 1], (None, None, 2, True)),
        ([], (None, None, 0, False)),
        (None, (None, None, 0, False)),
    ]
    curves = frame(
        spark, "case int, x array<double>", [(n, c) for n, (c, _) in enumerate(cases)]
    )
    result = curves.select(
        "case", early_stopping(INPUT_COLUMN, patience=2).alias("stop")
    )
    assert_same_rows(
        result.select("case", "stop.*"), [(n, *s) for n, (_, s) in enumerate(cases)]
    )


def test_parse_json_members_preserves_value_types(spark):
    text = r"""{"n": 1, "n": -2.5e1, "text": "1", "sñ\"": "a\\", "yes": true, "word": "true",
        "none": null, "list": [1, "]", {"k": 1, "k": 2}], "fake": "[1]", "huge": 1e999, "": {}}"""
    members = frame(spark, "x string", [(text,)]).select(
        inline(json_objects.parse_json_members(INPUT_COLUMN))
    )
    accessors = ["as_number", "as_string", "as_boolean", "as_list_length"]
    assert_same_rows(
        members.select(
            "name", *[getattr(json_objects, name)(col("value")) for name in accessors]
        ),
        [
            ("n", -25.0, None, None, None),
            ("text", None, "1", None, None),
            ('sñ"', None, "a\\", None, None),
            ("yes", None, None, True, None),
            ("word", None, "true", None, None),
            ("none", None, None, None, None),
            ("list", None, None, None, 3),
            ("fake", None, "[1]", None, None),
            ("huge", INF, None, None, None),
            ("", None, None, None, None),
        ],
    )


def test_parse_json_members_returns_null_unless_input_is_single_valid_object(spark):
    # Synthetic documents, deliberately invalid for this test.
    invalid = [
        '{"a": 1',
        '{"a": "1}',
        '{"a": 1} x',
        '{"a": 1}{"b": 2}',
        '{"a": 1},{"b": 2}',
    ]
    invalid += [
        '{"a": 1}]',
        '{"a": 1}}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
    ]
    invalid += [
        '[{"a": 1}]',
        '"a"',
        "null",
        "",
        None,
        "{a: 1}",
        '{"a": "\t"}',
        r'{"a": "\x"}',
    ]
    cases = [(text, None) for text in invalid] + [(" {\n} ", 0)]
    assert_expression_results(
        spark,
        "string",
        array_size(json_objects.parse_json_members(INPUT_COLUMN)),
        cases,
    )
