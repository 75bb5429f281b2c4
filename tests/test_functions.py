"""Unit tests for column functions, using hand-computed expected values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tardygrade.functions.billing import (
    days_between,
    apply_threshold,
    default_label,
    classify_email_domain,
)
from tardygrade.functions.delimited import Dialect, parse
from tardygrade.functions.numeric import to_finite_double, offset_ratio

SEMICOLON_DIALECT = Dialect(";", quoting=True)


def evaluate(spark, expression, values, schema):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_default_label_starts_at_five_days_late(spark):
    days = [-2, 4, 5, None]
    assert evaluate(spark, default_label("d"), days, "d int") == [0, 0, 1, 0]
    strict_label = default_label("d", min_days=4, when_unknown=None)
    assert evaluate(spark, strict_label, days, "d int") == [0, 1, 1, None]


def test_days_between_supports_dates_and_timestamps(spark):
    dates = [(date(2021, 1, 10), date(2021, 1, 8)), (date(2021, 1, 10), None)]
    assert evaluate(spark, days_between("a", "b"), dates, "a date, b date") == [
        -2,
        None,
    ]
    start = datetime(2021, 1, 10, 23)
    end = datetime(2021, 1, 15, 1)
    times = [(start, end), (end, start)]
    assert evaluate(
        spark, days_between("a", "b"), times, "a timestamp, b timestamp"
    ) == [4, -5]


def test_classify_email_domain_uses_exact_match(spark):
    domains = ["gmail.com", "GMAIL.COM", "", None]
    expected = ["comum", "corporativo", "corporativo", "outro"]
    assert evaluate(spark, classify_email_domain("d"), domains, "d string") == expected
    assert (
        evaluate(spark, classify_email_domain("d", [""]), ["", "gmail.com"], "d string")
        == expected[:2]
    )


def test_apply_threshold_is_inclusive_and_requires_finite_score(spark):
    scores = [0.49, 0.5, math.nan, math.inf, None]
    assert evaluate(spark, apply_threshold("s"), scores, "s double") == [
        0,
        1,
        None,
        None,
        None,
    ]


def test_offset_ratio_is_null_unless_finite(spark):
    pairs = [(6.0, 2.0), (6.0, -1.0), (None, 1.0), (1e308, -0.999)]
    ratios = evaluate(spark, offset_ratio("a", "b", 1), pairs, "a double, b double")
    assert ratios == [2.0, None, None, None]


def test_to_finite_double_handles_strings_and_special_column_names(spark):
    values = ["1.5", "x", "NaN"]
    assert evaluate(spark, to_finite_double("a.b c"), values, "`a.b c` string") == [
        1.5,
        None,
        None,
    ]


def test_split_handles_quoted_and_malformed_lines(spark):
    cases = {
        "a;;b;": ["a", "", "b", ""],
        '"a;b";"say ""x""";""': ["a;b", 'say "x"', ""],
        'a"b; "c"': ['a"b', ' "c"'],
        '"open;b': None,
        '"a"b;c': None,
        'a;"': None,
    }
    assert evaluate(
        spark, SEMICOLON_DIALECT.split(col("t")), cases, "t string"
    ) == list(cases.values())


def test_split_handles_very_long_quoted_line(spark):
    line = '"' + 'ab""' * 100_000 + '";' + "x;" * 50_000
    [fields] = evaluate(spark, SEMICOLON_DIALECT.split(col("t")), [line], "t string")
    assert fields == ['ab"' * 100_000, *["x"] * 50_000, ""]


@pytest.mark.parametrize(
    "data_type, cases",
    [
        (
            "bigint",
            {"+07": 7, "-9223372036854775808": -(2**63), "9223372036854775808": None},
        ),
        ("bigint", {"1.0": None, " 1": None, "1\n": None}),
        (
            "double",
            {
                "1.": 1.0,
                "-.5e1": -5.0,
                "1,5": None,
                "1d": None,
                "inf": None,
                "e1": None,
            },
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-02": None},
        ),
    ],
)
def test_parse_casts_fields_strictly(spark, data_type, cases):
    assert evaluate(spark, parse(col("t"), data_type), cases, "t string") == list(
        cases.values()
    )
