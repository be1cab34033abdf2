"""Edge case tests for column expressions."""

import datetime
import math

import numpy as np
from pyspark.sql.functions import when

from panelwright.functions import labels, numbers, periods
from panelwright.functions.expressions import literal, array_per_column, sum_of
from panelwright.functions.missing import count_missing_per_row
from tests.support import table


def assert_maps(spark, schema, expression, expected):
    rows = [key if isinstance(key, tuple) else (key,) for key in expected]
    results = [
        row[0] for row in table(spark, schema, *rows).select(expression).collect()
    ]
    assert dict(zip(expected, results, strict=True)) == expected


def test_to_number_parses_only_ascii_decimals(spark):
    valid = {
        "7": 7,
        "-0.25": -0.25,
        "+3.1": 3.1,
        " 4.5 ": 4.5,
        "1.2E+02": 120,
        ".5": 0.5,
        "5.": 5,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "..",
        "NaN",
        "inf",
        "1.5f",
        "12d",
        "1,234",
        "1e",
        "0x1p3",
    ]
    invalid += [
        "\N{MINUS SIGN}1",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "1\n",
        "\t1",
        "1 2",
        "--1",
        "1.2.3",
    ]
    assert_maps(
        spark, "text string", numbers.to_number("text"), valid | dict.fromkeys(invalid)
    )
    assert_maps(
        spark,
        "text string",
        numbers.to_number("text", 0),
        valid | dict.fromkeys(invalid, 0),
    )


def test_truncate_rounds_towards_zero(spark):
    expected = {2.9: 2, -2.9: -2, -0.5: 0, 1e300: 1e300, None: None}
    assert_maps(spark, "x double", numbers.truncate("x"), expected)


def test_round_half_even_matches_numpy_near_ties(spark):
    near_ties = [(i + 0.5) / 10_000 for i in range(1200, 1300)]
    expected = {value: np.round(value, 4) for value in near_ties}
    assert_maps(spark, "x double", numbers.round_half_even("x", 4), expected)


def test_percent_returns_null_for_zero_denominator(spark):
    assert_maps(
        spark, "a int, b int", numbers.percent("a", "b"), {(1, 8): 12.5, (0, 0): None}
    )


def test_quarter_label_uses_placeholder_for_invalid_months(spark):
    expected = {
        1: "Q1",
        3.9: "Q1",
        4: "Q2",
        9: "Q3",
        12: "Q4",
        0: "Q?",
        13: "Q?",
        None: "Q?",
    }
    assert_maps(
        spark, "month double", periods.quarter_label("month"), expected | {1e30: "Q?"}
    )


def test_quarter_key_formats_double_year_as_integer(spark):
    schema = "year double, month int"
    assert_maps(
        spark, schema, periods.quarter_key("year", "month"), {(1990, 5): "1990-Q2"}
    )
    assert_maps(
        spark, schema, periods.quarter_key("year", "month", ""), {(1990, 5): "1990Q2"}
    )


def test_quarter_end_returns_null_for_invalid_input(spark):
    expected = {
        (2024, 2): datetime.date(2024, 3, 31),
        (9999, 12): datetime.date(9999, 12, 31),
    }
    expected |= dict.fromkeys(
        [(999, 1), (2_000_000_000, 1), (2005, 13), (None, 1), (2005, None)]
    )
    assert_maps(
        spark, "year int, month int", periods.quarter_end("year", "month"), expected
    )


def test_only_valid_month_keys_convert_to_quarters(spark):
    quarter = when(periods.is_month_key("key"), periods.month_key_to_quarter("key"))
    expected = {
        f"2005-{month:02d}": f"2005-Q{(month + 2) // 3}" for month in range(1, 13)
    }
    expected |= dict.fromkeys(
        ["2005M03", "2005-13", "2005-00", "2005-3", "2005-03\n", "", None]
    )
    assert_maps(spark, "key string", quarter, expected)


def test_normalize_quarter_accepts_both_formats(spark):
    expected = {
        "1990Q1": "1990-Q1",
        "1990-Q1": "1990-Q1",
        "1990-Q5": None,
        "1990": None,
    }
    assert_maps(spark, "key string", periods.normalize_quarter("key"), expected)


def test_unknown_codes_pass_through(spark):
    expected = {"770": "it's", "77": "77", "a": "a", None: None}
    assert_maps(
        spark, "code string", labels.decode("code", {"770": "it's", "A": "x"}), expected
    )
    assert_maps(spark, "code string", labels.decode("code", {}), {"A": "A"})


def test_series_key_preserves_position_of_null_codes(spark):
    expected = {("A", None): "A.", (None, "A"): ".A"}
    assert_maps(spark, "a string, b string", labels.series_key(["a", "b"]), expected)


def test_significance_stars_use_strict_thresholds(spark):
    expected = {0.009: "***", 0.01: "**", 0.05: "*", 0.1: "", None: None}
    assert_maps(spark, "p double", labels.stars("p"), expected)


def test_display_names(spark):
    expected = {"house_prices": "House Prices", "CRG": "Crg"}
    assert_maps(
        spark, "name string", labels.display_name("name", list(expected)), expected
    )


def test_nan_is_missing_but_zero_and_empty_string_are_not(spark):
    df = table(
        spark, "x double, text string", (math.nan, None), (0.0, ""), (None, "NaN")
    )
    assert [row[0] for row in df.select(count_missing_per_row(df)).collect()] == [
        2,
        0,
        1,
    ]


def test_literals_round_trip_exactly(spark):
    values = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "50%_",
        "",
        0.1 + 0.2,
        1e-320,
        -math.inf,
        -7,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_column_names_are_escaped_and_sums_do_not_overflow(spark):
    df = table(spark, "`a.b` int, `c``{d}` int", (2**31 - 1, 2**31 - 1))
    assert df.select(array_per_column("-{0}", df.columns)).first()[0] == [1 - 2**31] * 2
    assert df.select(sum_of(["`a.b`", "`a.b`"])).first()[0] == 2**32 - 2
