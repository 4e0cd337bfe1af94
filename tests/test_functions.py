"""Tests for column expressions on synthetic malformed and edge-case input."""

import csv
import itertools

from pyspark.sql import functions as F

from cohortline.functions.body import body_mass_index, bmi_status
from cohortline.functions.cells import parse_household_id, parse_integer, parse_double
from cohortline.functions.draws import random_fraction
from cohortline.functions.fields import field_text, split_fields
from cohortline.operators.columns import conform_schema
from cohortline.operators.frames import create_local_frame
from tests.comparison import assert_rows_equal


def assert_parses_to(spark, expression, expected):
    df = create_local_frame(spark, [(cell,) for cell in expected], "cell string")
    assert dict(df.select("cell", expression).collect()) == expected


def test_parse_double_accepts_only_finite_ascii_numbers(spark):
    valid = {
        " 1 ": 1.0,
        "01": 1.0,
        "1.": 1.0,
        "-.5": -0.5,
        "+2E-1": 0.2,
        "\t3\r\n": 3.0,
        "\v4\f": 4.0,
    }
    invalid = [
        "",
        " ",
        ".",
        "x",
        "nan",
        "inf",
        "Infinity",
        "3d",
        "3f",
        "0x10",
        "1,0",
        "1e",
        "1e999",
    ]
    invalid += ["/", ":", "１", "\xa01", "\x011"]
    assert_parses_to(
        spark, parse_double("cell"), valid | dict.fromkeys([*invalid, None])
    )


def test_parse_double_accepts_decimal_comma_when_enabled(spark):
    assert_parses_to(
        spark,
        parse_double("cell", decimal_comma=True),
        {"61,5": 61.5, " 61.5 ": 61.5, "1.2,5": None, ",": None},
    )


def test_parse_integer_rejects_fractions_and_overflow(spark):
    int_cases = {
        "0": 0,
        "9": 9,
        "1.0": 1,
        "1e2": 100,
        " -7 ": -7,
        "1.5": None,
        "2147483648": None,
        "1e999": None,
    }
    assert_parses_to(spark, parse_integer("cell"), int_cases)
    bigint_cases = {
        "9007199254740993": 2**53 + 1,
        f"{2**63 - 1}.0": 2**63 - 1,
        str(2**63): None,
        f"{2**60}.5": None,
    }
    assert_parses_to(
        spark,
        parse_integer("cell", "bigint"),
        bigint_cases | {"1e999999999": None, " 3\t": 3},
    )


def test_parse_household_id_strips_padding_and_rejects_invalid_ids(spark):
    invalid = ["s/n", "   ", "+12", "12.0", "1 2", "9" * 20]
    assert_parses_to(
        spark,
        parse_household_id("cell"),
        {"   0034068": 34068, "0" * 30 + "5\t": 5} | dict.fromkeys(invalid),
    )


def test_split_fields_matches_stdlib_csv_reader_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('a;,"', repeat=length)
    ]
    for separator in ";,":
        expected = {
            line: [
                field or None for field in next(csv.reader([line], delimiter=separator))
            ]
            for line in lines
        }
        assert_parses_to(
            spark,
            F.transform(split_fields(F.col("cell"), F.lit(separator)), field_text),
            expected,
        )


def test_long_quoted_field_is_not_truncated(spark):
    text = 'say "a", ' * 100_000
    line = '1,"' + text.replace('"', '""') + '",2'
    assert_parses_to(
        spark,
        F.transform(split_fields(F.col("cell"), F.lit(",")), field_text),
        {line: ["1", text, "2"]},
    )


def test_body_mass_index_boundary_values(spark):
    expected = [
        (40.0, 200.0, 10.0, "valid"),
        (280.0, 200.0, 70.0, "valid"),
        (39.9, 200.0, None, "out_of_range"),
        (999.9, 160.0, None, "out_of_range"),
        (60.0, 0.0, None, "out_of_range"),
        (0.0, 160.0, None, "out_of_range"),
        (0.0, 0.0, None, "missing"),
        (60.0, None, None, "missing"),
    ]
    df = create_local_frame(
        spark, [row[:2] for row in expected], "kg double, cm double"
    )
    assert_rows_equal(df.select("*", body_mass_index(*df), bmi_status(*df)), expected)


def test_conform_schema_adds_missing_columns_and_converts_nan_to_null(spark):
    df = create_local_frame(
        spark, [("7", float("nan"), " kept ")], "a string, b double, other string"
    )
    assert_rows_equal(
        conform_schema(df, {"a": "int", "b": "double", "c": "int"}),
        [(7, None, " kept ", None)],
    )


def test_random_fraction_is_uniform_and_independent_across_salts(spark):
    first, second = (random_fraction(F.col("id"), 1, salt) for salt in "ab")
    agg_exprs = [
        F.min(first),
        F.max(first),
        F.avg(first),
        F.corr(first, second),
        F.corr(first, "id"),
    ]
    low, high, mean, *correlations = spark.range(100_000).agg(*agg_exprs).first()
    assert 0 <= low < 0.001 and 0.999 < high < 1 and abs(mean - 0.5) < 0.005
    assert max(map(abs, correlations)) < 0.015
