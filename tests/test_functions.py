"""Tests for column expressions. The malformed IDs, dates and numbers are synthetic."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from fundtide.functions import formatting, months, numeric, parsing
from fundtide.sources.tables import create_small_dataframe
from tests.comparing import values


def check(spark, column_fn, cases: dict, input_type: str = "string") -> None:
    df = create_small_dataframe(
        spark, enumerate(cases), f"line_id int, given {input_type}"
    )
    results = values(df.withColumn("result", column_fn(F.col("given"))), "result")
    assert dict(zip(cases, results, strict=True)) == cases


def test_normalize_id_strips_punctuation_and_keeps_leading_zeros(spark):
    cases = {
        "00.000.000/0001-23": "00000000000123",
        " 1 / 2 ": "12",
        "12\u00a0": "12\u00a0",
        "NaN": "NaN",
    }
    check(
        spark,
        parsing.normalize_id,
        cases | dict.fromkeys(["nan", "n.an", "None", " - ", "", None]),
    )


def test_parse_number_accepts_decimal_point_or_comma(spark):
    cases = {
        "1234.56": 1234.56,
        "1.234,56": 1234.56,
        " -1,5 ": -1.5,
        "+7": 7.0,
        "1.5": 1.5,
        "1" + "0" * 308: 1e308,
    }
    invalid = ["nan", "inf", "1d", "1e3", "1,2,3", "1.2.3", ".5", "5.", "-", "1 2"]
    invalid += ["1\n", "\t1", "\u0661", "", " ", None]
    check(
        spark,
        parsing.parse_number,
        cases | dict.fromkeys([*invalid, "9" * 309, "-" + "9" * 400]),
    )


def test_parse_count_truncates_without_precision_loss(spark):
    cases = {
        "3.9": 3,
        "-3,9": -3,
        "-0.5": 0,
        "+2": 2,
        "9223372036854775807.9": 2**63 - 1,
    }
    check(
        spark,
        parsing.parse_count,
        cases | dict.fromkeys(["9223372036854775808", "1d", "1.x", "", None]),
    )


def test_parse_key_accepts_only_integers(spark):
    check(
        spark,
        parsing.parse_key,
        {"012": 12, "-3": -3} | dict.fromkeys(["1.0", "x", "", "9" * 20, None]),
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "9999-12-31": date(9999, 12, 31),
    }
    invalid = [
        "2025-02-30",
        "2025-1-2",
        "02/01/2025",
        " 2025-01-02",
        "2025-01-02\n",
        "2025-01-02T00",
        "0000-01-01",
    ]
    check(spark, parsing.parse_date, cases | dict.fromkeys([*invalid, "", None]))


def test_contains_any_is_case_insensitive_and_accent_sensitive(spark):
    cases = {
        "AÇÕES Livre": True,
        "Obrigações": True,
        "a\nAções": True,
        "Acoes": False,
        "Ac\u0327o\u0303es": False,
    }
    check(
        spark, lambda text: parsing.contains_any(text, "ações"), cases | {None: False}
    )


def test_file_month(spark):
    cases = {
        "inf_diario_fi_202512.csv": "202512",
        "inf_diario_fi_202501_v00001.zip": "202501",
    }
    check(
        spark,
        months.file_month,
        cases
        | dict.fromkeys(["inf_diario_fi_202513.csv", "x_inf_diario_fi_202501.csv"]),
    )


def test_period_end_flags_use_calendar_days(spark):
    cases = {
        date(2025, 5, 30): [False, False],
        date(2025, 6, 30): [True, True],
        date(2024, 2, 29): [True, False],
    }
    check(
        spark,
        lambda day: F.array(months.is_month_end(day), months.is_quarter_end(day)),
        cases,
        "date",
    )


def test_trailing_months_crosses_year_boundary():
    assert months.trailing_months(date(2025, 2, 28), 4) == [
        "202411",
        "202412",
        "202501",
        "202502",
    ]
    with pytest.raises(ValueError, match="at least 1"):
        months.trailing_months(date(2025, 2, 28), 0)


def test_format_decimal_omits_thousands_separator_and_exponent(spark):
    cases = {
        1234.5: "1234.50",
        1e15: "1000000000000000.00",
        1e-7: "0.00",
        -2.346: "-2.35",
        None: "",
    }
    check(spark, lambda value: formatting.format_decimal(value, 2), cases, "double")


def test_non_finite_values_become_null(spark):
    check(
        spark,
        numeric.finite,
        {-1.5: -1.5} | dict.fromkeys([math.nan, math.inf, -math.inf, None]),
        "double",
    )


def test_signed_log_round_trip(spark):
    inputs = [-2.0, 0.0, 2.0, 1e-12]
    df = create_small_dataframe(
        spark, enumerate(inputs), "line_id int, y double"
    ).withColumn("z", numeric.signed_log(F.col("y")))
    assert values(df, "z") == pytest.approx(
        [-math.log(3), 0, math.log(3), 1e-12], rel=1e-12, abs=0
    )
    restored_df = df.withColumn("y", numeric.signed_log_inverse(F.col("z")))
    assert values(restored_df, "y") == pytest.approx(inputs, rel=1e-12, abs=0)
