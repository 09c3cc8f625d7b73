"""Tests for column functions, using synthetic edge-case inputs."""

import re
from datetime import date, datetime, timezone
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.made_up_tables import INF, NAN
from tests.support import collect_rows
from wellatlas.frames import create_literal_df
from wellatlas.functions import dates, numeric, parsing, text

UTC = timezone.utc


@pytest.fixture
def check(spark):
    """Assert that a function maps each key of ``cases`` to its value, and null to ``null_result``."""

    def assert_cases(function, cases, data_type="string", null_result=None):
        inputs = [*cases, None]
        df = create_literal_df(spark, [(value,) for value in inputs], f"x {data_type}")
        outputs = [row[0] for row in collect_rows(df.select(function(F.col("x"))))]
        assert dict(zip(inputs, outputs)) == {**cases, None: null_result}

    return assert_cases


def test_number_parsing_requires_full_match(check):
    numbers = {
        " 2 ": 2,
        "1e3": 1000,
        ".5": 0.5,
        "15.": 15,
        "2E-1": 0.2,
        "\t-3\n": -3,
        "+4.2": 4.2,
    }
    invalid = [
        "Yes",
        "",
        "NaN",
        "1,5",
        "1d",
        "0x1p3",
        "1_0",
        ".",
        "1e",
        "１２",
        "\xa01",
        "1\u2028",
    ]
    infinite = {"inf": INF, " -Infinity": -INF, "+INF": INF, "1e999": INF}
    check(parsing.coerce_number, numbers | dict.fromkeys(invalid) | infinite)
    check(parsing.finite_number, numbers | dict.fromkeys([*invalid, *infinite]))


def test_fast_paths_match_reference_regexes_on_all_short_strings(check):
    strings = [
        "".join(chars)
        for size in range(6)
        for chars in product("01.e-xpd ]", repeat=size)
    ]
    number_pattern = re.compile(r"\s*-?(\d+\.?\d*|\.\d+)(e-?\d+)?\s*")
    check(
        parsing.coerce_number,
        {s: float(s) if number_pattern.fullmatch(s) else None for s in strings},
    )
    leading_numbers = {
        s: (match := re.match(r"\s*\d+\.?\d*", s)) and float(match[0]) for s in strings
    }
    check(parsing.leading_number, leading_numbers)
    check(
        parsing.has_leading_number,
        {s: value is not None for s, value in leading_numbers.items()},
    )


def test_coerce_integer_rejects_fractions_and_overflow(check):
    valid = {
        "4": 4,
        "4.0": 4,
        " 3": 3,
        "4e1": 40,
        "-0.0": 0,
        "250e-1": 25,
        "2147483647": 2**31 - 1,
    }
    invalid = [
        "3.5",
        "three",
        "inf",
        "2147483648",
        "1e-30",
        "1e-999999999",
        "1e999999999",
        "",
    ]
    check(parsing.coerce_integer, valid | dict.fromkeys(invalid))


def test_coerce_integer_preserves_bigint_precision(check):
    max_long = 2**63 - 1
    cases = {
        f"{max_long}": max_long,
        f"{max_long - 2}.0": max_long - 2,
        f"{max_long + 1}": None,
    }
    check(lambda x: parsing.coerce_integer(x, "bigint"), cases | {f"{2**60}.5": None})


def test_coerce_year_accepts_string_or_double(check):
    check(
        parsing.coerce_year,
        {"2016": 2016, "2016.0": 2016, "2016.7": None, "2016-2018": None},
    )
    check(parsing.coerce_year, {2016.0: 2016, 2016.5: None}, "double")


def test_coerce_timestamp_parses_strictly_as_utc(check):
    invalid = [
        "2023-02-30 08:00:00",
        "2023-05-17",
        "2023-05-17T08:30:00",
        "2023-5-17 08:30:00",
    ]
    invalid += ["2023-05-17 24:00:00", "2023-05-17 08:30:60", "0000-01-01 00:00:00"]
    valid = {"2024-02-29 08:30:00": datetime(2024, 2, 29, 8, 30, tzinfo=UTC)}
    check(parsing.coerce_timestamp, valid | dict.fromkeys(invalid))


def test_leading_number(check):
    valid = {"15.9 [15.3-16.8]": 15.9, "\xa0 20": 20, "15.": 15}
    valid |= {"1,5": 1, "1.2e1": 1.2, "1.2.3": 1.2}
    check(
        parsing.leading_number,
        valid | dict.fromkeys(["-3", "+4", ".5", "No data", "", "１２"]),
    )


def test_interval_bounds_requires_exact_format(check):
    invalid = dict.fromkeys(
        ["17[16-18]", "17 [16-18]\n", "17. [16-18]", "[16-18]", "17 [16 - 18]"]
    )
    check(lambda x: parsing.interval_bounds(x)[0], {"17.2 [16.5-18]": 16.5} | invalid)
    check(lambda x: parsing.interval_bounds(x)[1], {"17.2 [16.5-18]": 18} | invalid)


def test_yes_no_flag(check):
    valid = {" Yes ": 1, "YES\n": 1, "\xa0yes": 1, "no": 0, "No\t": 0}
    check(
        parsing.yes_no_flag,
        valid | dict.fromkeys(["y", "1", "Yes, in draft", "No data", ""]),
    )


def test_decimal_ties_round_to_even_despite_float_error(check):
    cases = {
        0.125: 0.12,
        0.375: 0.38,
        1.015: 1.02,
        0.545: 0.54,
        0.12500000000000003: 0.12,
    }
    edge_cases = {0.125001: 0.13, -0.125: -0.12, INF: INF, 1e308: 1e308}
    check(lambda x: numeric.round_half_even(x, 2), cases | edge_cases, "double")


def test_binary_rounding_uses_scaled_double(check):
    cases = {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, 0.545: 0.55, 0.575: 0.57}
    check(lambda x: numeric.round_half_even(x, 2, binary=True), cases, "double")


@pytest.mark.parametrize("binary", [False, True])
def test_rounding_normalizes_negative_zero(check, binary):
    check(
        lambda x: numeric.round_half_even(x, 2, binary=binary).cast("string"),
        {-0.001: "0.0"},
        "double",
    )


def test_non_finite_values(check):
    check(
        numeric.finite_or_null,
        {1e308: 1e308, INF: None, -INF: None, NAN: None},
        "double",
    )
    check(numeric.nan_to_null, {-1.5: -1.5, INF: INF, NAN: None}, "double")


def test_scores_do_not_overflow(check):
    max_int = 2**31 - 1
    check(numeric.scale_rating, {1: 0.2, 5: 1.0, 9: 1.8}, "int")
    check(
        lambda x: numeric.composite_index([x, x], [-x]),
        {1: 8 / 15, max_int: (3 * max_int + 5) / 15},
        "int",
    )


def test_recode_replaces_exact_matches_without_chaining(check):
    mapping = {"a": "b", "b": "c"}
    check(lambda x: text.recode(x, mapping), mapping | {"A": "A", "a ": "a "})


def test_fill_missing_and_normalize_text(check):
    check(lambda x: text.fill_missing(x, "?"), {"": "", "a": "a"}, null_result="?")
    check(text.normalize_text, {"\xa0 New  York\t\n": "new  york", " ": ""})


def test_weeks_start_on_monday_in_utc(check):
    cases = {
        datetime(2024, 1, 7, 23, 59, 59, 999999, UTC): date(2024, 1, 1),
        datetime(2024, 1, 8, tzinfo=UTC): date(2024, 1, 8),
        datetime(1969, 12, 28, 23, 59, 59, 500000, UTC): date(1969, 12, 22),
    }
    check(dates.utc_week_start, cases, "timestamp")
