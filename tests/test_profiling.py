"""Test the profiling operators on tables other than the survey."""

import pytest

from tests.made_up_tables import INF, NAN
from tests.support import assert_rows
from wellatlas.operators import profiling


@pytest.fixture
def mixed(table):
    rows = [(1, 0.0, "a", True), (1, -0.0, "a", True), (-2, -INF, "", None)]
    rows += [(None, NAN, None, False), (None, None, None, False)]
    return table(
        "`id.no` int, real double, `free text` string, row_count boolean", *rows
    )


def test_shape_and_types(mixed):
    assert_rows(profiling.table_shape(mixed), [(5, 4)])
    types = [("id.no", 1, "int", True), ("real", 2, "double", True)]
    types += [("free text", 3, "string", False), ("row_count", 4, "boolean", False)]
    assert_rows(profiling.column_types(mixed), types)


def test_counts_per_column(mixed):
    assert_rows(profiling.null_counts(mixed), zip(mixed.columns, [2, 2, 2, 1]))
    assert_rows(profiling.distinct_counts(mixed), zip(mixed.columns, [2, 2, 2, 2]))
    assert_rows(profiling.infinite_counts(mixed), [("id.no", 0), ("real", 1)])
    assert_rows(profiling.negative_counts(mixed), [("id.no", 1), ("real", 1)])
    assert_rows(profiling.negative_counts(mixed.select("row_count")), [])


def test_duplicate_count_normalizes_missing_values_and_signed_zeros(mixed):
    assert_rows(profiling.duplicate_count(mixed), [(5, 3, 2)])


def test_describe_numeric_returns_null_for_undefined_statistics(table):
    df = table(
        "plain int, one double, none double, high double, opposed double",
        (1, 7.0, NAN, 1.0, INF),
        (2, None, None, 2.0, -INF),
        (3, None, None, INF, None),
        (4, None, None, None, None),
    )
    expected = [
        ("plain", 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0),
        ("one", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
        ("none", 0, *[None] * 7),
        ("high", 3, INF, None, 1.0, 1.5, 2.0, INF, INF),
        ("opposed", 2, None, None, -INF, None, None, None, INF),
    ]
    assert_rows(profiling.describe_numeric(df, df.columns), expected)


def test_describe_categorical_breaks_mode_ties_by_code_point(table):
    df = table("a string, b string", ("🙂", None), ("～", None))
    expected = [("a", 2, 2, "～", 1), ("b", 0, 0, None, None)]
    assert_rows(profiling.describe_categorical(df, df.columns), expected)


def test_single_nonconforming_value_widens_inferred_type(table):
    df = table("a string, b string, c string", ("1", "1", "1"), (" -2", "4.0", "x"))
    types = profiling.infer_types(df).select("column_name", "inferred_type")
    assert_rows(types, [("a", "bigint"), ("b", "double"), ("c", "string")])
