"""Tests for grouped aggregations, running totals and exact quantiles."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.made_up_tables import INF, NAN
from tests.support import assert_rows
from wellatlas.operators import aggregates
from wellatlas.operators.cleaning import distinct_values
from wellatlas.operators.ranking import exact_quantiles


def test_grouped_mean_skips_missing_keys_and_measures(table):
    rows = [
        ("a", 1.0),
        ("a", NAN),
        ("a", 2.0),
        ("b", None),
        (None, 9.0),
        ("c", INF),
        ("c", -INF),
    ]
    df = table("k string, x double", *rows, ("d", INF))
    means_df = aggregates.grouped_mean(df, ["k"], {"m": "x"})
    assert_rows(means_df, [("a", 1.5), ("b", None), ("c", None), ("d", INF)])


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_tie_rounding_is_independent_of_partitioning(spark, partitions):
    df = spark.range(0, 20_000, 1, partitions).selectExpr(
        "1 AS k", "0.1D + id % 2 * 0.01D AS x"
    )
    assert_rows(aggregates.grouped_mean(df, ["k"], {"m": "x"}, decimals=2), [(1, 0.1)])


def test_pivot_includes_column_for_missing_code(table):
    df = table("k int, code string, x int", (1, "A", 1), (1, "A", 4), (2, "other", 7))
    pivoted_df = aggregates.pivot_mean(
        df, ["k"], "code", {"B": "b", "A": "a"}, F.col("x")
    )
    assert pivoted_df.columns == ["k", "b", "a"]
    assert_rows(pivoted_df, [(1, None, 2.5), (2, None, None)])


def test_grouped_any_and_distinct_values(table):
    df = table("k int, flag int", (1, 0), (1, 1), (2, 0), (3, None), (None, 1))
    assert_rows(aggregates.grouped_any(df, ["k"], "flag"), [(1, 1), (2, 0)])
    assert_rows(distinct_values(df, "flag"), [(0,), (1,), (None,)])
    assert_rows(distinct_values(df, "flag", drop_null=True), [(0,), (1,)])


@pytest.mark.usefixtures("either_path")
def test_value_shares_ranks_by_count_then_value(table):
    df = table("v int", *[(n,) for n in range(50)], *[(99,)] * 30, (None,))
    # 1/80 is 1.25%, which rounds to 1.2 with half-even rounding.
    expected = [(99, 30, 37.5, 1)] + [(n, 1, 1.2, n + 2) for n in range(50)]
    assert_rows(aggregates.value_shares(df, "v"), expected)


def test_latest_per_key_returns_entire_row_including_nulls(table):
    rows = [("old", 1, 1), (None, 1, 2), ("undated", 1, None), ("only", None, None)]
    latest_df = aggregates.latest_per_key(
        table("v string, k int, t int", *rows), ["k"], ["t"]
    )
    assert_rows(latest_df, [(None, 1, 2), ("only", None, None)])


@pytest.mark.usefixtures("either_path")
def test_exact_quantiles_match_numpy(table):
    rng = Random(0)
    groups = {
        "hot": [rng.gauss(0, 100) for _ in range(300)] + [7.0] * 150,
        "ties": [float(rng.randrange(3)) for _ in range(42)],
        "single": [5.0],
        None: [1.0, 2.0, 3.0, 4.0],
    }
    rows = [(key, x) for key, values in groups.items() for x in (*values, None, NAN)]
    probabilities = {"low": 0.0, "q1": 0.25, "odd": 0.37, "median": 0.5, "high": 1.0}
    expected = [
        (k, *np.quantile(v, list(probabilities.values())).tolist())
        for k, v in groups.items()
    ]
    df = table("k string, x double", *rows)
    assert_rows(exact_quantiles(df, ["k"], "x", probabilities), expected)
