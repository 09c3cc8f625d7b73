"""Tests for lookup joins, covering the code paths for small inputs and for large, skewed inputs."""

import re

import pytest

from tests.support import assert_rows, get_physical_plan
from wellatlas.operators import joins, skew
from wellatlas.session import BROADCAST_BYTES_KEY

SKEWED_FACTS = (
    [(n, "hot") for n in range(60)]
    + [(n, None) for n in range(30)]
    + [(1, "a"), (2, "b")]
)
LABELS = {"hot": 1, "a": 2, None: 3, "unused": 4}


@pytest.mark.usefixtures("either_path")
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_matches_standard_join(table, nulls_match):
    facts_df = table("id int, k string", *SKEWED_FACTS)
    lookup_df = table("k string, v int", *LABELS.items())
    joined_rows = [
        (n, k, LABELS.get(k) if k or nulls_match else None) for n, k in SKEWED_FACTS
    ]
    expected = {
        "left": joined_rows,
        "inner": [row for row in joined_rows if row[2]],
        "left_anti": [row[:2] for row in joined_rows if not row[2]],
    }
    for how, rows in expected.items():
        assert_rows(
            joins.lookup_join(facts_df, lookup_df, ["k"], how, nulls_match), rows
        )


@pytest.mark.usefixtures("tight_limits")
def test_large_lookup_is_salted_only_for_hot_keys(spark, table):
    spark.conf.set(BROADCAST_BYTES_KEY, "100")
    lookup_df = table("k string, v int", *LABELS.items())
    uniform_plan = get_physical_plan(
        joins.enrich_left(
            table("id int, k string", *SKEWED_FACTS[-2:]), lookup_df, ["k"]
        )
    )
    assert "Broadcast" not in uniform_plan and "_salt" not in uniform_plan
    skewed_plan = get_physical_plan(
        joins.enrich_left(table("id int, k string", *SKEWED_FACTS), lookup_df, ["k"])
    )
    assert re.search("BroadcastHashJoin .*_hot_hash", skewed_plan)
    assert re.search("SortMergeJoin .*_salt", skewed_plan)


@pytest.mark.usefixtures("tight_limits")
def test_splits_any_number_of_hot_keys_across_tasks(spark):
    facts_df = (
        spark.range(0, 1500 * 41, 1, 6)
        .selectExpr("id % 1500 AS k")
        .union(spark.range(-5, 0))
    )
    task_counts_df = skew.find_hot_keys(facts_df, ["k"]).with_tasks(facts_df.distinct())
    assert_rows(
        task_counts_df.groupBy(skew.TASK_COUNT_COLUMN).count(), [(3, 1500), (1, 5)]
    )
    joined_df = joins.lookup_join(
        facts_df, spark.range(-5, 1500).selectExpr("id AS k", "id AS v"), ["k"]
    )
    assert_rows(
        joined_df.selectExpr("count(*)", "count_if(k = v)"), [(1500 * 41 + 5,) * 2]
    )


def test_attach_region_and_unmapped_keys(table):
    lookup_df = table("country string, region string", ("FRA", "Europe"), ("LOS", None))
    df = table("iso string", ("FRA",), ("fra",), ("fra",), ("LOS",), (None,))
    expected = [
        ("FRA", "Europe"),
        ("fra", None),
        ("fra", None),
        ("LOS", None),
        (None, None),
    ]
    assert_rows(joins.attach_region(df, lookup_df, on="iso"), expected)
    assert_rows(joins.unmapped_keys(df, lookup_df, on="iso"), [("fra",), ("LOS",)])


def test_join_left_chain_keeps_only_base_keys(table):
    right_dfs = [
        table("k int, a int", (1, 10), (3, 30)),
        table("k int, b int", (2, 20)),
    ]
    joined_df = joins.join_left_chain(table("k int", (1,), (2,)), right_dfs, ["k"])
    assert_rows(joined_df, [(1, 10, None), (2, None, 20)])


@pytest.mark.usefixtures("either_path")
def test_as_of_join_never_matches_future_rows(table):
    series_df = table(
        "k string, year int, v int", ("a", 2000, 1), ("a", 2005, None), ("a", 2009, 3)
    )
    expected = [
        ("a", 1999, None),
        ("a", 2000, 1),
        *[("a", 2004, 1)] * 2,
        ("a", 2006, None),
    ]
    expected += [
        ("a", 2030, 3),
        ("a", None, None),
        ("b", 2004, None),
        (None, 2004, None),
    ]
    facts_df = table("k string, year int", *(row[:2] for row in expected))
    assert_rows(joins.as_of_join(facts_df, series_df, ["k"], "year"), expected)
