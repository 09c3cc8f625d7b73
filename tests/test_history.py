"""Tests for upserts and version history."""

import re
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.crashes import SimulatedCrash, crash_at_commit
from tests.made_up_tables import BASE_TIMESTAMP
from tests.support import assert_rows, get_physical_plan, collect_rows
from wellatlas.jobs.downloads import upsert_indicators
from wellatlas.jobs.intake import merge_survey_export
from wellatlas.operators.history import (
    pair_consecutive_rows,
    upsert,
    build_version_history,
)
from wellatlas.operators.skew import find_hot_keys
from wellatlas.sinks.parquet_store import ParquetStore
from wellatlas.sources.tables import read_indicators


@pytest.mark.usefixtures("either_path")
def test_version_history_matches_sequential_reference(table):
    rng = Random(0)
    rows, expected = [], []
    for key, seconds, values in [
        ("busy", 900, "aaab"),
        (None, 10**6, "ab"),
        ("steady", 900, "a"),
    ]:
        offsets = sorted(rng.sample(range(seconds), 120))
        timestamps = [BASE_TIMESTAMP + timedelta(seconds=offset) for offset in offsets]
        observations = [
            (ts, {"b": None}.get(v := rng.choice(values), v)) for ts in timestamps
        ]
        rows += [(key, *observation) for observation in observations]
        starts = [
            next(group)
            for _, group in groupby(
                observations, key=lambda observation: observation[1]
            )
        ]
        ends = [ts for ts, _ in starts[1:]] + [None]
        for version, ((start, value), end) in enumerate(zip(starts, ends), start=1):
            expected.append((key, version, value, start, end))
    rng.shuffle(rows)
    df = table("k string, seen_at timestamp, v string", *rows)
    assert_rows(build_version_history(df, ["k"], "seen_at", "v"), expected)


@pytest.mark.usefixtures("either_path")
def test_pairs_consecutive_rows_per_key(table):
    offsets_by_key = {
        "busy": sorted(Random(1).sample(range(900), 90)),
        None: [5, 9000],
        "once": [1],
    }
    rows = [
        (k, BASE_TIMESTAMP + timedelta(seconds=n), n)
        for k, offsets in offsets_by_key.items()
        for n in offsets
    ]
    pairs_df = pair_consecutive_rows(
        table("k string, at timestamp, n int", *rows[::-1]), "k", "at"
    )
    expected = [
        (k, *pair)
        for k, offsets in offsets_by_key.items()
        for pair in zip(offsets, offsets[1:])
    ]
    assert_rows(
        pairs_df.select("k", "earlier.n", F.col("later.n").alias("next")), expected
    )


@pytest.mark.usefixtures("either_path")
def test_upsert_replaces_all_matched_rows_and_keeps_unmatched(table):
    duplicates = [("hot", 1), ("kept", 2), (None, 3)] * 30
    existing_df = table("k string, v int", *duplicates, ("a", 4), ("a", 5), ("b", 5))
    incoming_df = table(
        "k string, v int", ("hot", None), (None, 7), ("a", 8), ("new", 9)
    )
    expected = [("hot", None, "updated"), (None, 7, "updated"), ("a", 8, "updated")]
    expected += [("new", 9, "inserted"), ("b", 5, "kept"), *[("kept", 2, "kept")] * 30]
    assert_rows(upsert(existing_df, incoming_df, ["k"]), expected)


@pytest.mark.usefixtures("tight_limits")
def test_large_upsert_shuffles_once_without_hash_column(spark):
    existing_df, incoming_df = (
        spark.range(n).selectExpr("string(id) AS k", "id AS v") for n in (99, 9)
    )
    plan = get_physical_plan(upsert(existing_df, incoming_df, ["k"]), "formatted")
    [exchange] = re.findall(r"\) Exchange\nInput .*", plan)
    assert "_hash" not in exchange


@pytest.mark.usefixtures("tight_limits")
def test_large_upsert_counts_only_hot_key_candidates(table, monkeypatch):
    counted_keys = []

    def record_keys(df, keys):
        counted_keys.extend(row.k for row in df.collect())
        return find_hot_keys(df, keys)

    monkeypatch.setattr("wellatlas.operators.history.find_hot_keys", record_keys)
    keys = ["hot"] * 21 + [None] * 21 + [str(i) for i in range(500)]
    upsert(table("k string", *zip(keys)), table("k string", ("hot",)), ["k"])
    assert (
        counted_keys.count("hot") == counted_keys.count(None) == 21
        and len(counted_keys) < 50
    )


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("copies", [2, 30])
def test_large_upsert_handles_hash_collisions(table, copies):
    # Spark's hash functions skip nulls, so the first two keys collide.
    schema = "a string, b string, v int"
    rows = [("x", None, 1), (None, "x", 2), (None, None, 3), ("", "", None)]
    incoming_df = table(schema, ("x", None, None), (None, None, 5), ("", None, 6))
    expected = [
        ("x", None, None, "updated"),
        (None, None, 5, "updated"),
        ("", None, 6, "inserted"),
    ]
    expected += [(None, "x", 2, "kept"), ("", "", None, "kept")] * copies
    assert_rows(
        upsert(table(schema, *rows * copies), incoming_df, ["a", "b"]), expected
    )


@pytest.mark.usefixtures("tight_limits")
def test_large_upsert_into_empty_table_avoids_shuffle(table):
    existing_df = table("k string, v bigint", ("a", 1)).filter("v < 0").checkpoint()
    merged_df = upsert(
        existing_df, table("v int, k string", (1, None), (None, ""), (3, "a")), ["k"]
    )
    assert "Exchange" not in get_physical_plan(merged_df)
    assert merged_df.dtypes == [*existing_df.dtypes, ("outcome", "string")]
    assert_rows(
        merged_df, [(None, 1, "inserted"), ("", None, "inserted"), ("a", 3, "inserted")]
    )


def test_interrupted_upsert_preserves_table_and_can_be_retried(
    spark, odd_dir, tmp_path
):
    with crash_at_commit(2), pytest.raises(SimulatedCrash):
        upsert_indicators(spark, odd_dir, str(tmp_path))
    stored_df = ParquetStore(spark, f"{tmp_path}/merged_indicators").read(
        "indicator_rows"
    )
    assert_rows(
        stored_df.drop("outcome"), collect_rows(read_indicators(spark, odd_dir))
    )

    retry_rows = collect_rows(
        upsert_indicators(spark, odd_dir, str(tmp_path)).drop("outcome")
    )
    rerun_df = upsert_indicators(spark, odd_dir, str(tmp_path))
    assert_rows(rerun_df.drop("outcome"), retry_rows)
    assert rerun_df.filter("outcome = 'inserted'").isEmpty()


def test_merge_survey_export_is_idempotent(spark, odd_dir, tmp_path):
    first_run_rows = collect_rows(merge_survey_export(spark, odd_dir, str(tmp_path)))
    assert_rows(merge_survey_export(spark, odd_dir, str(tmp_path)), first_run_rows)
    reasons_df = (
        spark.read.parquet(f"{tmp_path}/quarantine/survey_export")
        .select("reason")
        .distinct()
    )
    assert_rows(
        reasons_df, [("broken_quoting",), ("too_many_fields",), ("no_respondent_id",)]
    )
