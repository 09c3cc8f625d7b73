"""Tests for line deduplication against a brute-force comparison with all earlier lines."""

import re
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_rows, get_physical_plan, collect_rows
from wellatlas import frames
from wellatlas.llm import line_dedup
from wellatlas.llm.line_dedup import dedup_lines


def brute_force(ordered_records, threshold_pct):
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(ordered_records):
        lines, kept_lines = (text or "").split("\n"), []
        for line in lines:
            x = frozenset(split_on_whitespace(line.lower()))
            if not x or not any(
                100 * len(x & y) >= threshold_pct * len(x | y) for y in seen
            ):
                kept_lines.append(line)
            seen.add(x)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(kept_lines),
            len(lines) - len(kept_lines),
        )
    return [results[record] for record in ordered_records]


def make_corpus(seed):
    """Shuffle clusters of near-duplicate lines, one of them large, into documents with edge-case ids."""
    rng, lines = Random(seed), ["", " ", "Same line", "same  LINE\r"] * 20
    for num_words, cluster_size in [
        (3, 30),
        (5, 40),
        (9, 40),
        (20, 400),
        (50, 40),
        (100, 40),
        (300, 20),
    ]:
        base_line = generate_text(rng, num_words, per_line=999)
        lines += [
            apply_random_edits(rng, base_line, rng.randint(0, 1 + num_words // 6))
            for _ in range(cluster_size)
        ]
    lines += [
        " ".join(rng.choices("abcdefghij", k=rng.randint(1, 9))) for _ in range(150)
    ]
    rng.shuffle(lines)
    long_line = generate_text(rng, 20_000, syllables=4, per_line=99_999)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    records = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, long_line, f"{long_line} more\n" * 2])
    ]
    return [
        *records,
        records[0],
        records[30],
        (None, texts[1]),
        (None, "nameless"),
        (3, texts[50]),
    ]


@pytest.mark.parametrize(("percent", "limits"), [(80, "spark"), (60, "tight_limits")])
def test_dedup_matches_brute_force(documents, request, percent, limits):
    request.getfixturevalue(limits)
    docs = with_conflicting_columns(documents(make_corpus(percent)))
    ordered_df = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text")).select(
        "doc_id", "text"
    )
    result = dedup_lines(docs, percent / 100)
    assert result.columns == [*docs.columns, "n_removed_lines"]
    expected = brute_force(collect_rows(ordered_df), percent)
    assert_rows(result.select("doc_id", "text", "n_removed_lines"), expected)


def test_threshold_is_inclusive_removed_lines_still_match_and_plan_has_no_udfs(
    documents, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        line_dedup,
        "stage",
        lambda df: plans.append(get_physical_plan(df)) or frames.stage(df),
    )
    result = dedup_lines(
        documents([(1, "a b c d\nw x y"), (2, "a b c d e\nb c d e\n\nw x y z")])
    )
    assert_rows(
        result.select("doc_id", "text"), [(1, "a b c d\nw x y"), (2, "\nw x y z")]
    )
    assert not any(
        keyword in plan
        for plan in [*plans, get_physical_plan(result)]
        for keyword in ("Python", "Arrow")
    )
    assert not re.search(
        r"ubquery.* AS levels", plans[0]
    ), "the counters are copied into every row"
    assert (
        get_physical_plan(result.filter("text != ''")).count("split(") == 1
    ), "a later filter splits again"


@pytest.fixture
def joined_rows(documents, monkeypatch):
    """Return a function that checks dedup against brute force and counts the token joins' output rows."""
    join_dfs = []
    original_matches = line_dedup._matches
    monkeypatch.setattr(
        line_dedup,
        "_matches",
        lambda *args: join_dfs.append(original_matches(*args)) or join_dfs[-1],
    )

    def count_joined_rows(lines):
        result = dedup_lines(documents(enumerate(lines)))
        expected = brute_force([*enumerate(lines)], 80)
        assert_rows(result.select("doc_id", "text", "n_removed_lines"), expected)
        return sum(join_df.count() for join_df in join_dfs)

    return count_joined_rows


def test_unrelated_long_lines_produce_few_candidate_pairs(joined_rows):
    rng = Random(1)
    vocab = [f"w{i}" for i in range(3000)]
    lines = [" ".join(rng.sample(vocab, rng.randint(100, 300))) for _ in range(300)]
    assert joined_rows(lines) < len(lines)


def test_large_near_duplicate_cluster_avoids_all_pairs_join(joined_rows):
    rng = Random(2)
    vocab = [f"w{i}" for i in range(100)]
    lines = [" ".join(rng.sample(vocab, rng.randint(80, 99))) for _ in range(1500)]
    assert joined_rows([" ".join(vocab), *lines]) < len(lines)


def test_lines_at_threshold_match_across_parity_widths(documents):
    lines = [
        " ".join(f"w{size}-{num_missing}-{i}" for i in range(length))
        for size in (60, 65, 75, 80, 155, 160, 195, 200, 600)
        for num_missing in (size // 5, size // 5 + 1)
        for length in (size, size - num_missing)
    ]
    result = dedup_lines(documents(enumerate(lines))).filter("n_removed_lines > 0")
    assert_rows(
        result.select("doc_id"), [(doc_id,) for doc_id in range(1, len(lines), 4)]
    )


def test_token_self_join_reuses_shuffle_exchange(
    documents, monkeypatch, request, spark
):
    staged_dfs = []
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    monkeypatch.setattr(
        line_dedup, "stage", lambda df: staged_dfs.append(df) or frames.stage(df)
    )
    line_dedup.find_duplicate_lines(documents(make_corpus(1)))
    pairs_df = next(
        df for df in staged_dfs if df.columns == ["a", "b", "later", "distance"]
    )
    assert pairs_df.collect()
    assert re.search(
        r"ReusedExchange.* hashpartitioning\(key#", get_physical_plan(pairs_df)
    )


def test_scans_input_once_and_leaves_no_cached_rdds(documents, spark):
    sc = spark.sparkContext
    rows_read = sc.accumulator(0)
    cached_before = set(sc._jsc.getPersistentRDDs())

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    docs = documents([(1, "a b c\nd e"), (2, "f g\na b c"), (3, None)])
    duplicates_df = line_dedup.find_duplicate_lines(
        docs.mapInArrow(count_rows, docs.schema)
    )
    assert_rows(duplicates_df.select("doc_order", "line_no"), [(2, 1)])
    assert rows_read.value == 3
    assert set(sc._jsc.getPersistentRDDs()) <= cached_before


def test_line_near_size_bucket_boundary_is_only_partly_indexed_in_next_bucket(table):
    lines_df = table(
        "size int, prefix array<long>", *((n, [*range(n // 5 + 1)]) for n in (26, 32))
    )
    postings_df = line_dedup._postings_by_size_bucket(lines_df, Fraction(4, 5))
    assert_rows(
        postings_df.groupBy("size", "octave").count(),
        [(26, 4, 6), (26, 5, 1), (32, 5, 7)],
    )


@pytest.mark.parametrize("percent", [80, 30])
def test_lines_at_threshold_match_across_size_buckets(documents, percent):
    lines = []
    for size in (4, 5, 8, 10, 16, 20, 32, 35, 64, 70, 128, 150):
        for num_extra in (0, 1, 3):
            min_overlap = -(-percent * (size + num_extra) // 100)
            for overlap in (min_overlap, min_overlap - 1):
                words = [
                    f"w{size}-{num_extra}-{overlap}-{i}"
                    for i in range(size + num_extra)
                ]
                lines += [
                    " ".join(words[:size]),
                    " ".join(words[:overlap] + words[size:]),
                ]
    result = dedup_lines(documents(enumerate(lines)), percent / 100)
    expected = brute_force([*enumerate(lines)], percent)
    assert_rows(result.select("doc_id", "text", "n_removed_lines"), expected)


def test_handles_empty_input(documents):
    assert dedup_lines(documents([])).isEmpty()
