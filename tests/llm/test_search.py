"""Tests for tiled top-k vector search against brute-force scoring of all pairs."""

import math
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up_corpus import with_conflicting_columns
from tests.support import assert_rows
from wellatlas.llm import queries, sql
from wellatlas.llm.search import quantize, top_k

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force(query_rows, candidates, k):
    for query_id, query in query_rows:
        neg_scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in candidates
            if i != query_id
        ]
        for rank, (neg_score, candidate_id) in enumerate(sorted(neg_scores)[:k], 1):
            yield query_id, rank, candidate_id, -neg_score


@pytest.mark.parametrize("tile_components", [100, 1 << 21])
def test_handles_ties_duplicates_and_mismatched_dimensions(table, tile_components):
    rng = Random(1)
    rows = [
        (i, rng.choices(range(-2, 3), k=4) if i % 3 else [2, 2, 1, 0])
        for i in range(-20, 130)
    ]
    rows += [(200, []), (201, [5]), (202, [1, 1, 1, 1, 9]), rows[7], (8, [2, 2, 2, 2])]
    query_rows = rows[::4] + rows[-5:]
    invalid_rows = [(None, [9, 9, 9, 9]), (300, None)]
    input_dfs = (
        with_conflicting_columns(table(VECTORS_SCHEMA, *valid_rows, *invalid_rows))
        for valid_rows in (query_rows, rows)
    )
    assert_rows(
        top_k(*input_dfs, 5, tile_components, fan_in=2),
        brute_force(query_rows, rows, 5),
    )


def test_scores_beyond_double_precision_stay_exact(table):
    rows = [
        (0, [2**30, 1]),
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**62, 0]),
        (4, [-(2**62), 0]),
    ]
    result = top_k(table(VECTORS_SCHEMA, rows[0]), table(VECTORS_SCHEMA, *rows))
    expected = [(3, 2**63 - 1), (2, 2**60 + 2), (1, 2**60 + 1), (4, -(2**63))]
    assert_rows(result, [(0, rank, *entry) for rank, entry in enumerate(expected, 1)])


def test_quantize_rounds_down_and_drops_invalid_embeddings(table):
    invalid_embeddings = [None, [0.5, None], [math.nan], [math.inf], [-math.inf]]
    embeddings_df = table(
        "vec_id long, embedding array<float>",
        *enumerate([[0.5, -0.0001, 0.0009], *invalid_embeddings]),
    )
    assert_rows(quantize(embeddings_df), [(0, [512, -1, 0])])


def test_nearest_vectors_match_brute_force_and_sql(spark, sample_dir, sample_by_sql):
    rows = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    vectors = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in rows
    ]
    query_rows = [vector for vector in vectors if vector[0] % 100 == 0]
    result = queries.nearest_vectors(spark, sample_dir).toArrow()
    assert_rows(result, brute_force(query_rows, vectors, 10))
    assert_rows(result, sample_by_sql(sql.NEAREST_VECTORS_SQL))


def test_empty_input_or_self_match_returns_no_rows(table):
    empty_df = table(VECTORS_SCHEMA)
    single_df = table(VECTORS_SCHEMA, (1, [1]))
    assert all(
        top_k(*input_dfs).isEmpty()
        for input_dfs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )
