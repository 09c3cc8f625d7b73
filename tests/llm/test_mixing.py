"""Tests for hierarchical token budget allocation and document sampling."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up_corpus import (
    DOCUMENTS_SCHEMA,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_rows, collect_rows
from wellatlas.llm.mixing import allocate_leaf_budgets, sample_mixture


def make_levels(languages=None, sources=None):
    return [(F.col("lang"), languages or {}), (F.col("source"), sources or {})]


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        pytest.param(80, [10, 10, 20, 40], id="no shortage"),
        pytest.param(400, [10, 90, 100, 200], id="a sibling source covers it"),
        pytest.param(800, [10, 100, 290, 400], id="then a sibling language"),
        pytest.param(2000, [10, 100, 300, 1590], id="then another domain"),
        pytest.param(9000, [10, 100, 300, 5000], id="all exhausted"),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(table, total, expected):
    leaves = [
        ["web", "en", "a"],
        ["web", "en", "b"],
        ["web", None, "a"],
        ["books", "en", "c"],
    ]
    rows = [*zip(leaves, [10, 100, 300, 5000]), (["web", "xx", "a"], 999)]
    supply_df = table("leaf array<string>, supply long", *rows)
    budgets_df = allocate_leaf_budgets(
        supply_df, [{"web": 2, "books": 2}, {"xx": 0}, {}], total, max_epochs=1
    )
    result = {tuple(leaf): budget for leaf, _, budget in collect_rows(budgets_df)}
    assert result == dict(zip(map(tuple, leaves), expected))


@pytest.mark.usefixtures("either_path")
def test_each_leaf_samples_epochs_in_order_until_budget_is_reached(table):
    rng = Random(1)
    sources = ["hot"] * 900 + ["small"] * 60 + ["tiny"] * 3
    rows = [
        (i, "w " * rng.randint(1, 20), "en", source, 0)
        for i, source in enumerate(sources)
    ]
    docs = table(DOCUMENTS_SCHEMA, *rows)
    token_counts = [len(split_on_whitespace(row[1])) for row in rows]
    tiny_budget = 3 * sum(token_counts[-3:])
    budgets = {"hot": 3000, "small": 1000, "tiny": tiny_budget}

    expected = []
    for epoch in range(3):
        sort_key = F.xxhash64(
            F.lit(5), F.lit(epoch).cast("long"), F.xxhash64("doc_id", "text")
        )
        for doc_id, source in collect_rows(
            docs.orderBy(sort_key).select("doc_id", "source")
        ):
            if budgets[source] > 0:
                budgets[source] -= token_counts[doc_id]
                expected.append((doc_id, epoch, token_counts[doc_id]))
    mixed_df = sample_mixture(
        docs.repartition(5),
        make_levels(sources={"hot": 3}),
        4000 + tiny_budget,
        max_epochs=3,
        seed=5,
    )
    assert_rows(mixed_df.select("doc_id", "epoch", "n_tokens"), expected)


def test_handles_edge_case_rows(table):
    rows = [(None, "a b", None, None, None), (1, "a " * 300_000, "en", None, 1)]
    rows += [(2, "c", "en", "web", 1)] * 2
    docs = table(
        DOCUMENTS_SCHEMA, *rows, (3, None, "en", "web", 0), (4, " ", "de", "web", 1)
    )
    mixed_df = sample_mixture(
        with_conflicting_columns(docs), make_levels(), total_tokens=10**9
    )
    assert Counter(
        collect_rows(mixed_df.select(*docs.columns, "leaf", "epoch"))
    ) == Counter((*row, "extra", epoch) for row in rows for epoch in (0, 1))


def test_handles_empty_input_and_rejects_negative_weights(documents):
    assert sample_mixture(documents([]), make_levels()).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        sample_mixture(documents([]), make_levels({"en": -1}))
