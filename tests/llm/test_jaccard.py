"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows
from wellatlas.llm import queries, sql
from wellatlas.llm.components import component_roots
from wellatlas.llm.jaccard import JaccardJoin
from wellatlas.llm.shingles import signatures


def reference_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def brute_force(records, width, threshold_pct):
    """Return the index pairs of similar rows, and each row's (id, shingle count, component id)."""
    shingle_sets = [reference_shingles(text, width) for _, text in records]
    edges = [
        (i, j)
        for (i, x), (j, y) in combinations(enumerate(shingle_sets), 2)
        if not x.isdisjoint(y) and 100 * len(x & y) >= threshold_pct * len(x | y)
    ]
    components = [{idx} for idx in range(len(records))]
    for i, j in edges:
        if components[i] is not components[j]:
            components[i] |= components[j]
            for idx in components[j]:
                components[idx] = components[i]
    member_ids = [
        [records[idx][0] for idx in component if records[idx][0] is not None]
        for component in components
    ]
    return edges, [
        (r[0], len(s), min(ids, default=None))
        for r, s, ids in zip(records, shingle_sets, member_ids)
    ]


def make_near_duplicate_corpus(seed):
    """Build near-duplicates above and below the thresholds, short texts and edge-case ids and texts."""
    rng = Random(seed)
    texts = [*EDGE_CASE_TEXTS, "ONE", "one\n", "É b", "é b", "a b c", "A  B\tC"]
    for num_words in (5, 12, 20, 33, 66, 130, 260):
        variants = [generate_text(rng, num_words, per_line=999)]
        for _ in range(30):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants), rng.randint(0, 1 + num_words // 40)
                )
            )
        texts += variants
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(60)]
    long_text = generate_text(rng, 30_000)
    records = [
        *enumerate(rng.sample([*texts, long_text, f"{long_text} more"], len(texts) + 2))
    ]
    return [
        *records,
        records[5],
        (None, records[9][1]),
        (None, "nameless"),
        (7, "same id"),
        (-1, None),
    ]


def test_similar_sets_share_a_signature_that_bounds_their_overlap():
    rng, num_similar = Random(1), 0
    for _ in range(4000):
        threshold = Fraction(rng.choice([3, 5, 8, 9, 10]), 10)
        universe = rng.sample(range(10**6), rng.randint(1, 90))
        ordered_tokens = list(
            zip(universe, sorted(rng.choices([1, 2, 3], [1, 9, 9], k=len(universe))))
        )
        keep_prob = 1 - rng.random() * float(1 - threshold) / 1.5
        x, y = (
            [token for token in ordered_tokens if rng.random() <= keep_prob]
            for _ in "xy"
        )
        if x and y and len({*x} & {*y}) >= threshold * len({*x, *y}):
            num_similar += 1
            x_signatures, y_signatures = (
                dict(signatures(len(tokens), 0, tokens, threshold)) for tokens in (x, y)
            )
            first_shared = next(
                signature for signature in x_signatures if signature in y_signatures
            )
            assert x_signatures[first_shared] <= len({*x} - {*y}) and y_signatures[
                first_shared
            ] <= len({*y} - {*x})
    assert num_similar > 2000


def test_signature_count_for_frequent_tokens_is_bounded_by_set_size():
    frequent_tokens = [(token, 3) for token in Random(2).sample(range(10**9), 20_000)]
    assert len(list(signatures(20_000, 0, frequent_tokens, Fraction(9, 10)))) < 20_000


@pytest.mark.parametrize(
    ("width", "percent", "frequent"), [(3, 90, (2, 8)), (5, 80, (32, 4096))]
)
def test_components_and_links_match_brute_force(documents, width, percent, frequent):
    records = make_near_duplicate_corpus(width)
    join = JaccardJoin(
        with_conflicting_columns(documents(records)), width, percent / 100, frequent
    )
    edges, expected = brute_force(records, width, percent)
    assert_rows(join.components(), expected)
    distinct_text_pairs = {
        frozenset((records[i][1], records[j][1]))
        for i, j in edges
        if records[i][1] != records[j][1]
    }
    assert join.links().count() == len(
        distinct_text_pairs
    ) and join.membership().count() == len(records)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    documents, monkeypatch
):
    rng = Random(5)
    original_verify = JaccardJoin._verified
    candidate_counts = []

    def count_and_verify(join, pairs):
        candidate_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    base_text = generate_text(rng, 200, per_line=999)
    fragments = [" ".join(base_text.split()[start : start + 110]) for start in (0, 90)]
    texts = [apply_random_edits(rng, base_text, 1) for _ in range(1500)] + fragments
    components_df = JaccardJoin(documents(enumerate(texts)), 3, 0.9).components()
    assert_rows(
        components_df.groupBy("component_id").count(), [(0, 1500), (1500, 1), (1501, 1)]
    )
    assert sum(candidate_counts) < 10 * len(texts)


def test_keeps_one_representative_per_cluster(documents):
    text = generate_text(Random(3), 100)
    records = [
        (None, text),
        (9, text),
        (4, f"{text} more"),
        (4, f"{text} more"),
        (9, "other"),
    ]
    records += [(5, None), (5, None), (6, ""), (None, "nameless"), (None, "nameless")]
    docs = with_conflicting_columns(documents(records))
    deduped_df = JaccardJoin(docs).representatives()
    assert deduped_df.columns == docs.columns
    assert Counter(collect_rows(deduped_df.select("doc_id", "text"))) == Counter(
        records[3:-1]
    )


@pytest.mark.usefixtures("tight_limits")
def test_connected_components_of_chain_and_star_graphs(table):
    chain = Random(4).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert_rows(component_roots(table("a long, b long", *edges)), expected)


def test_near_duplicate_groups_match_brute_force_and_sql(
    spark, sample_dir, sample_by_sql
):
    records = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    result = queries.near_duplicate_groups(spark, sample_dir).toArrow()
    assert_rows(result, brute_force(records, 3, 90)[1])
    assert_rows(result, sample_by_sql(sql.NEAR_DUPLICATE_GROUPS_SQL))


def test_handles_empty_input(documents):
    assert JaccardJoin(documents([])).components().isEmpty()
