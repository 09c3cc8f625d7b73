"""Tests for substring deduplication against a brute-force sliding-window reference."""

import re
from collections import Counter
from hashlib import sha256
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
from wellatlas.llm import queries
from wellatlas.llm.suffix_dedup import remove_repeated_spans, dedup_substrings
from wellatlas.llm.suffix_index import SEGMENT_BYTES, SuffixIndex


def brute_force(pairs, min_length):
    """Yield each document's ID, duplicate span starts and ends, and remaining bytes."""
    encoded_texts = [(text or "").encode() for _, text in pairs]
    window_counts = Counter(
        data[pos : pos + min_length]
        for data in encoded_texts
        for pos in range(len(data) - min_length + 1)
    )
    for (doc_id, _), data in zip(pairs, encoded_texts):
        duplicate_mask = bytearray(len(data))
        for pos in range(len(data) - min_length + 1):
            if window_counts[data[pos : pos + min_length]] > 1:
                duplicate_mask[pos : pos + min_length] = b"x" * min_length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, [start for start, _ in spans], [
            end for _, end in spans
        ], kept_bytes


def assert_matches_brute_force(result_df, pairs, min_length):
    actual_df = result_df.select("doc_id", "spans.start", "spans.end", "kept_bytes")
    assert_rows(actual_df, brute_force(pairs, min_length))


def make_corpus(min_length):
    rng = Random(min_length)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * min_length,
        "b" * (min_length + 1),
        "\0" * (min_length - 1) + "c",
        "\0" * min_length,
    ]
    texts += ["xyz" * min_length, "é" + "🙂" * 3 + generate_text(rng, 90)]
    texts.append("©" + texts[-1][1:])
    for size in (min_length - 1, min_length, min_length + 1):
        shared = generate_text(rng, min_length)[:size]
        texts += [
            f"{generate_text(rng, i)}{chr(65 + i)}{shared}{i % 10}" for i in range(8)
        ]
    texts += [apply_random_edits(rng, texts[-1] + texts[-9], 2) for _ in range(20)]
    texts += ["".join(rng.choices("ab", [30, 1], k=3 * min_length)) for _ in range(10)]
    base_text = generate_text(rng, 80)
    duplicate_text = generate_text(rng, 80)
    return [
        *enumerate(texts),
        (None, base_text),
        (None, texts[-1]),
        (3, base_text[:-99]),
        *[(900, duplicate_text)] * 2,
    ]


def test_removed_spans_match_brute_force(documents):
    long_text = generate_text(Random(1), 45_000)
    cross_segment_text = long_text[SEGMENT_BYTES - 150 : SEGMENT_BYTES + 300]
    pairs = [*make_corpus(200), (1000, long_text), (1001, cross_segment_text)]
    assert_matches_brute_force(
        dedup_substrings(with_conflicting_columns(documents(pairs)), batches=2),
        pairs,
        200,
    )


@pytest.mark.usefixtures("tight_limits")
def test_skewed_prefixes_are_split_without_losing_matches(documents):
    pairs = make_corpus(40)
    assert_matches_brute_force(
        dedup_substrings(documents(pairs), min_length=40, depth=8, batches=1), pairs, 40
    )


def test_levels_merge_geometrically_when_index_is_reopened(spark, documents, tmp_path):
    pairs, level_sizes = make_corpus(60), []
    for batch in range(5):
        index = SuffixIndex(spark, str(tmp_path / "an index"), min_length=60, depth=16)
        index.add(documents(pairs[batch::5]))
        level_sizes.append(index.level_sizes())
    assert level_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert_matches_brute_force(
        remove_repeated_spans(documents(pairs), index), pairs, 60
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    with pytest.raises(ValueError, match="This index has"):
        SuffixIndex(spark, str(tmp_path / "an index"))


def test_repeated_passages_matches_brute_force_on_sample_corpus(spark, sample_dir):
    pairs = collect_rows(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            sum(ends) - sum(starts),
            len(starts),
            sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (doc_id, starts, ends, kept_bytes) in zip(
            pairs, brute_force(pairs, 200)
        )
    ]
    assert_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_empty_input_returns_no_rows(documents):
    assert dedup_substrings(documents([]), batches=3).isEmpty()
