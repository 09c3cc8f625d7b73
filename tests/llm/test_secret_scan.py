"""Tests for secret detection patterns and the randomness model. All credentials here are fake."""

import re
import string
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows, collect_rows
from wellatlas.llm import queries
from wellatlas.llm.secret_scan import (
    fit_randomness_model,
    build_labelled_samples,
    scan_secrets,
)
from wellatlas.llm.tables import read_corpus_table

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
IDENTIFIERS = """getUserAccountSettings max_connection_pool_size DEFAULT_RETRY_INTERVAL
    internationalization state-of-the-art-systems usr/local/share/fonts AbstractQueryExecutor
    quarterly_report_2023 Donaudampfschifffahrt ================ ----------------""".split()


def reference_spans(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_spans(scanned_df):
    return [
        (doc_id, [tuple(span.values()) for span in spans])
        for doc_id, spans in collect_rows(scanned_df)
    ]


@pytest.fixture(scope="module")
def model(spark, larger_dir):
    train_df = read_corpus_table(spark, larger_dir).filter("doc_id < 800")
    return fit_randomness_model(build_labelled_samples(train_df))


@pytest.fixture
def untrained(table):
    return fit_randomness_model(
        table("sample string, is_random boolean", (None, True), ("", False))
    )


def test_pattern_spans_match_reference_implementation(documents, untrained):
    rng = Random(1)
    parts = [
        "Token",
        "API_KEY",
        "apikey",
        "passwd",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
    ]
    parts += ["AKIA", "ABCDEFG", "deadbeef", "0123456", "xyz.", "🙂", "\n", "secret="]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=" + "z" * 11,
        "token=" + "z" * 12,
        "é " * 10**6 + "f" * 16,
    ]
    records = [*enumerate(texts), (None, "0" * 16), (0, texts[0])]
    result = collect_spans(
        scan_secrets(with_conflicting_columns(documents(records)), untrained)
    )
    assert sorted(result, key=repr) == sorted(
        ((i, reference_spans(t)) for i, t in records), key=repr
    )
    assert {span[0] for _, spans in result for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_model_accuracy_on_held_out_samples(spark, larger_dir, model):
    held_out = collect_rows(
        build_labelled_samples(
            read_corpus_table(spark, larger_dir).filter("doc_id >= 800")
        )
    )
    is_correct = [
        (model.score(sample) > 0) == is_random for sample, is_random in held_out
    ]
    assert len(is_correct) > 5000 and sum(is_correct) / len(is_correct) > 0.99


def test_model_flags_random_keys_but_not_english_identifiers(model):
    rng = Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(500)
    ]
    assert sum(model.score(key) >= 10 for key in keys) >= 495
    assert [name for name in IDENTIFIERS if model.score(name) >= 10] == []


def test_model_only_adds_spans_not_matched_by_patterns(documents, model):
    key = "q7Zx2LmV9pTk4RbW8sYc1NhD"
    docs = documents([(1, f"é {key} internationalization"), (2, f"token={key}")])
    expected = [(1, [("random", 2, 26)]), (2, [("assign", 0, 30)])]
    assert sorted(collect_spans(scan_secrets(docs, model))) == expected


def test_secret_findings_match_reference_on_sample_corpus(spark, larger_dir):
    expected = []
    for row in pq.read_table(f"{larger_dir}/documents.parquet").to_pylist():
        spans = reference_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == rule[0] for span in spans) for rule in RULES]
        expected.append(
            (row["doc_id"], *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows(
        queries.secret_findings(spark, larger_dir).drop("spans", "n_random"), expected
    )


def test_handles_empty_input(documents):
    assert scan_secrets(
        documents([]), fit_randomness_model(build_labelled_samples(documents([])))
    ).isEmpty()
