"""Tests for quality metrics, quantile sketches and adaptive thresholds."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_rows, collect_rows
from wellatlas.llm import queries, sketches
from wellatlas.llm.quality import assess_quality, filter_quality, quality_thresholds


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_implementation(documents):
    rng = Random(1)
    repeated_text = generate_text(rng, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c\na b c\n \n \na b c \n#*$%&|<>",
        *(generate_text(rng, num_words) for num_words in (49, 50, 400_000)),
        *(
            f"{repeated_text} {generate_text(rng, num_words)} {repeated_text}"
            for num_words in (29, 30)
        ),
        *(" ".join(rng.choices("abc\n", k=60)) for _ in range(20)),
    ]
    records = [*enumerate(texts), (None, texts[-1]), (3, texts[-2]), (3, texts[-2])]
    result = assess_quality(with_conflicting_columns(documents(records)))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert_rows(
        result.select("doc_id", *metric_cols),
        [(i, *reference_counts(text)) for i, text in records],
    )
    assert result.filter("base_failed AND kept").isEmpty()


def test_merged_sketches_match_single_sketch_and_stay_within_error_bound(table):
    values = [0.0] * 100 + np.random.default_rng(1).lognormal(0, 3, 2000).tolist()
    df = table(
        "key int, part int, x double",
        *((0, i % 7, x) for i, x in enumerate([*values, None])),
    )
    merged_df = sketches.merge_sketches(
        sketches.build_sketches(df, ["key", "part"], "x"), ["key"]
    )
    assert_rows(merged_df, collect_rows(sketches.build_sketches(df, ["key"], "x")))
    quantiles = {"low": 0.01, "middle": 0.5, "high": 0.99}
    estimates = sketches.sketch_quantiles(merged_df, ["key"], quantiles).first()
    for name, quantile in quantiles.items():
        exact = np.quantile(values, quantile, method="inverted_cdf")
        assert estimates[name] == pytest.approx(exact, rel=sketches.RELATIVE_ERROR)


def test_applies_per_group_thresholds(table):
    rng = Random(2)

    def generate_hashtag_text():
        return generate_text(rng, 80).replace(" ", " #")

    inliers = [(generate_text(rng, 80, 2), "en", "news") for _ in range(120)]
    inliers += [(generate_text(rng, 80, 6), "de", "news") for _ in range(31)]
    inliers += [(generate_hashtag_text(), None, None) for _ in range(31)]
    inliers += [
        (generate_text(rng, 80, 6), "de", "small source"),
        (generate_text(rng, 80, 2), "xx", "news"),
    ]
    outliers = [
        (generate_text(rng, 80, 6), "en", "news"),
        (generate_text(rng, 80, 2), "de", "small source"),
        (generate_hashtag_text(), "en", "news"),
        (generate_text(rng, 80, 2).upper(), "xx", "news"),
        (None, None, None),
    ]
    rows = [(i, *row, None) for i, row in enumerate(inliers + outliers)]
    docs = with_conflicting_columns(table(DOCUMENTS_SCHEMA, *rows, rows[0]))
    filtered_df = filter_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df, [row for row in collect_rows(docs) if row[0] < len(inliers)]
    )


def test_precomputed_thresholds_filter_new_documents(documents):
    rng = Random(3)
    thresholds = quality_thresholds(
        documents((i, generate_text(rng, 80)) for i in range(40))
    )
    new_docs = documents(
        [(1, generate_text(rng, 80)), (2, generate_text(rng, 80).upper())]
    )
    assert_rows(filter_quality(new_docs, thresholds).select("doc_id"), [(1,)])


def test_quality_verdicts_match_labels(spark, larger_dir):
    labels_df = spark.read.parquet(f"{larger_dir}/labels.parquet")
    labeled_df = (
        queries.quality_verdicts(spark, larger_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        collect_rows(
            labeled_df.selectExpr("quality", "int(kept) AS k")
            .groupBy("quality")
            .avg("k")
        )
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.05


def test_handles_empty_input(documents):
    assert (
        assess_quality(documents([])).isEmpty()
        and filter_quality(documents([])).isEmpty()
    )
