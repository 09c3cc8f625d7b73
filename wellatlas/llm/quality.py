"""Document quality filtering with adaptive thresholds per language and source.

German words are long and forum posts are full of symbols, so no fixed cutoff suits a whole corpus.
Instead, a quantile sketch is built for each signal per language and source, and a document fails
if it is an outlier by its own group's interquartile range (IQR). Unlike a percentile cutoff, this
rejects nothing in a group that is entirely clean.

A null text has no words and fails the base rules. A null language or source forms a regular group.
Rows are not deduplicated by id, so each duplicate row is counted and evaluated.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import all_of, materialize, stage
from wellatlas.llm.batches import TextParts, derive_columns, split_lines, split_words
from wellatlas.llm.sketches import build_sketches, merge_sketches, sketch_quantiles
from wellatlas.llm.tables import doc_id, pack_input_row, text_or_empty, unpack_input_row
from wellatlas.operators.joins import lookup_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_letter_words",
)


class Signal(NamedTuple):
    """A quality signal defined as a ratio of counts. ``min_spread`` is a floor on its IQR."""

    name: str
    formula: str
    min_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "try_divide(word_chars, n_words)", 0.6, two_sided=True),
    Signal("symbols", "try_divide(n_symbols, n_words)", 0.04),
    Signal("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.17),
    Signal("repeated_words", "try_divide(n_repeat_words, n_words)", 0.15),
    Signal("capitals", "try_divide(n_capital_words, n_words)", 0.08),
    Signal("letterless_words", "1 - try_divide(n_letter_words, n_words)", 0.08),
)


def assess_quality(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 30
) -> DataFrame:
    """Return each row's ``doc_id``, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``failed_signals``."""
    counts = stage(_with_counts(docs.select(doc_id(), *_input_columns())))
    results = _apply_thresholds(
        counts, _compute_fences(counts, iqr_multiplier, min_documents)
    )
    return results.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_signals"
    )


def quality_thresholds(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 30
) -> DataFrame:
    """Compute ``fences``, each signal's ``low`` and ``high`` bound, per ``group`` of language and source.

    The bounds lie ``iqr_multiplier`` IQRs beyond the quartiles of the documents that pass the base
    rules. A group with fewer than ``min_documents`` of those falls back to the merged sketches of
    its language, then of the corpus; if that is also too small, only the base rules apply.
    """
    return _compute_fences(
        _with_counts(docs.select(*_input_columns())), iqr_multiplier, min_documents
    )


def filter_quality(docs: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Return the rows that pass the quality rules, unchanged. Thresholds are computed from ``docs`` by default."""
    thresholds = quality_thresholds(docs) if thresholds is None else thresholds
    return unpack_input_row(
        _apply_thresholds(
            _with_counts(pack_input_row(docs, *_input_columns())), thresholds
        ).where("kept")
    )


def _input_columns() -> list[Column]:
    group_key = F.array(F.col("lang").cast("string"), F.col("source").cast("string"))
    return [group_key.alias("group"), text_or_empty().alias("text")]


def _fails_base_rules() -> Column:
    return F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )


def _compute_fences(
    counts: DataFrame, iqr_multiplier: float, min_documents: int
) -> DataFrame:
    signals = F.array(*(F.expr(signal.formula) for signal in SIGNALS))
    signal_values = counts.where(~_fails_base_rules()).select(
        "group", F.posexplode(signals).alias("no", "x")
    )
    group_sketches = materialize(build_sketches(signal_values, ["group", "no"], "x"))

    scopes = F.expr(
        "explode(array(group, slice(group, 1, 1), slice(group, 1, 0))) AS scope"
    )
    scope_sketches = merge_sketches(group_sketches.select("*", scopes), ["scope", "no"])
    quartiles = sketch_quantiles(
        scope_sketches, ["scope", "no"], {"q1": 0.25, "q3": 0.75}
    )

    def get_signal_attr(name: str) -> Column:
        return F.lit([getattr(signal, name) for signal in SIGNALS])[F.col("no")]

    margin = iqr_multiplier * F.greatest(
        F.expr("q3 - q1"), get_signal_attr("min_spread")
    )
    lower_bound = F.when(get_signal_attr("two_sided"), F.col("q1") - margin).otherwise(
        0.0
    )
    bounds = F.struct(lower_bound.alias("low"), (F.col("q3") + margin).alias("high"))
    fences_by_scope = (
        quartiles.where(F.col("count") >= min_documents)
        .groupBy("scope")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(get_signal_attr("name"), bounds))
            ).alias("fences")
        )
    )
    candidate_fences = lookup_join(
        group_sketches.select("group").distinct().select("*", scopes),
        fences_by_scope,
        ["scope"],
    )
    return candidate_fences.groupBy("group").agg(
        F.max_by("fences", F.size("scope")).alias("fences")
    )


def _apply_thresholds(counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    def is_within_bounds(signal: Signal) -> Column:
        bounds = F.col("fences")[signal.name]
        return F.coalesce(
            F.expr(signal.formula).between(bounds.low, bounds.high), F.lit(True)
        )

    failed_signals = (
        F.when(~is_within_bounds(signal), signal.name) for signal in SIGNALS
    )
    return lookup_join(counts, thresholds, ["group"], "left").withColumns(
        {
            "base_failed": _fails_base_rules(),
            "kept": ~_fails_base_rules() & all_of(map(is_within_bounds, SIGNALS)),
            "failed_signals": F.array_compact(F.array(*failed_signals)),
        }
    )


def _with_counts(df: DataFrame) -> DataFrame:
    return derive_columns(
        df, "text", _compute_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )


def _compute_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lines = split_lines(texts)

    def count_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    def sum_word_feature(feature: pa.Array) -> np.ndarray:
        return count_per_text(
            words.owners, feature.cast(pa.float64()).to_numpy()[words.ids]
        )

    is_duplicate_line = pd.Index(
        lines.owners * len(lines.distinct) + lines.ids
    ).duplicated()
    return {
        "n_words": count_per_text(words.owners),
        "word_chars": sum_word_feature(pc.utf8_length(words.distinct)),
        "n_symbols": pc.count_substring_regex(texts, SYMBOL_PATTERN).cast(pa.int64()),
        "n_dup_lines": count_per_text(lines.owners[is_duplicate_line]),
        "n_repeat_words": count_per_text(words.owners[_in_repeated_window(words)]),
        "n_lines": count_per_text(lines.owners),
        "n_capital_words": sum_word_feature(pc.utf8_is_upper(words.distinct)),
        "n_letter_words": sum_word_feature(
            pc.match_substring_regex(words.distinct, r"\pL")
        ),
    }


def _in_repeated_window(words: TextParts) -> np.ndarray:
    """Return a boolean mask of the words in a trigram that occurs more than once in the same text."""
    word_ids = words.ids
    text_indices = words.owners
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigram_ids, _ = pd.factorize(
        (text_indices[starts] * vocab_size + word_ids[starts]) * vocab_size
        + word_ids[starts + 1]
    )
    repeated_starts = starts[
        pd.Series(bigram_ids * vocab_size + word_ids[starts + 2])
        .duplicated(keep=False)
        .to_numpy()
    ]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask
