"""Detect credentials in text using regex patterns and a randomness score.

Patterns only catch known formats, so every long run of key-like characters is also scored under
two character-level Markov models: one of random strings and one of ordinary identifiers. A run is
reported if the log-likelihood ratio clearly favours the random model.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellatlas.llm.batches import derive_columns, map_slices
from wellatlas.llm.tables import doc_id, text_or_empty

SECRET_KINDS = ("assign", "access", "hex", "random")

# Base patterns. An assignment is reported if its value has at least MIN_ASSIGNED_LENGTH characters.
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_PATTERN = re.compile(r"[0-9a-f]{16,}")

# Candidates for randomness scoring. Every access key and hex match lies inside a candidate.
CANDIDATE_PATTERN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

# Characters repeated in separator lines and placeholders, which look like keys but are not random.
FILLER_CHARS = "-=_+/xX0A"

# Model alphabet by character class. Space is both the start padding and the unknown symbol.
CHAR_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-/",
    "+=",
)
ALPHABET = "".join(CHAR_CLASSES)
SYMBOL_TO_CLASS = np.repeat(
    np.arange(len(CHAR_CLASSES)), [len(chars) for chars in CHAR_CLASSES]
)
BYTE_TO_SYMBOL = np.array([max(ALPHABET.find(chr(byte)), 0) for byte in range(256)])
TRIGRAM_SHAPE = (len(ALPHABET),) * 3

# Smoothing strength: a context needs about this many observations to outweigh its backoff prior.
PRIOR_COUNT = 50
# Interpolation weight of the character-class model, so unseen languages do not score as random.
CLASS_WEIGHT = 0.3


class RandomnessModel(NamedTuple):
    """Log-likelihood ratios, in nats, of each trigram's last symbol given the first two."""

    log_ratios: np.ndarray

    def score(self, candidate: str) -> float:
        """Return the log-likelihood ratio of the string being random rather than an identifier."""
        return float(self.log_ratios[_trigram_indices(candidate)].sum())


def build_labelled_samples(
    docs: DataFrame, max_documents: int = 2000, pairs_per_doc: int = 20
) -> DataFrame:
    """Generate synthetic training rows (``sample``, ``is_random``) from an unlabelled corpus.

    Up to ``max_documents`` documents are sampled by hash. Each yields ``pairs_per_doc`` identifiers
    built from its own words in common naming styles, and as many digests in common key alphabets.
    """
    sample_interval = max(1, docs.count() // max_documents)
    sampled_docs = (
        docs.select(
            F.xxhash64(doc_id(), text_or_empty()).alias("seed"),
            text_or_empty().alias("text"),
        )
        .filter(F.pmod("seed", F.lit(sample_interval)) == 0)
        .orderBy("seed")
        .limit(max_documents)
    )
    words = F.regexp_extract_all(
        "text", F.lit(r"(?<!\S)[A-Za-z]+(?=[.,;:!?]?(\s|$))"), 0
    )
    sample_pairs = F.transform(
        F.sequence(F.lit(1), F.lit(pairs_per_doc)),
        lambda i: _generate_sample_pair(F.xxhash64("seed", i)),
    )
    docs_with_words = sampled_docs.select("seed", words.alias("words")).filter(
        F.size("words") > 0
    )
    return docs_with_words.select(F.inline(F.flatten(sample_pairs)))


def _generate_sample_pair(seed: Column) -> Column:
    """Generate one ordinary identifier and one random string from ``seed``."""

    def rand_int(stop: Column | int, salt: str) -> Column:
        return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(stop)).cast("int")

    parts = F.slice(
        "words", rand_int(F.size("words"), "start") + 1, rand_int(3, "parts") + 2
    )
    lower = F.lower(F.array_join(parts, " "))
    title = F.initcap(F.array_join(parts, " "))
    styles = [F.translate(lower, " ", sep) for sep in ("", "_", "-", "/", "=")]
    styles += [F.translate(title, " ", sep) for sep in ("", "-")]
    styles += [F.translate(F.upper(lower), " ", sep) for sep in ("", "_")]
    styles.append(
        F.repeat(
            F.lit(list(FILLER_CHARS))[rand_int(len(FILLER_CHARS), "filler")],
            rand_int(9, "run") + 4,
        )
    )
    numeric_suffix = F.concat(
        F.lit(["", "_", "-", "/"])[rand_int(4, "joint")], rand_int(3000, "number")
    )
    suffix = F.when(rand_int(4, "numbered") == 0, numeric_suffix).otherwise("")
    identifier = F.concat(F.array(*styles)[rand_int(len(styles), "style")], suffix)

    digest = F.sha2(seed.cast("string"), 384)
    base64 = F.base64(F.unhex(digest))
    base62 = F.translate(base64, "+/", "")
    keys = [digest, F.upper(digest), base64, F.translate(base64, "+/", "-_"), base62]
    keys += [F.lower(base62), F.upper(base62)]
    key = F.left(
        F.array(*keys)[rand_int(len(keys), "alphabet")], rand_int(25, "length") + 16
    )
    return F.array(
        F.struct(identifier.alias("sample"), F.lit(False).alias("is_random")),
        F.struct(key.alias("sample"), F.lit(True).alias("is_random")),
    )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both second-order Markov models on ``sample`` and ``is_random`` rows, skipping nulls.

    Trigrams are counted in Spark; the collected result is bounded by the alphabet size. If either
    label has no samples, the model scores every string as 0.
    """
    valid_samples = samples.select("sample", "is_random").dropna()
    partial_counts = map_slices(
        valid_samples, _count_trigrams, "cell long, count long", sized_by="sample"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((2, *TRIGRAM_SHAPE))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    identifier_counts, random_counts = counts
    if not (identifier_counts.any() and random_counts.any()):
        return RandomnessModel(np.zeros(identifier_counts.size, np.float32))
    ratios = _backoff_probabilities(random_counts) / _backoff_probabilities(
        identifier_counts
    )
    return RandomnessModel(np.log(ratios).astype(np.float32).ravel())


def _trigram_indices(sample: str) -> np.ndarray:
    symbols = BYTE_TO_SYMBOL[np.frombuffer(f"  {sample}".encode(), np.uint8)]
    return np.ravel_multi_index(
        (symbols[:-2], symbols[1:-1], symbols[2:]), TRIGRAM_SHAPE
    )


def _count_trigrams(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    labelled_samples = zip(rows["sample"].to_pylist(), rows["is_random"].to_pylist())
    indices = [
        _trigram_indices(sample) + is_random * len(ALPHABET) ** 3
        for sample, is_random in labelled_samples
    ]
    return dict(
        zip(("cell", "count"), np.unique(np.concatenate(indices), return_counts=True))
    )


def _backoff_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate trigram probabilities, backing off to bigrams and then to character classes."""

    def smooth(observed: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
        return (observed + PRIOR_COUNT * prior) / (
            observed.sum(-1, keepdims=True) + PRIOR_COUNT
        )

    class_one_hot = np.eye(len(CHAR_CLASSES))[SYMBOL_TO_CLASS]
    bigram_counts = counts.sum(0)
    class_transitions = smooth(
        class_one_hot.T @ bigram_counts @ class_one_hot, 1 / len(CHAR_CLASSES)
    )
    class_probs = (class_transitions / class_one_hot.sum(0))[
        np.ix_(SYMBOL_TO_CLASS, SYMBOL_TO_CLASS)
    ]
    trigram_probs = smooth(counts, smooth(bigram_counts, class_probs))
    return (1 - CLASS_WEIGHT) * trigram_probs + CLASS_WEIGHT * class_probs


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_score: float = 10.0
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``) of likely secrets.

    Offsets are in code points, ends are exclusive, and an assignment's span includes its name.
    Spans are sorted by start, then in ``SECRET_KINDS`` order, and different kinds may overlap. A
    candidate scoring at least ``min_score`` nats is reported as ``random`` unless a pattern match
    covers it. Null text yields no spans; ids may be null or duplicated.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        return {
            "spans": [
                _find_secrets(text, broadcast_model.value, min_score)
                for text in texts.to_pylist()
            ]
        }

    spans_schema = "spans array<struct<kind: string, start: int, end: int>>"
    return derive_columns(
        docs.select(doc_id(), text_or_empty().alias("text")),
        "text",
        scan_batch,
        spans_schema,
    )


def _find_secrets(
    text: str, model: RandomnessModel, min_score: float
) -> list[tuple[str, int, int]]:
    findings, max_end = [], 0
    candidates = sorted(
        _find_candidates(text), key=lambda span: (span[1], SECRET_KINDS.index(span[0]))
    )
    for kind, start, end in candidates:
        if kind != "random" or (
            end > max_end and model.score(text[start:end]) >= min_score
        ):
            findings.append((kind, start, end))
            max_end = max(max_end, end)
    return findings


def _find_candidates(text: str) -> Iterator[tuple[str, int, int]]:
    if ":" in text or "=" in text:
        assignments = (
            match
            for match in ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= MIN_ASSIGNED_LENGTH
        )
        yield from (("assign", *match.span()) for match in assignments)
    for candidate in CANDIDATE_PATTERN.finditer(text):
        yield from (
            ("access", *match.span())
            for match in ACCESS_KEY_PATTERN.finditer(text, *candidate.span())
        )
        yield from (
            ("hex", *match.span())
            for match in HEX_PATTERN.finditer(text, *candidate.span())
        )
        yield ("random", *candidate.span())
