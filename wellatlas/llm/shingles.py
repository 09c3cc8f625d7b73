"""Word shingles and prefix-filter signatures. Similar sets always share at least one signature.

Signatures follow Wang, Xiao, Qin, Wang, Zhang and Ishikawa (2016). A set's tokens are processed
in ascending frequency order. A rare token is a signature by itself; frequent tokens are combined
in pairs or triples within their frequency class, which is far more selective. Two sets can share
k - 1 tokens of a k-wise class without sharing a signature, so the prefix is extended to compensate.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wellatlas.llm.batches import lengths_to_offsets, split_words

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
PARITY_WORDS = 4


def shingle_hashes(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return 64-bit hashes of each text's ``width``-word shingles; shorter texts form just one."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.ids]
    offsets = lengths_to_offsets(
        np.bincount(words.owners, minlength=len(texts))
    ).tolist()
    window_hashes = _hash_windows(word_hashes, width)
    return [
        (
            window_hashes[start : end - width + 1]
            if end - start >= width
            else _hash_windows(word_hashes[start:end], end - start)
        )
        for start, end in zip(offsets, offsets[1:])
    ]


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    window_hashes = hashes
    for offset in range(1, width):
        window_hashes = window_hashes[:-1] * GOLDEN_RATIO + hashes[offset:]
    return window_hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` for short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the unhashed shingles, used to verify that two texts are similar."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def parity_bits(tokens: np.ndarray) -> np.ndarray:
    """Return a parity bitmap; Hamming distance is a lower bound on two sets' unshared tokens."""
    num_bits = 64 * PARITY_WORDS
    return np.packbits(np.bincount(tokens % num_bits, minlength=num_bits) & 1).view(
        np.int64
    )


def allowed_misses(size: int, threshold: Fraction) -> int:
    """Return the maximum number of a set's tokens that can be missing from a similar set."""
    return size - math.ceil(threshold * size)


def signatures(
    size: int,
    num_unique: int,
    shared_tokens: list[tuple[int, int]],
    threshold: Fraction,
) -> Iterator[tuple[int, int]]:
    """Yield a set's signatures as (signature, misses) pairs.

    ``misses`` is the minimum number of tokens missing from a set that shares no earlier signature.
    ``num_unique`` counts the tokens that occur in no other set. ``shared_tokens`` lists the rest in
    ascending frequency order, each with the combination size (arity) of its class.

    Each class is hashed into buckets, and tokens are only combined within a bucket. Larger sets use
    more buckets, keeping the signature count proportional to the prefix length. Two sets match at
    the scale of the smaller one.
    """
    max_misses = allowed_misses(size, threshold)
    for scale in range((size - max_misses).bit_length(), size.bit_length() + 1):
        min_size = 1 << scale - 1
        min_size_misses = allowed_misses(min_size, threshold)
        # Three shared tokens per bucket can go undetected; keep the total below the minimum overlap.
        num_buckets = min(min_size_misses, (min_size - min_size_misses - 1) // 3)
        buckets: dict[tuple[int, int], list[int]] = defaultdict(list)
        misses = num_unique
        for token, arity in shared_tokens:
            if misses > max_misses:
                break
            arity = arity if num_buckets else 1
            bucket_tokens = buckets[arity, token % num_buckets] if arity > 1 else []
            for other_tokens in combinations(bucket_tokens, arity - 1):
                yield hash((scale, token, *other_tokens)), misses
            bucket_tokens.append(token)
            misses += len(bucket_tokens) >= arity
