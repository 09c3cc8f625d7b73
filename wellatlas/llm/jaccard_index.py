"""Signatures for a corpus's shingle sets, ordered by exact corpus-wide shingle frequencies.

Exploding to one row per shingle would produce several times the corpus size. Instead, texts are
hash-partitioned into blocks and shingles into shards. Each block sends each shard one packed
request with pre-aggregated shingle counts and receives a one-byte frequency level per shingle.
This limits skew: a shard receives each shingle at most once per block, however frequent it is.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellatlas.llm import shingles
from wellatlas.llm.batches import (
    MEGABYTE,
    arrow_schema,
    list_lengths,
    build_list_array,
    map_slices,
    lengths_to_offsets,
)
from wellatlas.session import shuffle_partitions

BLOCK_BYTES = 8 * MEGABYTE
PARITY_COLUMNS = [f"parity{i}" for i in range(shingles.PARITY_WORDS)]

FREQUENCY_REQUESTS_SCHEMA = "shard int, block int, tokens array<int>, counts array<int>"
FREQUENCY_RESPONSES_SCHEMA = "shard int, block int, levels array<tinyint>"
SIGNATURES_SCHEMA = f"""digest binary, size int, {", ".join(f"{name} long" for name in PARITY_COLUMNS)},
    signatures array<struct<signature: long, missed: int, previous: long>>"""


def build_signatures(
    texts: DataFrame,
    total_bytes: int,
    width: int,
    threshold: Fraction,
    frequent: tuple[int, int],
) -> DataFrame:
    """Return set ``size``, parity bits and ``signatures`` per ``digest`` that may have a match.

    ``frequent`` holds the approximate document frequencies at which shingles are combined into
    pairs and triples, respectively.
    """
    num_partitions = shuffle_partitions(texts.sparkSession)
    parallelism = min(
        num_partitions, texts.sparkSession.sparkContext.defaultParallelism
    )
    num_buckets = max(parallelism, math.ceil(total_bytes / BLOCK_BYTES))
    arrow_schemas = {
        ddl: arrow_schema(ddl)
        for ddl in (
            FREQUENCY_REQUESTS_SCHEMA,
            FREQUENCY_RESPONSES_SCHEMA,
            SIGNATURES_SCHEMA,
        )
    }

    def build_requests(block: pa.Table) -> pa.Table:
        return pa.table(
            _build_frequency_requests(block, width, num_buckets),
            arrow_schemas[FREQUENCY_REQUESTS_SCHEMA],
        )

    def build_responses(shard: pa.Table) -> pa.Table:
        return pa.table(
            _build_frequency_responses(shard), arrow_schemas[FREQUENCY_RESPONSES_SCHEMA]
        )

    def compute_signatures(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        levels = (
            block_responses.sort_by("shard")["levels"]
            .combine_chunks()
            .flatten()
            .to_numpy()
        )
        rows = _compute_block_signatures(
            block, levels, width, num_buckets, threshold, frequent
        )
        return pa.Table.from_pylist(list(rows), arrow_schemas[SIGNATURES_SCHEMA])

    # Deduplicate map-side before the shuffle and fully after it, so duplicates cannot skew a block.
    partially_deduplicated_df = map_slices(
        texts, _deduplicate_texts, texts.schema, slice_size=64 * MEGABYTE
    )
    blocks = (
        partially_deduplicated_df.withColumn(
            "block", F.pmod(F.xxhash64("digest"), F.lit(num_buckets)).cast("int")
        )
        .repartitionById(num_partitions, "block")
        .dropDuplicates(["block", "digest"])
        .groupBy("block")
    )
    requests = blocks.applyInArrow(
        build_requests, FREQUENCY_REQUESTS_SCHEMA
    ).repartitionById(num_partitions, "shard")
    responses = requests.groupBy("shard").applyInArrow(
        build_responses, FREQUENCY_RESPONSES_SCHEMA
    )
    responses_by_block = responses.repartitionById(num_partitions, "block").groupBy(
        "block"
    )
    return blocks.cogroup(responses_by_block).applyInArrow(
        compute_signatures, SIGNATURES_SCHEMA
    )


def _deduplicate_texts(rows: pa.RecordBatch) -> dict[str, pa.Array]:
    index_by_digest = {digest: i for i, digest in enumerate(rows["digest"].to_pylist())}
    unique_rows = rows.take(sorted(index_by_digest.values()))
    return {"digest": unique_rows["digest"], "text": unique_rows["text"]}


def _token_sets(
    block: pa.Table, width: int, num_shards: int
) -> tuple[list[int], list[np.ndarray]]:
    """Return the shingle set size and the distinct tokens of each text.

    A token packs the shard id into the high bits and the shingle hash into the low 32 bits. Token
    collisions can only make sets look more similar, so they may add false-positive candidates but
    never drop a true match.
    """
    sizes, token_sets = [], []
    for hashes in shingles.shingle_hashes(block["text"].combine_chunks(), width):
        hashes = shingles.distinct(hashes.view(np.int64))
        sizes.append(len(hashes))
        token_sets.append(
            shingles.distinct((hashes >> 32) % num_shards << 32 | hashes & 0xFFFFFFFF)
        )
    return sizes, token_sets


def _quantize_frequencies(frequencies: np.ndarray) -> np.ndarray:
    """Quantize frequencies to ``floor(2 * log2(f))``. Level 0 marks a token unique to one set."""
    return (2 * np.log2(frequencies)).astype(np.int8)


def _build_frequency_requests(block: pa.Table, width: int, num_shards: int) -> dict:
    _, token_sets = _token_sets(block, width, num_shards)
    tokens, counts = np.unique(np.concatenate(token_sets), return_counts=True)
    shard_ids, lengths = np.unique(tokens >> 32, return_counts=True)
    return {
        "shard": shard_ids,
        "block": np.full(len(shard_ids), block["block"][0].as_py()),
        "tokens": build_list_array(
            lengths_to_offsets(lengths), tokens.astype(np.int32)
        ),
        "counts": build_list_array(
            lengths_to_offsets(lengths), counts.astype(np.int32)
        ),
    }


def _build_frequency_responses(shard: pa.Table) -> dict:
    tokens, counts = (shard[name].combine_chunks() for name in ("tokens", "counts"))
    _, inverse = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
    levels = _quantize_frequencies(np.bincount(inverse, counts.flatten().to_numpy()))[
        inverse
    ]
    levels = build_list_array(lengths_to_offsets(list_lengths(tokens)), levels)
    return {"shard": shard["shard"], "block": shard["block"], "levels": levels}


def _compute_block_signatures(
    block: pa.Table,
    levels: np.ndarray,
    width: int,
    num_shards: int,
    threshold: Fraction,
    frequent: tuple[int, int],
) -> Iterator[dict]:
    """Yield a row of signatures for each text in the block that may have a match.

    ``levels`` holds the frequency level of each distinct token in the block, in ascending token
    order to match the requests.
    """
    sizes, token_sets = _token_sets(block, width, num_shards)
    digests = block["digest"].to_pylist()
    _, inverse = np.unique(np.concatenate(token_sets), return_inverse=True)
    levels_per_set = np.split(
        levels[inverse], np.cumsum([len(tokens) for tokens in token_sets])
    )
    arity_cutoffs = _quantize_frequencies(np.array(frequent))
    for digest, size, tokens, token_levels in zip(
        digests, sizes, token_sets, levels_per_set
    ):
        num_singletons = len(tokens) - np.count_nonzero(token_levels)
        if not size or num_singletons > shingles.allowed_misses(size, threshold):
            continue
        order = np.argsort(token_levels, kind="stable")[num_singletons:]
        arities = 1 + np.searchsorted(arity_cutoffs, token_levels[order], side="right")
        shared_tokens = list(zip(tokens[order].tolist(), arities.tolist()))
        entries = list(
            shingles.signatures(size, num_singletons, shared_tokens, threshold)
        )
        previous_signatures = [None, *(signature for signature, _ in entries)]
        yield {
            "digest": digest,
            "size": size,
            **dict(zip(PARITY_COLUMNS, shingles.parity_bits(tokens))),
            "signatures": [
                (*entry, previous)
                for entry, previous in zip(entries, previous_signatures)
            ],
        }
