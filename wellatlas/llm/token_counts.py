"""Count tokens per document without materializing each document's token ids.

A pre-token always encodes to the same number of tokens (``pieces``). That count is computed once
per distinct pre-token in the corpus, joined to the per-document frequencies, and summed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import stage
from wellatlas.llm.batches import (
    MEGABYTE,
    derive_columns,
    list_lengths,
    build_list_array,
    map_slices,
    lengths_to_offsets,
)
from wellatlas.llm.tables import doc_id, text_or_empty
from wellatlas.llm.vocabulary import load_vocabulary, broadcast_tokenizer
from wellatlas.llm.word_trie import load_encoder

SLICE_BYTES = 12 * MEGABYTE
MAX_COMMON_BYTES = 32
FREQUENCIES_SCHEMA = (
    "common_pieces long, rare array<struct<pre_token: binary, frequency: int>>"
)


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, max_common: int = 250_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row.

    Both counts are 0 for null text. ``tokenizer_path`` points to a byte-level BPE file. A special
    token's string counts as one token. Document ids may be null or duplicated.

    Word frequencies are too skewed for a plain shuffle join, so up to ``max_common`` of the most
    frequent short pre-tokens are broadcast and joined map-side. Only the remaining pre-tokens,
    which are evenly distributed, are shuffled.
    """
    tokenizer_bc = broadcast_tokenizer(docs_df.sparkSession, tokenizer_path)
    texts_df = docs_df.select(
        doc_id(),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        text_or_empty().alias("text"),
    )
    lexicon_df = stage(_build_lexicon(texts_df.select("text"), tokenizer_bc))
    common_bc = docs_df.sparkSession.sparkContext.broadcast(
        _most_frequent_pre_tokens(lexicon_df, max_common)
    )

    def compute_frequencies(batch: pa.Array) -> dict:
        return _lookup_frequencies(batch, tokenizer_bc.value, common_bc.value)

    counts_df = derive_columns(
        texts_df, "text", compute_frequencies, FREQUENCIES_SCHEMA, SLICE_BYTES
    )
    counts_df = stage(counts_df.withColumn("row_no", F.monotonically_increasing_id()))
    rare_counts_df = (
        counts_df.select("row_no", F.inline("rare"))
        .join(lexicon_df.select("pre_token", "pieces"), "pre_token")
        .groupBy("row_no")
        .agg(F.expr("sum(bigint(frequency) * pieces) AS rare_pieces"))
    )
    return counts_df.join(rare_counts_df, "row_no", "left").selectExpr(
        "doc_id", "n_bytes", "common_pieces + nvl(rare_pieces, 0) AS n_tokens"
    )


def _build_lexicon(texts_df: DataFrame, tokenizer_bc: Broadcast) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus ``frequency`` and number of ``pieces``."""

    def count_pre_tokens(batch: pa.RecordBatch) -> dict:
        indices, distinct = load_vocabulary(tokenizer_bc.value).pre_tokenize(
            batch["text"]
        )
        counts = np.bincount(indices.flatten().to_numpy(), minlength=len(distinct))
        return {"pre_token": distinct, "frequency": counts}

    def count_pieces(batch: pa.RecordBatch) -> dict:
        piece_counts = list_lengths(
            load_encoder(tokenizer_bc.value).encode(batch["pre_token"])
        )
        return {
            "pre_token": batch["pre_token"],
            "frequency": batch["frequency"],
            "pieces": piece_counts,
        }

    schema = "pre_token binary, frequency long"
    partial_counts_df = map_slices(
        texts_df, count_pre_tokens, schema, slice_size=SLICE_BYTES
    )
    totals_df = partial_counts_df.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    sorted_df = totals_df.sortWithinPartitions("pre_token")
    return map_slices(
        sorted_df, count_pieces, f"{schema}, pieces int", sized_by="pre_token"
    )


def _most_frequent_pre_tokens(lexicon_df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` short pre-tokens, taking whole frequency buckets, highest first."""
    short_df = lexicon_df.filter(F.octet_length("pre_token") <= MAX_COMMON_BYTES)
    bucketed_df = short_df.withColumn("level", F.floor(4 * F.log2("frequency")))
    buckets, remaining = [], limit
    for bucket, count in sorted(
        bucketed_df.groupBy("level").count().collect(), reverse=True
    ):
        if (remaining := remaining - count) >= 0:
            buckets.append(bucket)
    return (
        bucketed_df.filter(F.col("level").isin(buckets))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _lookup_frequencies(
    texts: pa.Array, definition: str, common_table: pa.Table
) -> dict:
    """Return each text's total pieces for common pre-tokens and its frequencies of rare ones."""
    indices, distinct = load_vocabulary(definition).pre_tokenize(texts)
    common_indices = pc.index_in(
        distinct, common_table["pre_token"].cast(distinct.type).combine_chunks()
    )
    flat_indices = indices.flatten().to_numpy()
    piece_counts = (
        common_table["pieces"]
        .take(common_indices)
        .fill_null(0)
        .to_numpy()[flat_indices]
    )
    text_indices = np.repeat(np.arange(len(texts)), list_lengths(indices))

    is_rare = piece_counts == 0
    packed_keys, counts = np.unique(
        text_indices[is_rare] << 32 | flat_indices[is_rare], return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [distinct.take(packed_keys & 0xFFFFFFFF), counts.astype(np.int32)],
        ["pre_token", "frequency"],
    )
    return {
        "common_pieces": np.bincount(text_indices, piece_counts, len(texts)).astype(
            np.int64
        ),
        "rare": build_list_array(
            lengths_to_offsets(np.bincount(packed_keys >> 32, minlength=len(texts))),
            entries,
        ),
    }
