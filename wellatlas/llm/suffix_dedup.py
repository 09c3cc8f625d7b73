"""Exact substring deduplication: remove all occurrences of long byte strings that repeat.

The suffix index identifies seeds: sampled suffixes that share a prefix. Only the regions of text
around those seeds are extracted. Sorting the regions forwards and backwards from the seed gives
longest common prefixes (LCPs), which determine exactly which windows of ``min_length`` bytes
repeat. Matches never rely on hash equality alone.

Text is processed as UTF-8 bytes, and null text is treated as empty. Matches never cross document
boundaries but may overlap within a document. Each row is a separate document regardless of its
id, so duplicate rows match each other.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellatlas.frames import stage
from wellatlas.llm.batches import MEGABYTE, arrow_schema, map_slices
from wellatlas.llm.suffix_index import (
    SEGMENT_BYTES,
    SuffixIndex,
    minimizers,
    split_into_segments,
)
from wellatlas.llm.tables import (
    document_key_columns,
    pack_input_row,
    text_or_empty,
    unpack_input_row,
)
from wellatlas.operators.joins import lookup_join
from wellatlas.session import shuffle_partitions, task_row_limit
from wellatlas.storage import scratch_folder

DOCUMENT_KEY = ["doc_order", "text_hash"]
RANGES_SCHEMA = "doc_order long, text_hash long, start int, end int"
# A region spans the consecutive windows that share an anchor; ``lead`` is the anchor's offset in it.
REGIONS_SCHEMA = f"{RANGES_SCHEMA}, lead int, data binary, repeated boolean"

# A region uses about as much task memory as this many ordinary rows.
ROWS_PER_REGION = 10


def dedup_substrings(
    docs: DataFrame, min_length: int = 200, depth: int = 32, batches: int = 4
) -> DataFrame:
    """Index ``docs`` in the given number of batches, then apply :func:`remove_repeated_spans`."""
    if batches < 1:
        raise ValueError("There must be at least one batch.")
    index = SuffixIndex(
        docs.sparkSession, scratch_folder(docs.sparkSession), min_length, depth
    )
    batch_col = F.pmod(F.xxhash64(*document_key_columns()), F.lit(batches))
    for batch_id in range(batches):
        index.add(docs.where(batch_col == batch_id))
    return remove_repeated_spans(docs, index)


def remove_repeated_spans(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Add ``spans`` (the maximal repeated byte ranges) and ``kept_bytes`` (the bytes outside them).

    ``docs`` must contain every indexed document. A span boundary may split a multi-byte character.
    """
    rows = pack_input_row(
        docs, *document_key_columns(), text_or_empty().cast("binary").alias("data")
    )
    joined = lookup_join(rows, find_repeated_spans(docs, index), DOCUMENT_KEY, "left")
    # array_join does not support binary, but casting to string and back preserves the bytes.
    kept_bytes_sql = """binary(array_join(zip_with(
        array_prepend(spans.end, 0),
        array_append(spans.start, length(data)),
        (after, before) -> string(substring(data, after + 1, before - after))), ''))"""
    with_spans = joined.withColumn("spans", F.coalesce("spans", F.array()))
    return unpack_input_row(
        with_spans, {"spans": F.col("spans"), "kept_bytes": F.expr(kept_bytes_sql)}
    )


def find_repeated_spans(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Return the sorted ``spans`` for each document key that has repeats. Ends are exclusive."""
    regions = stage(_extract_seed_regions(docs, index))
    confirmed_ranges = regions.where("repeated").select(*DOCUMENT_KEY, "start", "end")
    candidate_regions = regions.where(F.isnotnull("data")).drop("repeated")
    ranges = confirmed_ranges.union(
        _compare_regions(candidate_regions, index)
    ).distinct()

    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("apart", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("apart").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _extract_seed_regions(docs: DataFrame, index: SuffixIndex) -> DataFrame:
    """Extract the region around each seed.

    Duplicates within a batch are flagged as ``repeated``, and only the first keeps its ``data``.
    """
    min_length, depth = index.min_length, index.depth

    def extract_regions(rows: pa.RecordBatch) -> dict:
        records = []
        for row_index, row in enumerate(rows.to_pylist()):
            anchors, boundaries = minimizers(row["data"], min_length, depth)
            seeds = set(row["seeds"])
            offset = row["segment"] * SEGMENT_BYTES
            for anchor, run_start, run_end in zip(
                anchors.tolist(), boundaries.tolist(), boundaries[1:].tolist()
            ):
                if anchor in seeds:
                    data = row["data"][run_start : run_end + min_length - 1]
                    start = offset + run_start
                    records.append(
                        (row_index, start, start + len(data), anchor - run_start, data)
                    )
        regions = pd.DataFrame(
            records, columns=["owner", "start", "end", "lead", "data"]
        )
        row_indices = regions.pop("owner").to_numpy(int)
        regions["repeated"] = regions["data"].duplicated(keep=False)
        regions["data"] = regions["data"].mask(regions["data"].duplicated(), None)
        return {name: rows[name].take(row_indices) for name in DOCUMENT_KEY} | dict(
            regions.items()
        )

    join_keys = ["doc_order", "segment"]
    seeds = (
        index.seeds().groupBy(*join_keys).agg(F.collect_set("anchor").alias("seeds"))
    )
    segments_with_seeds = lookup_join(
        split_into_segments(docs, min_length), seeds, join_keys
    )
    return map_slices(
        segments_with_seeds,
        extract_regions,
        REGIONS_SCHEMA,
        "data",
        slice_size=MEGABYTE,
    )


def _compare_regions(regions: DataFrame, index: SuffixIndex) -> DataFrame:
    """Return the byte ranges of repeated windows. Regions with equal windows share a ``key``.

    The key is initially a hash of the indexed prefix. To handle skew, regions whose key is too
    frequent for one task are split into subregions with fewer windows, down to single windows.
    Fewer windows have more bytes in common, which gives a more selective key.
    """
    spark = regions.sparkSession
    min_length = index.min_length
    max_regions_per_task = max(1, task_row_limit(spark) // ROWS_PER_REGION)
    output_schema = arrow_schema(RANGES_SCHEMA)

    def compare_shard(shard: pa.Table) -> pa.Table:
        return pa.table(_repeated_ranges(shard, min_length), output_schema)

    def shard_and_compare(df: DataFrame, num_rows: int) -> DataFrame:
        num_shards = max(
            math.ceil(num_rows / max_regions_per_task),
            spark.sparkContext.defaultParallelism,
        )
        sharded = df.withColumn(
            "shard", F.pmod("key", F.lit(num_shards)).cast("int")
        ).drop("key")
        num_partitions = min(num_shards, shuffle_partitions(spark))
        return (
            sharded.repartitionById(num_partitions, "shard")
            .groupBy("shard")
            .applyInArrow(compare_shard, RANGES_SCHEMA)
        )

    def find_hot_keys(df: DataFrame, key_col: str) -> DataFrame:
        return stage(
            df.groupBy(key_col)
            .count()
            .where(F.col("count") > max_regions_per_task)
            .drop("count")
        )

    initial_width = math.isqrt(min_length - index.depth + 1)
    pending = regions.withColumn(
        "key", F.xxhash64(F.expr(f"substr(data, lead + 1, {index.depth})"))
    )
    ranges = regions.drop("lead", "data").limit(0)
    for split_width in (initial_width, 1):
        hot_keys = find_hot_keys(pending, "key")
        if hot_keys.isEmpty():
            return ranges.union(shard_and_compare(pending, pending.count()))
        non_skewed = lookup_join(pending, hot_keys, ["key"], "left_anti")
        ranges = ranges.union(shard_and_compare(non_skewed, pending.count()))
        pending = stage(
            _split_regions(
                lookup_join(pending, hot_keys, ["key"], "left_semi"),
                split_width,
                min_length,
            )
        )
    duplicate_windows = pending.groupBy("data").count().where("count > 1").drop("count")
    return ranges.union(
        lookup_join(pending, duplicate_windows, ["data"], "left_semi").select(
            ranges.columns
        )
    )


def _split_regions(regions: DataFrame, width: int, min_length: int) -> DataFrame:
    """Split regions into subregions by bucketing their windows on ``anchor offset // width``."""

    def slice_data(offset: Column, length: Column | int) -> Column:
        return F.substr("data", (offset + 1).cast("int"), F.lit(length).cast("int"))

    lead = F.col("lead")
    last_lead = F.col("lead") - (F.length("data") - min_length)
    parts = F.explode(F.sequence(F.floor(last_lead / width), F.floor(lead / width)))
    part_start = F.col("part") * width
    min_lead = F.greatest(last_lead, part_start)
    max_lead = F.least(lead, part_start + width - 1)
    return regions.withColumn("part", parts).select(
        *DOCUMENT_KEY,
        (F.col("start") + lead - max_lead).cast("int").alias("start"),
        (F.col("start") + lead - min_lead + min_length).cast("int").alias("end"),
        max_lead.cast("int").alias("lead"),
        slice_data(lead - max_lead, min_length + max_lead - min_lead).alias("data"),
        F.xxhash64("part", slice_data(lead - part_start, min_length - width + 1)).alias(
            "key"
        ),
    )


def _repeated_ranges(shard: pa.Table, min_length: int) -> dict:
    """Return the ranges of windows that occur in multiple regions at the same anchor offset."""
    contents = shard["data"].to_numpy()
    leads = shard["lead"].to_numpy()
    starts = shard["start"].to_numpy()
    last_leads = leads - (shard["end"].to_numpy() - starts - min_length)
    regions = list(zip(contents, leads.tolist()))
    forward_rank, forward_lcp = _suffix_ranks_and_lcp(
        [data[lead:] for data, lead in regions], min_length
    )
    backward_rank, backward_lcp = _suffix_ranks_and_lcp(
        [data[:lead][::-1] for data, lead in regions], min_length
    )

    # Column ``min_length - lead`` flags the window with that lead; the outer two are zero padding.
    is_repeated = np.zeros((len(shard), min_length + 2), np.int8)
    for lead in range(last_leads.min(), leads.max() + 1):
        active_rows = np.flatnonzero((last_leads <= lead) & (lead <= leads))
        forward_group = np.cumsum(forward_lcp < min_length - lead)[
            forward_rank[active_rows]
        ]
        backward_group = np.cumsum(backward_lcp < lead)[backward_rank[active_rows]]
        is_repeated[active_rows, min_length - lead] = pd.Index(
            forward_group << 32 | backward_group
        ).duplicated(keep=False)
    row_indices, boundaries = np.nonzero(np.diff(is_repeated))
    positions = (starts + leads - min_length)[row_indices] + boundaries
    ranges = {"start": positions[::2] + 1, "end": positions[1::2] + min_length}
    return {name: shard[name].take(row_indices[::2]) for name in DOCUMENT_KEY} | ranges


def _suffix_ranks_and_lcp(
    suffixes: list[bytes], length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each padded suffix's rank and, by rank, its LCP length with the previous suffix."""
    padded = np.array(suffixes, f"S{length}")
    order = np.argsort(padded)
    matrix = padded[order].view(np.uint8).reshape(-1, length)
    mismatches = matrix[1:] != matrix[:-1]
    lcp = np.where(mismatches.any(1), mismatches.argmax(1), length)
    return np.argsort(order), np.concatenate([[0], lcp]).astype(np.int32)
