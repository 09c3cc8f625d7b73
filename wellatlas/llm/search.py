"""Exact top-k search by inner product.

Queries are partitioned into blocks and candidates into shards, both of bounded size, so neither
side has to fit in memory. Each (block, shard) pair is a tile: one task multiplies its two
matrices and keeps the top k results per query. The partial results are then merged with a tree
aggregation.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import stage
from wellatlas.llm.batches import arrow_schema, list_lengths, ship_library

# Maximum number of scores a task holds in memory at once.
MAX_SCORES_PER_CHUNK = 1 << 21
INT64_INFO = np.iinfo(np.int64)

TOP_K_SCHEMA = (
    "row_no long, query_id long, best array<struct<loss: long, vec_id: long>>"
)


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    tile_components: int = 1 << 21,
    fan_in: int = 32,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; rows where either is null are ignored.
    Ties are broken by the smaller id, and candidates with the query's own id are excluded. Neither
    input is deduplicated. Shorter vectors are zero-padded. Scores are exact, but clamped to the
    int64 range. Each block or shard holds about ``tile_components`` values, and each merge step
    combines at most ``fan_in`` partial results.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1 and fan_in at least 2.")
    spark = queries.sparkSession
    ship_library(spark)
    queries, num_blocks = _partition_evenly(queries, "block", tile_components, 1)
    parallelism = spark.sparkContext.defaultParallelism
    candidates, num_shards = _partition_evenly(
        candidates, "shard", tile_components, math.ceil(parallelism / num_blocks)
    )

    query_tiles = queries.withColumn("shard", _explode_range(num_shards)).groupBy(
        "block", "shard"
    )
    candidate_tiles = candidates.withColumn(
        "block", _explode_range(num_blocks)
    ).groupBy("block", "shard")
    schema = f"{TOP_K_SCHEMA}, shard int"
    search = partial(_search_tile, k=k, schema=arrow_schema(schema))
    results = query_tiles.cogroup(candidate_tiles).applyInArrow(
        lambda block, shard: search(block, shard), schema
    )

    merged_top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while num_shards > 1:
        parent_shard = F.expr(f"shard div {fan_in}").alias("shard")
        results = results.groupBy("row_no", "query_id", parent_shard).agg(merged_top_k)
        num_shards = math.ceil(num_shards / fan_in)
    return results.select("query_id", F.posexplode("best")).selectExpr(
        "query_id", "pos + 1 AS rank", "col.vec_id", "~col.loss AS score"
    )


def _partition_evenly(
    vectors: DataFrame, partition_col: str, target_components: int, min_partitions: int
) -> tuple[DataFrame, int]:
    """Assign rows evenly to partitions regardless of data skew; also return the partition count."""
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<long>) AS vector"
    )
    rows = stage(
        typed_df.withColumn("row_no", F.monotonically_increasing_id())
    ).dropna()
    num_rows, max_dim = rows.selectExpr("count(*)", "nvl(max(size(vector)), 0)").first()
    num_partitions = max(
        min_partitions, math.ceil(num_rows * (max_dim + 1) / target_components)
    )
    return (
        rows.withColumn(
            partition_col,
            F.pmod(F.xxhash64("row_no"), F.lit(num_partitions)).cast("int"),
        ),
        num_partitions,
    )


def _explode_range(stop: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(stop - 1)))


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, schema: pa.Schema
) -> pa.Table:
    """Return the tile's top ``k`` per query. ``loss`` is ``~score``, so lists sort ascending."""
    if not (len(block) and len(shard)):
        return schema.empty_table()
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    query_matrix, candidate_matrix = _exact_operands(
        _to_matrix(block["vector"]), _to_matrix(shard["vector"])
    )
    top_k_lists = []
    chunk_size = max(1, MAX_SCORES_PER_CHUNK // len(candidate_ids))
    for start in range(0, len(query_matrix), chunk_size):
        scores = query_matrix[start : start + chunk_size] @ candidate_matrix.T
        if scores.dtype == object:
            scores = scores.clip(INT64_INFO.min, INT64_INFO.max)
        for query_id, losses in zip(query_ids[start:], ~scores.astype(np.int64)):
            not_self = candidate_ids != query_id
            top_k_lists.append(
                _select_k_smallest(losses[not_self], candidate_ids[not_self], k)
            )
    return pa.table(
        [block["row_no"], query_ids, top_k_lists, block["shard"]], schema=schema
    )


def _select_k_smallest(
    losses: np.ndarray, ids: np.ndarray, k: int
) -> list[tuple[int, int]]:
    """Return the ``k`` smallest (loss, id) pairs without a full sort. ``ids`` must be ascending."""
    if len(losses) > k:
        cutoff = np.partition(losses, k - 1)[k - 1]
        indices = np.concatenate(
            [np.flatnonzero(losses < cutoff), np.flatnonzero(losses == cutoff)]
        )[:k]
        losses, ids = losses[indices], ids[indices]
    return sorted(zip(losses.tolist(), ids.tolist()))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = list_lengths(vectors)
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().fill_null(
        0
    )
    return matrix


def _exact_operands(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to float64 if their product stays exact, otherwise to Python integers."""
    dim = min(left.shape[1], right.shape[1])
    max_abs = [
        np.abs(matrix.astype(np.float64)).max(initial=0) for matrix in (left, right)
    ]
    dtype = np.float64 if dim * max_abs[0] * max_abs[1] < 2**53 else object
    return left[:, :dim].astype(dtype), right[:, :dim].astype(dtype)
