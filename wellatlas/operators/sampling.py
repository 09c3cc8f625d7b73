"""Deterministic sampling and resampling.

All randomness comes from hashing a seed with the data, so results are independent of row order,
partitioning and task retries.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import quoted
from wellatlas.operators.aggregates import top_per_group
from wellatlas.operators.cleaning import drop_missing
from wellatlas.operators.ranking import cumulative_distribution


def stratified_sample(
    df: DataFrame, stratum_col: str, member_col: str, n: int, seed: int
) -> DataFrame:
    """Sample up to ``n`` distinct members uniformly from each stratum.

    ``weight`` is the sampling weight: the number of members each sampled member represents.
    """
    members = (
        drop_missing(df, [stratum_col, member_col])
        .select(stratum_col, member_col)
        .distinct()
    )
    stratum_sizes = members.groupBy(stratum_col).agg(F.count("*").alias("stratum_size"))
    random_order = [F.xxhash64(F.lit(seed), stratum_col, member_col), member_col]
    return (
        top_per_group(members, [stratum_col], random_order, n)
        .join(stratum_sizes, stratum_col)
        .select(
            stratum_col,
            F.col("rank_no").alias("sample_no"),
            member_col,
            "stratum_size",
            F.expr(f"stratum_size / least(stratum_size, {n}) AS weight"),
        )
    )


def bootstrap_means(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    seed: int,
    resamples: int = 400,
    confidence: float = 0.95,
    min_rows: int = 1,
) -> DataFrame:
    """Compute each group's ``n``, ``mean`` and percentile bootstrap CI (``ci_low``, ``ci_high``).

    Uses the Poisson bootstrap (Hanley and MacGibbon, 2006): each row appears in a resample a
    Poisson(1) number of times. The ``k`` rows that share a value then need just one Poisson(``k``)
    draw, so after one counting pass the cost depends only on the number of distinct values.
    """

    @F.arrow_udf("array<bigint>")
    def draw_poisson_counts(counts: pa.Array, seeds: pa.Array) -> pa.Array:
        count_seed_pairs = zip(counts.to_numpy(), seeds.to_numpy().view(np.uint64))
        draws = [
            np.random.default_rng(row_seed).poisson(count, resamples)
            for count, row_seed in count_seed_pairs
        ]
        return pa.array(draws, pa.list_(pa.int64()))

    frequencies = cumulative_distribution(df, keys, value_col).filter(
        F.col("copies_total") >= min_rows
    )
    draws = draw_poisson_counts("copies", F.xxhash64(F.lit(seed), *keys, value_col))
    # Resample 0 is the original data.
    resample_means = (
        frequencies.select(
            *keys,
            value_col,
            F.posexplode(F.concat(F.array("copies"), draws)).alias("resample", "rows"),
        )
        .groupBy(*keys, "resample")
        .agg(
            F.expr("sum(rows) AS n"),
            F.expr(
                f"try_divide(sum(rows * double({quoted(value_col)})), sum(rows)) AS mean"
            ),
        )
    )
    tail_prob = (1 - confidence) / 2
    ci_bounds = f"percentile(if(resample > 0, mean, NULL), array({tail_prob}D, {1 - tail_prob}D))"
    return resample_means.groupBy(*keys).agg(
        F.expr("min_by(n, resample) AS n"),
        F.expr("min_by(mean, resample) AS mean"),
        F.expr(f"{ci_bounds}[0] AS ci_low"),
        F.expr(f"{ci_bounds}[1] AS ci_high"),
    )
