"""Mergeable quantile sketches of non-negative values, stored as DataFrames.

Implements DDSketch (Masson, Rim and Lee, 2019): values are counted in buckets that grow
geometrically. A sketch has at most a few thousand rows regardless of input size, merging sums the
counts, and the result does not depend on the order or partitioning of the input.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Bucket for values up to about 1e-9, which are treated as zero.
ZERO_BUCKET = -1024


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group, as rows of ``bucket`` and ``count``. Null values are skipped."""
    log_index = F.ceil(F.log(value_col) / math.log(BUCKET_GROWTH_FACTOR))
    bucket = F.greatest(log_index, F.lit(ZERO_BUCKET)).cast("int").alias("bucket")
    return df.filter(F.isnotnull(value_col)).groupBy(*keys, bucket).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, to roll up finer-grained groups or combine separate runs."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def sketch_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's ``count`` and named quantiles, accurate to within ``RELATIVE_ERROR``."""
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("count").over(group_window.orderBy("bucket"))
    bucket_estimate = (
        2 * F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1)
    )
    value = F.when(F.col("bucket") > ZERO_BUCKET, bucket_estimate).otherwise(0.0)
    quantiles = (
        F.min(F.when(F.col("reached") >= probability, value)).alias(name)
        for name, probability in probabilities.items()
    )
    with_cdf = sketches.withColumn(
        "reached", cumulative_count / F.sum("count").over(group_window)
    )
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *quantiles)
