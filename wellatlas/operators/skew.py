"""Data skew detection: find hot keys, which have too many rows for one task, and isolate them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import column, materialize_and_measure, quoted
from wellatlas.session import broadcast_limit, task_row_limit

TASK_COUNT_COLUMN = "_hot_tasks"

# With uniform keys, no bucket exceeds the task row limit until a table needs this many tasks.
KEY_BUCKETS = 2**15


def key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the keys, cast to their types in ``df`` so it matches across tables.

    The hash is only used to route rows. Key equality is always checked on the keys themselves.
    """
    key_schema = df.select(*map(quoted, keys)).schema
    return F.xxhash64(
        *(column(field.name).try_cast(field.dataType) for field in key_schema)
    )


class HotKeys(NamedTuple):
    """A table's hot keys, identified by hash. Works with any table that has the key columns."""

    hashed: Column
    table: DataFrame

    def with_tasks(self, df: DataFrame) -> DataFrame:
        """Add ``TASK_COUNT_COLUMN``: the number of tasks the row's key needs (1 unless hot)."""
        joined = df.join(self.table, self.hashed == F.col("_hot_hash"), "left").drop(
            "_hot_hash"
        )
        return joined.withColumn(
            TASK_COUNT_COLUMN, F.coalesce(TASK_COUNT_COLUMN, F.lit(1))
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows with a hot key and the remaining rows."""
        annotated = self.with_tasks(df)
        is_hot = F.col(TASK_COUNT_COLUMN) > 1
        return annotated.filter(is_hot).drop(TASK_COUNT_COLUMN), annotated.filter(
            ~is_hot
        ).drop(TASK_COUNT_COLUMN)


def hot_key_candidate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows in oversized hash buckets: all hot keys and the few that share their buckets.

    When most keys are unique, this prefilter saves :func:`find_hot_keys` from shuffling a count
    per key. Each task emits at most ``KEY_BUCKETS`` counts, and at most that many bucket IDs are
    broadcast.
    """
    bucket = F.pmod(key_hash(df, keys), F.lit(KEY_BUCKETS))
    bucket_counts = df.groupBy(bucket.alias("_bucket")).count()
    hot_buckets = bucket_counts.filter(
        F.col("count") > task_row_limit(df.sparkSession)
    ).select("_bucket")
    return df.join(F.broadcast(hot_buckets), bucket == F.col("_bucket"), "left_semi")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys whose row count exceeds the task row limit, or None if there are none.

    Only hashes and partial counts are shuffled. The result has a broadcast hint if its measured
    size is within the broadcast limit.
    """
    hash_expr = key_hash(df, keys)
    row_limit = task_row_limit(df.sparkSession)
    task_count = F.ceil(F.count("*") / row_limit).cast("int").alias(TASK_COUNT_COLUMN)
    hot_hashes = (
        df.groupBy(hash_expr.alias("_hot_hash"))
        .agg(task_count)
        .filter(F.col(TASK_COUNT_COLUMN) > 1)
    )
    table, hot_key_count, size_bytes = materialize_and_measure(hot_hashes)
    can_broadcast = size_bytes <= broadcast_limit(df.sparkSession)
    return (
        HotKeys(hash_expr, F.broadcast(table) if can_broadcast else table)
        if hot_key_count
        else None
    )
