"""Spark session setup, library configuration, and concurrent execution of independent actions."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

BROADCAST_BYTES_KEY = "spark.wellatlas.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.wellatlas.rowsPerTask"
SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

MAX_CONCURRENT_ACTIONS = 8

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column costs more than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("wellatlas")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(config or {})}).getOrCreate()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def task_row_limit(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "500000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def session_for_row_count(spark: SparkSession, row_count: int) -> SparkSession:
    """Return a session sized to scan and shuffle about :func:`task_row_limit` rows per task.

    Spark splits scans by compressed size, which is a poor proxy for the number of rows per task.
    Partition counts are only ever increased, and only in a new session, so ``spark`` is unchanged.
    """
    num_tasks = math.ceil(row_count / task_row_limit(spark))
    scan_partitions = int(
        spark.conf.get(SCAN_PARTITIONS_KEY, None)
        or spark.sparkContext.defaultParallelism
    )
    partition_counts = {
        SCAN_PARTITIONS_KEY: scan_partitions,
        SHUFFLE_PARTITIONS_KEY: shuffle_partitions(spark),
    }
    overrides = {
        key: str(num_tasks)
        for key, count in partition_counts.items()
        if count < num_tasks
    }
    if not overrides:
        return spark
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Every action that was started has finished by the time this returns or raises.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
