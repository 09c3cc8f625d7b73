"""File writers. Each table is a directory of part files that executors write in parallel.

Rewriting a table overwrites its previous output. Writing to a path with other content fails.
"""

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from wellatlas import storage
from wellatlas.csv_format import WRITE_OPTIONS
from wellatlas.frames import materialize, quoted
from wellatlas.operators.cleaning import nans_to_null, sort_report

logger = logging.getLogger(__name__)

# Later runs detect completed output by its _SUCCESS marker, which some clusters disable.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
FILE_WRITERS_PER_TASK = 32
_file_writers_lock = Lock()


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header and RFC 4180 quoting, overwriting any previous output.

    Null and NaN are written as empty fields, and empty strings as a pair of quotes.
    """
    storage.check_replaceable(df.sparkSession, path)
    nans_to_null(df).write.options(**WRITE_OPTIONS, **SUCCESS_MARKER_OPTIONS).csv(
        path, mode="overwrite"
    )


def write_sorted_csv(df: DataFrame, path: str, sort_keys: Sequence[str]) -> DataFrame:
    """Write CSV sorted ascending by ``sort_keys`` across part files in filename order.

    Returns the materialized DataFrame so that callers can reuse it without recomputation.
    """
    materialized = materialize(df)
    write_csv(sort_report(materialized, sort_keys), path)
    return materialized


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str | int
) -> DataFrame:
    """Write a Parquet table, overwriting any previous output, and return it read from ``path``."""
    storage.check_replaceable(df.sparkSession, path)
    writer = df.write.options(
        partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS, **options
    )
    with _concurrent_file_writers(df.sparkSession) if partition_by else nullcontext():
        writer.partitionBy(*partition_by).parquet(path, mode="overwrite")
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(quoted, df.columns))
    )


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task keep one file open per output partition instead of sorting its rows first.

    A task that exceeds the writer limit falls back to sorting its remaining rows, which may spill.
    A limit already configured on the session takes precedence.
    """
    with _file_writers_lock:
        configured_limit = spark.conf.get(MAX_FILE_WRITERS_KEY, None)
        spark.conf.set(MAX_FILE_WRITERS_KEY, configured_limit or FILE_WRITERS_PER_TASK)
        try:
            yield
        finally:
            if configured_limit is None:
                spark.conf.unset(MAX_FILE_WRITERS_KEY)


def write_report(
    spark: SparkSession, output_dir: str, name: str, metrics: Mapping
) -> None:
    """Log run metrics and write them to ``<output_dir>/reports/<name>.json``."""
    report_json = json.dumps(metrics, ensure_ascii=False)
    logger.info("%s: %s", name, report_json)
    storage.write_text(spark, f"{output_dir}/reports/{name}.json", report_json + "\n")
