"""Helpers to read input tables as streams and run queries with the ``availableNow`` trigger."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wellatlas import storage
from wellatlas.sinks.files import write_parquet
from wellatlas.sources.tables import read_table, table_path

MIN_BATCHES = 3
MAX_FILES_PER_CORE = 4

# State grows with the number of respondents and pages, so store it on disk, not on the JVM heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    columns: Sequence[str],
    stream_dir: str,
) -> DataFrame:
    """Read selected columns of an input table as a stream, limiting the files per micro-batch.

    A directory is streamed in place, so the next run picks up newly added files. A single file
    cannot span micro-batches, so it is first split into part files under ``stream_dir``. If it
    changes later, new rows cannot be distinguished from old ones and resuming raises ``ValueError``.
    """
    df = read_table(spark, data_dir, table_name).select(*columns)
    path = table_path(data_dir, table_name)
    if not storage.is_folder(spark, path) or storage.exists(
        spark, f"{stream_dir}/input"
    ):
        path = _split_into_files(df, path, f"{stream_dir}/input")
    max_files = MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    files_per_trigger = max(
        min(storage.file_count(spark, path) // MIN_BATCHES, max_files), 1
    )
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_trigger
    )
    return reader.parquet(path)


def _split_into_files(df: DataFrame, source_path: str, parts_dir: str) -> str:
    spark = df.sparkSession
    size = storage.stored_bytes(spark, source_path)
    mtime = storage.modified_at(spark, source_path)
    version = f"{size} bytes, modified at {mtime}"
    if not storage.is_write_complete(spark, parts_dir):
        storage.write_text(spark, f"{parts_dir}.version", version)
        write_parquet(df, parts_dir, maxRecordsPerFile=ceil(df.count() / MIN_BATCHES))
    elif storage.read_text(spark, f"{parts_dir}.version") != version:
        raise ValueError(
            f"{source_path} has changed since this stream began. Start in a new output folder, and"
            " keep a table that grows as a folder of files."
        )
    return parts_dir


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, stream_dir: str
) -> None:
    """Process all available input, resuming from the checkpoint in ``stream_dir``, then stop.

    Unless overridden in the session config, state is stored in RocksDB with one partition per core.
    """
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    missing_conf = {
        name: value
        for name, value in (STATE_STORE_SETTINGS | shuffle_conf).items()
        if spark.conf.get(name, None) is None
    }
    writer = writer.option("checkpointLocation", f"{stream_dir}/checkpoint").trigger(
        availableNow=True
    )
    # A query copies the session config on start, so these defaults can be unset right afterwards.
    try:
        for name, value in missing_conf.items():
            spark.conf.set(name, value)
        query = writer.start()
    finally:
        for name in missing_conf:
            spark.conf.unset(name)
    try:
        query.awaitTermination()
    finally:
        query.stop()
