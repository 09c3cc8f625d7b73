"""Readers for the input tables, each a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellatlas.schemas import INPUT_TABLES
from wellatlas.session import broadcast_limit
from wellatlas.sources.countries import country_regions
from wellatlas.storage import file_count, stored_bytes

# Conservative estimate of a lookup table's in-memory hash table size relative to its Parquet size.
PARQUET_EXPANSION_FACTOR = 50

# Typical row group size. Parquet files can only be split at row group boundaries.
ROW_GROUP_BYTES = 128 * 1024 * 1024
MIN_TASK_BYTES = 256 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set ``spread`` to repartition before expensive per-row work, such as parsing or writing text.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(INPUT_TABLES[name]).parquet(path)
    return repartition_for_parallelism(df, path) if spread else df


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition a DataFrame just read from ``path`` if it has too few splits to use all cores."""
    spark = df.sparkSession
    size_bytes = stored_bytes(spark, path)
    num_splits = max(file_count(spark, path), size_bytes // ROW_GROUP_BYTES, 1)
    num_tasks = min(spark.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES)
    # Hash-partition on the file row index to avoid the sort that a round-robin repartition needs.
    return (
        df.repartition(num_tasks, "_metadata.row_index")
        if num_tasks >= 2 * num_splits
        else df
    )


def read_survey(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the survey table: one row per submission."""
    return read_table(spark, data_dir, "survey_responses", spread)


def read_export_records(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the raw survey export: one row per CSV record."""
    return read_table(spark, data_dir, "survey_export", spread)


def read_indicators(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the indicators table: one row per reported value."""
    return read_table(spark, data_dir, "indicator_rows", spread)


def read_responses(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the indicator service response log: one row per request."""
    return read_table(spark, data_dir, "api_responses", spread)


def read_country_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the country-to-region lookup, with a broadcast hint only if its files are small."""
    table_names = ("country_codes", "country_continents")
    lookup_df = country_regions(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
    size_bytes = sum(
        stored_bytes(spark, table_path(data_dir, name)) for name in table_names
    )
    return (
        F.broadcast(lookup_df)
        if size_bytes * PARQUET_EXPANSION_FACTOR <= broadcast_limit(spark)
        else lookup_df
    )
