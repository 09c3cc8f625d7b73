"""Readers for untrusted external CSV files and for CSV files written by this library.

Every record in an external file is parsed into a row, skipped as an empty line or header, or
returned as a reject. If no field contains a line break, ``multi_line=False`` makes reading cheaper.
"""

import logging
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from wellatlas import storage
from wellatlas.csv_format import READ_BACK_OPTIONS
from wellatlas.frames import create_literal_df, materialize, quoted, stage
from wellatlas.operators.cleaning import markers_to_null, union_all
from wellatlas.operators.joins import lookup_join
from wellatlas.operators.profiling import infer_types
from wellatlas.session import run_concurrently
from wellatlas.sources.csv_lines import read_records
from wellatlas.sources.csv_records import cast_verbatim, cast_with_null_markers
from wellatlas.vocabulary import MISSING_MARKERS

logger = logging.getLogger(__name__)

INFERRED_TYPES = {"bigint": LongType(), "double": DoubleType(), "string": StringType()}
MAX_COLUMNS = 10_000


class CsvReadResult(NamedTuple):
    """The parsed ``rows``, ``rejects`` and record ``counts`` of a CSV read.

    Rejects have ``file``, ``raw_text`` and a ``reason``: broken_quoting or too_many_fields. Counts
    cover ``accepted``, ``skipped`` and ``rejected`` records, excluding each file's first header.
    """

    rows: DataFrame
    rejects: DataFrame
    counts: dict[str, int]


def read_csv_fields(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    row_id_col: str | None = None,
) -> CsvReadResult:
    """Read CSV files as string columns using each file's header. Empty or missing fields are null.

    Column names match case-insensitively across files and keep the first file's casing. A header
    that is malformed or has duplicate names raises ``ValueError``. If set, ``row_id_col`` names a
    leading column of monotonically increasing row IDs.
    """
    records_df = stage(read_records(spark, path, multi_line))
    first_record = F.min(F.struct("place", "fields")).alias("header")
    headers_df = materialize(
        records_df.filter(F.col("raw_text") != "").groupBy("file").agg(first_record)
    )
    names = _merge_headers(headers_df)
    header_names = F.transform("header.fields", lambda name: F.lower(name))
    merged_names = F.lit(names).cast("array<string>")
    field_indexes = F.transform(
        merged_names,
        lambda name: F.array_position(header_names, F.lower(name)).cast("int") - 1,
    )
    layouts_df = headers_df.select(
        "*", header_names.alias("names"), field_indexes.alias("places")
    )

    reason_sql = """CASE WHEN raw_text = '' THEN 'skipped'
        WHEN place = header.place THEN 'header'
        WHEN fields IS NULL THEN 'broken_quoting'
        WHEN size(fields) > size(names) THEN 'too_many_fields'
        WHEN lower(fields[0]) = names[0] AND transform(fields, x -> lower(x)) = names THEN 'skipped'
        ELSE 'accepted' END"""
    classified_df = lookup_join(records_df, layouts_df, ["file"], "left").withColumn(
        "reason", F.expr(reason_sql)
    )
    is_reject = F.col("reason").isin("broken_quoting", "too_many_fields")
    counts = classified_df.select(
        *(
            F.count_if(F.col("reason") == reason).alias(reason)
            for reason in ("accepted", "skipped")
        ),
        F.count_if(is_reject).alias("rejected"),
    ).first()
    if counts.rejected:
        logger.warning("%d records in %s cannot be read.", counts.rejected, path)
    columns = [f"place.line_no AS {quoted(row_id_col)}"] if row_id_col else []
    columns += [
        f"nullif(get(fields, places[{i}]), '') AS {quoted(n)}"
        for i, n in enumerate(names)
    ]
    accepted_df = classified_df.filter("reason = 'accepted'").selectExpr(*columns)
    rejected_df = classified_df.filter(is_reject).select("file", "raw_text", "reason")
    return CsvReadResult(accepted_df, rejected_df, counts.asDict())


def _merge_headers(headers_df: DataFrame) -> list[str]:
    """Return the distinct column names across all headers, in first-seen order and casing."""
    distinct_count_sql = (
        "size(array_distinct(transform(header.fields, name -> lower(name))))"
    )
    if invalid_header := headers_df.filter(
        f"header.fields IS NULL OR {distinct_count_sql} < size(header.fields)"
    ).first():
        raise ValueError(
            f"The header of {invalid_header.file} is broken or names a column twice."
        )
    names_df = headers_df.select(
        "file", F.posexplode("header.fields").alias("position", "name")
    )
    first_seen_df = names_df.groupBy(F.lower("name")).agg(
        F.min(F.struct(*names_df.columns)).alias("first")
    )
    name_rows = first_seen_df.select("first.*").take(MAX_COLUMNS + 1)
    if len(name_rows) > MAX_COLUMNS:
        raise ValueError(
            f"The files name over {MAX_COLUMNS} columns; do they have headers?"
        )
    return [row.name for row in sorted(name_rows)]


def complete_schema(
    df: DataFrame,
    partial_schema: StructType | None,
    markers: Sequence[str] = MISSING_MARKERS,
) -> StructType:
    """Build a schema for ``df``, inferring types not in ``partial_schema`` (case-insensitive)."""
    types = {field.name.lower(): field.dataType for field in partial_schema or []}
    untyped_cols = [quoted(name) for name in df.columns if name.lower() not in types]
    if untyped_cols:
        for row in infer_types(
            markers_to_null(df.select(*untyped_cols), markers)
        ).collect():
            types[row.column_name.lower()] = INFERRED_TYPES[row.inferred_type]
    return StructType([StructField(name, types[name.lower()]) for name in df.columns])


def read_csv_na(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    markers: Sequence[str] = MISSING_MARKERS,
    multi_line: bool = True,
) -> CsvReadResult:
    """Read CSV into typed columns, converting missing-value markers to null.

    Types are inferred for columns not in ``schema``.
    """
    result = read_csv_fields(spark, path, multi_line)
    full_schema = complete_schema(result.rows, schema, markers)
    return result._replace(
        rows=cast_with_null_markers(result.rows, full_schema, markers)
    )


def read_csv_verbatim(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
) -> CsvReadResult:
    """Like :func:`read_csv_na`, but string columns keep ``None``, ``NA`` and empty strings."""
    result = read_csv_fields(spark, path, multi_line)
    return result._replace(
        rows=cast_verbatim(result.rows, complete_schema(result.rows, schema))
    )


def read_csv_output(
    spark: SparkSession, path: str, schema: StructType, keep_empty_text: bool = False
) -> DataFrame:
    """Read files written by ``write_csv``. A field that does not match the schema fails the job.

    Empty strings are read as null unless ``keep_empty_text`` is set.
    """
    reader = spark.read.options(**READ_BACK_OPTIONS).schema(schema)
    if keep_empty_text:
        # Spark nulls any field equal to nullValue, even if quoted, so use one that never occurs.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.csv(path)


def read_optional_extract(
    spark: SparkSession, path: str, schema: StructType, keep_empty_text: bool = False
) -> DataFrame:
    """Read a staged CSV extract by column name, returning exactly the columns of ``schema``.

    Missing columns are null. A missing extract logs a warning and returns an empty DataFrame.
    """
    empty_df = create_literal_df(spark, [], schema)
    if not storage.exists(spark, path):
        logger.warning("There is no extract at %s; it counts as empty.", path)
        return empty_df
    header_schema = spark.read.options(**READ_BACK_OPTIONS).csv(path).schema
    read_schema = StructType(
        [schema[f.name] if f.name in schema.names else f for f in header_schema]
    )
    extract_df = read_csv_output(spark, path, read_schema, keep_empty_text)
    return union_all([empty_df, extract_df]).select(*map(quoted, schema.names))


def union_extracts(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Union staged extracts by column name, tolerating missing files and columns."""
    read_tasks = (
        lambda path=path: read_optional_extract(spark, path, schema) for path in paths
    )
    return union_all(run_concurrently(spark, read_tasks))
