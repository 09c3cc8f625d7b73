"""Helpers for referencing columns, creating literal DataFrames and truncating lineage."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
)

from wellatlas.storage import scratch_folder, shared_folder

FLOATING_TYPES = (FloatType, DoubleType)
VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
BYTES_PER_FIELD = 16


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return F.col(quoted(name))


def columns_of_type(df: DataFrame, types: type | tuple[type, ...]) -> list[str]:
    """Return the names of the columns whose data type is one of ``types``."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Return a true literal if there are none."""
    return reduce(and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Return a false literal if there are none."""
    return reduce(or_, list(conditions) or [F.lit(False)])


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not rows:
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return spark.range(0).select(*null_cols)
    return spark.createDataFrame(pa.table(dict(zip(schema.names, zip(*rows)))), schema)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch directory as compressed Parquet and read it back.

    Prefer this to :func:`materialize` for large or wide DataFrames.
    """
    path = f"{scratch_folder(df.sparkSession)}/table"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


class MeasuredFrame(NamedTuple):
    """A materialized DataFrame with its row count and approximate in-memory size."""

    frame: DataFrame
    rows: int
    size_bytes: int


def materialize_and_measure(df: DataFrame) -> MeasuredFrame:
    """Materialize ``df`` and measure its size, which Spark can only estimate before execution."""
    size_exprs = [str(BYTES_PER_FIELD * len(df.columns))] + [
        f"coalesce(octet_length(cast({quoted(name)} AS string)), 0)"
        for name in columns_of_type(df, VARIABLE_WIDTH_TYPES)
    ]
    materialized_df = materialize(df)
    row_count, size_bytes = materialized_df.selectExpr(
        "count(*)", f"nvl(sum({' + '.join(size_exprs)}), 0)"
    ).first()
    return MeasuredFrame(materialized_df, row_count, size_bytes)
