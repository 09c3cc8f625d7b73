"""Readers for the corpus tables and column helpers shared by all operators.

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
* ``embeddings``: ``vec_id``, ``embedding``
* ``pages``: ``page_id``, ``url``, ``html``
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellatlas.frames import column
from wellatlas.sources.tables import repartition_for_parallelism, table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_DOC_ID = 2**63 - 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, partitioned to use all cores."""
    path = table_path(data_dir, table_name)
    return repartition_for_parallelism(spark.read.parquet(path), path)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(col_name: str = "text") -> Column:
    """Return a column cast to string, with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def document_key_columns() -> list[Column]:
    """Return the composite key ``doc_order``, ``text_hash`` used to identify and sort documents.

    The key works even if ids are null or duplicated. Documents with a null id sort last, and rows
    with the same id and text have the same key.
    """
    return [
        F.coalesce(doc_id(), F.lit(MAX_DOC_ID)).alias("doc_order"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def pack_input_row(df: DataFrame, *working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``working_cols``."""
    return df.select(F.struct(*map(column, df.columns)).alias("row"), *working_cols)


def unpack_input_row(
    df: DataFrame, result_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns nested by :func:`pack_input_row` and add ``result_cols``.

    A result column replaces the input column of the same name, ignoring case.
    """
    new_cols = {
        name.lower(): col.alias(name) for name, col in (result_cols or {}).items()
    }
    input_names = df.schema["row"].dataType.names
    restored_cols = [
        new_cols.pop(name.lower(), F.col("row")[name].alias(name))
        for name in input_names
    ]
    return df.select(*restored_cols, *new_cols.values())
