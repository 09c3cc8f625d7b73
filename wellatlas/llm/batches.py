"""Helpers for running this package's NumPy and Arrow code in Spark tasks on size-bounded slices."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import wellatlas
from wellatlas.storage import qualify_path, scratch_folder, write_bytes

MEGABYTE = 1 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(wellatlas.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_folder(spark)}/wellatlas-tasks.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(qualify_path(spark, path))
    _shipped_contexts.add(spark.sparkContext)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str | StructType,
    sized_by: str = "text",
    slice_size: int = 2 * MEGABYTE,
) -> DataFrame:
    """Apply ``func``, which returns a dict of columns, to size-bounded slices of each batch.

    A slice holds up to ``slice_size`` bytes or list elements of the ``sized_by`` column, plus at
    most one extra row.
    """
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    output_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _slice_batch(batch, sized_by, slice_size):
                yield pa.RecordBatch.from_pydict(
                    func(batch_slice), schema=output_schema
                )
                pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def derive_columns(
    df: DataFrame,
    input_col: str,
    func: Callable[[pa.Array], dict],
    result_ddl: str,
    slice_size: int = 2 * MEGABYTE,
) -> DataFrame:
    """Replace ``input_col`` with the ``result_ddl`` columns that ``func`` computes from it."""
    passthrough_schema = df.drop(input_col).schema.toNullable()
    schema = StructType([*passthrough_schema, *StructType.fromDDL(result_ddl)])

    def derive(batch: pa.RecordBatch) -> dict:
        return {name: batch[name] for name in passthrough_schema.names} | func(
            batch[input_col]
        )

    return map_slices(df, derive, schema, input_col, slice_size)


def _slice_batch(
    batch: pa.RecordBatch, sized_by: str, limit: int
) -> Iterator[pa.RecordBatch]:
    values = batch[sized_by]
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy()
    starts = np.unique(lengths_to_offsets(sizes)[:-1] // limit, return_index=True)[
        1
    ].tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def expand_indices(indices: pa.ListArray, replacements: pa.ListArray) -> pa.ListArray:
    """Replace each index in each list with the elements of ``replacements[index]``."""
    selected = replacements.take(indices.flatten())
    return build_list_array(
        selected.offsets.to_numpy()[lengths_to_offsets(list_lengths(indices))],
        selected.values,
    )


class TextParts(NamedTuple):
    """Dictionary-encoded words or lines of a batch of texts, in their original order.

    ``ids`` index into ``distinct``, and ``owners`` holds the index of each part's source text.
    """

    ids: np.ndarray
    owners: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> TextParts:
    """Split texts into words on ASCII whitespace."""
    return _encode_non_blank(pc.ascii_split_whitespace(texts))


def split_lines(texts: pa.Array) -> TextParts:
    """Split texts into lines, dropping blank lines."""
    return _encode_non_blank(pc.split_pattern(texts, "\n"))


def _encode_non_blank(parts: pa.ListArray) -> TextParts:
    encoded = parts.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )[ids]
    text_indices = np.repeat(np.arange(len(parts)), list_lengths(parts))
    return TextParts(ids[non_blank], text_indices[non_blank], encoded.dictionary)
