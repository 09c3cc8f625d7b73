"""Helpers to select, filter, rename, union and sort DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from wellatlas.frames import (
    FLOATING_TYPES,
    all_of,
    any_of,
    column,
    columns_of_type,
    quoted,
)
from wellatlas.functions.numeric import nan_to_null


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the listed columns in order, skipping any that are not in the schema."""
    return df.select(*(quoted(name) for name in columns if name in df.columns))


def select_numeric(df: DataFrame) -> DataFrame:
    """Select the numeric columns."""
    return select_existing(df, columns_of_type(df, NumericType))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once, so that names can be swapped. Unknown names are ignored."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def filter_codes(df: DataFrame, col_name: str, values: Sequence[str]) -> DataFrame:
    """Keep rows where ``col_name`` is in ``values``. The predicate is pushed down to the scan."""
    return df.filter(column(col_name).isin(*values))


def not_missing_conditions(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return one predicate per listed column, true where it is neither null nor NaN."""
    float_cols = columns_of_type(df, FLOATING_TYPES)
    return [
        F.isnotnull(nan_to_null(column(name)) if name in float_cols else quoted(name))
        for name in columns
    ]


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any listed column.

    Unlike ``dropna``, this allows predicate pushdown.
    """
    return df.filter(all_of(not_missing_conditions(df, columns)))


def drop_all_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where all listed columns are null or NaN."""
    return df.filter(any_of(not_missing_conditions(df, columns)))


def distinct_values(df: DataFrame, col_name: str, drop_null: bool = False) -> DataFrame:
    """Return the distinct values of one column."""
    return (
        (drop_missing(df, [col_name]) if drop_null else df)
        .select(quoted(col_name))
        .distinct()
    )


def nans_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns."""
    float_cols = columns_of_type(df, FLOATING_TYPES)
    return df.withColumns({name: nan_to_null(column(name)) for name in float_cols})


def markers_to_null(
    df: DataFrame, markers: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace exact matches of ``markers`` with null, by default in every string column."""
    marker_array = F.lit(list(markers)).cast("array<string>")
    col_names = columns_of_type(df, StringType) if columns is None else columns
    string_cols = {name: column(name) for name in col_names}
    return df.withColumns(
        {
            name: F.when(~F.array_contains(marker_array, col), col)
            for name, col in string_cols.items()
        }
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling absent columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sort_report(
    df: DataFrame, keys: Sequence[str], descending: bool = False
) -> DataFrame:
    """Sort a report by its keys, using range partitioning rather than a single task."""
    return df.orderBy(*map(quoted, keys), ascending=not descending)


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows in the given order. Each task keeps only its local top ``n``."""
    return sort_report(df, order_by).limit(n)
