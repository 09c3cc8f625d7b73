"""Grouped aggregations. All use map-side partial aggregation, so hot keys do not skew the shuffle.

Rows with a missing group key are dropped. Missing measure values are ignored, and a group with
only missing values is kept with a null result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellatlas.frames import column, quoted
from wellatlas.functions.numeric import nan_to_null, round_half_even
from wellatlas.operators.cleaning import drop_missing
from wellatlas.operators.ranking import running_totals


def mean(measure: Column | str, decimals: int | None = None) -> Column:
    """Return a mean aggregate that is null if undefined and rounded if ``decimals`` is given."""
    value = column(measure) if isinstance(measure, str) else measure
    average = nan_to_null(F.avg(nan_to_null(value)))
    return average if decimals is None else round_half_even(average, decimals)


def grouped_mean(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column | str],
    decimals: int | None = None,
) -> DataFrame:
    """Compute unweighted means per group. ``measures`` maps output names to input columns."""
    mean_exprs = (
        mean(measure, decimals).alias(name) for name, measure in measures.items()
    )
    return drop_missing(df, keys).groupBy(*keys).agg(*mean_exprs)


def pivot_mean(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    output_names: Mapping[str, str],
    measure: Column,
    decimals: int | None = None,
) -> DataFrame:
    """Return one row per group, with the mean of ``measure`` for each value of ``pivot_col``.

    ``output_names`` maps pivot values to column names, so a value that never occurs still gets a
    column. Conditional aggregation needs one shuffle, whereas ``DataFrame.pivot`` needs two.
    """
    long_df = df.select(*keys, pivot_col, measure.alias("_measure"))
    pivot_value = column(pivot_col)
    value = F.col("_measure")
    measures = {
        name: F.when(pivot_value == code, value) for code, name in output_names.items()
    }
    return grouped_mean(long_df, keys, measures, decimals)


def grouped_any(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Compute the logical OR of a 0/1 column per group, dropping groups where it is all null."""
    flags_df = (
        drop_missing(df, keys).groupBy(*keys).agg(F.max(flag_col).alias(flag_col))
    )
    return drop_missing(flags_df, [flag_col])


def value_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each distinct combination of ``keys``, including null keys."""
    return df.groupBy(*map(quoted, keys)).agg(F.count("*").alias("row_count"))


def value_shares(df: DataFrame, col_name: str) -> DataFrame:
    """Return ``row_count``, ``percentage`` (one decimal) and ``rank_no`` per non-null value.

    Rank 1 is the most frequent value; ties are broken by ascending value.
    """
    counts_df = value_counts(drop_missing(df, [col_name]), [col_name]).withColumn(
        "place", F.lit(1)
    )
    ranked_df = running_totals(
        counts_df, [], [F.desc("row_count"), col_name], ["row_count", "place"]
    )
    return ranked_df.select(
        col_name,
        "row_count",
        round_half_even(F.expr("100 * row_count / row_count_total"), 1).alias(
            "percentage"
        ),
        F.expr("cast(place_so_far AS int) AS rank_no"),
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values.

    Nulls sort lowest, and null keys are kept. The remaining columns break ties, so the result is
    deterministic. Unlike a window, the aggregate shuffles at most one row per key and task.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_row = F.max(F.struct(*map(quoted, (*order_by, *other_cols)))).alias(
        "_winner"
    )
    # Spark uses a sort-based aggregate here, which is fastest with a numeric leading key.
    latest_df = (
        df.groupBy(F.xxhash64(*keys), *keys).agg(latest_row).select(*keys, "_winner.*")
    )
    return latest_df.select(*map(quoted, df.columns))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_no``.

    For ``n`` up to 1000, Spark applies the limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", row_number).filter(F.col("rank_no") <= n)
