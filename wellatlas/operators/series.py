"""Operators on yearly time series, already aggregated to one row per key and period.

Each window partition holds one row per calendar period, regardless of the key's raw row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellatlas.frames import column


def with_previous(
    df: DataFrame, keys: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    """Add ``previous_period`` and ``previous_value`` from the preceding row in each series."""
    window = Window.partitionBy(*keys).orderBy(period_col)
    return df.withColumns(
        {
            "previous_period": F.lag(period_col).over(window),
            "previous_value": F.lag(value_col).over(window),
        }
    )


def interpolate_gaps(
    df: DataFrame, keys: Sequence[str], period_col: str, value_col: str, max_gap: int
) -> DataFrame:
    """Fill gaps of up to ``max_gap`` periods linearly, flagging new rows as ``interpolated``."""
    period_diff = column(period_col).cast("bigint") - F.col("previous_period")
    steps = F.when(period_diff <= max_gap + 1, period_diff).otherwise(1).cast("int")
    offset = F.col("_back")
    current_value = column(value_col)
    interpolated_value = current_value + (
        F.col("previous_value") - current_value
    ) * offset / F.col("_steps")
    return (
        with_previous(df, keys, period_col, value_col)
        .withColumn("_steps", steps)
        .withColumn("_back", F.explode(F.expr("sequence(0, _steps - 1)")))
        .select(
            *keys,
            (column(period_col) - offset).alias(period_col),
            F.when(offset > 0, interpolated_value)
            .otherwise(current_value)
            .alias(value_col),
            (offset > 0).alias("interpolated"),
        )
    )


def number_runs(
    df: DataFrame, keys: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    """Add ``run_no``, which starts at 1 in each series and increments when the value changes."""
    is_run_start = F.isnull("previous_period") | ~column(value_col).eqNullSafe(
        F.col("previous_value")
    )
    run_no = (
        F.count_if(is_run_start)
        .over(Window.partitionBy(*keys).orderBy(period_col))
        .cast("int")
    )
    numbered = with_previous(df, keys, period_col, value_col).withColumn(
        "run_no", run_no
    )
    return numbered.drop("previous_period", "previous_value")
