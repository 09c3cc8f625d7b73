"""Running totals, ranks and exact quantiles that never sort a large group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellatlas.frames import materialize, materialize_and_measure, quoted
from wellatlas.operators.cleaning import drop_missing
from wellatlas.operators.joins import join_on_keys
from wellatlas.session import broadcast_limit, task_row_limit

# Spark samples at most a million rows to choose range bounds, so more partitions would be uneven.
MAX_RANGE_PARTITIONS = 50_000


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add an inclusive running sum (``m_so_far``) and group total (``m_total``) per measure ``m``.

    ``order_by`` must uniquely order the rows within a group. A table too large for one task is
    range-partitioned according to its row count. Each partition is summed separately and then
    offset by the totals of the preceding partitions.
    """
    partitioned, row_count, _ = materialize_and_measure(
        df.withColumn("_range", F.lit(0))
    )
    row_limit = task_row_limit(df.sparkSession)
    partition_cols = [*keys, "_range"]
    if row_count <= row_limit:
        return _windowed_totals(partitioned, partition_cols, order_by, measures).drop(
            "_range"
        )

    # Range bounds are sampled, so materialize the partitioning before two plans depend on it.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        max(row_count // row_limit + 1, parallelism), MAX_RANGE_PARTITIONS
    )
    repartitioned = partitioned.repartitionByRange(num_partitions, *keys, *order_by)
    partitioned = materialize(
        repartitioned.withColumn("_range", F.spark_partition_id())
    )
    local_totals = _windowed_totals(
        partitioned.repartitionById(num_partitions, "_range"),
        partition_cols,
        order_by,
        measures,
    )
    local_totals = local_totals.drop(*(f"{m}_total" for m in measures))
    offsets = _range_offsets(partitioned, keys, measures)
    return (
        join_on_keys(local_totals, offsets, partition_cols, "inner", nulls_match=True)
        .withColumns(
            {f"{m}_so_far": F.expr(f"{m}_before + {m}_so_far") for m in measures}
        )
        .drop("_range", *(f"{m}_before" for m in measures))
    )


def _range_offsets(
    partitioned: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the sum of preceding partitions and the group total, per group and range partition.

    The result has a broadcast hint if it is within the broadcast limit.
    """
    partition_sums = partitioned.groupBy(*keys, "_range").agg(
        *(F.sum(m).alias(m) for m in measures)
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets, _, size_bytes = materialize_and_measure(
        partition_sums.select(
            *keys,
            "_range",
            *(
                F.zeroifnull(F.sum(m).over(preceding_window)).alias(f"{m}_before")
                for m in measures
            ),
            *(F.sum(m).over(group_window).alias(f"{m}_total") for m in measures),
        )
    )
    return (
        F.broadcast(offsets)
        if size_bytes <= broadcast_limit(partitioned.sparkSession)
        else offsets
    )


def _windowed_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *(F.sum(m).over(running_window).alias(f"{m}_so_far") for m in measures),
        *(F.sum(m).over(full_window).alias(f"{m}_total") for m in measures),
    )


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct non-missing value, with its cumulative frequency.

    ``copies`` counts the rows with that value, ``copies_so_far`` those with that value or a lower
    one, and ``copies_total`` all rows in the group with a non-missing value.
    """
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"))
    return running_totals(
        drop_missing(counts, [value_col]), keys, [value_col], ["copies"]
    )


def quantile(value_col: str, fraction: float) -> Column:
    """Build an aggregate expression for the exact, linearly interpolated quantile.

    Apply it to the output of :func:`cumulative_distribution`. The result is null when it falls
    between negative and positive infinity, where interpolation is undefined.
    """
    position = f"{fraction}D * (copies_total - 1)"
    low = f"min(if(copies_so_far > floor({position}), {quoted(value_col)}, NULL))"
    high = f"min(if(copies_so_far > ceil({position}), {quoted(value_col)}, NULL))"
    weight = f"max({position} - floor({position}))"
    return F.expr(
        f"if({low} = {high}, {low}, nanvl({low} * (1 - {weight}) + {high} * {weight}, NULL))"
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles per group. ``fractions`` maps each output column to its fraction.

    Spark's ``percentile`` gives the same results, but holds all of a group's values in one task.
    """
    quantiles = (
        quantile(value_col, fraction).alias(name)
        for name, fraction in fractions.items()
    )
    return cumulative_distribution(df, keys, value_col).groupBy(*keys).agg(*quantiles)
