"""Skew-safe joins between a large fact table and lookup tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellatlas.frames import all_of, materialize_and_measure, quoted
from wellatlas.operators.cleaning import (
    distinct_values,
    drop_missing,
    rename_columns,
    union_all,
)
from wellatlas.operators.skew import TASK_COUNT_COLUMN, find_hot_keys
from wellatlas.session import broadcast_limit


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Run an inner or left (outer, semi, anti) join on shared keys, keeping left column order."""
    right_aliases = {key: f"_right_{key}" for key in on}
    equality_op = "<=>" if nulls_match else "="
    condition = all_of(
        F.expr(f"{quoted(key)} {equality_op} {quoted(right_aliases[key])}")
        for key in on
    )
    return left.join(rename_columns(right, right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``facts`` with a computed lookup table of unknown size that has one row per key.

    The lookup is materialized and measured. If it is within the broadcast limit, it is broadcast
    to avoid shuffling the facts. Otherwise both sides are shuffled: each hot key in the facts is
    salted across as many tasks as it needs, and its lookup row is replicated for each salt value.
    """
    lookup, _, size_bytes = materialize_and_measure(lookup)
    if size_bytes <= broadcast_limit(facts.sparkSession):
        return join_on_keys(facts, F.broadcast(lookup), on, how, nulls_match)

    hot_keys = None if facts.isStreaming else find_hot_keys(facts, on)
    if hot_keys is None:
        return join_on_keys(facts, lookup, on, how, nulls_match)
    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    salted_facts = hot_keys.with_tasks(
        facts.withColumn("_salt", F.spark_partition_id())
    )
    salted_facts = salted_facts.withColumn(
        "_salt", F.col("_salt") % F.col(TASK_COUNT_COLUMN)
    ).drop(TASK_COUNT_COLUMN)
    salts = F.explode(F.sequence(F.lit(0), F.col(TASK_COUNT_COLUMN) - 1))
    salted_lookup = (
        hot_keys.with_tasks(lookup).withColumn("_salt", salts).drop(TASK_COUNT_COLUMN)
    )
    return join_on_keys(
        salted_facts, salted_lookup, [*on, "_salt"], how, nulls_match
    ).drop("_salt")


def enrich_left(facts: DataFrame, aggregate: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join the columns of ``aggregate`` onto ``facts``, with nulls for unmatched keys."""
    return lookup_join(facts, aggregate, on, "left")


def join_left_chain(
    base: DataFrame, others: Sequence[DataFrame], on: Sequence[str]
) -> DataFrame:
    """Left join aggregates with one row per key onto ``base``, which determines the output keys."""
    return reduce(
        lambda joined, other: joined.join(other, list(on), "left"), others, base
    )


def attach_region(df: DataFrame, lookup: DataFrame, on: str = "country") -> DataFrame:
    """Add the ``region`` of each row's country, null where unknown. The row count is unchanged.

    ``lookup`` must have one row per ``country``. The readers in ``sources`` add a broadcast hint
    after checking its size; without the hint, Spark's own size and skew checks apply.
    """
    return join_on_keys(
        df, lookup.select(F.col("country").alias(on), "region"), [on], "left"
    )


def unmapped_keys(df: DataFrame, lookup: DataFrame, on: str = "country") -> DataFrame:
    """Return the distinct non-null countries in ``df`` that have no region in ``lookup``."""
    countries = distinct_values(df, on, drop_null=True)
    return attach_region(countries, lookup, on).filter(F.isnull("region")).select(on)


def as_of_join(
    facts: DataFrame, series: DataFrame, on: Sequence[str], period_col: str
) -> DataFrame:
    """Join each fact to the latest ``series`` row for its key at or before the fact's period.

    ``series`` must have one row per key and period, with coarse periods such as years. Only the
    distinct (key, period) pairs in ``facts`` are matched against it, so the facts are never sorted.
    """
    keys = [*on, period_col]
    value_cols = [name for name in series.columns if name not in keys]
    series_entries = drop_missing(series, keys).select(
        *keys, F.struct(*value_cols).alias("entry")
    )
    fact_keys = drop_missing(facts, keys).select(*keys).distinct()
    window = Window.partitionBy(*on).orderBy(period_col, F.asc_nulls_last("entry"))
    as_of_lookup = (
        union_all([series_entries, fact_keys])
        .withColumn("latest", F.last("entry", ignorenulls=True).over(window))
        .filter(F.isnull("entry"))
        .select(*keys, "latest.*")
    )
    return enrich_left(facts, as_of_lookup, keys)
