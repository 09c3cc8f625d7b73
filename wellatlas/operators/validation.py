"""Declarative row validation and helpers that prepare a table for loading."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wellatlas.frames import (
    FLOATING_TYPES,
    all_of,
    any_of,
    column,
    columns_of_type,
    materialize,
)
from wellatlas.functions.numeric import finite_or_null, nan_to_null, round_half_even
from wellatlas.functions.parsing import coerce_number
from wellatlas.operators.aggregates import latest_per_key
from wellatlas.operators.cleaning import drop_missing
from wellatlas.operators.joins import join_on_keys, lookup_join


class Rule(NamedTuple):
    """A rejection reason and the SQL predicate that triggers it. Rows pass if it is null."""

    reason: str
    broken_when: str


class ForeignKey(NamedTuple):
    """A foreign key constraint: ``columns`` must match a row of ``allowed`` unless any is null."""

    columns: tuple[str, ...]
    allowed: DataFrame


def split_rejects(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into accepted and rejected rows; each row is in exactly one output.

    Rejected rows keep all columns and gain ``reasons``, an array of violations in rule order.
    """
    # Keep a separate predicate per rule. Catalyst copies a predicate for every subset of its
    # columns that is later renamed, so a single predicate over all columns takes minutes to plan.
    violations = [F.expr(rule.broken_when).eqNullSafe(True) for rule in rules]
    reasons = F.array(
        *(
            F.when(is_violated, rule.reason)
            for rule, is_violated in zip(rules, violations)
        )
    )
    rejected_df = df.filter(any_of(violations))
    return (
        df.filter(all_of(~is_violated for is_violated in violations)),
        rejected_df.withColumn(
            "reasons", F.array_compact(reasons.cast("array<string>"))
        ),
    )


def split_orphans(
    df: DataFrame, foreign_key: ForeignKey
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into rows that satisfy the foreign key and orphan rows."""
    parent_keys_df = (
        foreign_key.allowed.toDF(*foreign_key.columns)
        .distinct()
        .withColumn("_found", F.lit(1))
    )
    joined_df = lookup_join(df, parent_keys_df, foreign_key.columns, "left")
    is_valid = F.isnotnull("_found") | any_of(
        column(name).isNull() for name in foreign_key.columns
    )
    return joined_df.filter(is_valid).drop("_found"), joined_df.filter(~is_valid).drop(
        "_found"
    )


def split_duplicates(
    df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    order_column: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into one row per key not in ``existing_df`` and the remaining duplicates.

    For each new key, keep the row with the lowest integer ``order_column``, falling back to the
    row that sorts highest.
    """
    prioritized_df = df.withColumn(
        "_priority", F.bitwise_not(column(order_column) if order_column else F.lit(0))
    )
    deduplicated_df = latest_per_key(prioritized_df, keys, ["_priority"]).drop(
        "_priority"
    )
    new_df = materialize(
        join_on_keys(deduplicated_df, existing_df.select(*keys), keys, "left_anti")
    )
    return new_df, df.exceptAll(new_df)


def normalize_numeric_columns(
    df: DataFrame, columns: Sequence[str], decimals: int | None, drop_infinite: bool
) -> DataFrame:
    """Cast ``columns`` to double, rounding them if ``decimals`` is given.

    NaN is replaced with null in every floating-point column of the DataFrame, as are infinities
    if ``drop_infinite`` is set.
    """
    string_columns = columns_of_type(df, StringType)
    numeric_exprs = {}
    for name in columns:
        number = (
            coerce_number(column(name))
            if name in string_columns
            else column(name).cast("double")
        )
        numeric_exprs[name] = (
            number if decimals is None else round_half_even(number, decimals)
        )
    typed_df = df.withColumns(numeric_exprs)
    nullify = finite_or_null if drop_infinite else nan_to_null
    return typed_df.withColumns(
        {n: nullify(column(n)) for n in columns_of_type(typed_df, FLOATING_TYPES)}
    )


def prepare_for_load(
    df: DataFrame,
    required_columns: Sequence[str],
    decimals: int | None = None,
    drop_infinite: bool = True,
) -> DataFrame:
    """Keep the rows that have a numeric value in all ``required_columns``.

    Values are first normalized by :func:`normalize_numeric_columns`.
    """
    return drop_missing(
        normalize_numeric_columns(df, required_columns, decimals, drop_infinite),
        required_columns,
    )
