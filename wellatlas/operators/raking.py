"""Survey weighting by iterative proportional fitting (Deming and Stephan, 1940)."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import all_of, column, materialize, quoted
from wellatlas.operators.aggregates import value_counts
from wellatlas.operators.cleaning import drop_missing


def rake(
    df: DataFrame,
    balanced_categories: Mapping[str, Sequence[str]],
    preserved_col: str,
    tolerance: float = 1e-9,
    max_iterations: int = 50,
) -> DataFrame:
    """Compute the ``row_count`` and per-row ``weight`` of each observed combination of categories.

    For each column in ``balanced_categories``, the listed categories get equal total weight, while
    each category of ``preserved_col`` keeps its original total. Rows outside those categories are
    excluded. Iteration stops once no weight has a relative change above ``tolerance``, or after
    ``max_iterations``.

    ``preserved_col`` may have any cardinality. Each of its categories is stored as one row with a
    count per ``slot``, the flat index of a combination of the listed categories. Only one factor
    per slot is carried between iterations.
    """
    shape = [len(categories) for categories in balanced_categories.values()]
    is_listed = all_of(
        column(name).isin(*categories)
        for name, categories in balanced_categories.items()
    )
    counts = value_counts(
        drop_missing(df, [preserved_col]).filter(is_listed),
        [*balanced_categories, preserved_col],
    )
    cell = F.struct(
        _category_index(balanced_categories).alias("slot"),
        "row_count",
        *balanced_categories,
    )
    groups = materialize(
        counts.groupBy(preserved_col).agg(
            F.sort_array(F.collect_list(cell)).alias("cells"),
            F.sum("row_count").alias("size"),
        )
    )

    factors = previous_factors = np.ones(shape)
    totals, _ = _category_totals(groups, factors, previous_factors)
    for _ in range(max_iterations):
        factors, previous_factors = factors * _balancing_factors(totals), factors
        totals, max_change = _category_totals(groups, factors, previous_factors)
        if max_change <= tolerance:
            break
    weighted = _weighted_cells(groups, factors, previous_factors)
    return weighted.select(
        *map(quoted, (*balanced_categories, preserved_col)), "row_count", "weight"
    )


def _category_index(balanced_categories: Mapping[str, Sequence[str]]) -> Column:
    index = F.lit(0)
    for name, categories in balanced_categories.items():
        index = (
            index * len(categories)
            + F.array_position(F.lit(list(categories)), column(name))
            - 1
        )
    return index.cast("int")


def _balancing_factors(totals: np.ndarray) -> np.ndarray:
    """Compute factors that equalize the non-zero marginal totals along each axis in turn."""
    factors = np.ones(totals.shape)
    for axis in range(totals.ndim):
        other_axes = tuple(other for other in range(totals.ndim) if other != axis)
        margin = (totals * factors).sum(axis=other_axes, keepdims=True)
        target = totals.sum() / max(np.count_nonzero(margin), 1)
        factors = factors * np.divide(
            target, margin, out=np.ones_like(margin), where=margin > 0
        )
    return factors


def _weighted_cells(
    groups: DataFrame, factors: np.ndarray, previous_factors: np.ndarray
) -> DataFrame:
    """Return each cell with its current and previous weights, rescaled to its group's size."""
    current_sql, previous_sql = (
        f"array({', '.join(f'{f}D' for f in arr.flat)})"
        for arr in (factors, previous_factors)
    )
    weighted_sum_template = (
        "aggregate(cells, 0D, (total, cell) -> total + cell.row_count * {}[cell.slot])"
    )
    return (
        groups.selectExpr(
            "*",
            f"size / {weighted_sum_template.format(current_sql)} AS scale",
            f"size / {weighted_sum_template.format(previous_sql)} AS previous_scale",
        )
        .selectExpr("*", "inline(cells)")
        .selectExpr(
            "*",
            f"scale * {current_sql}[slot] AS weight",
            f"previous_scale * {previous_sql}[slot] AS previous_weight",
        )
    )


def _category_totals(
    groups: DataFrame, factors: np.ndarray, previous_factors: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the total weight per slot and the maximum relative change in any weight."""
    slot_stats = (
        _weighted_cells(groups, factors, previous_factors)
        .groupBy("slot")
        .agg(
            F.expr("sum(row_count * weight) AS total"),
            F.expr("max(abs(weight / previous_weight - 1)) AS change"),
        )
        .collect()
    )
    totals = np.zeros(factors.shape)
    for row in slot_stats:
        totals.flat[row.slot] = row.total
    return totals, max((row.change for row in slot_stats), default=0.0)
