"""Correlation, association and regression, all computed from mergeable aggregates."""

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import create_literal_df, materialize, quoted
from wellatlas.functions.numeric import round_half_even
from wellatlas.operators.aggregates import value_counts
from wellatlas.operators.cleaning import drop_missing
from wellatlas.operators.joins import join_left_chain, lookup_join

# Mathematically equal means can differ by floating-point error, so a relative range up to this
# tolerance is treated as constant.
CONSTANT_TOLERANCE = 1e-13

# A feature is collinear if the other features explain all but this fraction of its variance.
COLLINEAR_TOLERANCE = 1e-10


def is_non_constant_sql(min_expr: str, max_expr: str) -> str:
    """Return a SQL predicate that is true if the min and max differ beyond floating-point error."""
    return f"({max_expr} - {min_expr} > {CONSTANT_TOLERANCE} * greatest(abs({min_expr}), abs({max_expr})))"


def pairwise_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute Pearson's ``corr`` for each column pair over the ``n`` rows that have both values.

    The result is null if either column is constant, where Spark's ``corr`` raises in ANSI mode.
    """
    # Stack the pairs to keep the aggregation small; one aggregate per pair exceeds codegen limits.
    stack_args = ", ".join(
        f"{pair_id}, double({quoted(a)}), double({quoted(b)})"
        for pair_id, (a, b) in enumerate(pairs)
    )
    stacked_df = df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)")
    both_non_constant = f"{is_non_constant_sql('min(x)', 'max(x)')} AND {is_non_constant_sql('min(y)', 'max(y)')}"
    corr = "nanvl(try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), NULL)"
    correlations_df = (
        drop_missing(stacked_df, ["x", "y"])
        .groupBy("pair")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"if({both_non_constant}, {corr}, NULL) AS corr"),
        )
    )
    indexed_pairs = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    pairs_df = create_literal_df(
        df.sparkSession, indexed_pairs, "pair int, col_a string, col_b string"
    )
    return (
        join_left_chain(pairs_df, [correlations_df], ["pair"])
        .drop("pair")
        .fillna(0, ["n"])
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], decimals: int = 2
) -> DataFrame:
    """Return the rounded correlation matrix in long format: ``col_a``, ``col_b`` and ``corr``."""
    upper_triangle_df = pairwise_correlations(
        df, list(combinations_with_replacement(columns, 2))
    )
    symmetric_pairs = F.expr(
        "array(struct(col_a, col_b), struct(col_b AS col_a, col_a AS col_b))"
    )
    corr = round_half_even(F.col("corr"), decimals).alias("corr")
    return upper_triangle_df.select(F.inline(F.array_distinct(symmetric_pairs)), corr)


def chi_square_associations(
    df: DataFrame, factors: Sequence[str], outcome: str
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each categorical factor and ``outcome``.

    The statistic equals ``n * (sum(cell^2 / (row total * column total)) - 1)``. Empty cells
    contribute nothing, so the contingency table stays sparse regardless of cardinality.
    """
    long_df = df.selectExpr(
        f"{quoted(outcome)} AS _outcome",
        *(f"string({quoted(name)}) AS {quoted(name)}" for name in factors),
    ).unpivot("_outcome", None, "factor", "level")
    contingency_df = materialize(
        value_counts(drop_missing(long_df, ["_outcome", "level"]), long_df.columns)
    )

    outcome_totals_df = contingency_df.groupBy("factor", "_outcome").agg(
        F.expr("sum(row_count) AS outcome_rows")
    )
    level_stats_df = (
        lookup_join(contingency_df, outcome_totals_df, ["factor", "_outcome"])
        .groupBy("factor", "level")
        .agg(
            F.expr("sum(row_count) AS level_rows"),
            F.expr("sum(pow(row_count, 2) / outcome_rows) / sum(row_count) AS term"),
        )
        .groupBy("factor")
        .agg(
            F.expr("sum(level_rows) AS n"),
            F.expr("nullif(count(*) - 1, 0) AS free_levels"),
            F.expr("greatest(sum(term) - 1, 0) AS phi_squared"),
        )
    )
    outcome_stats_df = outcome_totals_df.groupBy("factor").agg(
        F.expr("nullif(count(*) - 1, 0) AS free_outcomes")
    )
    factors_df = create_literal_df(
        df.sparkSession, [(name,) for name in factors], "factor string"
    )
    dof = "free_levels * free_outcomes"
    return join_left_chain(
        factors_df, [level_stats_df, outcome_stats_df], ["factor"]
    ).selectExpr(
        "factor",
        "nvl(n, 0) AS n",
        f"{dof} AS degrees_of_freedom",
        f"nvl2({dof}, n * phi_squared, NULL) AS chi_square",
        f"nvl2({dof}, sqrt(phi_squared / least(free_levels, free_outcomes)), NULL)"
        " AS cramers_v",
    )


def least_squares(
    df: DataFrame, keys: Sequence[str], target: str, features: Sequence[str]
) -> DataFrame:
    """Fit OLS per group, returning ``n``, ``intercept``, one slope per feature and ``r_squared``.

    Rows must have no missing values. A single aggregation computes each group's covariance matrix,
    which is then solved by Gauss-Jordan elimination. The fit is null if the solution is not unique.
    """
    variables = [f"double({quoted(name)})" for name in (*features, target)]
    target_idx = len(features)
    indices = range(target_idx + 1)
    moments_df = df.groupBy(*keys).agg(
        F.expr("count(*) AS n"),
        *(F.expr(f"avg({v}) AS mean{i}") for i, v in enumerate(variables)),
        *(
            F.expr(
                f"if({is_non_constant_sql(f'min({v})', f'max({v})')}, var_pop({v}), NULL) AS variance{i}"
            )
            for i, v in enumerate(variables)
        ),
        *(
            F.expr(f"covar_pop({variables[i]}, {variables[j]}) AS cov{i}_{j}")
            for i, j in combinations_with_replacement(indices, 2)
        ),
    )
    passthrough_columns = [
        *map(quoted, keys),
        "n",
        *(f"{m}{i}" for m in ("mean", "variance") for i in indices),
    ]
    matrix_df = moments_df.selectExpr(
        *passthrough_columns,
        *(
            f"cov{min(i, j)}_{max(i, j)} AS a{i}_{j}"
            for i, j in product(indices, indices)
        ),
    )
    for p in range(target_idx):
        pivot = f"if(a{p}_{p} > {COLLINEAR_TOLERANCE} * variance{p}, a{p}_{p}, NULL)"
        elimination_exprs = (
            (
                f"a{p}_{j} / {pivot} AS a{i}_{j}"
                if i == p
                else f"a{i}_{j} - a{i}_{p} * a{p}_{j} / {pivot} AS a{i}_{j}"
            )
            for i, j in product(indices, indices[p + 1 :])
        )
        matrix_df = matrix_df.selectExpr(*passthrough_columns, *elimination_exprs)

    explained_mean = " + ".join(
        f"a{i}_{target_idx} * mean{i}" for i in range(target_idx)
    )
    return matrix_df.selectExpr(
        *map(quoted, keys),
        "n",
        f"mean{target_idx} - ({explained_mean}) AS intercept",
        *(f"a{i}_{target_idx} AS {quoted(name)}" for i, name in enumerate(features)),
        f"1 - a{target_idx}_{target_idx} / variance{target_idx} AS r_squared",
    )
