"""Estimate unit and period fixed effects in an unbalanced panel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellatlas.frames import materialize, materialize_and_measure
from wellatlas.operators.cleaning import rename_columns
from wellatlas.operators.joins import lookup_join
from wellatlas.session import broadcast_limit

SWEEPS_PER_CHECKPOINT = 7


def adjusted_period_means(
    df: DataFrame,
    group_col: str,
    unit_col: str,
    period_col: str,
    value_col: str,
    sweeps: int = 20,
) -> DataFrame:
    """Return the number of ``units``, ``raw_mean`` and ``adjusted_mean`` per group and period.

    ``df`` must have one row per group, unit and period, with no missing values. Period effects
    start at 0. Each sweep sets every unit's effect to its mean of value minus period effect, then
    every period's effect to its mean of value minus unit effect. The adjusted mean is the period's
    effect plus the mean of all unit effects, i.e. the expected mean if every unit had reported.

    A sweep is linear in the period effects, so the panel is reduced once to a sparse linear system
    whose size is independent of the number of units. Each sweep is then a join with that system.
    """
    if sweeps < 1:
        raise ValueError("At least one sweep is needed.")
    panel_df = df.select(group_col, unit_col, period_col, value_col).toDF(
        "grp", "unit", "period", "value"
    )
    system_df, _, size_bytes = materialize_and_measure(_build_linear_system(panel_df))
    periods_df = system_df.filter("period = other")
    if size_bytes <= broadcast_limit(df.sparkSession):
        system_df = F.broadcast(system_df)

    def run_sweep(effects_df: DataFrame) -> DataFrame:
        terms_df = effects_df.toDF("grp", "other", "effect").join(
            system_df, ["grp", "other"]
        )
        effect = F.expr("sum(deviations + overlap * effect) / sum(units) AS effect")
        return terms_df.groupBy("grp", "period").agg(effect)

    effects_df = periods_df.select("grp", "period", F.lit(0.0).alias("effect"))
    for remaining in range(sweeps - 2, -1, -1):
        effects_df = (
            run_sweep(effects_df)
            if remaining % SWEEPS_PER_CHECKPOINT
            else materialize(run_sweep(effects_df))
        )

    # The final sweep derives its unit effects from the previous sweep's period effects.
    mean_unit_effect = F.expr(
        "sum(shared_values - overlap * effect) / sum(overlap) AS level"
    )
    levels_df = (
        periods_df.join(effects_df, ["grp", "period"])
        .groupBy("grp")
        .agg(mean_unit_effect)
    )
    fitted_df = lookup_join(
        periods_df.join(run_sweep(effects_df), ["grp", "period"]), levels_df, ["grp"]
    )
    means_df = fitted_df.selectExpr(
        "grp",
        "period",
        "units",
        "total / units AS raw_mean",
        "effect + level AS adjusted_mean",
    )
    return rename_columns(means_df, {"grp": group_col, "period": period_col})


def _build_linear_system(panel_df: DataFrame) -> DataFrame:
    """Build the sparse system, with one row per group and (``period``, ``other``) pair.

    ``overlap`` is the total weight of ``other`` in the means of the units observed in ``period``.
    Diagonal rows (``period = other``) also hold that period's sums, which are 0 elsewhere.
    """
    unit_window = Window.partitionBy("grp", "unit")
    sum_exprs = {
        "units": "1",
        "total": "value",
        "deviations": "value - unit_mean",
        "shared_values": "value / size(reported)",
    }
    # Pre-aggregate units observed in the same set of periods before exploding into period pairs.
    patterns_df = (
        panel_df.withColumns(
            {
                "unit_mean": F.avg("value").over(unit_window),
                "reported": F.sort_array(F.collect_list("period").over(unit_window)),
            }
        )
        .groupBy("grp", "period", "reported")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()))
    )
    return (
        patterns_df.select("*", F.explode("reported").alias("other"))
        .groupBy("grp", "period", "other")
        .agg(
            F.expr("sum(units / size(reported)) AS overlap"),
            *(
                F.expr(f"sum(if(period = other, {name}, 0)) AS {name}")
                for name in sum_exprs
            ),
        )
    )
