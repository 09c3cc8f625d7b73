"""Descriptive reports for a run, available individually or as one long-format table."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from wellatlas.frames import columns_of_type
from wellatlas.operators.cleaning import union_all
from wellatlas.operators.profiling import describe_categorical, describe_numeric
from wellatlas.plans import indicators, trends, wellbeing
from wellatlas.session import run_concurrently

KEY_COLUMNS = ("key_1", "key_2", "key_3")


class Report(NamedTuple):
    """A table of metrics and the key columns that uniquely identify its rows."""

    table: DataFrame
    key: Sequence[str]


def build_run_reports(
    survey: DataFrame, indicators_df: DataFrame, lookup: DataFrame
) -> dict[str, Report]:
    """Build reports of survey summary statistics, wellbeing metrics and indicator means."""
    numeric_columns = columns_of_type(survey.drop("respondent_id"), NumericType)
    string_columns = columns_of_type(survey, StringType)
    plans = {
        "describe_numeric_columns": (
            partial(describe_numeric, survey, numeric_columns),
            ["column_name"],
        ),
        "describe_text_columns": (
            partial(describe_categorical, survey, string_columns),
            ["column_name"],
        ),
    }
    for plan, keys in [
        (partial(wellbeing.condition_prevalence, survey), [wellbeing.CONDITION_COLUMN]),
        (partial(wellbeing.support_by_region, survey), ["region"]),
        (partial(wellbeing.wellbeing_correlations, survey), ["col_a", "col_b"]),
        (partial(wellbeing.wellness_index_summary, survey), []),
        (partial(wellbeing.wellness_by_region, survey), ["region"]),
        (
            partial(indicators.indicators_by_region_sex, indicators_df, lookup),
            ["region", "sex", "codigo"],
        ),
        (partial(trends.indicator_yearly_trend, indicators_df), ["year", "codigo"]),
    ]:
        plans[plan.func.__name__] = (plan, keys)
    tables = run_concurrently(survey.sparkSession, (plan for plan, _ in plans.values()))
    return {name: Report(table, plans[name][1]) for name, table in zip(plans, tables)}


def unpivot_reports(reports: Mapping[str, Report]) -> DataFrame:
    """Unpivot reports into one row per metric: ``report``, string keys, ``measure`` and value."""
    return union_all(_unpivot_report(name, *report) for name, report in reports.items())


def _unpivot_report(name: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    string_columns = columns_of_type(df, StringType)
    key_aliases = zip([*keys, *["NULL"] * len(KEY_COLUMNS)], KEY_COLUMNS)
    measure_structs = (
        F.struct(
            F.lit(measure).alias("measure"),
            F.expr(f"double({'NULL' if measure in string_columns else measure})").alias(
                "number_value"
            ),
            F.expr(f"string({measure if measure in string_columns else 'NULL'})").alias(
                "text_value"
            ),
        )
        for measure in df.columns
        if measure not in keys
    )
    return df.select(
        F.lit(name).alias("report"),
        *(
            F.expr(f"string({key_expr})").alias(alias)
            for key_expr, alias in key_aliases
        ),
        F.inline(F.array(*measure_structs)),
    )
