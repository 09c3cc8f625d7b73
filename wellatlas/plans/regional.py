"""Joins of the survey with the indicators, pre-aggregated to region level before joining."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellatlas.frames import create_literal_df
from wellatlas.functions.dates import utc_date
from wellatlas.functions.numeric import finite_or_null
from wellatlas.functions.parsing import finite_number
from wellatlas.operators.aggregates import grouped_mean
from wellatlas.operators.cleaning import (
    drop_missing,
    filter_codes,
    nans_to_null,
    union_all,
)
from wellatlas.operators.joins import (
    as_of_join,
    attach_region,
    enrich_left,
    join_left_chain,
)
from wellatlas.operators.statistics import is_non_constant_sql
from wellatlas.plans.indicators import regional_indicator_means, workforce_by_region
from wellatlas.plans.survey import (
    INDEX_COLUMN,
    clean_survey,
    scaled_ratings,
    score_complete_rows,
    wellness_index,
    with_wellness_index,
)
from wellatlas.vocabulary import CAPACITY_CODES, PSYCHIATRISTS


def enriched_survey(
    survey: DataFrame, indicators: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Clean and score every submission, and add its region's means of all eight indicators."""
    return enrich_with_regional_means(
        survey, regional_indicator_means(indicators, lookup)
    )


def enrich_with_regional_means(
    survey: DataFrame, regional_means: DataFrame
) -> DataFrame:
    """Build :func:`enriched_survey` from precomputed regional means."""
    return enrich_left(
        with_wellness_index(clean_survey(nans_to_null(survey))),
        regional_means,
        ["region"],
    )


def load_blockers(enriched_df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """List required columns with null or non-finite values per region, null region included."""
    non_finite_counts = (
        F.count_if(finite_or_null(F.col(name)).isNull()).alias(name)
        for name in required_columns
    )
    counts_df = enriched_df.groupBy("region").agg(
        F.count("*").alias("region_rows"), *non_finite_counts
    )
    long_df = counts_df.unpivot(
        ["region", "region_rows"], None, "column_name", "blocked_rows"
    )
    return long_df.filter("blocked_rows > 0")


def regional_scorecard(
    survey: DataFrame, indicators: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Join each survey region's mean scaled ratings and index with its mental health staffing."""
    return scorecard_from_staffing(survey, workforce_by_region(indicators, lookup))


def scorecard_from_staffing(survey: DataFrame, staffing: DataFrame) -> DataFrame:
    """Build :func:`regional_scorecard` from precomputed regional staffing."""
    scores = scaled_ratings() | {INDEX_COLUMN: wellness_index()}
    wellbeing_df = grouped_mean(survey, ["region"], scores, decimals=2)
    return join_left_chain(wellbeing_df, [staffing], ["region"])


def survey_staffing_as_of(
    survey: DataFrame, indicators: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Join each submission to its region's latest psychiatrist density as of the year submitted."""
    psychiatrists_df = attach_region(
        filter_codes(indicators, "codigo", [PSYCHIATRISTS]), lookup
    )
    measures = {"psychiatrists": finite_number(F.col("value"))}
    yearly_df = drop_missing(
        grouped_mean(psychiatrists_df, ["region", "year"], measures), ["psychiatrists"]
    )
    series_df = yearly_df.selectExpr(
        "region", "year", "year AS indicator_year", "psychiatrists"
    )
    year = F.year(utc_date(F.col("submitted_at"))).alias("year")
    submissions_df = survey.select("respondent_id", "submitted_at", "region", year)
    return as_of_join(submissions_df, series_df, ["region"], "year").drop("year")


def wellness_staffing_correlation(
    survey: DataFrame, indicators: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Correlate respondents' wellness index with their region's mean of each capacity indicator.

    The indicator mean is constant within a region, so the respondent-level correlation can be
    computed exactly from each region's count, mean and variance.
    """
    moments_df = (
        score_complete_rows(survey, "region")
        .groupBy("region")
        .agg(
            F.count("*").alias("n"),
            F.avg(INDEX_COLUMN).alias("y"),
            F.var_pop(INDEX_COLUMN).alias("y_variance"),
            F.min(INDEX_COLUMN).alias("y_low"),
            F.max(INDEX_COLUMN).alias("y_high"),
        )
    )
    capacity_df = attach_region(
        filter_codes(indicators, "codigo", CAPACITY_CODES), lookup
    )
    capacity_means_df = grouped_mean(
        capacity_df, ["region", "codigo"], {"x": finite_number(F.col("value"))}
    )

    code_window = Window.partitionBy("codigo")
    deviations = {
        f"d{name}": F.col(name)
        - F.sum(F.expr(f"n * {name}")).over(code_window) / F.sum("n").over(code_window)
        for name in ("x", "y")
    }
    region_stats_df = moments_df.join(
        drop_missing(capacity_means_df, ["x"]), "region"
    ).withColumns(deviations)
    codes_df = create_literal_df(
        survey.sparkSession, [(c,) for c in CAPACITY_CODES], "codigo string"
    )
    both_non_constant = (
        f"{is_non_constant_sql('min(x)', 'max(x)')} AND min(y_low) < max(y_high)"
    )
    corr = "try_divide(sum(n * dx * dy), sqrt(sum(n * dx * dx) * sum(n * (y_variance + dy * dy))))"
    return (
        union_all([region_stats_df, codes_df])
        .groupBy("codigo")
        .agg(
            F.expr("nvl(sum(n), 0) AS n"),
            F.expr("count(region) AS regions"),
            F.expr(f"if({both_non_constant}, {corr}, NULL) AS corr"),
        )
    )
