"""Indicator trends over time and relationships between indicators."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellatlas.functions.parsing import coerce_number, leading_number
from wellatlas.operators.aggregates import (
    grouped_any,
    grouped_mean,
    latest_per_key,
    pivot_mean,
)
from wellatlas.operators.cleaning import drop_missing, filter_codes, rename_columns
from wellatlas.operators.effects import adjusted_period_means
from wellatlas.operators.joins import attach_region
from wellatlas.operators.series import interpolate_gaps, number_runs, with_previous
from wellatlas.operators.statistics import pairwise_correlations
from wellatlas.plans.indicators import (
    COUNTRY_YEAR,
    country_year_readings,
    legislation_answers,
    yearly_means,
)
from wellatlas.vocabulary import (
    CAPACITY_CODES,
    MIN_VALID_YEAR,
    MAX_VALID_YEAR,
    LEGISLATION,
    LIFE_EXPECTANCY,
    STAFFING_CODES,
)

SEXES = {"F": "female", "M": "male"}


def indicator_yearly_trend(indicators: DataFrame) -> DataFrame:
    """Return each indicator's global mean per year, including rows from unknown countries."""
    mean_columns = {"mean_value": coerce_number(F.col("value"))}
    return grouped_mean(indicators, ["year", "codigo"], mean_columns)


def coverage_adjusted_trend(indicators: DataFrame, iterations: int = 20) -> DataFrame:
    """Return yearly staffing means, both raw and adjusted for which countries reported."""
    means = yearly_means(indicators, STAFFING_CODES, "staffing")
    trend = adjusted_period_means(
        means, "codigo", "country", "year", "staffing", iterations
    )
    return rename_columns(trend, {"units": "countries"})


def indicator_changes(indicators: DataFrame) -> DataFrame:
    """Return yearly capacity means per country, with the change per year since the prior report."""
    means = yearly_means(indicators, CAPACITY_CODES, "mean_value", decimals=4)
    change_expr = "(mean_value - previous_value) / (bigint(year) - previous_period) AS change_per_year"
    lagged = with_previous(means, ["codigo", "country"], "year", "mean_value")
    return rename_columns(
        lagged.selectExpr("*", change_expr), {"previous_period": "previous_year"}
    )


def fill_workforce_gaps(indicators: DataFrame, max_gap: int = 5) -> DataFrame:
    """Return yearly staffing per country, interpolating gaps of up to ``max_gap`` years."""
    means = yearly_means(indicators, STAFFING_CODES, "staffing")
    return interpolate_gaps(means, ["codigo", "country"], "year", "staffing", max_gap)


def latest_staffing_ranks(indicators: DataFrame, region_lookup: DataFrame) -> DataFrame:
    """Rank each country's latest staffing means within its region, in descending order."""
    means = yearly_means(
        _filter_mapped_countries(indicators, region_lookup),
        STAFFING_CODES,
        "mean_value",
        decimals=4,
    )
    latest = attach_region(
        latest_per_key(means, ["codigo", "country"], ["year"]), region_lookup
    )
    region_window = Window.partitionBy("codigo", "region").orderBy(F.desc("mean_value"))
    rank = F.rank().over(region_window).alias("region_rank")
    return latest.select("codigo", "country", "region", "year", "mean_value", rank)


def legislation_spells(indicators: DataFrame) -> DataFrame:
    """Group each country's successive reported years into runs with the same legislation status."""
    yearly_status = grouped_any(
        legislation_answers(indicators, "status"), COUNTRY_YEAR, "status"
    )
    spells = (
        number_runs(yearly_status, ["country"], "year", "status")
        .groupBy("country", "run_no", "status")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("reported_years"),
        )
    )
    return rename_columns(spells, {"run_no": "spell_no"})


def staffing_by_legislation(
    indicators: DataFrame, region_lookup: DataFrame
) -> DataFrame:
    """Return mean staffing per region for country-years with and without legislation."""
    columns_by_code = {LEGISLATION: "legislation"} | {
        code: code for code in STAFFING_CODES
    }
    panel = attach_region(
        country_year_readings(
            _filter_mapped_countries(indicators, region_lookup), columns_by_code
        ),
        region_lookup,
    )
    unpivoted = panel.unpivot(
        ["region", "legislation"], list(STAFFING_CODES), "codigo", "staffing"
    )
    return (
        drop_missing(unpivoted, ["legislation", "staffing"])
        .groupBy("region", "codigo", "legislation")
        .agg(
            F.count("*").alias("country_years"),
            F.avg("staffing").alias("mean_staffing"),
        )
    )


def indicator_correlations(indicators: DataFrame) -> DataFrame:
    """Correlate each pair of numeric indicators over the country-years that have both values."""
    codes = sorted([*CAPACITY_CODES, LIFE_EXPECTANCY])
    panel = country_year_readings(indicators, {code: code for code in codes})
    correlations = pairwise_correlations(panel, list(combinations(codes, 2)))
    return correlations.toDF("code_a", "code_b", "country_years", "corr")


def life_expectancy_sex_gap(indicators: DataFrame) -> DataFrame:
    """Return female and male life expectancy at 60, and their difference, per country and year."""
    rows = filter_codes(
        filter_codes(indicators, "codigo", [LIFE_EXPECTANCY]), "sex", list(SEXES)
    )
    means = pivot_mean(
        rows, COUNTRY_YEAR, "sex", SEXES, leading_number(F.col("value")), decimals=4
    )
    return means.filter("nvl(female, male) IS NOT NULL").withColumn(
        "gap", F.expr("female - male")
    )


def life_expectancy_forecast(
    indicators: DataFrame, horizon: int = 5, min_points: int = 3
) -> DataFrame:
    """Forecast ``horizon`` years ahead by linear regression on yearly means per country and sex."""
    is_valid_year = F.col("year").between(MIN_VALID_YEAR, MAX_VALID_YEAR)
    rows = filter_codes(indicators, "codigo", [LIFE_EXPECTANCY]).filter(is_valid_year)
    means = grouped_mean(
        rows, ["country", "sex", "year"], {"y": leading_number(F.col("value"))}
    )
    prediction_template = "avg(y) + regr_slope(y, year) * (max(year) + {} - avg(year))"
    return (
        drop_missing(means, ["y"])
        .groupBy("country", "sex")
        .agg(
            F.count("*").alias("points"),
            F.max("year").alias("last_year"),
            F.expr(prediction_template.format(0)).alias("fitted_last"),
            F.expr(prediction_template.format(horizon)).alias("forecast"),
        )
        .filter(F.col("points") >= min_points)
    )


def _filter_mapped_countries(
    indicators: DataFrame, region_lookup: DataFrame
) -> DataFrame:
    """Drop rows without a region early, since their many distinct codes would dominate a shuffle."""
    return drop_missing(attach_region(indicators, region_lookup), ["region"]).drop(
        "region"
    )
