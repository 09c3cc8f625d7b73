"""Tables derived from the long-format indicator table.

The ``value`` column holds the raw published string. Each plan parses it as its indicator requires
and skips values that cannot be parsed. Means are unweighted and pool all rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import all_of
from wellatlas.functions.parsing import (
    coerce_number,
    finite_number,
    has_leading_number,
    interval_bounds,
    leading_number,
    yes_no_flag,
)
from wellatlas.functions.text import fill_missing
from wellatlas.operators.aggregates import grouped_any, grouped_mean, pivot_mean
from wellatlas.operators.cleaning import drop_missing, filter_codes
from wellatlas.operators.joins import attach_region
from wellatlas.operators.profiling import QUARTILES
from wellatlas.vocabulary import (
    ADMISSIONS,
    BEDS,
    CAPACITY_CODES,
    LEGISLATION,
    LIFE_EXPECTANCY,
    NURSES,
    POLICY,
    PSYCHIATRISTS,
    PSYCHOLOGISTS,
    STAFFING_CODES,
    UNKNOWN_REGION,
)

COUNTRY_YEAR = ("country", "year")
LEGISLATION_STATUS = "mh_3_legislation_status"

# Output column names by indicator code, in the column order of the target tables.
REGIONAL_MEAN_COLUMNS = {
    POLICY: "mh_1_avg",
    BEDS: "mh_16_avg",
    ADMISSIONS: "mh_19_avg",
    LEGISLATION: "mh_3_avg",
    PSYCHIATRISTS: "mh_6_avg",
    NURSES: "mh_7_avg",
    PSYCHOLOGISTS: "mh_9_avg",
    LIFE_EXPECTANCY: "life_expectancy_at_age_60_years",
}
REGIONAL_STAFFING_COLUMNS = {
    PSYCHOLOGISTS: "avg_psychologists_per_100k",
    PSYCHIATRISTS: "avg_psychiatrists_per_100k",
    NURSES: "avg_nurses_per_100k",
}
WORKFORCE_COLUMNS = {
    PSYCHIATRISTS: "avg_mh_6_psychiatristsinmh",
    NURSES: "avg_mh_7_nursesinmh",
    PSYCHOLOGISTS: "avg_mh_9_psychologistsinmh",
}
PANEL_COLUMNS = {
    PSYCHIATRISTS: "psychiatrists",
    NURSES: "nurses",
    PSYCHOLOGISTS: "psychologists",
    LEGISLATION: "legislation",
    LIFE_EXPECTANCY: "life_expectancy",
}

# The relative rank error of an approximate quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def parsed_value() -> Column:
    """Parse ``value`` as a leading number, yes/no flag or finite number, depending on its code."""
    code, value = F.col("codigo"), F.col("value")
    return (
        F.when(code == LIFE_EXPECTANCY, leading_number(value))
        .when(code.isin(POLICY, LEGISLATION), yes_no_flag(value))
        .otherwise(finite_number(value))
    )


def lenient_parsed_value() -> Column:
    """Parse like :func:`parsed_value`, but also accept numbers such as 1 for yes/no indicators."""
    is_yes_no = F.col("codigo").isin(POLICY, LEGISLATION)
    return F.coalesce(parsed_value(), F.when(is_yes_no, finite_number(F.col("value"))))


def typed_indicators(indicators: DataFrame) -> DataFrame:
    """Add a column for each parsed form of ``value``, keeping the raw string."""
    value = F.col("value")
    low, high = interval_bounds(value)
    return indicators.withColumns(
        {
            "strict_number": finite_number(value),
            "leading_number": leading_number(value),
            "interval_low": low,
            "interval_high": high,
            "yes_no": yes_no_flag(value),
        }
    )


def regional_indicator_means(indicators: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return one row per region with the mean numeric value of each of the eight indicators."""
    number = coerce_number(F.col("value"))
    with_region_df = attach_region(indicators, lookup)
    return pivot_mean(
        with_region_df, ["region"], "codigo", REGIONAL_MEAN_COLUMNS, number
    )


def country_balanced_means(indicators: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute each indicator's regional mean, both pooled and with countries weighted equally.

    Values are parsed by :func:`lenient_parsed_value`, so the mean of a yes/no indicator is the
    proportion of yes answers.
    """
    country_totals_df = (
        drop_missing(attach_region(indicators, lookup), ["region"])
        .withColumn("reading", lenient_parsed_value())
        .groupBy("region", "codigo", "country")
        .agg(F.sum("reading").alias("total"), F.count("reading").alias("n"))
        .filter("n > 0")
    )
    return country_totals_df.groupBy("region", "codigo").agg(
        F.expr("count(*) AS countries"),
        F.expr("sum(total) / sum(n) AS pooled_mean"),
        F.expr("avg(total / n) AS balanced_mean"),
        F.expr("max(n) / sum(n) AS largest_country_share"),
    )


def workforce_by_region(
    indicators: DataFrame, lookup: DataFrame, skip_infinite: bool = False
) -> DataFrame:
    """Average psychologists, psychiatrists and nurses per 100,000 by region, to two decimals."""
    number = (finite_number if skip_infinite else coerce_number)(F.col("value"))
    with_region_df = attach_region(
        filter_codes(indicators, "codigo", STAFFING_CODES), lookup
    )
    return pivot_mean(
        with_region_df,
        ["region"],
        "codigo",
        REGIONAL_STAFFING_COLUMNS,
        number,
        decimals=2,
    )


def indicators_by_region_sex(indicators: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute each indicator's mean per region and sex."""
    measures = {"mean_value": coerce_number(F.col("value"))}
    return grouped_mean(
        attach_region(indicators, lookup), ["region", "sex", "codigo"], measures
    )


def approx_indicator_quartiles(indicators: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute count, min, max and approximate quartiles per region and capacity indicator."""
    with_region_df = attach_region(
        filter_codes(indicators, "codigo", CAPACITY_CODES), lookup
    )
    approx_quartiles = F.percentile_approx(
        "number", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return (
        drop_missing(with_region_df, ["region"])
        .withColumn("number", finite_number(F.col("value")))
        .groupBy("region", "codigo")
        .agg(
            F.count("number").alias("n"),
            F.min("number").alias("min_value"),
            *(approx_quartiles[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max("number").alias("max_value"),
        )
        .filter("n > 0")
    )


def workforce_by_country_year(indicators: DataFrame) -> DataFrame:
    """Pivot the three staffing means into columns per country and year, keeping incomplete rows."""
    staffing_df = filter_codes(indicators, "codigo", STAFFING_CODES)
    number = coerce_number(F.col("value"))
    return pivot_mean(staffing_df, COUNTRY_YEAR, "codigo", WORKFORCE_COLUMNS, number)


def legislation_answers(indicators: DataFrame, output_column: str) -> DataFrame:
    """Return legislation rows with a country and year, and the yes/no flag as ``output_column``."""
    legislation_df = drop_missing(
        filter_codes(indicators, "codigo", [LEGISLATION]), COUNTRY_YEAR
    )
    return legislation_df.select(
        *COUNTRY_YEAR, yes_no_flag(F.col("value")).alias(output_column)
    )


def legislation_by_country_year(indicators: DataFrame) -> DataFrame:
    """Return legislation status per country and year: 1 if any answer is yes, 0 if all are no."""
    answers_df = legislation_answers(indicators, LEGISLATION_STATUS)
    return grouped_any(answers_df, COUNTRY_YEAR, LEGISLATION_STATUS)


def life_expectancy_filters() -> dict[str, Column]:
    """Return the ordered filter conditions that a valid life expectancy row must meet."""
    return {
        "code": F.col("codigo") == LIFE_EXPECTANCY,
        "number": has_leading_number(F.col("value")),
        "keys": all_of(F.isnotnull(key) for key in COUNTRY_YEAR),
    }


def life_expectancy_at_60(indicators: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return one row per valid life expectancy value, with its region and without aggregation."""
    valid_df = indicators.filter(all_of(life_expectancy_filters().values()))
    life_expectancy = leading_number(F.col("value")).alias("life_expectancy_at_60")
    return _with_region_or_unknown(
        valid_df.select(*COUNTRY_YEAR, life_expectancy), lookup
    )


def country_year_readings(
    indicators: DataFrame, columns_by_code: Mapping[str, str]
) -> DataFrame:
    """Compute the mean :func:`parsed_value` per country and year, with one column per code.

    Legislation is 1 if any answer is yes, and 0 if all are no.
    """
    filtered_df = filter_codes(indicators, "codigo", list(columns_by_code))
    means_df = pivot_mean(
        filtered_df, COUNTRY_YEAR, "codigo", columns_by_code, parsed_value()
    )
    if LEGISLATION not in columns_by_code:
        return means_df
    return means_df.withColumn(
        columns_by_code[LEGISLATION], F.signum(columns_by_code[LEGISLATION]).cast("int")
    )


def country_year_panel(indicators: DataFrame, lookup: DataFrame) -> DataFrame:
    """Compute staffing, legislation and life expectancy per country and year in one aggregation."""
    panel_df = _with_region_or_unknown(
        country_year_readings(indicators, PANEL_COLUMNS), lookup
    )
    return panel_df.select(*COUNTRY_YEAR, "region", *PANEL_COLUMNS.values())


def yearly_means(
    indicators: DataFrame,
    codes: Sequence[str],
    output_column: str,
    decimals: int | None = None,
) -> DataFrame:
    """Average the finite values per code, country and year, omitting years that have none."""
    filtered_df = filter_codes(indicators, "codigo", codes)
    measures = {output_column: finite_number(F.col("value"))}
    return drop_missing(
        grouped_mean(filtered_df, ["codigo", *COUNTRY_YEAR], measures, decimals),
        [output_column],
    )


def _with_region_or_unknown(df: DataFrame, lookup: DataFrame) -> DataFrame:
    region = fill_missing(F.col("region"), UNKNOWN_REGION)
    return attach_region(df, lookup).withColumn("region", region)
