"""Reports on the health indicators, by region and over time."""

from pyspark.sql import DataFrame, SparkSession

from wellatlas.plans import indicators, trends
from wellatlas.sources.tables import read_country_regions, read_indicators


def regional_indicator_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot indicator means to one row per region, keeping columns for indicators with no data."""
    return indicators.regional_indicator_means(
        read_indicators(spark, data_dir), read_country_regions(spark, data_dir)
    )


def country_balanced_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much countries with many reporting sites bias their region's pooled means."""
    return indicators.country_balanced_means(
        read_indicators(spark, data_dir), read_country_regions(spark, data_dir)
    )


def workforce_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report psychologists, psychiatrists and nurses per 100,000 people in each region."""
    return indicators.workforce_by_region(
        read_indicators(spark, data_dir), read_country_regions(spark, data_dir)
    )


def indicators_by_region_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean of each indicator by region and sex."""
    return indicators.indicators_by_region_sex(
        read_indicators(spark, data_dir), read_country_regions(spark, data_dir)
    )


def approx_indicator_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric indicator's quartiles per region as an outlier-robust summary."""
    return indicators.approx_indicator_quartiles(
        read_indicators(spark, data_dir), read_country_regions(spark, data_dir)
    )


def latest_staffing_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the countries of each region by their most recent staffing figures."""
    return trends.latest_staffing_ranks(
        read_indicators(spark, data_dir), read_country_regions(spark, data_dir)
    )


def staffing_by_legislation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare staffing between country-years with and without legislation, in each region."""
    return trends.staffing_by_legislation(
        read_indicators(spark, data_dir), read_country_regions(spark, data_dir)
    )


def indicator_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the worldwide mean of each indicator per year."""
    return trends.indicator_yearly_trend(read_indicators(spark, data_dir))


def coverage_adjusted_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the yearly staffing trend for changes in the set of reporting countries.

    An unadjusted mean rises when well-staffed countries start reporting, even if nothing improved.
    """
    return trends.coverage_adjusted_trend(read_indicators(spark, data_dir))


def indicator_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes in staffing, beds and admissions since each country's previous report."""
    return trends.indicator_changes(read_indicators(spark, data_dir))


def fill_workforce_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build yearly staffing series per country by interpolating gaps of up to five years."""
    return trends.fill_workforce_gaps(read_indicators(spark, data_dir))


def legislation_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each country's years into periods of unchanged legislation status."""
    return trends.legislation_spells(read_indicators(spark, data_dir))


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate staffing, beds, admissions and life expectancy across country-years."""
    return trends.indicator_correlations(read_indicators(spark, data_dir))


def life_expectancy_sex_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the female-male gap in life expectancy at 60, per country and year."""
    return trends.life_expectancy_sex_gap(read_indicators(spark, data_dir))


def life_expectancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast life expectancy at 60 five years ahead per country and sex, using a linear trend."""
    return trends.life_expectancy_forecast(read_indicators(spark, data_dir))
