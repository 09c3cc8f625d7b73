"""Jobs that report on respondent wellbeing."""

from pyspark.sql import DataFrame, SparkSession

from wellatlas.plans import regional, wellbeing
from wellatlas.sources.tables import read_country_regions, read_indicators, read_survey


def condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of respondents with each mental-health condition, highest first."""
    return wellbeing.condition_prevalence(read_survey(spark, data_dir))


def support_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well companies support remote work in each region, on the 1 to 5 scale."""
    return wellbeing.support_by_region(read_survey(spark, data_dir))


def wellbeing_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report correlations between work-life balance, social isolation and company support."""
    return wellbeing.wellbeing_correlations(read_survey(spark, data_dir))


def wellness_index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the wellness index over all respondents, as a baseline for group comparisons."""
    return wellbeing.wellness_index_summary(read_survey(spark, data_dir))


def wellness_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean wellness index of each region."""
    return wellbeing.wellness_by_region(read_survey(spark, data_dir))


def wellness_rank_in_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank respondents by wellness index within each industry."""
    return wellbeing.wellness_rank_in_industry(read_survey(spark, data_dir))


def lowest_wellness_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five industries with the lowest wellbeing per region, to prioritise support."""
    return wellbeing.lowest_wellness_industries(read_survey(spark, data_dir))


def wellness_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wellbeing and prevalence in a cube over region, industry and work location."""
    return wellbeing.wellness_cube(read_survey(spark, data_dir))


def survey_staffing_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each submission to regional psychiatrist density as of its year, without look-ahead."""
    return regional.survey_staffing_as_of(
        read_survey(spark, data_dir),
        read_indicators(spark, data_dir),
        read_country_regions(spark, data_dir),
    )


def wellness_staffing_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate respondent wellness with regional staffing, beds and admissions."""
    return regional.wellness_staffing_correlation(
        read_survey(spark, data_dir),
        read_indicators(spark, data_dir),
        read_country_regions(spark, data_dir),
    )


def wellness_index_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the internal consistency of the index's three ratings and identify the weakest."""
    return wellbeing.wellness_index_reliability(read_survey(spark, data_dir))


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track changes in condition and wellness index between submissions by repeat respondents."""
    return wellbeing.condition_transitions(read_survey(spark, data_dir))
