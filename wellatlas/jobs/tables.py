"""Jobs that build the reporting tables and save them as files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wellatlas.operators.profiling import row_funnel, table_shape
from wellatlas.plans import indicators, regional, wellbeing
from wellatlas.plans.indicators import COUNTRY_YEAR
from wellatlas.session import run_concurrently
from wellatlas.sinks.files import (
    write_csv,
    write_parquet,
    write_report,
    write_sorted_csv,
)
from wellatlas.sources.tables import read_country_regions, read_indicators, read_survey
from wellatlas.storage import output_folder

# Sort keys for each aggregated table. Output files are written in ascending key order.
SORT_KEYS = {
    "industry_segments": wellbeing.SEGMENT_KEYS,
    "regional_scorecard": ("region",),
    "workforce_by_country_year": COUNTRY_YEAR,
    "legislation_by_country_year": COUNTRY_YEAR,
}


def enriched_survey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each respondent with the wellness index and regional means of all eight indicators."""
    enriched_df = regional.enriched_survey(
        read_survey(spark, data_dir),
        read_indicators(spark, data_dir),
        read_country_regions(spark, data_dir),
    )
    return save_enriched_survey(enriched_df, output_folder(spark, output_dir))


def regional_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare workers' wellbeing with the supply of mental-health staff in each region."""
    scorecard_df = regional.regional_scorecard(
        read_survey(spark, data_dir),
        read_indicators(spark, data_dir),
        read_country_regions(spark, data_dir),
    )
    return save_sorted(
        scorecard_df, output_folder(spark, output_dir), "regional_scorecard"
    )


def industry_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average the three ratings by industry, region and condition for those with a condition."""
    segments_df = wellbeing.industry_segments(read_survey(spark, data_dir))
    return save_sorted(
        segments_df, output_folder(spark, output_dir), "industry_segments"
    )


def workforce_by_country_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pivot the psychiatrist, nurse and psychologist indicators by country and year."""
    workforce_df = indicators.workforce_by_country_year(
        read_indicators(spark, data_dir)
    )
    return save_sorted(
        workforce_df, output_folder(spark, output_dir), "workforce_by_country_year"
    )


def legislation_by_country_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag whether mental-health legislation was reported for each country and year."""
    status_df = indicators.legislation_by_country_year(read_indicators(spark, data_dir))
    return save_sorted(
        status_df, output_folder(spark, output_dir), "legislation_by_country_year"
    )


def life_expectancy_at_60(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Pull life expectancy at 60 out of texts such as ``17.2 [16.5-17.9]``, and add the region."""
    return save_life_expectancy(
        read_indicators(spark, data_dir),
        read_country_regions(spark, data_dir),
        output_folder(spark, output_dir),
    )


def country_year_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine staffing, legislation and life expectancy into a table keyed by country and year."""
    panel_df = indicators.country_year_panel(
        read_indicators(spark, data_dir), read_country_regions(spark, data_dir)
    )
    return write_parquet(
        panel_df, f"{output_folder(spark, output_dir)}/country_year_panel"
    )


def save_sorted(table: DataFrame, folder: str, name: str) -> DataFrame:
    """Write an aggregated table to CSV, ordered by its sort keys, and return it."""
    return write_sorted_csv(table, f"{folder}/{name}", SORT_KEYS[name])


def save_enriched_survey(enriched_df: DataFrame, folder: str) -> DataFrame:
    """Write the enriched survey to CSV, report its shape, and return it."""
    spark = enriched_df.sparkSession
    name = "enriched_survey"
    write_task = partial(write_csv, enriched_df, f"{folder}/{name}")
    _, shape = run_concurrently(spark, [write_task, table_shape(enriched_df).first])
    write_report(spark, folder, name, shape.asDict())
    return enriched_df


def save_life_expectancy(rows: DataFrame, lookup: DataFrame, folder: str) -> DataFrame:
    """Write life expectancy to CSV, report row counts after each filter, and return the table."""
    spark = rows.sparkSession
    name = "life_expectancy_at_60"
    life_expectancy_df = indicators.life_expectancy_at_60(rows, lookup)
    funnel_df = row_funnel(rows, indicators.life_expectancy_filters())
    write_task = partial(write_csv, life_expectancy_df, f"{folder}/{name}")
    _, steps = run_concurrently(spark, [write_task, funnel_df.collect])
    write_report(
        spark, folder, name, {step.step_name: step.rows_left for step in steps}
    )
    return life_expectancy_df
