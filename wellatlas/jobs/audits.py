"""Data quality jobs that report skipped, unmapped and suspect indicator rows."""

from pyspark.sql import DataFrame, SparkSession

from wellatlas.frames import materialize, materialize_and_measure
from wellatlas.operators.cleaning import preview
from wellatlas.operators.profiling import row_funnel
from wellatlas.plans import audits
from wellatlas.plans.indicators import life_expectancy_filters
from wellatlas.session import session_for_row_count
from wellatlas.sinks.files import write_report
from wellatlas.sources.tables import read_country_regions, read_indicators
from wellatlas.storage import output_folder

MAX_UNMAPPED_EXAMPLES = 20


def resolve_country_regions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each country code in the indicators to its continent, and report unmapped codes."""
    indicators_df = read_indicators(spark, data_dir)
    lookup_df = read_country_regions(spark, data_dir)
    countries_df = materialize(audits.resolve_country_regions(indicators_df, lookup_df))
    report_unmapped(
        countries_df.filter("region IS NULL"), output_folder(spark, output_dir)
    )
    return countries_df


def report_unmapped(unmapped: DataFrame, folder: str) -> None:
    """Write a report with the number of unmapped country codes and the first few examples."""
    codes_df, count, _ = materialize_and_measure(unmapped.select("country"))
    examples = [
        row.country
        for row in preview(codes_df, MAX_UNMAPPED_EXAMPLES, ["country"]).collect()
    ]
    report = {"unmapped_codes": count, "examples": examples}
    write_report(unmapped.sparkSession, folder, "unmapped_countries", report)


def country_code_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each unmapped country code, and count the rows it would recover."""
    return audits.country_code_repairs(
        read_indicators(spark, data_dir), read_country_regions(spark, data_dir)
    )


def reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reporting countries per region, indicator and year."""
    return audits.reporting_coverage(
        read_indicators(spark, data_dir), read_country_regions(spark, data_dir)
    )


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows excluded from regional means per indicator, and list the unmapped codes."""
    return audits.mapping_coverage(
        read_indicators(spark, data_dir), read_country_regions(spark, data_dir)
    )


def life_expectancy_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the life expectancy rows remaining after each cleaning step, in a single pass."""
    return row_funnel(read_indicators(spark, data_dir), life_expectancy_filters())


def indicator_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each indicator's raw values by format, to show how many rows its means exclude."""
    return audits.indicator_value_audit(read_indicators(spark, data_dir))


def indicator_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations with conflicting values, since the table has no unique key constraint."""
    # In the worst case, each task holds one aggregation group per input row.
    spark = session_for_row_count(spark, read_indicators(spark, data_dir).count())
    return audits.indicator_conflicts(read_indicators(spark, data_dir))


def indicator_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in each country's values, such as misplaced decimal points."""
    return audits.indicator_outliers(read_indicators(spark, data_dir))
