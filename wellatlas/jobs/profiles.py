"""Jobs that profile the data quality of the stored survey before analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from wellatlas.frames import columns_of_type, materialize
from wellatlas.operators import profiling
from wellatlas.operators.cleaning import select_numeric
from wellatlas.operators.joins import lookup_join
from wellatlas.operators.sampling import stratified_sample
from wellatlas.plans import survey
from wellatlas.sinks.files import write_csv
from wellatlas.sources.tables import read_survey
from wellatlas.storage import output_folder


def profile_survey_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey column's type and its missing, distinct, infinite and negative counts."""
    return profiling.profile_columns(read_survey(spark, data_dir))


def approx_survey_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every column's distinct count per region and overall, without shuffling values."""
    return profiling.approx_distinct_counts(read_survey(spark, data_dir), "region")


def survey_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate submissions, which are double-counted in every mean."""
    return profiling.duplicate_count(read_survey(spark, data_dir))


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles for each numeric survey measure."""
    measures = select_numeric(read_survey(spark, data_dir)).drop("respondent_id")
    return profiling.describe_numeric(measures, measures.columns)


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, distinct count and mode for each string column of the survey."""
    responses = read_survey(spark, data_dir)
    return profiling.describe_categorical(
        responses, columns_of_type(responses, StringType)
    )


def recoded_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct values of the two recoded columns to find variants the recoding missed."""
    return survey.recoded_categories(read_survey(spark, data_dir))


def stray_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that differ only in case or whitespace and so split a category in reports."""
    categories = read_survey(spark, data_dir).drop("remarks")
    return profiling.stray_spellings(
        categories, columns_of_type(categories, StringType)
    )


def stratified_survey_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    per_region: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of respondents per region and save their rows as CSV.

    This is more representative than a file's first rows, which are all early submissions.
    """
    responses = read_survey(spark, data_dir)
    key_columns = ["region", "respondent_id"]
    sample = materialize(stratified_sample(responses, *key_columns, per_region, seed))
    sampled_responses = lookup_join(
        responses, sample.select(*key_columns), key_columns, "left_semi"
    )
    write_csv(
        sampled_responses,
        f"{output_folder(spark, output_dir)}/stratified_survey_sample",
    )
    return sample
