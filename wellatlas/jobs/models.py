"""Jobs that fit statistical models to the survey."""

from pyspark.sql import DataFrame, SparkSession

from wellatlas.plans import models
from wellatlas.session import run_concurrently
from wellatlas.sinks.files import write_csv, write_parquet, write_report
from wellatlas.sources.tables import read_survey
from wellatlas.storage import output_folder


def condition_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association of the reported condition with each workplace factor and rating."""
    return models.condition_associations(read_survey(spark, data_dir))


def wellness_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the wellness index on work location, hours and age for each region."""
    return models.wellness_regression(read_survey(spark, data_dir))


def rake_survey_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake survey weights to uniform marginal distributions of region and work location."""
    return models.rake_survey_weights(read_survey(spark, data_dir))


def weighted_wellness_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report survey-weighted wellness per industry and the precision lost to weighting."""
    survey = read_survey(spark, data_dir)
    return models.weighted_wellness_by_industry(
        survey, models.rake_survey_weights(survey)
    )


def segment_wellness_intervals(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Bootstrap confidence intervals for the wellness index per industry and region.

    The intervals help distinguish real differences from sampling noise.
    """
    return models.segment_wellness_intervals(read_survey(spark, data_dir), seed)


def cluster_respondents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Assign respondents to five clusters by ratings, age and hours, and save the centroids."""
    assignments, centroids = models.cluster_respondents(
        read_survey(spark, data_dir), seed
    )
    write_csv(centroids, f"{output_folder(spark, output_dir)}/respondent_clusters")
    return assignments


def predict_condition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier for reported mental-health conditions and score all respondents.

    Saves the model, the predicted probabilities and a holdout evaluation report.
    """
    folder = output_folder(spark, output_dir)
    survey = read_survey(spark, data_dir)
    model = models.train_condition_model(survey)
    predictions = models.score_condition(survey, model)
    saved_predictions, _ = run_concurrently(
        spark,
        [
            lambda: write_parquet(predictions, f"{folder}/condition_scores"),
            lambda: model.write()
            .session(spark)
            .overwrite()
            .save(f"{folder}/condition_model"),
        ],
    )
    write_report(
        spark, folder, "condition_model", models.evaluate_holdout(saved_predictions)
    )
    return saved_predictions
