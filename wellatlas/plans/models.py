"""Statistical models of the survey."""

from math import log

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import materialize
from wellatlas.operators.cleaning import drop_missing, filter_codes
from wellatlas.operators.clustering import ClusteringResult, k_means
from wellatlas.operators.raking import rake
from wellatlas.operators.sampling import bootstrap_means
from wellatlas.operators.statistics import chi_square_associations, least_squares
from wellatlas.plans.survey import INDEX_COLUMN, score_complete_rows
from wellatlas.plans.wellbeing import CONDITION_COLUMN, has_condition
from wellatlas.vocabulary import (
    PHYSICAL_ACTIVITY_FREQUENCIES,
    NONE_ANSWER,
    MAX_RATING,
    RATING_COLUMNS,
    REGIONS,
    WORK_LOCATIONS,
)

WORKPLACE_FACTORS = (
    "region",
    "industry",
    "work_location",
    "physical_activity",
    *RATING_COLUMNS,
)
PROFILE_FEATURES = (*RATING_COLUMNS, "age", "weekly_hours")
FINITE_HOURS = "abs(weekly_hours) < double('inf')"

# Numeric predictors are clipped to these ranges so that data entry errors cannot skew the fit.
PREDICTOR_RANGES = {
    **dict.fromkeys(RATING_COLUMNS, (1, MAX_RATING)),
    "age": (16, 70),
    "weekly_hours": (0, 80),
}
PREDICTOR_CATEGORIES = {
    "work_location": WORK_LOCATIONS,
    "physical_activity": (*PHYSICAL_ACTIVITY_FREQUENCIES, NONE_ANSWER),
    "region": REGIONS,
}
# One in this many respondents is held out from training, along with all of their submissions.
HOLDOUT_MODULUS = 5


def condition_associations(survey: DataFrame) -> DataFrame:
    """Compute chi-square and Cramer's V between reported condition and each workplace factor."""
    return chi_square_associations(survey, WORKPLACE_FACTORS, CONDITION_COLUMN)


def wellness_regression(survey: DataFrame) -> DataFrame:
    """Regress the wellness index on work location (baseline: on-site), hours and age per region."""
    scored_df = filter_codes(
        score_complete_rows(survey, "age").filter(FINITE_HOURS), "region", REGIONS
    )
    features = {
        "remote_effect": F.expr("int(work_location = 'Remote')"),
        "hybrid_effect": F.expr("int(work_location = 'Hybrid')"),
        "hours_effect": F.col("weekly_hours"),
        "age_effect": F.col("age"),
    }
    features_df = filter_codes(scored_df, "work_location", WORK_LOCATIONS).withColumns(
        features
    )
    return least_squares(features_df, ["region"], INDEX_COLUMN, list(features))


def rake_survey_weights(survey: DataFrame) -> DataFrame:
    """Compute raking weights that balance regions and work locations, preserving industry sizes."""
    return rake(
        survey, {"region": REGIONS, "work_location": WORK_LOCATIONS}, "industry"
    )


def weighted_wellness_by_industry(survey: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the unweighted and weighted mean index and Kish's effective size per industry."""
    cell_keys = ["region", "work_location", "industry"]
    cell_totals_df = (
        score_complete_rows(survey, *cell_keys)
        .groupBy(*cell_keys)
        .agg(F.count("*").alias("n"), F.sum(INDEX_COLUMN).alias("total"))
    )
    return (
        cell_totals_df.join(weights, cell_keys)
        .groupBy("industry")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(total) / sum(n) AS mean_index"),
            F.expr("sum(weight * total) / sum(weight * n) AS weighted_index"),
            F.expr("pow(sum(weight * n), 2) / sum(weight * weight * n) AS effective_n"),
        )
    )


def segment_wellness_intervals(
    survey: DataFrame, seed: int, min_rows: int = 10
) -> DataFrame:
    """Compute the mean index per industry and region, with a 95% bootstrap confidence interval."""
    segment_keys = ["industry", "region"]
    max_score = MAX_RATING * len(RATING_COLUMNS)
    # Integer-valued scores sum exactly in any order, so a given seed is exactly reproducible.
    scored_df = score_complete_rows(survey, *segment_keys).withColumn(
        "points", F.rint(F.col(INDEX_COLUMN) * max_score)
    )
    return bootstrap_means(
        scored_df, segment_keys, "points", seed=seed, min_rows=min_rows
    ).selectExpr(
        *segment_keys,
        "n",
        f"mean / {max_score} AS mean_index",
        f"ci_low / {max_score} AS ci_low",
        f"ci_high / {max_score} AS ci_high",
    )


def cluster_respondents(survey: DataFrame, seed: int, k: int = 5) -> ClusteringResult:
    """Run k-means on ratings, age and hours, skipping submissions that are missing any of them."""
    complete_df = drop_missing(survey, PROFILE_FEATURES).filter(FINITE_HOURS)
    return k_means(
        complete_df.select("respondent_id", *PROFILE_FEATURES),
        PROFILE_FEATURES,
        k,
        seed,
    )


def _predictor_expressions() -> list[str]:
    """Return a non-null SQL expression for each model feature.

    Missing numeric values are imputed with the range midpoint and flagged by a separate feature.
    """
    expressions = []
    for name, (low, high) in PREDICTOR_RANGES.items():
        is_finite = f"nvl(abs(double({name})) < double('inf'), false)"
        scaled = f"(least(greatest({name}, {low}), {high}) - {(low + high) / 2}D) / {high - low}"
        expressions += [f"if({is_finite}, {scaled}, 0D)", f"double(NOT {is_finite})"]
    for name, categories in PREDICTOR_CATEGORIES.items():
        expressions += [f"double({name} <=> '{category}')" for category in categories]
    return expressions


def _with_label_and_split(survey: DataFrame) -> DataFrame:
    is_holdout = F.col("respondent_id") % HOLDOUT_MODULUS == 0
    return survey.withColumns({"label": has_condition(), "held_out": is_holdout})


def train_condition_model(
    survey: DataFrame, drop_copies: bool = False
) -> PipelineModel:
    """Fit a logistic regression for reporting a condition on labelled rows outside the holdout set.

    The model adds ``probability`` to raw survey rows. It is the fitted formula expressed in SQL,
    so it includes its own feature engineering and builds no feature vector per row. Unless both
    classes are present, it predicts a constant, Laplace-smoothed probability. With ``drop_copies``,
    each respondent's identical answers are deduplicated so that repeats cannot bias the fit.
    """
    train_df = (
        _with_label_and_split(survey)
        .filter("label IS NOT NULL AND NOT held_out")
        .select("respondent_id", "label", *PREDICTOR_RANGES, *PREDICTOR_CATEGORIES)
    )
    if drop_copies:
        train_df = materialize(train_df.distinct())
    positives, negatives = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    logit_terms = [f"{log((positives + 1) / (negatives + 1))}D"]
    if positives and negatives:
        features = array_to_vector(
            F.expr(f"array({', '.join(_predictor_expressions())})")
        ).alias("features")
        estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
        lr_model = estimator.fit(train_df.select("label", features))
        logit_terms = [
            f"{weight}D * {expr}"
            for weight, expr in zip(lr_model.coefficients, _predictor_expressions())
        ]
        logit_terms.append(f"{lr_model.intercept}D")
    scoring_sql = f"SELECT *, 1 / (1 + exp(-({' + '.join(logit_terms)}))) AS probability FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=scoring_sql)])


def score_condition(survey: DataFrame, model: PipelineModel) -> DataFrame:
    """Score every submission, returning its ``label``, ``held_out`` flag and ``probability``."""
    scores_df = _with_label_and_split(model.transform(survey))
    return scores_df.select(
        "respondent_id", *RATING_COLUMNS, "label", "held_out", "probability"
    )


def evaluate_holdout(scores_df: DataFrame) -> dict[str, float | None]:
    """Compute row counts, accuracy, Brier score and ROC AUC on the labelled holdout rows."""
    holdout_df = scores_df.filter("held_out AND label IS NOT NULL")
    metrics = holdout_df.selectExpr(
        "count(*) AS rows",
        "count_if(label = 1) AS positives",
        "avg(int(int(probability >= 0.5) = label)) AS accuracy",
        "avg(pow(probability - label, 2)) AS brier_score",
    ).first()
    auc = None
    if 0 < metrics.positives < metrics.rows:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            holdout_df
        )
    return metrics.asDict() | {"area_under_roc": auc}
