"""Parse, clean, score, validate and merge survey submissions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellatlas import schemas
from wellatlas.functions.numeric import composite_index, scale_rating
from wellatlas.functions.text import fill_missing, recode
from wellatlas.operators.aggregates import latest_per_key, value_counts
from wellatlas.operators.anonymity import k_anonymize
from wellatlas.operators.cleaning import drop_missing, union_all
from wellatlas.operators.profiling import category_drift
from wellatlas.operators.validation import Rule, split_rejects
from wellatlas.sources.csv_records import (
    split_fields,
    cast_verbatim,
    cast_with_null_markers,
    well_formed_records,
)
from wellatlas.vocabulary import (
    WORK_LIFE_BALANCE_COLUMN,
    SOCIAL_ISOLATION_COLUMN,
    MISSING_MARKERS,
    NONE_ANSWER,
    NONE_LABELS,
    MAX_RATING,
    RATING_COLUMNS,
    REGIONS,
    COMPANY_SUPPORT_COLUMN,
)

INDEX_COLUMN = "mental_wellness_index"
NORMALIZED_RATINGS = {
    "work_life_balance_norm": WORK_LIFE_BALANCE_COLUMN,
    "social_isolation_norm": SOCIAL_ISOLATION_COLUMN,
    "company_support_norm": COMPANY_SUPPORT_COLUMN,
}
# Respondent key, timestamps and ratings of a submission.
ANSWER_COLUMNS = ("respondent_id", "submitted_at", "received_at", *RATING_COLUMNS)

SURVEY_RULES = (
    Rule(
        "missing_rating", " OR ".join(f"{rating} IS NULL" for rating in RATING_COLUMNS)
    ),
    Rule(
        "rating_range",
        " OR ".join(
            f"{rating} NOT BETWEEN 1 AND {MAX_RATING}" for rating in RATING_COLUMNS
        ),
    ),
    Rule("negative", "age < 0 OR weekly_hours < 0 OR completion_seconds < 0"),
    Rule("infinite", "double('inf') IN (abs(weekly_hours), abs(completion_seconds))"),
    Rule("unknown_region", f"region IS NULL OR region NOT IN {REGIONS}"),
)


def parse_export_fields(records: DataFrame) -> DataFrame:
    """Split well-formed export records into ``record_no`` and one string column per field."""
    return split_fields(well_formed_records(records, schemas.SURVEY), schemas.SURVEY)


def parse_export(
    records: DataFrame, null_markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Parse the export into typed rows, converting missing-value markers to null."""
    return cast_with_null_markers(
        parse_export_fields(records), schemas.SURVEY, null_markers
    )


def parse_export_verbatim(records: DataFrame) -> DataFrame:
    """Parse the export into typed rows, leaving string values unchanged."""
    return cast_verbatim(parse_export_fields(records), schemas.SURVEY)


def recode_none_answer(column_name: str) -> Column:
    """Recode the answer "None" to an explicit label so that tools do not read it as null."""
    return recode(F.col(column_name), {NONE_ANSWER: NONE_LABELS[column_name]})


def wellness_index() -> Column:
    """Compute (balance + 5 - isolation + support) / 15, or null if any rating is missing."""
    return composite_index(
        [F.col(WORK_LIFE_BALANCE_COLUMN), F.col(COMPANY_SUPPORT_COLUMN)],
        [F.col(SOCIAL_ISOLATION_COLUMN)],
        MAX_RATING,
    )


def scaled_ratings() -> dict[str, Column]:
    """Return the three normalized rating expressions, keyed by ``_norm`` column name."""
    return {
        name: scale_rating(F.col(rating), MAX_RATING)
        for name, rating in NORMALIZED_RATINGS.items()
    }


def clean_survey(survey: DataFrame) -> DataFrame:
    """Recode the "None" answers and add the scaled ratings. Other columns pass through."""
    recoded_columns = {name: recode_none_answer(name) for name in NONE_LABELS}
    return survey.withColumns(recoded_columns | scaled_ratings())


def with_wellness_index(survey: DataFrame) -> DataFrame:
    """Add the wellness index to every row."""
    return survey.withColumn(INDEX_COLUMN, wellness_index())


def score_complete_rows(survey: DataFrame, *required_columns: str) -> DataFrame:
    """Drop rows missing a rating or any of ``required_columns``, and add the wellness index."""
    return with_wellness_index(
        drop_missing(survey, [*required_columns, *RATING_COLUMNS])
    )


def recoded_categories(survey: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each category, including null, in the two recoded columns."""
    recoded = survey.select(
        *(recode_none_answer(name).alias(name) for name in NONE_LABELS)
    )
    unpivoted = recoded.unpivot([], None, "column_name", "category")
    return value_counts(unpivoted, unpivoted.columns)


def validate_survey(survey: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows that pass ``SURVEY_RULES`` and the rejects with comma-joined ``reasons``."""
    accepted, rejected = split_rejects(survey, SURVEY_RULES)
    return accepted, rejected.withColumn("reasons", F.array_join("reasons", ","))


def export_drift(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Measure distribution drift in categorical answers between stored rows and a verbatim export."""
    categorical_columns = [
        "work_location",
        "industry",
        "region",
        *NONE_LABELS,
        *RATING_COLUMNS,
    ]
    # CSV does not distinguish null from an empty string, so normalize the stored side to match.
    return category_drift(stored.fillna(""), export, categorical_columns)


def merge_submissions(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Keep each respondent's latest submission as a whole row, with ``origin`` stored or export.

    Ties on ``submitted_at`` prefer the later ``received_at``, then the export, then higher ratings.
    Export rows without a ``respondent_id`` are dropped.
    """
    incoming = drop_missing(export, ["respondent_id"]).withColumn(
        "origin", F.lit("export")
    )
    candidates = union_all([stored, incoming.drop("record_no")]).withColumns(
        {
            "origin": fill_missing(F.col("origin"), "stored"),
            "from_export": F.col("origin").eqNullSafe("export"),
        }
    )
    order_by = ["submitted_at", "received_at", "from_export", *RATING_COLUMNS]
    return latest_per_key(candidates, ["respondent_id"], order_by).drop("from_export")


def anonymized_microdata(survey: DataFrame, min_respondents: int) -> DataFrame:
    """Return k-anonymized quasi-identifiers, ``hidden_traits`` and categorical answers per row."""
    quasi_identifiers = ["industry", "age_band", "work_location", "region"]
    with_age_band = survey.withColumn(
        "age_band", F.expr("string(bigint(age) - pmod(age, 10))")
    )
    anonymized = k_anonymize(
        with_age_band, "respondent_id", quasi_identifiers, min_respondents
    )
    return anonymized.select(
        *quasi_identifiers, "hidden_traits", *NONE_LABELS, *RATING_COLUMNS
    )
