"""Streaming transformations that turn an input stream into new or updated rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import materialize
from wellatlas.functions.dates import SECONDS_PER_DAY, utc_week_start
from wellatlas.functions.text import fill_missing
from wellatlas.operators.aggregates import mean
from wellatlas.operators.cleaning import drop_missing
from wellatlas.operators.joins import enrich_left, lookup_join
from wellatlas.plans.downloads import filter_tracked_indicators
from wellatlas.plans.indicators import legislation_answers, workforce_by_region
from wellatlas.plans.survey import (
    ANSWER_COLUMNS,
    INDEX_COLUMN,
    recode_none_answer,
    wellness_index,
)
from wellatlas.plans.wellbeing import CONDITION_COLUMN, SEGMENT_KEYS, SEGMENT_MEANS
from wellatlas.sources.envelopes import (
    FAILED,
    HTTP_OK,
    USABLE,
    flatten_envelope,
    parse_responses,
)
from wellatlas.vocabulary import UNKNOWN_REGION

LATENESS_THRESHOLD_MICROS = SECONDS_PER_DAY * 1_000_000


def ingest_response_batch(
    batch_df: DataFrame, seen_df: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return a micro-batch's new records, unusable responses, and rows to append to ``seen_df``.

    ``seen_df`` holds the ``digest`` and ``outcome`` of each (page, code, body) parsed so far.
    Responses are deduplicated by digest alone, so a redelivered body is parsed only once, while
    every delivery of an unparseable body is still reported.
    """
    dedup_key = F.to_json(F.struct("page_id", "codigo", F.sha2("body", 256)))
    digest = F.when(F.col("status") == HTTP_OK, F.unhex(F.sha2(dedup_key, 256)))
    responses_df = materialize(
        filter_tracked_indicators(batch_df).withColumn("digest", digest).drop("body")
    )
    successful_df = drop_missing(responses_df, ["digest"])
    deduped_df = successful_df.groupBy("digest").agg(
        F.min("response_id").alias("response_id")
    )
    existing_df = materialize(
        lookup_join(seen_df, deduped_df.select("digest"), ["digest"], "left_semi")
    )
    new_df = lookup_join(
        batch_df, deduped_df.join(existing_df, "digest", "left_anti"), ["response_id"]
    )
    parsed_df = materialize(parse_responses(new_df))

    new_digests_df = parsed_df.select(seen_df.columns)
    unparseable_df = existing_df.union(new_digests_df).filter(
        F.col("outcome") != USABLE
    )
    failed_df = responses_df.filter(F.isnull("digest")).withColumn(
        "outcome", F.lit(FAILED)
    )
    unusable_df = failed_df.unionByName(
        lookup_join(successful_df, unparseable_df, ["digest"])
    )
    return flatten_envelope(parsed_df), unusable_df, new_digests_df


def enrich_submissions(
    survey: DataFrame, indicators: DataFrame, country_regions: DataFrame
) -> DataFrame:
    """Recode and score each submission, and join regional staffing metrics as of query start."""
    submissions_df = survey.select(
        "respondent_id",
        "submitted_at",
        "region",
        recode_none_answer(CONDITION_COLUMN).alias(CONDITION_COLUMN),
        wellness_index().alias(INDEX_COLUMN),
    )
    staffing_df = workforce_by_region(indicators, country_regions, skip_infinite=True)
    return enrich_left(submissions_df, staffing_df, ["region"])


def industry_segments(survey: DataFrame) -> DataFrame:
    """Compute a running count and mean ratings per industry, region and condition.

    The "None" answer is included as a condition.
    """
    recoded_columns = {
        CONDITION_COLUMN: recode_none_answer(CONDITION_COLUMN),
        "region": fill_missing(F.col("region"), UNKNOWN_REGION),
    }
    mean_exprs = (mean(rating, 2).alias(name) for name, rating in SEGMENT_MEANS.items())
    grouped = drop_missing(survey.withColumns(recoded_columns), SEGMENT_KEYS).groupBy(
        *SEGMENT_KEYS
    )
    return grouped.agg(F.count("*").alias("row_count"), *mean_exprs)


def weekly_wellness(survey: DataFrame) -> DataFrame:
    """Compute a running count, late-row count and mean index per region and UTC submission week."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("submitted_at")
    return (
        drop_missing(survey, ["region", "submitted_at"])
        .groupBy("region", utc_week_start(F.col("submitted_at")).alias("week_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay_micros > LATENESS_THRESHOLD_MICROS).alias("late_rows"),
            mean(wellness_index()).alias("mean_index"),
        )
    )


def latest_answers(survey: DataFrame) -> DataFrame:
    """Return each respondent's latest answers by submission time, and their total row count."""
    key_column, *value_columns = ANSWER_COLUMNS
    return (
        survey.groupBy(key_column)
        .agg(
            F.max(F.struct(*value_columns)).alias("latest"),
            F.count("*").alias("rows_seen"),
        )
        .select(key_column, "latest.*", "rows_seen")
    )


def legislation_status(indicators: DataFrame) -> DataFrame:
    """Return each country's latest legislation status and the first year it reported legislation."""
    latest_report = F.max(F.struct("year", "status"))
    return (
        drop_missing(legislation_answers(indicators, "status"), ["status"])
        .groupBy("country")
        .agg(
            latest_report["year"].alias("latest_year"),
            latest_report["status"].alias("current_status"),
            F.expr("min(if(status = 1, year, NULL)) AS first_yes_year"),
        )
    )
