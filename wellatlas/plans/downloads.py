"""Records, failed pages and revisions derived from the indicator service's response log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellatlas import schemas
from wellatlas.frames import create_literal_df
from wellatlas.operators.aggregates import latest_per_key
from wellatlas.operators.cleaning import drop_missing, filter_codes, union_all
from wellatlas.operators.history import upsert, build_version_history
from wellatlas.operators.joins import attach_region
from wellatlas.plans.indicators import lenient_parsed_value
from wellatlas.sources.envelopes import (
    FAILED,
    UNREADABLE,
    USABLE,
    VALUE_KEYS,
    classify_responses,
    flatten_envelope,
    parse_responses,
)
from wellatlas.vocabulary import INDICATOR_CODES, OBSERVATION_KEY_COLUMNS

# Tie-breaker for records with the same fetch timestamp: keep the one ingested last.
LANDING_ORDER = ("response_id", "record_position")


def filter_tracked_indicators(responses: DataFrame) -> DataFrame:
    """Keep only the responses for the eight tracked indicators."""
    return filter_codes(responses, "codigo", INDICATOR_CODES)


def indicator_records(parsed_df: DataFrame) -> DataFrame:
    """Flatten parsed responses into indicator rows, keeping duplicates from retried pages."""
    return flatten_envelope(parsed_df).select(*schemas.INDICATORS.names)


def unusable_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the responses that failed or could not be parsed."""
    return parsed_df.filter(F.col("outcome") != USABLE).drop("records")


def extract_status_report(responses: DataFrame) -> DataFrame:
    """Count each indicator's responses by outcome, and its total and retained records."""
    has_value = " OR ".join(f"record.{key} IS NOT NULL" for key in VALUE_KEYS)
    response_stats_df = classify_responses(
        filter_tracked_indicators(responses)
    ).selectExpr(
        "codigo",
        "outcome",
        "array_size(array_compact(records)) AS found",
        f"array_size(filter(records, record -> {has_value})) AS kept",
    )
    codes_df = create_literal_df(
        responses.sparkSession, [(c,) for c in INDICATOR_CODES], "codigo string"
    )
    return (
        union_all([response_stats_df, codes_df])
        .groupBy("codigo")
        .agg(
            F.count("outcome").alias("responses"),
            *(
                F.expr(f"count_if(outcome = '{o}') AS {o}")
                for o in (FAILED, USABLE, UNREADABLE)
            ),
            F.expr("nvl(sum(found), 0) AS records"),
            F.expr("nvl(sum(kept), 0) AS kept_records"),
        )
    )


def pages_to_refetch(responses: DataFrame) -> DataFrame:
    """Return the pages with no usable response, along with details of their last attempt."""
    last_attempt = F.max(F.struct("fetched_at", "response_id", "status"))
    return (
        classify_responses(filter_tracked_indicators(responses))
        .groupBy("page_id", "codigo")
        .agg(
            F.count("*").alias("attempts"),
            last_attempt["fetched_at"].alias("last_fetched_at"),
            last_attempt["status"].alias("last_status"),
            F.bool_or(F.col("outcome") == USABLE).alias("settled"),
        )
        .filter("NOT settled")
        .drop("settled")
    )


def latest_records(responses: DataFrame) -> DataFrame:
    """Return the latest downloaded record for each observation, in the indicator table's schema."""
    order_columns = ["fetched_at", *LANDING_ORDER]
    output_columns = schemas.INDICATORS.names
    records_df = flatten_envelope(
        parse_responses(filter_tracked_indicators(responses))
    ).select(*output_columns, *order_columns)
    return latest_per_key(records_df, OBSERVATION_KEY_COLUMNS, order_columns).select(
        *output_columns
    )


def upsert_indicators(existing_df: DataFrame, responses: DataFrame) -> DataFrame:
    """Upsert the latest downloaded record for each observation into the existing indicators."""
    return upsert(
        existing_df.select(schemas.INDICATORS.names),
        latest_records(responses),
        OBSERVATION_KEY_COLUMNS,
    )


def revision_impact(
    existing_df: DataFrame, responses: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Compare the mean value per region and indicator before and after upserting a download.

    This is a dry run: both inputs are aggregated to sums per observation in a single shuffle.
    """
    old_df = existing_df.withColumn("is_new", F.lit(False))
    combined_df = union_all(
        [old_df, latest_records(responses).withColumn("is_new", F.lit(True))]
    )
    observations_df = (
        drop_missing(attach_region(combined_df, lookup), ["region"])
        .withColumn("reading", lenient_parsed_value())
        .groupBy("region", *OBSERVATION_KEY_COLUMNS)
        .agg(
            F.expr("bool_or(is_new) AS revised"),
            F.expr("bool_or(NOT is_new) AS known"),
            F.expr("sum(if(is_new, NULL, reading)) AS total"),
            F.expr("count(if(is_new, NULL, reading)) AS n"),
            F.expr("max(if(is_new, reading, NULL)) AS revision"),
        )
    )
    sum_and_count_after = (
        "sum(if(revised, revision, total)), sum(if(revised, nvl2(revision, 1, 0), n))"
    )
    return observations_df.groupBy("region", "codigo").agg(
        F.expr("count_if(revised AND known) AS updated"),
        F.expr("count_if(NOT known) AS inserted"),
        F.expr("try_divide(sum(total), sum(n)) AS mean_before"),
        F.expr(f"try_divide({sum_and_count_after}) AS mean_after"),
    )


def indicator_revision_history(responses: DataFrame) -> DataFrame:
    """Return every version of each observation's value with its validity period (SCD Type 2)."""
    snapshot_keys = [*OBSERVATION_KEY_COLUMNS, "fetched_at"]
    records_df = flatten_envelope(parse_responses(filter_tracked_indicators(responses)))
    snapshots_df = latest_per_key(
        records_df.select(*snapshot_keys, *LANDING_ORDER, "value"),
        snapshot_keys,
        LANDING_ORDER,
    )
    return build_version_history(
        snapshots_df, OBSERVATION_KEY_COLUMNS, "fetched_at", "value"
    )
