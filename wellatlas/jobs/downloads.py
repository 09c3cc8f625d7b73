"""Jobs that fetch, extract and merge data from the indicator API."""

import logging
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wellatlas import schemas
from wellatlas.frames import stage
from wellatlas.operators.cleaning import union_all
from wellatlas.plans import downloads
from wellatlas.plans.indicators import typed_indicators
from wellatlas.session import run_concurrently
from wellatlas.sinks.files import write_csv, write_parquet
from wellatlas.sinks.parquet_store import ParquetStore
from wellatlas.sources.envelopes import parse_responses
from wellatlas.sources.service import Fetch, fetch_pages, page_url
from wellatlas.sources.tables import (
    read_country_regions,
    read_indicators,
    read_responses,
    table_path,
)
from wellatlas.storage import exists, is_write_complete, output_folder

logger = logging.getLogger(__name__)


def extract_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the API's JSON responses for the eight indicators into one long-format CSV table.

    Failed and malformed responses are written to a separate report. If the download has no rows,
    the previous extract is kept, so an outage does not overwrite valid data.
    """
    responses_df = read_responses(spark, data_dir, spread=True)
    return save_extract(responses_df, output_folder(spark, output_dir))


def save_extract(responses_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse a response log once, save its records and its failures, and return the records."""
    parsed_df = stage(
        parse_responses(downloads.filter_tracked_indicators(responses_df))
    )
    records_df = downloads.indicator_records(parsed_df)

    def save_records() -> None:
        if records_df.isEmpty():
            logger.warning(
                "The download brought no rows; any earlier extract stays in place."
            )
        else:
            write_csv(records_df, f"{output_dir}/extract_indicators")

    def save_failures() -> None:
        failures_df = downloads.unusable_responses(parsed_df)
        path = f"{output_dir}/reports/unusable_responses"
        write_csv(failures_df, path)
        if failure_count := failures_df.count():
            logger.warning(
                "%d responses failed or were unreadable; see %s.", failure_count, path
            )

    run_concurrently(responses_df.sparkSession, [save_records, save_failures])
    return records_df


def extract_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize download outcomes per indicator, to detect data missing from the extract."""
    return downloads.extract_status_report(read_responses(spark, data_dir))


def pages_to_refetch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the pages that have no usable response, so that the next download can retry them."""
    pages_df = downloads.pages_to_refetch(read_responses(spark, data_dir))
    return write_parquet(
        pages_df, f"{output_folder(spark, output_dir)}/pages_to_refetch"
    )


def fetch_indicators_live(
    spark: SparkSession,
    data_dir: str,
    service_url: str,
    output_dir: str | None = None,
    fetch: Fetch | None = None,
) -> DataFrame:
    """Request each pending page once from the API, and store the response status and body.

    Each run writes to a new directory, so an outage never overwrites earlier responses. Pages
    completed by a previous run are skipped. The result contains all responses fetched into
    ``output_dir``. It has the response log's schema and continues its ID sequence.
    """
    base_dir = f"{output_folder(spark, output_dir)}/fetched_responses"
    candidate_paths = (f"{base_dir}/run-{run_number}" for run_number in count(1))
    run_paths = list(takewhile(lambda path: exists(spark, path), candidate_paths))
    completed_paths = [path for path in run_paths if is_write_complete(spark, path)]
    previous_dfs = (
        [spark.read.schema(schemas.RESPONSES).parquet(*completed_paths)]
        if completed_paths
        else []
    )
    responses_df = union_all([read_responses(spark, data_dir), *previous_dfs])
    fetched_df = fetch_pages(
        downloads.pages_to_refetch(responses_df),
        page_url(service_url),
        f"{base_dir}/run-{len(run_paths) + 1}",
        fetch,
        first_response_id=responses_df.selectExpr(
            "nvl(max(response_id) + 1, 0)"
        ).first()[0],
    )
    return union_all([*previous_dfs, fetched_df])


def stage_typed_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the indicators with parsed value columns, partitioned by indicator code.

    Downstream queries can then use partition pruning and avoid reparsing the raw values.
    """
    path = f"{output_folder(spark, output_dir)}/typed_indicators"
    typed_df = typed_indicators(read_indicators(spark, data_dir, spread=True))
    staged_df = write_parquet(typed_df, path, partition_by=["codigo"])
    # Empty partition values are read back as null. The code is never null, so restore them.
    return staged_df.fillna("", ["codigo"])


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging a download would change regional means, without modifying any table."""
    return downloads.revision_impact(
        read_indicators(spark, data_dir),
        read_responses(spark, data_dir, spread=True),
        read_country_regions(spark, data_dir),
    )


def upsert_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a download into the indicator table: update existing observations and insert new ones.

    The table is replaced in a single atomic commit, so an interrupted merge leaves it unchanged.
    """
    table = "indicator_rows"
    store = ParquetStore(spark, f"{output_folder(spark, output_dir)}/merged_indicators")
    schema = StructType(list(schemas.INDICATORS)).add("outcome", "string")
    store.adopt(table, schema, table_path(data_dir, table))
    responses_df = read_responses(spark, data_dir, spread=True)
    with store.transaction() as txn:
        txn.replace(table, downloads.upsert_indicators(store.read(table), responses_df))
    return store.read(table)


def indicator_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the version history of each observation's value for point-in-time queries."""
    history_df = downloads.indicator_revision_history(
        read_responses(spark, data_dir, spread=True)
    )
    return write_parquet(
        history_df, f"{output_folder(spark, output_dir)}/indicator_revision_history"
    )
