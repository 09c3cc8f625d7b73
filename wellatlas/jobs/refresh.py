"""Incremental refresh of the published country-year tables."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellatlas import schemas
from wellatlas.frames import materialize
from wellatlas.jobs.loads import Load, Results, materialize_results
from wellatlas.operators.cleaning import filter_codes, union_all
from wellatlas.operators.history import upsert
from wellatlas.operators.joins import lookup_join
from wellatlas.plans import indicators, targets
from wellatlas.plans.downloads import latest_records
from wellatlas.plans.indicators import COUNTRY_YEAR
from wellatlas.session import run_concurrently
from wellatlas.sinks.files import write_parquet
from wellatlas.sinks.loading import Target, quarantine_path, split_for_target
from wellatlas.sinks.parquet_store import ParquetStore, ParquetTransaction
from wellatlas.sources.tables import (
    read_country_regions,
    read_indicators,
    read_responses,
)
from wellatlas.storage import output_folder
from wellatlas.vocabulary import (
    LEGISLATION,
    LIFE_EXPECTANCY,
    OBSERVATION_KEY_COLUMNS,
    STAFFING_CODES,
)

INITIAL_LOAD_ID = "country_years"
REVISIONS_TABLE = "applied_revisions"

# The three tables depend only on these indicators and columns, so no others need to be merged.
USED_CODES = (*STAFFING_CODES, LEGISLATION, LIFE_EXPECTANCY)
USED_COLUMNS = ("codigo", *COUNTRY_YEAR, "value")


def refresh_published_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply a download to the three published country-year tables and return the changed rows.

    The first run does an initial load from the stored indicators. Every run then recomputes only
    the country-years in the download and commits all three tables atomically. Applied revisions
    are persisted in the same store, so later downloads build on earlier ones.
    """
    folder = f"{output_folder(spark, output_dir)}/published"
    store = ParquetStore(spark, f"{folder}/warehouse")
    stored = read_indicators(spark, data_dir)
    lookup = read_country_regions(spark, data_dir)
    if not store.is_committed(INITIAL_LOAD_ID):
        Load(
            spark,
            materialize_results(spark, *_build_results(stored, lookup)),
            folder,
            load_id=INITIAL_LOAD_ID,
        ).run()
    store.create_tables(
        {REVISIONS_TABLE: schemas.INDICATORS}, key=OBSERVATION_KEY_COLUMNS
    )

    download = materialize(latest_records(read_responses(spark, data_dir, spread=True)))
    affected_keys = materialize(download.select(*COUNTRY_YEAR).distinct())

    def join_affected_keys(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return lookup_join(df, affected_keys, COUNTRY_YEAR, how)

    prior_revisions = join_affected_keys(_filter_used_rows(store.read(REVISIONS_TABLE)))
    revisions = upsert(
        prior_revisions, _filter_used_rows(download), OBSERVATION_KEY_COLUMNS
    ).drop("outcome")
    merged = upsert(
        join_affected_keys(_filter_used_rows(stored)),
        revisions,
        OBSERVATION_KEY_COLUMNS,
    )
    current = materialize(merged.select(*USED_COLUMNS))
    refresh_id = uuid.uuid4().hex

    def refresh_table(
        txn: ParquetTransaction, target: Target, result: DataFrame
    ) -> DataFrame:
        published = store.read(target.table)
        accepted, rejected = split_for_target(store, target, materialize(result))
        write_parquet(
            rejected, quarantine_path(f"{folder}/quarantine", target.table, refresh_id)
        )
        changes = materialize(_net_changes(join_affected_keys(published), accepted))
        if not changes.isEmpty():
            txn.replace(
                target.table, join_affected_keys(published, "left_anti").union(accepted)
            )
        return changes.select(F.lit(target.table).alias("target_table"), "*")

    with store.transaction() as txn:
        txn.append(REVISIONS_TABLE, download)
        txn.compact(REVISIONS_TABLE)
        tasks = (
            partial(refresh_table, txn, *result)
            for result in _build_results(current, lookup)
        )
        changes = union_all(run_concurrently(spark, tasks))
    count_columns = ["rows_before", "rows_after"]
    return changes.select(*changes.drop(*count_columns).columns, *count_columns)


def _filter_used_rows(rows: DataFrame) -> DataFrame:
    return filter_codes(rows, "codigo", USED_CODES)


def _build_results(rows: DataFrame, lookup: DataFrame) -> Results:
    return [
        (targets.WORKFORCE, indicators.workforce_by_country_year(rows)),
        (targets.LEGISLATION, indicators.legislation_by_country_year(rows)),
        (targets.LIFE_EXPECTANCY, indicators.life_expectancy_at_60(rows, lookup)),
    ]


def _net_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    combined = before.withColumn("is_new", F.lit(False)).union(
        after.withColumn("is_new", F.lit(True))
    )
    row_counts = combined.groupBy(before.columns).agg(
        F.expr("count_if(NOT is_new) AS rows_before"),
        F.expr("count_if(is_new) AS rows_after"),
    )
    return row_counts.filter("rows_before != rows_after")
