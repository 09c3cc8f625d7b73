"""Atomically load results into existing tables, with quarantine and row count reconciliation."""

import json
import logging
import re
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellatlas import storage
from wellatlas.frames import all_of, quoted
from wellatlas.operators.cleaning import (
    markers_to_null,
    not_missing_conditions,
    union_all,
)
from wellatlas.operators.validation import (
    ForeignKey,
    Rule,
    normalize_numeric_columns,
    prepare_for_load,
    split_duplicates,
    split_orphans,
    split_rejects,
)
from wellatlas.session import run_concurrently
from wellatlas.sinks.files import write_parquet

logger = logging.getLogger(__name__)


class Transaction(Protocol):
    """A set of staged appends that are not visible to readers until committed."""

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Stage rows for a table, matching columns by position, and return the accepted rows."""

    def refusals(self, table: str) -> list[DataFrame]:
        """Return the rows that the table rejected on append, with their ``reject_reason``."""


class TableStore(Protocol):
    """A storage backend for target tables, such as ``ParquetStore`` or ``JdbcStore``."""

    spark: SparkSession

    def create_tables(self, schemas: dict[str, StructType]) -> None:
        """Create an empty table for each schema, skipping tables that already exist."""

    def read(self, table: str) -> DataFrame:
        """Return the table's committed rows."""

    def count(self, table: str) -> int:
        """Return the number of committed rows in the table."""

    def constraints(self, table: str, columns: Sequence[str]) -> list[Rule]:
        """Return the table's constraints as validation rules on the source ``columns``."""

    def primary_key(self, table: str, columns: Sequence[str]) -> list[str]:
        """Return the source ``columns`` that map to the table's primary key."""

    def is_committed(self, writer_id: str) -> bool:
        """Return whether the load with this ID has been committed."""

    def transaction(self, writer_id: str) -> AbstractContextManager[Transaction]:
        """Stage appends and commit them atomically if the block exits without an error."""


@dataclass(frozen=True)
class Target:
    """A target table with its pre-load filter and validation rules.

    Rows are rejected on the first failed check: ``rules`` in order, foreign keys, then duplicates.
    A row is a duplicate if its ``key`` is in the table or in a valid row with a lower ``position``.
    """

    table: str
    rules: tuple[Rule, ...] = ()
    required: tuple[str, ...] = ()
    decimals: int | None = None
    drop_infinite: bool = False
    missing_markers: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    key: tuple[str, ...] = ()
    position: str | None = None

    def prepare(self, result: DataFrame) -> DataFrame:
        """Apply the pre-load filter and normalize values for the target table."""
        if self.missing_markers:
            result = markers_to_null(result, self.missing_markers)
        return prepare_for_load(
            result, self.required, self.decimals, self.drop_infinite
        )

    def count_filtered(self, result: DataFrame) -> tuple[int, int]:
        """Return the input row count and the number of rows dropped by the pre-load filter."""
        normalized_df = normalize_numeric_columns(
            result, self.required, self.decimals, self.drop_infinite
        )
        is_incomplete = ~all_of(not_missing_conditions(normalized_df, self.required))
        return tuple(normalized_df.agg(F.count("*"), F.count_if(is_incomplete)).first())


class LoadCounts(NamedTuple):
    """Row counts for one target table. ``input_rows`` is the sum of the other three counts."""

    target_table: str
    input_rows: int
    filtered_rows: int
    rejected_rows: int
    written_rows: int


def align_columns_by_position(df: DataFrame, target: StructType) -> DataFrame:
    """Rename and cast columns to match the target schema by position."""
    if len(df.columns) != len(target):
        raise ValueError(f"Cannot fill the columns {target.names} from {df.columns}.")
    return df.selectExpr(
        *(
            f"cast({quoted(name)} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for name, field in zip(df.columns, target)
        )
    )


def quarantine_path(quarantine_dir: str, table: str, load_id: str) -> str:
    """Return the path of a table's rejected rows for one load."""
    return f"{quarantine_dir}/{table}/load_id={load_id}"


def publish(
    results: Iterable[tuple[Target, DataFrame]],
    store: TableStore,
    load_id: str,
    quarantine_dir: str,
) -> list[LoadCounts]:
    """Append each result to its target in a single transaction and quarantine rejected rows.

    Loads are idempotent per ``load_id``: retry an interrupted load with the same ID. If it has
    already committed, nothing is written and its saved counts are returned. A new ID appends again.
    """
    if not re.fullmatch(r"\w[\w.-]*", load_id):
        raise ValueError(
            f"A load identifier is used as a file name, which {load_id!r} cannot be."
        )
    counts_path = f"{quarantine_dir}/_counts/{load_id}.json"
    if store.is_committed(load_id):
        if not storage.exists(store.spark, counts_path):
            raise ValueError(
                f"The load identifier {load_id!r} was used by a different run."
            )
        logger.warning("Load %s was committed before; nothing is appended.", load_id)
        return [
            LoadCounts(*row)
            for row in json.loads(storage.read_text(store.spark, counts_path))
        ]

    with store.transaction(load_id) as txn:
        staging_tasks = (
            partial(_stage_result, store, txn, target, result, quarantine_dir, load_id)
            for target, result in results
        )
        counts = run_concurrently(store.spark, staging_tasks)
        storage.write_text(store.spark, counts_path, json.dumps(counts))
    logger.info("Load %s is committed: %s", load_id, counts)
    return counts


def _stage_result(
    store: TableStore,
    change: Transaction,
    target: Target,
    result: DataFrame,
    quarantine_dir: str,
    load_id: str,
) -> LoadCounts:
    """Stage a result's valid rows, quarantine its rejected rows and reconcile the row counts."""
    valid_df, rejected_df = split_for_target(store, target, result)
    path = quarantine_path(quarantine_dir, target.table, load_id)
    written_rows, rejected_rows, (input_rows, filtered_rows) = run_concurrently(
        store.spark,
        [
            lambda: change.append(target.table, valid_df).count(),
            lambda: write_parquet(rejected_df, path).count(),
            lambda: target.count_filtered(result),
        ],
    )
    if store_rejects := change.refusals(target.table):
        rejected_df = union_all([rejected_df, *store_rejects]).withColumn(
            "target_table", F.lit(target.table)
        )
        rejected_rows = write_parquet(rejected_df, path).count()
    counts = LoadCounts(
        target.table, input_rows, filtered_rows, rejected_rows, written_rows
    )
    if input_rows != filtered_rows + rejected_rows + written_rows:
        raise RuntimeError(f"The rows do not add up, so nothing is committed: {counts}")
    return counts


def split_for_target(
    store: TableStore, target: Target, result: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split prepared rows into valid rows and rejects tagged with their first failed check."""
    rules = [*target.rules, *store.constraints(target.table, result.columns)]
    valid_df, invalid_df = split_rejects(target.prepare(result), rules)
    rejected_df = invalid_df.withColumn("reject_reason", F.expr("reasons[0]")).drop(
        "reasons"
    )
    for foreign_key in target.foreign_keys:
        valid_df, orphans_df = split_orphans(valid_df, foreign_key)
        rejected_df = rejected_df.union(
            orphans_df.withColumn("reject_reason", F.lit("foreign_key"))
        )
    primary_key = store.primary_key(target.table, result.columns)
    if key := list(target.key) or primary_key:
        # The database enforces its own primary key, so there is no need to read the existing keys.
        existing_df = (
            result.limit(0) if key == primary_key else store.read(target.table)
        )
        existing_df = existing_df.toDF(*result.columns)
        valid_df, duplicates_df = split_duplicates(
            valid_df, existing_df, key, target.position
        )
        rejected_df = rejected_df.union(
            duplicates_df.withColumn("reject_reason", F.lit("duplicate_key"))
        )
    return valid_df, rejected_df.withColumn("target_table", F.lit(target.table))
