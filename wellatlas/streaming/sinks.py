"""Idempotent ``foreachBatch`` sinks that apply every micro-batch exactly once.

Spark replays any batch whose completion was not checkpointed. Each batch's rows and batch ID are
committed atomically, so replays are detected and skipped.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wellatlas import schemas
from wellatlas.session import run_concurrently
from wellatlas.sinks.parquet_store import ParquetStore, ParquetTransaction
from wellatlas.streaming.plans import ingest_response_batch


class ExactlyOnceSink(ABC):
    """Base sink that commits the changes staged by :meth:`write` exactly once per batch."""

    def __init__(self, store: ParquetStore, table: str):
        self.store = store
        self.table = table

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.store.is_committed(self.table, batch_id):
            # A replayed batch must still be evaluated, or Spark will not commit its state updates.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.store.transaction(self.table, batch_id) as change:
            self.write(change, batch_df)

    @abstractmethod
    def write(self, change: ParquetTransaction, batch_df: DataFrame) -> None:
        """Stage one micro-batch in the given transaction."""

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.store.read(self.table)


class UpsertSink(ExactlyOnceSink):
    """Upserts a stream of updated rows into a keyed table, writing only the changes."""

    def __init__(
        self, store: ParquetStore, table: str, schema: StructType, key: Sequence[str]
    ):
        super().__init__(store, table)
        store.create_tables({table: schema}, key)

    def write(self, change: ParquetTransaction, batch_df: DataFrame) -> None:
        _append_and_compact(change, self.table, batch_df)


class RecordSink(ExactlyOnceSink):
    """Appends new indicator records, unusable responses and new content digests to their tables."""

    TABLES = {
        "indicator_records": StructType(
            [*StructType().add("page_id", "long").add("record_position", "integer")]
            + schemas.INDICATORS.fields
        ),
        "unusable_responses": schemas.RESPONSES[:-1].add("outcome", "string"),
        "seen_contents": StructType().add("digest", "binary").add("outcome", "string"),
    }

    def __init__(self, store: ParquetStore):
        super().__init__(store, "indicator_records")
        store.create_tables(self.TABLES)

    def write(self, change: ParquetTransaction, batch_df: DataFrame) -> None:
        output_dfs = ingest_response_batch(batch_df, self.store.read("seen_contents"))
        write_tasks = (
            partial(_append_and_compact, change, table, rows.select(schema.names))
            for (table, schema), rows in zip(self.TABLES.items(), output_dfs)
        )
        run_concurrently(batch_df.sparkSession, write_tasks)


def _append_and_compact(
    change: ParquetTransaction, table: str, rows: DataFrame
) -> None:
    change.append(table, rows)
    change.compact(table)
