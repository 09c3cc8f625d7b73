"""Parquet tables under a shared root directory, with atomic multi-table commits.

Each write goes to a new folder. A versioned manifest, published last by an atomic rename, lists the
folders of each table, and readers use only the latest manifest. An interrupted write is therefore
never visible, and a table can be overwritten with data read from itself. A store supports a single
writer at a time; a writer that hits a manifest version conflict fails without committing.

A table may have a key, recorded in the manifest. Writes to such a table are merge-on-read upserts:
newer rows replace older rows with the same key without rewriting the table.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellatlas import storage
from wellatlas.frames import create_literal_df
from wellatlas.operators.aggregates import latest_per_key
from wellatlas.operators.cleaning import union_all
from wellatlas.operators.validation import Rule
from wellatlas.sinks.files import write_parquet
from wellatlas.sinks.loading import align_columns_by_position

# Compaction merges this many folders of one generation into a single folder of the next.
FOLDERS_PER_MERGE = 8


class ParquetTransaction:
    """The staged writes of one commit. Different tables may be written from different threads."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, dict]):
        self._spark = spark
        self._root = root
        self._tables = tables

    def create(
        self,
        table: str,
        schema: StructType,
        external_paths: Sequence[str] = (),
        key: Sequence[str] = (),
    ) -> None:
        """Create a table, seeded from the Parquet at ``external_paths``, which is never modified.

        If the table has a ``key``, each write must be unique on that key.
        """
        schema_json = schema.toNullable().jsonValue()
        self._tables[table] = {
            "schema": schema_json,
            "adopted": external_paths,
            "folders": [],
            "key": key,
        }

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append to an existing table, matching columns by position; return the written rows."""
        entry = self._tables[table]
        folder = f"{table}/{uuid.uuid4().hex}"
        aligned_df = align_columns_by_position(df, StructType.fromJson(entry["schema"]))
        written_df = write_parquet(aligned_df, f"{self._root}/{folder}")
        entry["folders"].append(folder)
        return written_df

    def refusals(self, table: str) -> list[DataFrame]:
        """Return an empty list, as Parquet tables never reject rows."""
        return []

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Like :meth:`append`, but overwrite the table's contents."""
        self._tables[table].update(adopted=[], folders=[], generations={})
        return self.append(table, df)

    def compact(self, table: str) -> None:
        """Compact the newest folders as needed so that the folder count grows logarithmically."""
        entry = self._tables[table]
        folders = entry["folders"]
        generations = entry.setdefault("generations", {})
        while len(candidates := folders[-FOLDERS_PER_MERGE:]) == FOLDERS_PER_MERGE:
            if generations.get(candidates[0]) != generations.get(candidates[-1]):
                return
            del folders[-FOLDERS_PER_MERGE:]
            self.append(
                table,
                _read(self._spark, entry, [f"{self._root}/{f}" for f in candidates]),
            )
            generations[folders[-1]] = 1 + max(
                generations.pop(folder, 0) for folder in candidates
            )


def _read(spark: SparkSession, entry: dict, paths: Sequence[str]) -> DataFrame:
    """Read ``paths``, ordered oldest first. For keyed tables, keep the latest row per key."""
    schema = StructType.fromJson(entry["schema"])
    if not paths:
        return create_literal_df(spark, [], schema)
    if len(paths) == 1 or not entry.get("key"):
        return spark.read.schema(schema).parquet(*paths)
    dfs = (
        spark.read.schema(schema).parquet(path).withColumn("_write_no", F.lit(write_no))
        for write_no, path in enumerate(paths)
    )
    return latest_per_key(union_all(dfs), entry["key"], ["_write_no"]).drop("_write_no")


class ParquetStore:
    """A set of named tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def create_tables(
        self, schemas: dict[str, StructType], key: Sequence[str] = ()
    ) -> None:
        """Create empty tables with the given ``key``, skipping tables that already exist."""
        missing_tables = schemas.keys() - self._manifest()["tables"].keys()
        if missing_tables:
            with self.transaction() as txn:
                for table in sorted(missing_tables):
                    txn.create(table, schemas[table], key=key)

    def adopt(self, table: str, schema: StructType, path: str) -> None:
        """Create a table as a shallow clone of the Parquet at ``path``, unless it already exists.

        No data is copied. Columns of ``schema`` that are missing from the files read as null.
        """
        if table not in self._manifest()["tables"]:
            with self.transaction() as txn:
                txn.create(table, schema, [storage.qualify_path(self.spark, path)])

    def read(self, table: str) -> DataFrame:
        """Return the table's latest committed snapshot, which later commits do not affect."""
        entry = self._manifest()["tables"][table]
        return _read(self.spark, entry, self._paths(entry))

    def count(self, table: str) -> int:
        """Return the number of rows in the table's latest snapshot."""
        return self.read(table).count()

    def live_folders(self, table: str) -> list[str]:
        """Return the folders of the latest snapshot. Any others are superseded or orphaned."""
        return self._paths(self._manifest()["tables"][table])

    def constraints(self, table: str, columns: Sequence[str]) -> list[Rule]:
        """Return an empty list, as Parquet has no constraints beyond column types."""
        return []

    def primary_key(self, table: str, columns: Sequence[str]) -> list[str]:
        """Return an empty list, as Parquet tables do not reject duplicate keys."""
        return []

    def is_committed(self, writer_id: str, step: int = 0) -> bool:
        """Return whether ``writer_id`` has committed this step or a later one."""
        return self._manifest()["writers"].get(writer_id, -1) >= step

    @contextmanager
    def transaction(
        self, writer_id: str | None = None, step: int = 0
    ) -> Iterator[ParquetTransaction]:
        """Stage writes and commit them atomically if the block exits without an error."""
        manifest = self._manifest()
        if manifest["writers"].get(writer_id, -1) >= step:
            raise ValueError(f"{writer_id} has committed step {step} already.")
        yield ParquetTransaction(self.spark, self.root, manifest["tables"])
        if writer_id is not None:
            manifest["writers"][writer_id] = step
        manifest["version"] += 1
        path = self._manifest_path(manifest["version"])
        storage.publish_text(self.spark, path, json.dumps(manifest))

    def _paths(self, entry: dict) -> list[str]:
        return [
            *entry["adopted"],
            *(f"{self.root}/{folder}" for folder in entry["folders"]),
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:010d}.json"

    def _manifest(self) -> dict:
        """Load the latest manifest.

        Versions are contiguous, so an exponential search finds it without a directory listing.
        """
        version, step = 0, 1
        while step:
            if storage.exists(self.spark, self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version == 0:
            return {"version": 0, "tables": {}, "writers": {}}
        return json.loads(storage.read_text(self.spark, self._manifest_path(version)))
