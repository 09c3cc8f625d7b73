"""Incremental suffix array index built with the logarithmic method (Bentley and Saxe, 1980).

Each new batch of documents gets its own suffix array, which is merge-joined against every existing
level. Levels that cover the same number of batches are compacted, so both the number of levels
and the number of times a suffix is rewritten grow logarithmically.

The arrays are sparse. For each window of ``min_length`` bytes, they store only the suffix starting
at its minimizer (the anchor), a position determined solely by the window's content. Any repeated
window therefore yields two indexed suffixes with the same first ``depth`` bytes, and suffixes are
sorted on that prefix only. Each array is a bucketed Parquet table, so joins and compactions avoid
a shuffle.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellatlas import storage
from wellatlas.frames import create_literal_df, stage
from wellatlas.llm.batches import map_slices
from wellatlas.llm.tables import document_key_columns, text_or_empty
from wellatlas.operators.joins import lookup_join
from wellatlas.session import shuffle_partitions

# Long documents are split into overlapping segments, each with this many window start positions.
SEGMENT_BYTES = 1 << 18

POSITIONS_SCHEMA = "doc_order long, segment int, anchor int"
POSITION_KEY = ["doc_order", "segment", "anchor"]
SUFFIXES_SCHEMA = f"prefix binary, {POSITIONS_SCHEMA}"

# Odd multipliers that mix eight bytes into the upper half of a 64-bit word.
HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def split_into_segments(docs: DataFrame, min_length: int) -> DataFrame:
    """Split documents into ``segment`` rows; each ``min_length`` window fits in exactly one."""
    last_start_sql = f"length(data) - {min_length}"
    segment_ids_sql = f"if({last_start_sql} >= 0, sequence(0, int(({last_start_sql}) div {SEGMENT_BYTES})), NULL)"
    segment_data_sql = f"substring(data, segment * {SEGMENT_BYTES} + 1, {SEGMENT_BYTES + min_length - 1})"
    return (
        docs.select(
            *document_key_columns(), text_or_empty().cast("binary").alias("data")
        )
        .withColumn("segment", F.explode(F.expr(segment_ids_sql)))
        .withColumn("data", F.expr(segment_data_sql))
    )


def minimizers(
    data: bytes, min_length: int, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor positions in ``data`` and the boundaries of their runs of windows.

    The boundaries are the start of each anchor's first window, followed by the total window count.
    """
    num_positions = len(data) - depth + 1
    positions_per_window = min_length - depth + 1
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    keys = (
        words[:num_positions] * HASH_MULTIPLIERS[0]
        + words[depth - 8 :] * HASH_MULTIPLIERS[1]
    )
    keys = keys & ~LOW_32_BITS_MASK | np.arange(num_positions, dtype=np.uint64)
    width = 1
    while width < positions_per_window:
        step = min(width, positions_per_window - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    boundaries = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    return (keys[boundaries[:-1]] & LOW_32_BITS_MASK).astype(np.int32), boundaries


class SuffixIndex:
    """A suffix index persisted in ``folder``, created by the first batch and reopenable later.

    A batch is committed by writing its state file, so an interrupted run leaves the index unchanged.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_length: int = 200, depth: int = 32
    ) -> None:
        if not 8 <= depth <= min_length:
            raise ValueError("The depth must be at least 8 and at most min_length.")
        self._spark, self._folder = spark, folder
        self.min_length, self.depth = min_length, depth
        self._batches = 0
        while storage.exists(spark, self._state_file(self._batches + 1)):
            self._batches += 1
        self._state = {
            "lengths": [min_length, depth],
            "buckets": shuffle_partitions(spark),
            "levels": [],
            "seeds": [],
        }
        if self._batches:
            self._state = json.loads(
                storage.read_text(spark, self._state_file(self._batches))
            )
        if self._state["lengths"] != [min_length, depth]:
            raise ValueError(
                f"This index has min_length and depth {self._state['lengths']}."
            )

    def level_sizes(self) -> list[int]:
        """Return the number of batches in each level, oldest first."""
        return [size for size, _ in self._state["levels"]]

    def add(self, docs: DataFrame) -> None:
        """Compact equal-sized levels, then index a new batch and record the resulting seeds."""
        levels = list(self._state["levels"])
        while len(levels) > 1 and levels[-1][0] == levels[-2][0]:
            (size, newer), (_, older) = levels.pop(), levels.pop()
            levels.append(
                (2 * size, self._write(_merged(self._read(older), self._read(newer))))
            )

        suffixes = stage(self._sample(docs))
        # Suffixes sharing a prefix are all seeds, so collapse them to one entry with a null position.
        position_if_unique = (
            F.when(F.count("*") == 1, F.min(name)).alias(name) for name in POSITION_KEY
        )
        entries = suffixes.groupBy("prefix").agg(*position_if_unique)
        array_name = self._write(entries.repartition(self._state["buckets"], "prefix"))
        suffix_array = self._read(array_name)

        prefix_hash = F.xxhash64("prefix").alias("run")
        duplicate_prefixes = suffix_array.filter(F.isnull("anchor")).select(prefix_hash)
        seed_dfs = [
            lookup_join(
                suffixes.select(prefix_hash, *POSITION_KEY),
                duplicate_prefixes,
                ["run"],
                "left_semi",
            ).drop("run")
        ]
        seed_dfs += [
            _merge_scan(suffix_array, self._read(level)) for _, level in levels
        ]
        seeds_name = f"seeds-{uuid.uuid4().hex}"
        reduce(DataFrame.union, seed_dfs).write.parquet(
            f"{self._folder}/{seeds_name}", compression="zstd"
        )

        state = self._state | {
            "levels": [*levels, (1, array_name)],
            "seeds": [*self._state["seeds"], seeds_name],
        }
        storage.publish_text(
            self._spark, self._state_file(self._batches + 1), json.dumps(state)
        )
        self._state, self._batches = state, self._batches + 1

    def seeds(self) -> DataFrame:
        """Return the positions of indexed suffixes that share a prefix. May contain duplicates."""
        folders = [f"{self._folder}/{name}" for name in self._state["seeds"]]
        if not folders:
            return create_literal_df(self._spark, [], POSITIONS_SCHEMA)
        return self._spark.read.schema(POSITIONS_SCHEMA).parquet(*folders)

    def _state_file(self, num_batches: int) -> str:
        return f"{self._folder}/state-{num_batches}.json"

    def _sample(self, docs: DataFrame) -> DataFrame:
        min_length, depth = self.min_length, self.depth

        def sample_suffixes(rows: pa.RecordBatch) -> dict:
            contents = rows["data"].to_pylist()
            anchors = [minimizers(data, min_length, depth)[0] for data in contents]
            row_indices = np.repeat(
                np.arange(len(rows)), [len(row_anchors) for row_anchors in anchors]
            )
            pairs = zip(contents, anchors)
            return {
                "prefix": [
                    data[pos : pos + depth]
                    for data, row_anchors in pairs
                    for pos in row_anchors.tolist()
                ],
                "doc_order": rows["doc_order"].take(row_indices),
                "segment": rows["segment"].take(row_indices),
                "anchor": np.concatenate(anchors),
            }

        segments = split_into_segments(docs, min_length).drop("text_hash")
        return map_slices(
            segments,
            sample_suffixes,
            SUFFIXES_SCHEMA,
            "data",
            slice_size=2 * SEGMENT_BYTES,
        )

    def _write(self, suffix_array: DataFrame) -> str:
        name = f"array-{uuid.uuid4().hex}"
        writer = suffix_array.write.bucketBy(self._state["buckets"], "prefix").sortBy(
            "prefix"
        )
        with self._passing_table() as table:
            writer.saveAsTable(
                table, "parquet", path=self._location(name), compression="zstd"
            )
        return name

    def _read(self, name: str) -> DataFrame:
        with self._passing_table() as table:
            self._spark.sql(
                f"""CREATE TABLE {table} ({SUFFIXES_SCHEMA}) USING parquet CLUSTERED BY (prefix)
                SORTED BY (prefix) INTO {self._state["buckets"]} BUCKETS LOCATION {{location}}""",
                location=self._location(name),
            )
            return self._spark.table(table)

    def _location(self, name: str) -> str:
        return storage.qualify_path(self._spark, f"{self._folder}/{name}")

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary external table name, as Spark only tracks bucketing in its catalog."""
        table = f"suffix_array_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")


def _merge_scan(new_array: DataFrame, level: DataFrame) -> DataFrame:
    """Merge-join two suffix arrays on ``prefix`` and return the matching positions from both."""
    joined = new_array.alias("x").hint("merge").join(level.alias("y"), "prefix")
    positions = (
        F.struct(*(f"{side}.{name}" for name in POSITION_KEY)) for side in "xy"
    )
    return joined.select(F.inline(F.array(*positions))).filter(F.isnotnull("anchor"))


def _merged(older: DataFrame, newer: DataFrame) -> DataFrame:
    joined = older.alias("x").join(
        newer.alias("y"), F.expr("x.prefix = y.prefix"), "full"
    )
    position_exprs = (
        f"if(x.prefix = y.prefix, NULL, nvl(x.{name}, y.{name})) AS {name}"
        for name in POSITION_KEY
    )
    return joined.selectExpr("nvl(x.prefix, y.prefix) AS prefix", *position_exprs)
