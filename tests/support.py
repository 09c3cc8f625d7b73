"""Test helpers for comparing Spark results with expected rows and DuckDB queries."""

import csv
import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wellatlas.schemas import INPUT_TABLES


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def read_csv_rows(output_dir: Path) -> list[list[str]]:
    """Read CSV part files with the ``csv`` module and return one header followed by all rows."""
    rows = []
    for part_file in sorted(output_dir.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += list(csv.reader(file))[1 if rows else 0 :]
    return rows


def parse_csv_reference(text: str) -> Iterator[tuple[str, list[str] | None]]:
    """Parse CSV character by character, yielding each record's raw text and fields.

    For a malformed record, yield its first line and ``None``, then resume at the next line.
    """
    text = text if text.endswith("\n") else text + "\n"
    start = 0
    while start < len(text):
        fields, state, pos = [""], "start", start
        while pos < len(text) and state != "broken":
            char = text[pos]
            if state != "quoted" and text.startswith(("\n", "\r\n"), pos):
                break
            if char == '"':
                fields[-1] += '"' * (state == "closed")
                state = {"quoted": "closed", "plain": "broken"}.get(state, "quoted")
            elif char == "," and state != "quoted":
                fields, state = [*fields, ""], "start"
            else:
                fields[-1] += char
                state = {"start": "plain", "closed": "broken"}.get(state, state)
            pos += 1
        is_well_formed = state not in ("broken", "quoted")
        end = text.index("\n", pos if is_well_formed else start)
        yield text[start:end].removesuffix("\r"), fields if is_well_formed else None
        start = end + 1


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(name)
    return connection


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match ``expected`` in any order, within floating-point tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} is not {want}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the result of running ``sql`` in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected_table = connection.sql(sql).to_arrow_table()
    actual_table = actual.toArrow()
    assert _column_types(actual_table) == _column_types(
        expected_table
    ), f"{_column_types(actual_table)} is not {_column_types(expected_table)}"
    assert_rows(actual_table, collect_rows(expected_table))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _row_sort_key(row: Sequence) -> tuple:
    float_key = [
        round(value, 7) + 0.0
        for value in row
        if isinstance(value, float) and value == value
    ]
    exact_key = [
        (value is None, "" if isinstance(value, float | None) else value)
        for value in row
    ]
    return exact_key, float_key


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float | int):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
