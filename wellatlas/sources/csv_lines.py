"""Detect record boundaries in CSV files that may have malformed quoting.

Spark's CSV reader lets an unclosed quote consume the following records, and reads a file with
multi-line fields in a single task. This module reads files as text lines to keep them splittable.
Most lines can be identified as the end of a record on their own. Only the runs of lines from an
unclosed quote to the next unambiguous record boundary are concatenated and parsed together.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellatlas.frames import stage
from wellatlas.operators.joins import lookup_join

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\n]*+)'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"

# Match whole lines that open a quoted field, continue one, or close one and end the record.
_MULTILINE_START = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
_MULTILINE_CONTINUATION = rf'\A{_QUOTED_TEXT}(?:",(?:{_FIELD},)*+"{_QUOTED_TEXT})?\z'
_MULTILINE_END = rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z'

# Match the next record, falling back to the next line if the record's quoting is malformed.
_NEXT_RECORD = rf"({_RECORD}\r?|[^\n]*+)\n"


def read_records(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Return each record's ``file``, position in the file (``place``), ``raw_text`` and ``fields``.

    Lines end with LF or CRLF. If a record's quoting is malformed, its first line is returned with
    null ``fields`` and parsing resumes at the next line. With ``multi_line=False`` every line is a
    record, which avoids a shuffle.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line_no"),
        "value",
    )
    lines_df = lines_df.select(
        "file", F.struct("split", "line_no").alias("place"), "value"
    )
    records_df = _join_multiline_records(lines_df) if multi_line else lines_df
    raw_text = F.expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    )
    raw_fields = F.regexp_extract_all(
        F.concat("raw_text", F.lit(",")), F.lit(f"({_FIELD}),")
    )
    unquote_sql = """transform(cells, cell ->
        if(startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell))"""
    return (
        records_df.withColumn("raw_text", raw_text)
        .withColumn(
            "cells", F.when(F.col("raw_text").rlike(rf"\A{_RECORD}\z"), raw_fields)
        )
        .selectExpr("file", "place", "raw_text", f"{unquote_sql} AS fields")
    )


def _join_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble multi-line records, keying each run by the last unambiguous record boundary."""
    line = F.col("value")
    opens_quote = line.contains('"') & line.rlike(_MULTILINE_START)
    is_boundary = (
        line.contains('"')
        & ~line.rlike(_MULTILINE_START)
        & ~line.rlike(_MULTILINE_CONTINUATION)
    )
    split_window = Window.partitionBy("file", "split").orderBy("place.line_no")
    preceding_rows = (Window.unboundedPreceding, -1)
    marked_df = stage(
        lines_df.withColumn("split", F.col("place.split")).withColumns(
            {
                "opened": F.max(F.when(opens_quote, F.col("place"))).over(split_window),
                "settles": F.when(is_boundary, F.col("place")),
                "run": F.max(F.when(is_boundary, F.col("place"))).over(
                    split_window.rowsBetween(*preceding_rows)
                ),
            }
        )
    )

    splits_df = marked_df.groupBy("file", "split").agg(
        *(F.max(n).alias(n) for n in ("opened", "settles"))
    )
    prior_splits_window = (
        Window.partitionBy("file").orderBy("split").rowsBetween(*preceding_rows)
    )
    prior_state_df = splits_df.select(
        "file",
        "split",
        F.max("opened").over(prior_splits_window).alias("opened_before"),
        F.max("settles").over(prior_splits_window).alias("run_before"),
    )
    keyed_df = lookup_join(marked_df, prior_state_df, ["file", "split"]).selectExpr(
        *lines_df.columns,
        "greatest(run, run_before, named_struct('split', -1L, 'line_no', -1L)) AS run",
        "greatest(opened, opened_before) AS opened",
    )
    in_open_run = F.col("opened") > F.col("run")
    closing_lines_by_run = keyed_df.filter(
        in_open_run & line.rlike(_MULTILINE_END)
    ).groupBy("file", "run")
    bounded_df = lookup_join(
        keyed_df,
        closing_lines_by_run.agg(F.max("place").alias("closed")),
        ["file", "run"],
        "left",
    )
    needs_merge = (in_open_run & (F.col("place") <= F.col("closed"))).eqNullSafe(True)

    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "value")))
    runs_df = (
        bounded_df.filter(needs_merge)
        .groupBy("file", "run")
        .agg(sorted_lines.alias("lines"))
    )
    run_text = F.concat(F.array_join("lines.value", "\n"), F.lit("\n"))
    exploded_df = runs_df.select(
        "*", F.posexplode(F.regexp_extract_all(run_text, F.lit(_NEXT_RECORD)))
    )
    records_df = exploded_df.selectExpr("file", "lines[pos].place", "col")
    return bounded_df.filter(~needs_merge).select(lines_df.columns).union(records_df)
