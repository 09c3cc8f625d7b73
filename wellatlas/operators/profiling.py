"""Data quality profiles for any table, each computed in a single scan."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField, TimestampType

from wellatlas.frames import column, create_literal_df, materialize, quoted
from wellatlas.functions.parsing import INTEGER_PATTERN, NUMBER_PATTERN
from wellatlas.functions.text import normalize_text
from wellatlas.operators.aggregates import value_counts
from wellatlas.operators.cleaning import (
    drop_missing,
    nans_to_null,
    select_numeric,
    union_all,
)
from wellatlas.operators.joins import lookup_join
from wellatlas.operators.ranking import quantile, running_totals

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# 2^14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_PRECISION = 14

_IS_MISSING_SQL = "whole IS NULL AND real IS NULL AND text IS NULL"
_COUNT_EXPRESSIONS = {
    "row_count": "sum(row_count)",
    "null_count": f"sum(if({_IS_MISSING_SQL}, row_count, 0))",
    "distinct_count": f"count_if(NOT ({_IS_MISSING_SQL}))",
    "infinite_count": "sum(if(abs(real) = double('inf'), row_count, 0))",
    "negative_count": "sum(if(whole < 0 OR real < 0, row_count, 0))",
}
_NUMERIC_ONLY_COUNTS = ("infinite_count", "negative_count")


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``total_rows`` and ``total_columns``."""
    return df.agg(
        F.count("*").alias("total_rows"), F.lit(len(df.columns)).alias("total_columns")
    )


def column_types(df: DataFrame) -> DataFrame:
    """Return each column's name, 1-based position, type and numeric flag, without reading data."""
    rows = [
        (
            field.name,
            position,
            field.dataType.simpleString(),
            isinstance(field.dataType, NumericType),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    schema = "column_name string, column_no int, data_type string, is_numeric boolean"
    return create_literal_df(df.sparkSession, rows, schema)


def profile_columns(
    df: DataFrame, metrics: Sequence[str] = tuple(_COUNT_EXPRESSIONS)
) -> DataFrame:
    """Return one row per column with its type and exact counts (rows, nulls, distinct, etc.).

    NaN counts as null. Infinities and negatives are counted for numeric columns only. Omit
    ``distinct_count`` from ``metrics`` to avoid shuffling the values.
    """
    stack_args = ", ".join(
        f"{position}, {_encode_cell_sql(field)}"
        for position, field in enumerate(df.schema, start=1)
    )
    long_df = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_no, whole, real, text)"
    )
    if "distinct_count" in metrics:
        long_df = value_counts(long_df, long_df.columns)
    else:
        long_df = long_df.withColumn("row_count", F.lit(1))
    totals = long_df.groupBy("column_no").agg(
        *(F.expr(f"{_COUNT_EXPRESSIONS[m]} AS {m}") for m in metrics)
    )
    metric_exprs = (
        f"if({'is_numeric' if name in _NUMERIC_ONLY_COUNTS else 'true'}, nvl({name}, 0), NULL) AS {name}"
        for name in metrics
    )
    profile = column_types(df).join(totals, "column_no", "left")
    return profile.selectExpr("column_name", "column_no", "data_type", *metric_exprs)


def _encode_cell_sql(field: StructField) -> str:
    """Build SQL that encodes a column as (bigint, double, string).

    This lets columns of any type be stacked without formatting numbers as strings.
    """
    name = quoted(field.name)
    if isinstance(field.dataType, IntegralType):
        return f"bigint({name}), double(NULL), string(NULL)"
    if isinstance(field.dataType, TimestampType):
        return f"unix_micros({name}), double(NULL), string(NULL)"
    if isinstance(field.dataType, NumericType):
        return f"bigint(NULL), nanvl(double({name}), NULL), string(NULL)"
    return f"bigint(NULL), double(NULL), string({name})"


def null_counts(df: DataFrame) -> DataFrame:
    """Count the null and NaN values in each column."""
    return _profile_single_count(df, "null_count")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact number of distinct non-missing values in each column."""
    return _profile_single_count(df, "distinct_count")


def infinite_counts(df: DataFrame) -> DataFrame:
    """Count the infinite values in each numeric column."""
    return _profile_single_count(select_numeric(df), "infinite_count")


def negative_counts(df: DataFrame) -> DataFrame:
    """Count the negative values in each numeric column."""
    return _profile_single_count(select_numeric(df), "negative_count")


def _profile_single_count(df: DataFrame, metric: str) -> DataFrame:
    if not df.columns:
        return create_literal_df(
            df.sparkSession, [], f"column_name string, {metric} bigint"
        )
    return profile_columns(df, [metric]).select("column_name", metric)


def duplicate_count(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count``, ``distinct_rows`` and ``duplicate_rows``.

    Missing values (null and NaN) compare as equal.
    """
    normalized = nans_to_null(df).toDF(
        *(f"c{index}" for index in range(len(df.columns)))
    )
    return value_counts(normalized, normalized.columns).selectExpr(
        "nvl(sum(row_count), 0) AS row_count",
        "count(*) AS distinct_rows",
        "nvl(sum(row_count - 1), 0) AS duplicate_rows",
    )


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and exact quartiles.

    Nulls and NaN are ignored, and undefined statistics are null.
    """
    values = drop_missing(_melt(df, columns, "double"), ["value"])
    counts = values.groupBy("column_name", "value").agg(
        F.expr("count(*) AS copies"), F.expr("value * count(*) AS mass")
    )
    cumulative = running_totals(counts, ["column_name"], ["value"], ["copies", "mass"])
    sum_of_squares = "sum(copies * pow(value - mass_total / copies_total, 2))"
    return (
        _add_placeholder_rows(cumulative, columns)
        .groupBy("column_name")
        .agg(
            F.expr("nvl(sum(copies), 0) AS n"),
            F.expr("nanvl(sum(mass) / sum(copies), NULL) AS mean"),
            F.expr(
                f"nanvl(sqrt(try_divide({sum_of_squares}, sum(copies) - 1)), NULL) AS stddev"
            ),
            F.expr("min(value) AS min_value"),
            *(
                quantile("value", fraction).alias(name)
                for name, fraction in QUARTILES.items()
            ),
            F.expr("max(value) AS max_value"),
        )
    )


def describe_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, distinct count and mode. Ties resolve to the smallest value."""
    values = drop_missing(_melt(df, columns, "string"), ["value"])
    mode_sql = (
        "min(struct(-row_count AS rarity, value)) FILTER (WHERE value IS NOT NULL)"
    )
    return (
        _add_placeholder_rows(value_counts(values, values.columns), columns)
        .groupBy("column_name")
        .agg(
            F.expr("nvl(sum(row_count), 0) AS n"),
            F.expr("count(value) AS distinct_count"),
            F.expr(f"({mode_sql}).value AS top_value"),
            F.expr("max(row_count) AS top_count"),
        )
    )


def stray_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that differ from a more frequent one only in case or surrounding whitespace."""
    values = drop_missing(_melt(df, columns, "string"), ["value"])
    group_keys = ["column_name", "normal"]
    counts = materialize(
        value_counts(values, values.columns).withColumn(
            "normal", normalize_text(F.col("value"))
        )
    )
    canonical_spellings = (
        counts.groupBy(*group_keys)
        .agg(
            F.expr("min(struct(-row_count AS rarity, value)).value AS usual_spelling"),
            F.expr("count(*) AS spellings"),
        )
        .filter("spellings > 1")
    )
    variants = lookup_join(counts, canonical_spellings, group_keys).filter(
        "value != usual_spelling"
    )
    return variants.selectExpr(
        "column_name", "value AS spelling", "row_count", "usual_spelling"
    )


def category_drift(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure each column's distribution drift between two tables, treating null as a category.

    ``distance`` is the total variation distance: the fraction of rows that would have to change
    value for the distributions to match. ``unseen_values`` and ``unseen_rows`` count the values
    that appear only in ``current`` and the rows that contain them.
    """
    combined = union_all(
        _melt(df, columns, "string").withColumn("is_new", F.lit(is_new))
        for df, is_new in ((baseline, False), (current, True))
    )
    counts = materialize(
        combined.groupBy("column_name", "value").agg(
            F.expr("count_if(NOT is_new) AS in_old"),
            F.expr("count_if(is_new) AS in_new"),
        )
    )
    totals = counts.groupBy("column_name").agg(
        F.sum("in_old").alias("old_rows"), F.sum("in_new").alias("new_rows")
    )
    frequency_diff = "abs(try_divide(in_old, old_rows) - try_divide(in_new, new_rows))"
    return (
        _add_placeholder_rows(lookup_join(counts, totals, ["column_name"]), columns)
        .groupBy("column_name")
        .agg(
            F.expr(f"sum({frequency_diff}) / 2 AS distance"),
            F.expr("count_if(in_old = 0) AS unseen_values"),
            F.expr("sum(if(in_old = 0, in_new, 0)) AS unseen_rows"),
        )
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Infer each string column's narrowest type from all rows, with the supporting counts."""
    value = F.col("value")
    type_code = (
        F.when(value.rlike(INTEGER_PATTERN), 0)
        .when(value.rlike(NUMBER_PATTERN), 1)
        .when(value.isNotNull(), 2)
    )
    classified = _melt(df, df.columns, "string").select(
        "column_name", type_code.alias("kind")
    )
    return (
        _add_placeholder_rows(classified, df.columns)
        .groupBy("column_name")
        .agg(
            F.expr("count(kind) AS present"),
            F.expr("count_if(kind = 0) AS integers"),
            F.expr("count_if(kind = 1) AS other_numbers"),
            F.expr("count_if(kind = 2) AS texts"),
        )
        .selectExpr(
            "*",
            """CASE WHEN texts > 0 THEN 'string'
                    WHEN integers > 0 AND other_numbers = 0 THEN 'bigint'
                    ELSE 'double' END AS inferred_type""",
        )
    )


def approx_distinct_counts(df: DataFrame, group_col: str) -> DataFrame:
    """Compute an exact ``value_count`` and a ``distinct_estimate`` per column and group.

    Output rows with a null ``group_col`` cover the whole table. Their HyperLogLog sketches are
    unions of the per-group sketches, so each value is hashed once and only sketches are shuffled.
    """
    sketches = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"count({quoted(name)}) AS value_count"),
            F.expr(
                f"hll_sketch_agg(nvl2({quoted(name)}, xxhash64({quoted(name)}), NULL), "
                f"{SKETCH_PRECISION}) AS sketch"
            ),
        )
        for name in df.columns
    ]
    rollup_keys = F.explode(F.array_distinct(F.array(column(group_col), F.lit(None))))
    group_sketches = (
        nans_to_null(df)
        .groupBy(group_col)
        .agg(F.array(*sketches).alias("sketches"))
        .select(rollup_keys.alias(group_col), "sketches")
        .select(group_col, F.inline("sketches"))
    )
    return (
        _add_placeholder_rows(group_sketches, df.columns)
        .groupBy(group_col, "column_name")
        .agg(
            F.expr("nvl(sum(value_count), 0) AS value_count"),
            F.expr(
                "hll_sketch_estimate(hll_union_agg(sketch, true)) AS distinct_estimate"
            ),
        )
    )


def row_funnel(df: DataFrame, filters: Mapping[str, Column]) -> DataFrame:
    """Apply filters cumulatively and return the remaining and dropped row counts for each."""
    cumulative_filters = zip(filters, accumulate(filters.values(), and_))
    remaining_counts = (
        F.count_if(condition).alias(name) for name, condition in cumulative_filters
    )
    counts = df.agg(F.count("*").alias("_all"), *remaining_counts)
    steps = [
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(name).alias("step_name"),
            column(name).alias("rows_left"),
            (column(previous_name) - column(name)).alias("rows_dropped"),
        )
        for step_no, (previous_name, name) in enumerate(
            zip(["_all", *filters], filters), start=1
        )
    ]
    return counts.select(F.inline(F.array(*steps)))


def _melt(df: DataFrame, columns: Sequence[str], data_type: str) -> DataFrame:
    casts = (
        f"cast({quoted(name)} AS {data_type}) AS {quoted(name)}" for name in columns
    )
    return df.selectExpr(*casts).unpivot([], None, "column_name", "value")


def _add_placeholder_rows(long_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row per column with only ``column_name`` set, so empty columns still form a group."""
    names = F.explode(F.lit(list(columns))).alias("column_name")
    return union_all([long_df, long_df.sparkSession.range(0, 1, 1, 1).select(names)])
