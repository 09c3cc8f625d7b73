"""Validate, parse and cast raw CSV records landed as a table (``record_no``, ``csv_text``)."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from wellatlas.csv_format import PARSE_OPTIONS
from wellatlas.frames import quoted
from wellatlas.functions.parsing import coerce
from wellatlas.operators.cleaning import markers_to_null
from wellatlas.vocabulary import MISSING_MARKERS

# One RFC 4180 field. Spark's parser silently accepts malformed quoting, so validate it separately.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def _is_data_record(schema: StructType) -> Column:
    first_name = re.escape(schema.names[0])
    return ~F.col("csv_text").rlike(
        rf'\A(?:\z|(?:{first_name}|"{first_name}")(?:,|\z))'
    )


def _is_well_formed(max_fields: int | None = None) -> Column:
    quantifier = "*" if max_fields is None else f"{{0,{max_fields - 1}}}"
    return F.col("csv_text").rlike(rf"\A{_FIELD}(?:,{_FIELD}){quantifier}+\z")


def well_formed_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the non-empty, non-header records with valid quoting and no extra fields."""
    return records_df.filter(_is_data_record(schema) & _is_well_formed(len(schema)))


def malformed_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the records that cannot be parsed, each with its ``reason``."""
    reason = F.when(_is_well_formed(), "too_many_fields").otherwise("broken_quoting")
    malformed_df = records_df.filter(
        _is_data_record(schema) & ~_is_well_formed(len(schema))
    )
    return malformed_df.withColumn("reason", reason)


def split_fields(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Replace ``csv_text`` with one string column per field. Empty or missing fields are null."""
    string_schema = ", ".join(f"{quoted(name)} string" for name in schema.names)
    passthrough_cols = [
        quoted(name) for name in records_df.columns if name != "csv_text"
    ]
    # from_csv treats U+FFFF as a line ending, which corrupts that record and those after it.
    placeholder = uuid.uuid4().hex
    escaped_text = F.expr(f"replace(csv_text, '\uffff', '{placeholder}')")
    unescape_exprs = (
        f"replace(_fields.{name}, '{placeholder}', '\uffff') AS {name}"
        for name in map(quoted, schema.names)
    )
    parsed_df = records_df.withColumn(
        "_fields", F.from_csv(escaped_text, string_schema, PARSE_OPTIONS)
    )
    return parsed_df.selectExpr(*passthrough_cols, *unescape_exprs)


def cast_with_null_markers(
    df: DataFrame, schema: StructType, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Cast string columns to ``schema``. Missing-value markers and invalid values become null."""
    return _cast_fields(markers_to_null(df, markers, schema.names), schema)


def cast_verbatim(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to ``schema``, preserving text: ``None`` and ``NA`` are valid answers."""
    string_cols = [
        quoted(field.name) for field in schema if isinstance(field.dataType, StringType)
    ]
    return _cast_fields(df, schema).fillna("", string_cols)


def _cast_fields(df: DataFrame, schema: StructType) -> DataFrame:
    # Cast columns of the same type together as an array. Per-column casts generate a method too
    # large for the JVM to JIT-compile, which runs ten times slower.
    array_cols, typed_cols = {}, {}
    for data_type in dict.fromkeys(
        f.dataType for f in schema if f.dataType != StringType()
    ):
        names = [field.name for field in schema if field.dataType == data_type]
        array_name = f"_typed{len(array_cols)}"
        array_cols[array_name] = _coerce_all(names, data_type)
        typed_cols |= {
            name: F.expr(f"{array_name}[{index}]") for index, name in enumerate(names)
        }
    return df.withColumns(array_cols).withColumns(typed_cols).drop(*array_cols)


def _coerce_all(names: Sequence[str], data_type: DataType) -> Column:
    return F.transform(
        F.array(*map(quoted, names)), lambda text: coerce(text, data_type)
    )
