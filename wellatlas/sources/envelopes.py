"""Parse indicator service responses: JSON envelopes of the form ``{"value": [record, ...]}``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import quoted
from wellatlas.functions.parsing import coerce_year
from wellatlas.operators.cleaning import drop_all_missing

HTTP_OK = 200
USABLE = "usable"
UNREADABLE = "unreadable"
FAILED = "failed"

# Maps the service's JSON record keys to output column names.
RECORD_COLUMNS = {
    "SpatialDim": "country",
    "TimeDim": "year",
    "Dim1": "sex",
    "Dim2": "dim2",
    "Dim3": "dim3",
    "ValueType": "value_type",
    "DataSourceDim": "source",
    "Value": "value",
}
# A record is kept if it has a value for either of these keys.
VALUE_KEYS = ("Value", "FactValueNumeric")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Patterns for all string-valued keys, as a literal prefix and a regex suffix. Java matches patterns
# with a literal prefix so much faster that three passes outperform a single alternation.
_TEXT_KEYS = {'"Value': '(?:Type)?"', '"Dim': '[123]"', 'Dim"': '(?<!TimeDim")'}


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Replace each ``body`` with its ``records`` and an ``outcome``: usable, unreadable or failed.

    All record fields are strings. Spark reformats JSON numbers that it reads as strings (``1.50``
    becomes ``1.5``), so those numbers are quoted before parsing.
    """
    body = F.col("body")
    for prefix, suffix in _TEXT_KEYS.items():
        number_pattern = rf"{prefix}({suffix}\s*+:\s*+)({_JSON_NUMBER})"
        body = F.regexp_replace(body, number_pattern, f'{prefix}$1"$2"')
    return _parse_envelope(
        responses_df, body, list(dict.fromkeys([*RECORD_COLUMNS, *VALUE_KEYS]))
    )


def classify_responses(responses_df: DataFrame) -> DataFrame:
    """Like :func:`parse_responses`, but cheaper: records only show which values are present."""
    return _parse_envelope(responses_df, F.col("body"), VALUE_KEYS)


def _parse_envelope(
    responses_df: DataFrame, body: Column, keys: Sequence[str]
) -> DataFrame:
    # Spark stops after the first JSON value, so wrap the body to make trailing text a parse error.
    wrapped_body = F.concat(F.lit('{"bodies":['), body, F.lit('],"complete":true}'))
    record_fields = ", ".join(f"{key}: string" for key in keys)
    schema = (
        f"struct<bodies: array<struct<value: array<struct<{record_fields}>>>>,"
        " complete: boolean, corrupt: string>"
    )
    # from_json rejects an array with non-object elements; a variant nulls only those elements.
    variant_fallback = F.try_variant_get(F.try_parse_json("_json"), "$", schema)
    document = F.when(F.isnull("_parsed.corrupt"), F.col("_parsed")).otherwise(
        variant_fallback
    )
    records_sql = (
        "if(_doc.complete AND size(_doc.bodies) = 1, get(_doc.bodies, 0).value, NULL)"
    )
    is_http_ok = F.col("status") == HTTP_OK
    outcome = (
        F.when(F.isnotnull("records"), USABLE)
        .when(is_http_ok, UNREADABLE)
        .otherwise(FAILED)
    )
    return (
        responses_df.withColumn("_json", F.when(is_http_ok, wrapped_body))
        .withColumn("_parsed", F.from_json("_json", schema, _STRICT_JSON_OPTIONS))
        .withColumn("_doc", document)
        .withColumn("records", F.expr(records_sql))
        .withColumn("outcome", outcome)
        .drop("body", "_json", "_parsed", "_doc")
    )


def flatten_envelope(parsed_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`parse_responses` into one row per record that has a value.

    Each row has the response columns, a 1-based ``record_position`` and the indicator columns.
    A record with only ``FactValueNumeric`` is kept, with a null ``value``.
    """
    response_cols = [
        quoted(name) for name in parsed_df.columns if name not in ("records", "outcome")
    ]
    # An inner explode would make Spark add a size filter that parses every body a second time.
    exploded_df = parsed_df.select(
        *response_cols, F.posexplode_outer("records").alias("_index", "_record")
    )
    flattened_df = exploded_df.selectExpr(
        *response_cols,
        "_index + 1 AS record_position",
        *(f"_record.{key} AS {name}" for key, name in RECORD_COLUMNS.items()),
        "_record.FactValueNumeric AS _number",
    )
    filtered_df = drop_all_missing(flattened_df, ["value", "_number"]).drop("_number")
    return filtered_df.withColumn("year", coerce_year(F.col("year")))
