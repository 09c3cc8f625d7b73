"""Column expressions for cleaning categorical strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_SURROUNDING_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def recode(text: Column, mapping: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in ``mapping``, leaving other values unchanged.

    Matching is sensitive to case and whitespace.
    """
    recoded = text
    for old, new in mapping.items():
        recoded = F.when(text == old, new).otherwise(recoded)
    return recoded


def fill_missing(value: Column, default: str | float) -> Column:
    """Replace null with ``default``."""
    return F.coalesce(value, F.lit(default))


def normalize_text(text: Column) -> Column:
    """Lowercase and trim whitespace, including tabs, line breaks and non-breaking spaces."""
    return F.lower(F.regexp_replace(text, _SURROUNDING_WHITESPACE, ""))
