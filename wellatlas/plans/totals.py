"""Compute four indicator tables in a single pass, for loads that need all of them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellatlas.frames import materialize
from wellatlas.functions.numeric import nan_to_null, round_half_even
from wellatlas.functions.parsing import coerce_number, yes_no_flag
from wellatlas.operators.cleaning import drop_missing, filter_codes
from wellatlas.operators.joins import attach_region
from wellatlas.plans.indicators import (
    COUNTRY_YEAR,
    LEGISLATION_STATUS,
    REGIONAL_MEAN_COLUMNS,
    REGIONAL_STAFFING_COLUMNS,
    WORKFORCE_COLUMNS,
)
from wellatlas.vocabulary import LEGISLATION


class IndicatorTotals:
    """Pre-aggregated sums and counts per indicator code, country and year.

    Each method returns the same result as the function of the same name in ``plans.indicators``.
    """

    def __init__(self, indicators: DataFrame, region_lookup: DataFrame):
        parsed_columns = {
            "number": coerce_number(F.col("value")),
            "answer": F.when(
                F.col("codigo") == LEGISLATION, yes_no_flag(F.col("value"))
            ),
        }
        totals = (
            indicators.withColumns(parsed_columns)
            .groupBy("codigo", *COUNTRY_YEAR)
            .agg(
                F.sum("number").alias("total"),
                F.count("number").alias("n"),
                F.max("answer").alias(LEGISLATION_STATUS),
            )
        )
        self._totals = materialize(attach_region(totals, region_lookup))

    def regional_indicator_means(self) -> DataFrame:
        """Return the mean of each of the eight indicators per region."""
        return _pivot(self._totals, ["region"], REGIONAL_MEAN_COLUMNS)

    def workforce_by_region(self) -> DataFrame:
        """Return the three staffing means per region, rounded to two decimal places."""
        return _pivot(
            self._staffing(), ["region"], REGIONAL_STAFFING_COLUMNS, decimals=2
        )

    def workforce_by_country_year(self) -> DataFrame:
        """Return the three staffing means per country and year."""
        return _pivot(self._staffing(), COUNTRY_YEAR, WORKFORCE_COLUMNS)

    def legislation_by_country_year(self) -> DataFrame:
        """Return whether any row reports legislation, per country and year."""
        columns = [*COUNTRY_YEAR, LEGISLATION_STATUS]
        return drop_missing(self._totals, columns).select(columns)

    def _staffing(self) -> DataFrame:
        return filter_codes(self._totals, "codigo", list(WORKFORCE_COLUMNS))


def _pivot(
    totals: DataFrame,
    keys: Sequence[str],
    columns_by_code: Mapping[str, str],
    decimals: int | None = None,
) -> DataFrame:
    def mean_for_code(code: str) -> Column:
        total, count = (
            F.sum(F.when(F.col("codigo") == code, F.col(name)))
            for name in ("total", "n")
        )
        mean = nan_to_null(F.try_divide(total, count))
        return mean if decimals is None else round_half_even(mean, decimals)

    means = (mean_for_code(code).alias(name) for code, name in columns_by_code.items())
    return drop_missing(totals, keys).groupBy(*keys).agg(*means)
