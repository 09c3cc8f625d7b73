"""Column expressions for rounding, handling non-finite values and scoring ratings."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

GUARD_DIGITS = 6


def round_half_even(value: Column, decimals: int, *, binary: bool = False) -> Column:
    """Round to ``decimals`` places with ties to even. Never returns negative zero.

    The low-order bits of a distributed mean depend on summation order, so the value is first
    rounded with extra guard digits to make ties independent of partitioning. With ``binary=True``
    the scaled double is rounded directly, as in NumPy, where 1.015 becomes 1.01.
    """
    if binary:
        scale = 10.0**decimals
        return F.rint(value * scale) / scale + 0.0
    return F.bround(F.round(value, decimals + GUARD_DIGITS), decimals)


def nan_to_null(value: Column) -> Column:
    """Replace NaN, such as the mean of positive and negative infinity, with null."""
    return F.nanvl(value, F.lit(None))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    # Infinity times zero is NaN. Unlike a CASE, this lets Spark evaluate ``value`` only once.
    return nan_to_null(value + value * 0)


def scale_rating(rating: Column, maximum: int = 5) -> Column:
    """Normalize a rating by its scale maximum, so 1 to 5 becomes 0.2 to 1.0."""
    return rating / maximum


def composite_index(
    ratings: Sequence[Column], inverted: Sequence[Column] = (), maximum: int = 5
) -> Column:
    """Return the mean of the scaled ratings, reverse-scoring ``inverted`` as ``1 - scaled``.

    The result is null if any rating is null. Scores are summed before a single division, so
    responses with equal totals produce identical doubles and tie reliably.
    """
    scores = [rating.cast("double") for rating in ratings]
    scores += [float(maximum) - rating for rating in inverted]
    return reduce(add, scores) / (maximum * len(scores))
