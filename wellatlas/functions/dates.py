"""UTC date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of the timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp: Column) -> Column:
    """Return the start date (Monday) of the UTC week containing the timestamp."""
    return F.date_sub(F.next_day(utc_date(timestamp), "Monday"), 7)
