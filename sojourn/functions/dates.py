"""Date arithmetic that is independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# 9999-12-31, in days since the Unix epoch.
MAX_EPOCH_DAY = (datetime.date.max - datetime.date(1970, 1, 1)).days

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return a sequential month index; the difference of two indices counts calendar months."""
    return F.year(date) * 12 + F.month(date)
