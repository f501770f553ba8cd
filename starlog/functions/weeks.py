"""Rounding rating times to the nearest week start.

Weeks start on Sunday 00:00 UTC and the midpoint, Wednesday 12:00, rounds up.
1970-01-04 was a Sunday, so the nearest Sunday to epoch second ``t`` is
``floor((t + 43200) / 604800) * 7 + 3`` days after 1970-01-01.  Pure integer
arithmetic: no session time zone is involved.  Times so far out that the day
number leaves the 32-bit date range give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_WEEK = 604800
HALF_DAY = 43200


def nearest_week(epoch_seconds: Column) -> Column:
    """DateType column: the Sunday nearest to an epoch-seconds column."""
    weeks = F.floor((epoch_seconds + F.lit(HALF_DAY)) / F.lit(SECONDS_PER_WEEK))
    return F.date_from_unix_date((weeks * 7 + 3).try_cast("int"))


def rated_year(epoch_seconds: Column) -> Column:
    """The calendar year (UTC) of an epoch-seconds column; NULL beyond the date range."""
    return F.year(F.date_from_unix_date(F.floor(epoch_seconds / F.lit(86400)).try_cast("int")))
