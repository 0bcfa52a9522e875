"""Calendar expressions on epoch seconds, all in UTC and all JVM-side.

Weeks and months are *rounded*, not truncated: a rating belongs to the
nearest Sunday midnight or the nearest first instant of a month, and an
exact midpoint goes to the later one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 604_800
# 1970-01-04 00:00 UTC, the first Sunday after the epoch (a Thursday).
FIRST_SUNDAY = 259_200

# Abbreviated UTC day names, Sunday first, as day numbers 1 to 7 use them.
WEEKDAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_seconds(ts) -> Column:
    """Epoch seconds of the Sunday 00:00 UTC nearest to ``ts`` (halfway rounds later)."""
    t = _col(ts).cast("long")
    return (F.floor((t + (SECONDS_PER_WEEK // 2 - FIRST_SUNDAY)) / SECONDS_PER_WEEK)
            * SECONDS_PER_WEEK + FIRST_SUNDAY).cast("long")


def round_week(ts) -> Column:
    """Nearest Sunday midnight as a timestamp."""
    return F.timestamp_seconds(week_seconds(ts))


def day_number(ts) -> Column:
    """UTC day of the week, 1 for Sunday to 7 for Saturday."""
    days = F.floor(_col(ts).cast("long") / SECONDS_PER_DAY)
    return (F.pmod(days + 4, F.lit(7)) + 1).cast("int")


def weekday_name(ts) -> Column:
    """UTC day name, 'Sun' to 'Sat'."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, day_number(ts))


def month_seconds(ts) -> Column:
    """Epoch seconds of the nearest first instant of a UTC month.

    With ``lo`` the start of the month of ``ts`` and ``hi`` the start of the
    next one, the result is ``hi`` when ``ts - lo >= hi - ts``.
    Needs the session time zone to be UTC.
    """
    t = _col(ts).cast("long")
    lo = F.unix_seconds(F.date_trunc("month", F.timestamp_seconds(t)))
    hi = F.unix_seconds(F.add_months(F.date_trunc("month", F.timestamp_seconds(t)), 1).cast("timestamp"))
    return F.when(t * 2 >= lo + hi, hi).otherwise(lo).cast("long")


def round_month(ts) -> Column:
    """Nearest month start as a timestamp."""
    return F.timestamp_seconds(month_seconds(ts))
