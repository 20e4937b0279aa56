"""Date repairs: yyyyMMdd integers, future dates and plausibility bounds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_date(c: Column | str) -> Column:
    """A yyyyMMdd integer as a DATE; NULL for NULL, 0, a length other than 8, or no real calendar day.

    Built from integer arithmetic instead of parsing text, which costs far more per value.  The expression is
    kept short: a check that compares several dates repeats it, and Java never compiles very long methods.
    """
    c = _col(c)
    year, month, day = (c / 10000).cast("int"), (c / 100).cast("int") % 100, (c % 100).cast("int")
    midnight = [F.lit(0)] * 3
    return F.when(c.between(10000101, 99991231), F.try_make_timestamp_ntz(year, month, day, *midnight).cast("date"))


def null_after(c: Column | str, as_of: dt.datetime | dt.date) -> Column:
    """The date itself, or NULL when it lies after the run date; the run date itself stays."""
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    c = _col(c)
    return F.when(c <= F.lit(day), c)


def int_date_out_of_range(c: Column | str, low: int = 19000101, high: int = 20500101) -> Column:
    """True for an integer date that is <= 0, not eight digits, or outside [low, high].

    The calendar is not checked, and NULL never fails.
    """
    c = _col(c)
    bad = (c <= 0) | (F.length(c.cast("string")) != 8) | (c > high) | (c < low)
    return F.coalesce(bad, F.lit(False))
