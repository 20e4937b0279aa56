"""Effective dating of versioned rows and type-2 audit columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ranges import ascending, range_number

_RANGE = "_strata_range"
_BEYOND = "_strata_beyond"
_NEXT = "_strata_next"

OPEN_END = dt.datetime(9999, 12, 31, 0, 0, 0)


def ts_ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal holding the wall-clock time ``value``."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def effective_end_dates(df: DataFrame, key: str, start: str, tie: str, end_name: str) -> DataFrame:
    """Each version ends the day before the next version of the same key starts; the last stays open.

    Versions are ordered by start (NULL first) and then by ``tie``; rows with a NULL key form one group.
    The versions of all keys are sorted in ranges, so a key with very many of them is spread over tasks.  A
    version finds the next one inside its range; the last of a range takes it from the first of the next range.
    """
    order = [key, start, tie]
    number = range_number(df, order, df.columns)
    inside = Window.partitionBy(_RANGE).orderBy(*ascending([*order, *df.columns]))
    following = F.struct(F.col(key).alias("key"), F.col(start).alias("start"))
    # One row per range, so sorting these rows in one task is cheap.
    firsts = df.groupBy(number.alias(_RANGE)).agg(F.min(F.struct(*order)).alias("first"))
    beyond = F.lead(F.struct(F.col(f"first.{key}").alias("key"), F.col(f"first.{start}").alias("start"))).over(Window.orderBy(_RANGE))
    found = F.coalesce(F.lead(following).over(inside), _BEYOND)
    return (
        df.withColumn(_RANGE, number)
        .join(F.broadcast(firsts.select(_RANGE, beyond.alias(_BEYOND))), _RANGE)
        .withColumn(_NEXT, found)
        .withColumn(end_name, F.when(F.col(key).eqNullSafe(F.col(_NEXT)["key"]) & F.col(_NEXT).isNotNull(), F.date_sub(F.col(_NEXT)["start"], 1)))
        .drop(_RANGE, _BEYOND, _NEXT)
    )


def scd2_stamp(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Type-2 audit columns: valid from the load time, open-ended, flagged current."""
    return df.withColumns(
        {
            "dwh_start_date": ts_ntz(as_of),
            "dwh_end_date": ts_ntz(OPEN_END),
            "dwh_is_current": F.lit(True),
        }
    )


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Open-ended versions only: those whose end date is NULL."""
    return df.filter(F.col(end).isNull())
