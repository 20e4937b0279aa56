"""Keeping one row per key.

``keep_first`` is ``row_number() == 1`` over a window.  Spark plans it with a partial
``WindowGroupLimit`` before the shuffle, so every map task already reduces each key to one row: a key
that holds a third of all rows still sends only one row per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "_strata_rank"


def keep_first(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column] = (),
    tie_break: bool = True,
) -> DataFrame:
    """Keep the first row of each partition in ``order_by`` order.

    With ``tie_break`` the remaining input columns are appended, ascending with NULLs first, so rows
    that tie on ``order_by`` are resolved the same way on every run and every partitioning.
    """
    order = list(order_by)
    if tie_break:
        order += [F.col(c).asc_nulls_first() for c in df.columns]
    if not order:
        order = [F.lit(1)]
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def keep_latest(
    df: DataFrame, keys: Sequence[Column | str], date_col: str, tie_break: bool = True
) -> DataFrame:
    """Keep the newest row per key; a NULL date loses to any date."""
    return keep_first(df, keys, [F.col(date_col).desc_nulls_last()], tie_break=tie_break)


def keep_any(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Keep one row per key, chosen by the row contents so the choice is repeatable."""
    return keep_first(df, keys, (), tie_break=True)
