"""Rows of a table dealt to ranges of a global order by stored bounds.

A global number or neighbour needs all rows in one order, but no single task can sort them all.  Bounds
drawn from a sample cut the order into ranges of similar size.  They are part of the expression that gives a row
its range, so every pass over the same rows agrees on it and nothing has to be written in between.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 20


def ascending(columns: Sequence[str]) -> list[Column]:
    """The one order used here: ascending, NULL first, as structs compare."""
    return [F.col(c).asc_nulls_first() for c in columns]


def sampled_bounds(df: DataFrame, columns: Sequence[str], count: int) -> list[tuple[str, ...]]:
    """``count - 1`` sorted rows of ``columns``, evenly spaced in a random sample; each value is JSON text."""
    sample = df.select(*columns).orderBy(F.rand(1)).limit(count * SAMPLES_PER_RANGE)
    texts = lambda row: F.array(*[F.to_json(F.array(row[c])) for c in columns])
    rows = sample.agg(F.transform(F.array_sort(F.collect_list(F.struct(*columns))), texts).alias("rows")).first()["rows"]
    return [tuple(text[1:-1] for text in rows[len(rows) * i // count]) for i in range(1, count) if rows]


def range_number(df: DataFrame, order: Sequence[str], ties: Sequence[str] = (), count: int | None = None) -> Column:
    """An expression for the range of a row, 0 and up in sorted order.

    It compares no more of the sorting columns than it takes to cut ranges of similar size; ``ties`` are used only
    where many rows agree in ``order``.  Without ``count`` there are twice as many ranges as shuffle partitions, so that
    tasks even out.
    """
    count = count or 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = list(dict.fromkeys([*order, *ties]))
    rows = sampled_bounds(df, columns, count)
    distinct = [len({row[:depth] for row in rows}) for depth in range(len(columns) + 1)]
    depth = next(i for i in range(1, len(columns) + 1) if distinct[i] >= distinct[-1] - count // 8)
    columns = columns[:depth]
    found = list(dict.fromkeys(row[:depth] for row in rows))
    if depth == 1:  # compared as it is; a missing value sorts first and needs no bound
        value, texts = F.col(columns[0]), [text for (text,) in found if text != "null"]
    else:
        value, texts = F.struct(*columns), ["{" + ",".join(map('"{}":{}'.format, columns, row)) + "}" for row in found]
    if not texts:
        return F.lit(0)
    width = isqrt(len(texts)) + 1
    groups = [texts[i : i + width] for i in range(0, len(texts), width)]
    known = f'{{"first": [{",".join(group[0] for group in groups)}], "all": [{",".join(f"[{",".join(group)}]" for group in groups)}]}}'
    kind = df.select(value.alias("value")).schema["value"].dataType.simpleString()
    known = F.from_json(F.lit(known), f"first array<{kind}>, all array<array<{kind}>>")
    up_to = lambda bounds: F.size(F.filter(bounds, lambda bound: bound <= value))
    group = up_to(known["first"])
    return F.coalesce(F.when(group > 0, (group - 1) * width + up_to(F.element_at(known["all"], group))), F.lit(0))
