"""Aggregations used for profiling and reconciliation.

Each runs as one aggregate with map-side partial aggregation, so hot keys are combined before the
shuffle and no group is ever gathered into a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_count(df: DataFrame, keys: Sequence[Column | str], min_count: int | None = None, name: str = "row_count") -> DataFrame:
    """Rows per key value, NULL being a group; optionally only groups with more than ``min_count`` rows."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return out if min_count is None else out.filter(F.col(name) > min_count)


def duplicate_surplus(key: Column | str) -> Column:
    """Aggregate: rows minus distinct non-NULL keys, so each NULL-key row adds one."""
    key = F.col(key) if isinstance(key, str) else key
    return F.count(F.lit(1)) - F.count_distinct(key)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``cols``; NULL is one value."""
    return df.select(*cols).distinct()


def sample_per_key(df: DataFrame, keys: Sequence[str], cols: Sequence[str], min_rows: int = 2) -> DataFrame:
    """Per key with at least ``min_rows`` rows: the row count and one example row.

    The example is the smallest struct of ``cols``, so all its fields come from one row and the
    choice is repeatable; partial aggregation keeps a single candidate per key and task.
    """
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"), F.min(F.struct(*cols)).alias("_sample"))
    return grouped.filter(F.col("row_count") >= min_rows).select(*keys, "row_count", *[f"_sample.{c}" for c in cols])


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of frames with the same columns, matched by name."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def preview(df: DataFrame, cols: Sequence[str], n: int, order: Sequence[Column] = ()) -> DataFrame:
    """Up to ``n`` rows of ``cols``; an order makes the pick repeatable."""
    out = df.select(*cols)
    return (out.orderBy(*order) if order else out).limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a bounded per-task top-k plus a final merge."""
    return df.orderBy(*order).limit(k)


def labelled_counts(metrics: Mapping[str, Column], df: DataFrame, label: str, value: str) -> DataFrame:
    """Compute all ``metrics`` in one aggregate over ``df`` and return one ``(label, value)`` row each."""
    names = list(metrics)
    agg = df.agg(*[metrics[n].cast("long").alias(f"m{i}") for i, n in enumerate(names)])
    pairs = F.array(*[F.struct(F.lit(n).alias(label), F.col(f"m{i}").alias(value)) for i, n in enumerate(names)])
    return agg.select(F.inline(pairs))


def row_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row holding the row count of each frame, one column per frame name.

    Each count is its own aggregate; the single-row results are stacked and pivoted into one row,
    so no frame is joined to another.
    """
    stacked = None
    for name, frame in frames.items():
        part = frame.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
        stacked = part if stacked is None else stacked.unionByName(part)
    names = list(frames)
    return stacked.groupBy().pivot("name", names).agg(F.first("n")).select(*names)
