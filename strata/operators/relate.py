"""Joins between tables: enrichment, key lookup, reference filters and orphan detection.

Joins on string keys take key *expressions* so callers can compare keys in a normalised form
(for example ignoring case and trailing spaces) while the stored values stay as they are.
A lookup table is broadcast only if a count shows that it is small.  With a larger one, the keys that hold
a large share of the rows are found first: their few lookup rows are broadcast, so that a best-selling product
never meets in one task, and only the other rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.dedup import keep_first

_K = "_strata_join_key"

# Rows of a lookup table that may be broadcast: two short columns each, some 10 MB together.
SMALL_LOOKUP = 100_000


def unique_lookup(dim: DataFrame, key: Column, cols: Sequence[str], prefer: Sequence[str] = ()) -> DataFrame:
    """A lookup side with one row per key value, so a join with it never multiplies rows.

    Among rows sharing a key, the one with the smallest ``prefer`` columns wins.
    """
    extra = [c for c in prefer if c not in cols]
    side = dim.select(key.alias(_K), *cols, *extra).filter(F.col(_K).isNotNull())
    order = [F.col(c).asc_nulls_first() for c in prefer]
    return keep_first(side, [_K], order, tie_break=True).drop(*extra)


def frequent_keys(df: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` (NULL included) on more than a quarter of the rows that a shuffled task gets on average.

    There are at most four times as many as shuffle partitions.  Reads only the key.
    """
    counts = df.groupBy(key).count()
    limit = df.count() / (4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    found = counts.where(F.col("count") > limit).select(key)
    return df.sparkSession.createDataFrame(found.collect(), found.schema)


def join_unique(df: DataFrame, side: DataFrame, key: str, rows: int, small: int = SMALL_LOOKUP) -> DataFrame:
    """Left join with a ``side`` that has one row per ``key`` and at most ``rows`` rows, whatever the keys' frequency.

    Up to ``small`` rows are broadcast.  Beyond it, rows with frequent keys meet the broadcast lookup rows of just those
    keys where they are read, and all others are shuffled; ``df`` is then read three times.
    """
    if rows <= small:
        return df.join(F.broadcast(side), key, "left")
    often = frequent_keys(df, key)
    same = lambda other: df[key].eqNullSafe(other[key])
    few = F.broadcast(often.join(side, key, "left"))
    common = df.join(few, same(few)).drop(few[key])
    rest = df.join(F.broadcast(often), same(often), "left_anti").join(side, key, "left")
    return common.select(*rest.columns).unionAll(rest)


def enrich(
    df: DataFrame, lookup: DataFrame, left_key: Column, right_key: Column, cols: Sequence[str],
    prefer: Sequence[str] = (),
) -> DataFrame:
    """Left join that adds ``cols`` of the matching lookup row and keeps unmatched rows with NULLs.

    The lookup side is reduced to one row per key first, so every input row appears exactly once.
    """
    side = unique_lookup(lookup, right_key, cols, prefer)
    return join_unique(df.withColumn(_K, left_key), side, _K, lookup.count()).drop(_K)


def lookup_key(
    fact: DataFrame, dim: DataFrame, fact_key: Column, dim_key: Column, key_col: str, prefer: Sequence[str] = (),
    small: int = SMALL_LOOKUP,
) -> DataFrame:
    """Swap a business key for the dimension's surrogate ``key_col``; an orphan keeps its row with NULL.

    Only the key pair of the dimension takes part, reduced to one row per business key.  ``small`` is the number of
    dimension rows up to which it is broadcast (see ``join_unique``).
    """
    side = unique_lookup(dim, dim_key, [key_col], list(prefer) or [key_col])
    return join_unique(fact.withColumn(_K, fact_key), side, _K, dim.count(), small).drop(_K)


def fk_filter(child: DataFrame, parent: DataFrame, child_key: Column, parent_key: Column) -> DataFrame:
    """Rows of ``child`` whose key exists in ``parent`` (a left semi join)."""
    keys = parent.select(parent_key.alias(_K))
    return child.withColumn(_K, child_key).join(keys, _K, "left_semi").drop(_K)


def orphans(child: DataFrame, parent: DataFrame, child_key: Column, parent_key: Column) -> DataFrame:
    """Rows of ``child`` whose key matches no ``parent`` key; a NULL child key is always an orphan."""
    keys = parent.select(parent_key.alias(_K)).filter(F.col(_K).isNotNull())
    return child.withColumn(_K, child_key).join(keys, _K, "left_anti").drop(_K)


def not_in_parent(child: DataFrame, parent: DataFrame, child_key: Column, parent_key: Column) -> DataFrame:
    """SQL ``child_key NOT IN (SELECT parent_key ...)`` without a forced null-aware broadcast.

    A NULL parent key empties the result; a NULL child key qualifies only when the parent is empty.
    The two facts are read from a one-row summary of the parent; the rest is an ordinary anti join.
    """
    summary = parent.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(parent_key.isNull()).alias("nulls")
    ).first()
    if summary["nulls"] > 0:
        return child.limit(0)
    if summary["rows"] == 0:
        return child
    return orphans(child, parent, child_key, parent_key).filter(child_key.isNotNull())
