"""Data-quality checks.

Row checks return the offending rows; summaries return one ``(label, count)`` row per metric from a
single scan; the PASS/FAIL report gathers many checks with their failure counts and a sample value.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import int_date_out_of_range
from strata.functions.text import differs_from_trimmed


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_key(df: DataFrame, key: str, name: str = "row_count") -> DataFrame:
    """Key values that repeat, plus NULL if any row lacks a key, with their row counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(name))
        .filter((F.col(name) > 1) | F.col(key).isNull())
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all present; empty strings stay."""
    for key in keys:
        df = df.where(F.col(key).isNotNull())
    return df


def check_whitespace(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` differs from its space-trimmed form (exact comparison)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | differs_from_trimmed(c)
    return df.filter(cond)


def outside_domain(c: Column | str, allowed: Sequence[str]) -> Column:
    """True for a non-NULL value outside ``allowed``."""
    c = _c(c)
    return c.isNotNull() & ~c.isin(*allowed)


def check_range(df: DataFrame, cols: Sequence[str], low: float, null_fails: bool = False) -> DataFrame:
    """Rows where any column is below ``low`` (or NULL, when ``null_fails``)."""
    cond = F.lit(False)
    for c in cols:
        bad = F.col(c) < low
        if null_fails:
            bad = bad | F.col(c).isNull()
        cond = cond | F.coalesce(bad, F.lit(False))
    return df.filter(cond)


def check_int_dates(df: DataFrame, cols: Sequence[str], ident: str, low: int = 19000101, high: int = 20500101) -> DataFrame:
    """One row per input row and integer date column that is out of range: (column_name, ident, bad_value).

    The columns are unfolded into rows in one pass over the table rather than one scan per column.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(ident).alias(ident), F.col(c).cast("int").alias("bad_value")) for c in cols]
    )
    return df.select(F.inline(pairs)).filter(int_date_out_of_range("bad_value", low, high))


def out_of_order(cols: Sequence[str]) -> Column:
    """True when any earlier column is after a later one; pairs with a NULL side do not fail."""
    cond = F.lit(False)
    for a, b in itertools.combinations(cols, 2):
        cond = cond | F.coalesce(F.col(a) > F.col(b), F.lit(False))
    return cond


@dataclass(frozen=True)
class Check:
    """One line of a PASS/FAIL report.

    ``failed`` flags a failing row.  ``sample`` is the value reported for failing rows and ``pick``
    chooses it: 'max', 'min' or None for no sample.
    """

    category: str
    name: str
    failed: Column
    sample: Column | None = None
    pick: str | None = "max"


REPORT_COLUMNS = ["check_category", "check_name", "failed_rows", "status", "sample_bad_value"]


def report(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One report row per check, computed together in a single aggregate over ``df``."""
    aggs = []
    for i, chk in enumerate(checks):
        flag = F.coalesce(chk.failed, F.lit(False))
        aggs.append(F.count_if(flag).alias(f"n{i}"))
        if chk.sample is not None and chk.pick:
            value = F.when(flag, chk.sample.cast("string"))
            aggs.append((F.max(value) if chk.pick == "max" else F.min(value)).alias(f"s{i}"))
        else:
            aggs.append(F.lit(None).cast("string").alias(f"s{i}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(c.category).alias("check_category"),
                F.lit(c.name).alias("check_name"),
                F.col(f"n{i}").cast("long").alias("failed_rows"),
                F.col(f"s{i}").alias("sample_bad_value"),
            )
            for i, c in enumerate(checks)
        ]
    )
    return with_status(df.agg(*aggs).select(F.inline(rows)))


def with_status(df: DataFrame) -> DataFrame:
    """Add PASS/FAIL from ``failed_rows`` and drop the sample of passing checks."""
    failed = F.col("failed_rows") > 0
    return df.select(
        "check_category",
        "check_name",
        "failed_rows",
        F.when(failed, "FAIL").otherwise("PASS").alias("status"),
        F.when(failed, F.col("sample_bad_value")).alias("sample_bad_value"),
    )


def duplicate_key_check(df: DataFrame, key: str, category: str, name: str) -> DataFrame:
    """A report row counting key values that occur more than once, sampling the greatest such value."""
    dups = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return with_status(
        dups.agg(
            F.lit(category).alias("check_category"),
            F.lit(name).alias("check_name"),
            F.count(F.lit(1)).cast("long").alias("failed_rows"),
            F.max(F.col(key).cast("string")).alias("sample_bad_value"),
        )
    )


def sort_report(df: DataFrame) -> DataFrame:
    """FAIL rows first, then by category and check name."""
    return df.orderBy(F.col("status").asc(), "check_category", "check_name")


def failed_samples(df: DataFrame, issues: dict[str, Column], cols: Sequence[str], n: int = 10, order: Sequence[Column] = ()) -> DataFrame:
    """Up to ``n`` offending rows per issue, labelled ``issue``; each part is a bounded top-n."""
    parts = []
    for issue, pred in issues.items():
        rows = df.filter(F.coalesce(pred, F.lit(False))).select(F.lit(issue).alias("issue"), *cols)
        parts.append(rows.orderBy(*(list(order) or [F.col(c).asc_nulls_first() for c in cols])).limit(n))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
