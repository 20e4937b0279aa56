"""Type-1 upsert by change hash, its counts, and row deletion.

Plain Parquet has no MERGE, so the merged state is computed as a DataFrame and written as a new
snapshot.  The plan avoids a full outer join so the (usually small) source can be broadcast when
Spark finds it small enough:

* target LEFT JOIN source gives every target row, updated where the hashes differ;
* source LEFT ANTI target (only the target keys are shuffled) gives the inserts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.history import ts_ntz


class DuplicateSourceKeys(Exception):
    """Raised when a merge source holds a key more than once."""


def reject_duplicate_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise if any key repeats in ``source``; only whether one exists reaches the Spark driver."""
    dup = source.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").limit(1).collect()
    if dup:
        raise DuplicateSourceKeys(f"merge source repeats key {dup[0].asDict()}")


def scd1_merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    as_of: dt.datetime,
    hash_col: str = "dwh_hash_key",
    load_col: str = "dwh_load_date",
    keep_cols: Sequence[str] = ("dwh_source",),
) -> DataFrame:
    """Insert new keys, update a matched key only when its hash differs, leave the rest as they are.

    An update takes every business column and the hash from the source, sets ``load_col`` to
    ``as_of`` and keeps ``keep_cols`` of the target.  A NULL hash on either side never differs.
    Target keys missing from the source stay; nothing is deleted.  Source keys must be unique.
    """
    cols = target.columns
    s = source.select(*[F.col(c).alias(f"_src_{c}") for c in cols])
    join_cond = [F.col(k) == F.col(f"_src_{k}") for k in keys]
    cond = join_cond[0]
    for extra in join_cond[1:]:
        cond = cond & extra
    matched = target.join(s, cond, "left")
    changed = F.coalesce(F.col(hash_col) != F.col(f"_src_{hash_col}"), F.lit(False))
    resolved = []
    for c in cols:
        if c in keys or c in keep_cols:
            resolved.append(F.col(c))
        elif c == load_col:
            resolved.append(F.when(changed, ts_ntz(as_of)).otherwise(F.col(c)).alias(c))
        else:
            resolved.append(F.when(changed, F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c))
    kept = matched.select(*resolved)
    inserts = source.join(target.select(*keys), list(keys), "left_anti").withColumn(load_col, ts_ntz(as_of))
    return kept.unionByName(inserts.select(*cols))


def merge_counts(target: DataFrame, source: DataFrame, keys: Sequence[str], hash_col: str = "dwh_hash_key") -> DataFrame:
    """One row: keys the merge inserts, updates, leaves unchanged, and target keys it leaves untouched."""
    t = target.select(*keys, F.col(hash_col).alias("_t_hash"), F.lit(True).alias("_in_t"))
    s = source.select(*keys, F.col(hash_col).alias("_s_hash"), F.lit(True).alias("_in_s"))
    both = t.join(s, list(keys), "full")
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    differs = F.coalesce(F.col("_t_hash") != F.col("_s_hash"), F.lit(False))
    return both.agg(
        F.count_if(in_s & ~in_t).alias("inserted"),
        F.count_if(in_s & in_t & differs).alias("updated"),
        F.count_if(in_s & in_t & ~differs).alias("unchanged"),
        F.count_if(in_t & ~in_s).alias("untouched"),
    )


def delete_where(df: DataFrame, predicate: Column) -> tuple[DataFrame, Column]:
    """Rows that survive deleting where ``predicate`` holds (a NULL predicate keeps the row).

    Returns the survivors and an aggregate counting the deleted rows, to be observed while writing.
    """
    hit = F.coalesce(predicate, F.lit(False))
    return df.filter(~hit), F.count_if(hit).alias("deleted_rows")
