"""Table contracts: primary key, NOT NULL columns and maximum string lengths, checked before publishing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "failed_rows"]

_RULE = "_strata_rule"
_ROWS = "_strata_rows"


@dataclass(frozen=True)
class TableContract:
    """What a published table promises."""

    table: str
    key: Sequence[str] = ()
    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)


class ContractViolation(Exception):
    """Raised when a table breaks its contract; the previous table stays published."""

    def __init__(self, table: str, broken: list[tuple[str, str, int]]):
        self.table = table
        self.broken = broken
        detail = "; ".join(f"{rule} on {col}: {n} rows" for rule, col, n in broken)
        super().__init__(f"{table} breaks its contract: {detail}")


def violations(df: DataFrame, contract: TableContract) -> DataFrame:
    """One row per broken rule: (table_name, rule, column_name, failed_rows); rules that hold give no row.

    The table is read once, so one that is not written yet is built only once.  Each row gives the rules it breaks by
    itself and also its key, to find the rows whose key is NULL or shared; all are counted before they are shuffled.
    """
    rules = [("not_null", c, F.col(c).isNull()) for c in contract.not_null]
    rules += [("max_length", c, F.length(c) > n) for c, n in contract.max_length.items()]
    key_rule = len(rules)
    if contract.key:
        rules.append(("primary_key", ",".join(contract.key), F.lit(True)))

    places = F.explode(F.array(*[F.when(broken, place) for place, (_, _, broken) in enumerate(rules)]))
    found = df.select(places.alias(_RULE), *contract.key).where(F.col(_RULE).isNotNull())
    is_key = F.col(_RULE) == key_rule
    counts = found.groupBy(_RULE, *[F.when(is_key, F.col(k)).alias(k) for k in contract.key]).agg(F.count("*").alias(_ROWS))
    failed = reduce(or_, [F.col(k).isNull() for k in contract.key], ~is_key | (F.col(_ROWS) > 1))

    total = lambda place: F.sum(F.when(F.col(_RULE) == place, F.col(_ROWS)))
    totals = counts.where(failed).agg(*[total(place).alias(f"v{place}") for place in range(len(rules))])
    rows = [
        F.struct(F.lit(contract.table).alias("table_name"), F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.col(f"v{place}").alias("failed_rows"))
        for place, (rule, column, _) in enumerate(rules)
    ]
    return totals.select(F.inline(F.array(*rows))).where("failed_rows > 0")


def enforce(df: DataFrame, contract: TableContract) -> None:
    """Raise ``ContractViolation`` if ``df`` breaks ``contract``.

    Only the broken rules travel to the Spark driver - a handful of rows, bounded by the rule count.
    """
    broken = [(r["rule"], r["column_name"], r["failed_rows"]) for r in violations(df, contract).collect()]
    if broken:
        raise ContractViolation(contract.table, broken)
