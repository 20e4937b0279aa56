"""Small generic operators, each against a brute-force expectation on rows built here."""

import datetime as dt
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from strata.functions import cast_or_default
from strata.operators import (
    drop_null_keys,
    lookup_key,
    preview,
    sample_per_key,
    union_all,
)
from strata.plans.tables import BRONZE_SCHEMAS
from strata.sources import csv_ingest
from strata.sources.store import publish_view


def test_cast_or_default(spark):
    df = spark.createDataFrame([("12",), ("x",), (None,), ("-3",)], "c string")
    assert [r[0] for r in df.select(cast_or_default("c", "int", 0)).collect()] == [12, 0, 0, -3]


def test_only_missing_keys_are_dropped(spark):
    df = spark.createDataFrame([("AW-1", 1), ("", 2), (None, 3), ("x", None)], "cid string, n int")
    assert drop_null_keys(df, ["cid"]).count() == 3
    assert drop_null_keys(df, ["cid", "n"]).count() == 2


def test_profiles_and_samples(spark):
    df = spark.createDataFrame([(1, "b", 5), (1, "a", None), (2, "c", 7), (1, "a", 9)], "k int, s string, v int")
    got = sample_per_key(df, ["k"], ["s", "v"]).collect()
    assert [tuple(r) for r in got] == [(1, 3, "a", None)]
    assert union_all([df, df]).count() == 8
    assert [tuple(r) for r in preview(df, ["k", "s"], 2, [F.col("s").desc()]).collect()] == [(2, "c"), (1, "b")]
    publish_view(df, "strata_test_view")
    assert spark.table("strata_test_view").count() == 4


def test_lookup_key_keeps_orphans(spark):
    fact = spark.createDataFrame([("p-1",), ("P-1 ",), ("zz",), (None,)], "pk string")
    dim = spark.createDataFrame([("P-1", 10), ("p-1", 11)], "number string, product_key long")
    got = Counter(tuple(r) for r in lookup_key(fact, dim, F.upper(F.rtrim("pk")), F.upper(F.rtrim("number")), "product_key").collect())
    assert got == Counter({("p-1", 10): 1, ("P-1 ", 10): 1, ("zz", None): 1, (None, None): 1})


@pytest.mark.parametrize("hot", ["'P1'", "NULL"])
def test_lookup_of_a_hot_key_is_spread_over_tasks(spark, hot):
    """One product, or none, on four fifths of the lines, and a dimension that is too large to broadcast."""
    fact = spark.range(0, 40000, 1, 8).selectExpr("id", f"CASE WHEN id % 5 > 0 THEN {hot} ELSE concat('P', id % 3000) END AS pk")
    dim = spark.range(2500).selectExpr("concat('P', id) AS number", "id AS product_key")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        found = lookup_key(fact, dim, F.col("pk"), F.col("number"), "product_key", small=0)
        sizes = sorted(r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect())
        rows = found.collect()
    finally:
        for name in conf:
            spark.conf.unset(name)
    assert sizes[-1] <= 2 * median(sizes)
    number = lambda pk: int(pk[1:]) if pk and int(pk[1:]) < 2500 else None
    assert sorted(r["id"] for r in rows) == list(range(40000))
    assert all(r["product_key"] == number(r["pk"]) for r in rows)


def test_csv_files_round_trip(spark, tmp_path):
    # made-up extract lines: one good, one short, one with text in a number field, one with a CR
    lines = [
        "Kundennummer,anything else",
        "1,CU1, Ann ,Lee,S,F,2024-01-01",
        "2,CU2,Bo,Kim,M",
        "x3,CU3,Cy,Ng,M,M,2024-02-02",
        "4,CU4,Di,Oh,S,F,2024-03-03\r",
        "5,CU5,,,,,",
    ]
    path = tmp_path / "cust_info.csv"
    path.write_bytes("\n".join(lines).encode() + b"\n")
    rows = csv_ingest(spark, str(path), BRONZE_SCHEMAS["crm_cust_info"]).collect()
    reasons = {r["line"].split(",")[0]: r["reason"] for r in rows}
    assert reasons == {"1": None, "2": "field_count", "x3": "bad_value", "4": "bad_value", "5": None}
    good = {r["cst_id"]: r for r in rows if r["reason"] is None}
    assert good[1]["cst_firstname"] == " Ann " and good[1]["cst_create_date"] == dt.date(2024, 1, 1)
    assert good[5]["cst_key"] == "CU5" and good[5]["cst_firstname"] is None
