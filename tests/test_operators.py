"""Operators checked against brute-force versions on small rows built here, odd rows included."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.operators import (
    ContractViolation,
    TableContract,
    delete_where,
    enforce,
    keep_latest,
    merge_counts,
    not_in_parent,
    orphans,
    reject_duplicate_keys,
    scd1_merge,
    violations,
)
from strata.operators.merge import DuplicateSourceKeys

T = dt.datetime(2026, 1, 1)


def test_keep_latest_null_date_loses(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), "a"), (1, dt.date(2024, 3, 1), "b"), (1, None, "c"), (2, None, "d")],
        "id int, d date, x string",
    )
    got = {r["id"]: r["x"] for r in keep_latest(df, ["id"], "d").collect()}
    assert got == {1: "b", 2: "d"}


def test_scd1_merge_golden_case(spark):
    schema = "k int, v string, dwh_load_date timestamp_ntz, dwh_source string, dwh_hash_key string"
    old = dt.datetime(2025, 1, 1)
    target = spark.createDataFrame(
        [(1, "a", old, "t", "a"), (2, "b", old, "t", "b"), (3, "c", old, "t", "c"), (5, "e0", old, "t", None)], schema)
    source = spark.createDataFrame(
        [(1, "a", T, "s", "a"), (2, "x", T, "s", "x"), (4, "d", T, "s", "d"), (5, "e", T, "s", "e")], schema)
    merged = {r["k"]: tuple(r) for r in scd1_merge(target, source, ["k"], T).collect()}
    assert merged[1] == (1, "a", old, "t", "a")
    assert merged[2] == (2, "x", T, "t", "x")
    assert merged[3] == (3, "c", old, "t", "c")
    assert merged[4] == (4, "d", T, "s", "d")
    assert merged[5] == (5, "e0", old, "t", None)
    counts = merge_counts(target, source, ["k"]).first().asDict()
    assert counts == {"inserted": 1, "updated": 1, "unchanged": 2, "untouched": 1}
    again = scd1_merge(scd1_merge(target, source, ["k"], T), source, ["k"], T)
    assert sorted(tuple(r) for r in again.collect()) == sorted(merged.values())
    with pytest.raises(DuplicateSourceKeys):
        reject_duplicate_keys(source.unionByName(source), ["k"])


def test_delete_where_keeps_null_predicate_rows(spark):
    df = spark.createDataFrame([(None, "PO25"), (None, None), (1, "PO25")], "id int, key string")
    kept, counter = delete_where(df, F.col("id").isNull() & (F.col("key") == "PO25"))
    assert Counter(tuple(r) for r in kept.collect()) == Counter([(None, None), (1, "PO25")])
    assert df.agg(counter).first()[0] == 1


def test_orphans_and_not_in(spark):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (None,)], "k int")
    assert sorted(r[0] or 0 for r in orphans(child, parent, F.col("k"), F.col("k")).collect()) == [0, 2]
    assert not_in_parent(child, parent, F.col("k"), F.col("k")).count() == 0
    no_null_parent = spark.createDataFrame([(1,)], "k int")
    assert [r[0] for r in not_in_parent(child, no_null_parent, F.col("k"), F.col("k")).collect()] == [2]
    empty_parent = spark.createDataFrame([], "k int")
    assert not_in_parent(child, empty_parent, F.col("k"), F.col("k")).count() == 3


def test_contract_violations(spark):
    df = spark.createDataFrame([(1, "x"), (1, None), (None, "y" * 11)], "id int, cat string")
    contract = TableContract("t", key=["id"], not_null=["cat"], max_length={"cat": 10})
    got = sorted(tuple(r) for r in violations(df, contract).collect())
    assert got == [("t", "max_length", "cat", 1), ("t", "not_null", "cat", 1), ("t", "primary_key", "id", 3)]
    with pytest.raises(ContractViolation):
        enforce(df, contract)
    enforce(df.filter("id = 1 AND cat = 'x'"), contract)


def test_contract_counts_all_rows_in_one_pass(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", None), (1, "b", None), (None, "c", "long"), (None, "c", None), (2, None, "long")], "id int, part string, name string")
    both = TableContract("t", key=["id", "part"], not_null=["name", "id"], max_length={"name": 3, "part": 3})
    assert violations(rows, both)._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") == 1
    assert [tuple(r) for r in violations(rows, both).collect()] == [
        ("t", "not_null", "name", 3), ("t", "not_null", "id", 2), ("t", "max_length", "name", 2), ("t", "primary_key", "id,part", 5),
    ]
    assert [tuple(r) for r in violations(rows, TableContract("t", not_null=["name"])).collect()] == [("t", "not_null", "name", 3)]
    assert violations(rows.limit(0), both).count() == 0


def test_end_dates_of_hot_and_missing_keys(spark):
    from strata.operators import effective_end_dates

    # a third of the versions share one key, and NULL keys form one group
    rows = [("HOT", dt.date(2020, 1, 1) + dt.timedelta(days=i), i) for i in range(60)]
    rows += [(f"P{i % 20}", dt.date(2021, 1, 1) + dt.timedelta(days=i // 20), 100 + i) for i in range(100)]
    rows += [(None, dt.date(2022, 1, 1) + dt.timedelta(days=i % 3), 500 + i) for i in range(20)]
    rows += [("SAME", dt.date(2023, 1, 1), 900), ("SAME", dt.date(2023, 1, 1), 901), ("NOSTART", None, 950)]
    df = spark.createDataFrame(rows, "k string, s date, id int")
    found = effective_end_dates(df, "k", "s", "id", "e").collect()
    ends = {r["id"]: r["e"] for r in found}
    assert len(found) == len(rows)
    for key in {r[0] for r in rows}:
        versions = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] or dt.date.min, r[2]))
        for this, following in zip(versions, versions[1:] + [None]):
            assert ends[this[2]] == (following and following[1] - dt.timedelta(days=1))
    assert ends[900] == dt.date(2022, 12, 31) and ends[901] is None and ends[59] is None
