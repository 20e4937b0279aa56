"""The snapshot table store: publishing, reading back, and failed writes leaving old data readable."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from strata.sources.store import Warehouse


def test_publish_read_and_failed_write(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert wh.snapshot_path("bronze", "t") is None
    first = wh.publish("bronze", "t", spark.range(5).toDF("x"))
    assert wh.read("bronze", "t").count() == 5
    assert spark.table("bronze.t").count() == 5
    # the write fails in the middle of the job: a made-up error raised while rows are produced
    failing = spark.range(10).toDF("x").withColumn(
        "x", F.when(F.col("x") < 7, F.col("x")).otherwise(F.raise_error(F.lit("simulated failure")))
    )
    with pytest.raises(Exception):
        wh.publish("bronze", "t", failing)
    assert wh.snapshot_path("bronze", "t") == first
    assert sorted(r[0] for r in wh.read("bronze", "t").collect()) == [0, 1, 2, 3, 4]
    second = wh.publish("bronze", "t", spark.range(3).toDF("x"))
    assert Warehouse(spark, str(tmp_path / "wh")).snapshot_path("bronze", "t") == second
    assert spark.read.parquet(first).count() == 5


def test_many_jobs_publish_one_table(spark, tmp_path):
    stores = [Warehouse(spark, str(tmp_path / "wh")) for _ in range(8)]
    with ThreadPoolExecutor(8) as pool:
        paths = list(pool.map(lambda wh: wh.publish("bronze", "busy", spark.range(3)), stores))
    assert len(set(paths)) == 8
    assert {wh.snapshot_path("bronze", "busy") for wh in stores} < set(paths)
    newest = stores[0].publish("bronze", "busy", spark.range(4))
    assert all(wh.snapshot_path("bronze", "busy") == newest for wh in stores)


def test_changes_lie_on_a_snapshot_until_it_is_compacted(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    schema = "id long, name string"
    wh.publish("silver", "merged", spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], schema))
    steps = [[(2, "B"), (3, "d")], [(3, "D"), (None, "C")], [(4, "e")]]
    expected = [{1: "a", 2: "B", 3: "d", None: "c"}, {1: "a", 2: "B", 3: "D", None: "C"}, {1: "a", 2: "B", 3: "D", None: "C", 4: "e"}]
    first = wh.snapshot_path("silver", "merged")
    earlier = None
    for number, (rows, state) in enumerate(zip(steps, expected, strict=True)):
        folder = str(tmp_path / f"changes-{number}")
        spark.createDataFrame(rows, schema).write.parquet(folder)
        wh.commit_changes("silver", "merged", folder, ["id"], most=3)
        for table in (wh.read("silver", "merged"), spark.table("silver.merged")):
            assert table.columns == ["id", "name"] and table.count() == len(state)
            assert dict(map(tuple, table.collect())) == state
        earlier = earlier or wh.read("silver", "merged")
        assert (wh.snapshot_path("silver", "merged") == first) == (number < 2)
    assert dict(map(tuple, earlier.collect())) == expected[0]
