"""Lasting surrogate keys against SQL, and what later snapshots may change."""

import pytest
from pyspark.sql import functions as F

from strata.plans import durable
from strata.plans.tables import GOLD_TABLES
from strata.settings import read_source
from strata.sources.store import Warehouse
from tests.oracle import duck


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_keys_equal_sql(spark, data_dir, size):
    source = f"{data_dir}/{size}"
    found = sorted(map(tuple, durable.durable_gold_keys(spark, source).collect()))
    assert found == sorted(duck(source).sql(durable.DURABLE_GOLD_KEYS_SQL).fetchall())


def test_later_snapshots_change_no_key(spark, data_dir, tmp_path):
    snapshots = {name: read_source(spark, f"{data_dir}/sf0.001", f"{name}_snapshots") for name in GOLD_TABLES}
    times = sorted(row[0] for row in snapshots["fact_sales"].select("published_at").distinct().collect())
    wh = Warehouse(spark, str(tmp_path / "wh"))
    keys = {}
    for time in times:
        taken = {name: rows.where(F.col("published_at") == F.lit(time)) for name, rows in snapshots.items()}
        for _ in range(2):  # a snapshot may be handled again
            now = {(r["table_name"], r["business_key"]): r["durable_key"] for r in durable.extend_durable_keys(wh, taken).collect()}
            assert keys.items() <= now.items() and len(set(zip((t for t, _ in now), now.values()))) == len(now)
            keys = now
    once = durable.durable_gold_keys(spark, f"{data_dir}/sf0.001")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, wh.read("gold", durable.KEYS_TABLE).collect()))

    facts = wh.read_appended("gold", durable.FACT_TABLE)
    assert facts.count() == snapshots["fact_sales"].count()
    number = {(r["published_at"], r["product_key"]): r["product_number"] for r in snapshots["dim_products"].collect()}
    ids = {(r["published_at"], r["customer_key"]): r["customer_id"] for r in snapshots["dim_customers"].collect()}
    expected = {
        (r["published_at"], r["sales_key"]): (
            keys.get(("dim_products", number.get((r["published_at"], r["product_key"])))),
            keys.get(("dim_customers", str(ids.get((r["published_at"], r["customer_key"]))))),
        )
        for r in snapshots["fact_sales"].collect()
    }
    assert {(r["published_at"], r["sales_key"]): (r["product_key"], r["customer_key"]) for r in facts.collect()} == expected
