"""Surrogate keys that outlast refreshes.

Every refresh numbers the gold tables anew, so a saved report or an exported fact soon points at the wrong
row.  This job keeps a table of lasting keys: a customer or product gets the next free number when a snapshot
first holds it and keeps it for good, also if it goes and comes back.  The sales fact of each snapshot is written
once with these keys; since they never change, it stays valid.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import dense_key, lookup_key, union_all
from strata.plans.tables import GOLD_TABLES
from strata.settings import read_source, warehouse_dir
from strata.sources.store import Warehouse

KEYS_TABLE, FACT_TABLE = "durable_keys", "durable_fact_sales"


class Dimension(NamedTuple):
    """The business key, the key that a refresh hands out, and the column that orders new business keys."""

    business: str
    surrogate: str
    place: str


DIMENSIONS = {
    "dim_customers": Dimension("customer_id", "customer_key", "customer_id"),
    "dim_products": Dimension("product_number", "product_key", "start_date"),
}


def published_keys(snapshots: DataFrame, dimension: Dimension) -> DataFrame:
    """Each business key with the first and last snapshot that hold it, and its smallest ``place`` in the first."""
    first = F.min(F.struct("published_at", F.col(dimension.place).alias("place")))
    rows = snapshots.where(F.col(dimension.business).isNotNull()).groupBy(F.col(dimension.business).cast("string").alias("business_key"))
    found = rows.agg(first.alias("first"), F.max("published_at").alias("last_published"))
    return found.select("business_key", F.col("first.published_at").alias("first_published"), "first.place", "last_published")


def extended_keys(known: DataFrame, published: DataFrame) -> DataFrame:
    """The ``known`` keys, and new ones numbered after them by first snapshot, place and business key.

    ``published`` is read several times.
    """
    highest = known.agg(F.max("durable_key")).first()[0] or 0
    new = dense_key(published.join(known, "business_key", "left_anti"), ["first_published", "place", "business_key"], "durable_key")
    again = published.select("business_key", F.col("first_published").alias("_first"), F.col("last_published").alias("_last"))
    kept = known.join(again, "business_key", "left").select(
        "business_key",
        "durable_key",
        F.least("first_published", "_first").alias("first_published"),
        F.greatest("last_published", "_last").alias("last_published"),
    )
    return kept.unionByName(new.withColumn("durable_key", F.col("durable_key") + highest).drop("place"))


def durable_facts(snapshots: Mapping[str, DataFrame], keys: DataFrame) -> DataFrame:
    """The sales facts with lasting customer and product keys; a line without a match keeps NULL."""
    facts = snapshots["fact_sales"]
    for table, (business, surrogate, _) in DIMENSIONS.items():
        lasting = keys.where(F.col("table_name") == table).select("business_key", "durable_key")
        rows = snapshots[table].select("published_at", surrogate, F.col(business).cast("string").alias("business_key"))
        row_of = F.when(F.col(surrogate).isNotNull(), F.struct("published_at", surrogate))
        found = lookup_key(facts, rows.join(lasting, "business_key"), row_of, row_of, "durable_key")
        facts = found.drop(surrogate).withColumnRenamed("durable_key", surrogate)
    return facts.select(*snapshots["fact_sales"].columns)


def extend_durable_keys(wh: Warehouse, snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Give lasting keys to what is new in ``snapshots`` and write the sales facts not written before.

    ``snapshots`` holds the three gold tables with ``published_at``, with or without the snapshots of earlier calls.
    """
    known = wh.read("gold", KEYS_TABLE) if wh.exists("gold", KEYS_TABLE) else wh.spark.createDataFrame(
        [], "table_name string, business_key string, durable_key long, first_published timestamp_ntz, last_published timestamp_ntz"
    )
    tables = []
    for table, dimension in DIMENSIONS.items():
        published = wh.spark.read.parquet(wh.stage("gold", f"{KEYS_TABLE}_{table}", published_keys(snapshots[table], dimension)))
        before = known.where(F.col("table_name") == table).drop("table_name")
        tables.append(extended_keys(before, published).withColumn("table_name", F.lit(table)).select(*known.columns))
    wh.publish("gold", KEYS_TABLE, union_all(tables))
    keys = wh.read("gold", KEYS_TABLE)
    facts = durable_facts(snapshots, keys)
    if wh.has_appended("gold", FACT_TABLE):
        written = wh.read_appended("gold", FACT_TABLE).select("published_at").distinct()
        facts = facts.join(written, "published_at", "left_anti").select(*facts.columns)
    wh.append("gold", FACT_TABLE, facts)
    return keys


def durable_gold_keys(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Lasting keys for all customers and products in the gold snapshots, kept as ``<table>_snapshots``.

    Called again under its ``run_id``, the job extends the keys that it gave before.
    """
    wh = Warehouse(spark, f"{warehouse_dir(spark)}/durable-{run_id or uuid.uuid4().hex}")
    return extend_durable_keys(wh, {name: read_source(spark, source_dir, f"{name}_snapshots") for name in GOLD_TABLES})


DURABLE_GOLD_KEYS_SQL = """
WITH held AS (
    SELECT 'dim_customers' AS table_name, CAST(customer_id AS VARCHAR) AS business_key, published_at, customer_id AS id, DATE '2000-01-01' AS day
    FROM dim_customers_snapshots WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'dim_products', product_number, published_at, 0, start_date FROM dim_products_snapshots WHERE product_number IS NOT NULL),
span AS (
    SELECT table_name, business_key, min(published_at) AS first_published, max(published_at) AS last_published FROM held GROUP BY ALL),
placed AS (
    SELECT span.*, min(id) AS id, CASE WHEN count(*) = count(day) THEN min(day) END AS day
    FROM span JOIN held USING (table_name, business_key) WHERE published_at = first_published GROUP BY ALL)
SELECT table_name, business_key,
       row_number() OVER (PARTITION BY table_name ORDER BY first_published, id, day NULLS FIRST, business_key) AS durable_key,
       first_published, last_published
FROM placed
"""
