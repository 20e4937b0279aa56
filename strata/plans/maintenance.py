"""Maintenance jobs on published tables: the incremental customer merge and row deletion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators import delete_where, merge_counts, reject_duplicate_keys, scd1_merge
from strata.plans.silver import SILVER_CUSTOMERS_SQL, build_silver_customers, publish_checked
from strata.settings import RUN_TIME, read_source
from strata.sources.store import Warehouse

NEXT_RUN_TIME = RUN_TIME + dt.timedelta(days=1)


def merge_customers_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build silver customers, then merge the next day's extract into them as a new snapshot.

    The current snapshot stays readable until the merged one is completely written and keeps its
    contract.  How many ids were inserted, updated and left alone goes to the table ``silver.merge_log``.
    """
    wh = Warehouse(spark)
    target = build_silver_customers(read_source(spark, source_dir, "crm_cust_info"), RUN_TIME)
    _, current, _, _ = publish_checked(wh, "silver", "crm_cust_info", target)
    source = spark.read.parquet(
        wh.stage("silver", "crm_cust_info_next", build_silver_customers(read_source(spark, source_dir, "crm_cust_info_next"), NEXT_RUN_TIME))
    )
    reject_duplicate_keys(source, ["cst_id"])
    wh.append("silver", "merge_log", merge_counts(current, source, ["cst_id"]).withColumn("merged_at", F.current_timestamp()))
    return publish_checked(wh, "silver", "crm_cust_info", scd1_merge(current, source, ["cst_id"], NEXT_RUN_TIME))[1]


def merge_customer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many ids the incremental customer merge inserts, updates, leaves unchanged and untouched."""
    target = build_silver_customers(read_source(spark, source_dir, "crm_cust_info"), RUN_TIME)
    source = build_silver_customers(read_source(spark, source_dir, "crm_cust_info_next"), NEXT_RUN_TIME)
    return merge_counts(target, source, ["cst_id"])


def delete_rows(wh: Warehouse, layer: str, name: str, table: DataFrame, predicate) -> tuple[DataFrame, int]:
    """Publish ``table`` without the rows matching ``predicate``; returns survivors and count.

    The deleted rows are counted while the survivors are written, in the same pass.
    """
    _, counter = delete_where(table, predicate)
    obs = Observation("deleted")
    survivors, _ = delete_where(table.observe(obs, counter), predicate)
    path = wh.publish(layer, name, survivors)
    return wh.spark.read.parquet(path), int(obs.get["deleted_rows"])


def delete_customers_without_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the raw customer extract in bronze, delete the rows without a customer id, report how many went."""
    wh = Warehouse(spark)
    landed = spark.read.parquet(wh.publish("bronze", "crm_cust_info", read_source(spark, source_dir, "crm_cust_info")))
    remaining, deleted = delete_rows(wh, "bronze", "crm_cust_info", landed, F.col("cst_id").isNull())
    return remaining.withColumn("deleted_rows", F.lit(deleted).cast("long"))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what the merge and the deletion return, over the raw tables registered under
# their names.  The next extract is cleaned by the same rules as the current one.

_MERGE_INPUTS = f"""
t AS ({SILVER_CUSTOMERS_SQL}),
s AS (WITH crm_cust_info AS (SELECT * FROM crm_cust_info_next) {SILVER_CUSTOMERS_SQL})
"""

MERGE_CUSTOMER_COUNTS_SQL = f"""
WITH {_MERGE_INPUTS}
SELECT CAST(count(*) FILTER (WHERE t.cst_id IS NULL) AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE t.cst_id IS NOT NULL AND s.cst_id IS NOT NULL
                             AND coalesce(t.dwh_hash_key <> s.dwh_hash_key, false)) AS BIGINT) AS updated,
       CAST(count(*) FILTER (WHERE t.cst_id IS NOT NULL AND s.cst_id IS NOT NULL
                             AND NOT coalesce(t.dwh_hash_key <> s.dwh_hash_key, false)) AS BIGINT) AS unchanged,
       CAST(count(*) FILTER (WHERE s.cst_id IS NULL) AS BIGINT) AS untouched
FROM t FULL OUTER JOIN s ON t.cst_id = s.cst_id
"""

MERGE_CUSTOMERS_INCREMENTAL_SQL = f"""
WITH {_MERGE_INPUTS},
m AS (SELECT t.*, s.cst_key AS s_key, s.cst_firstname AS s_first, s.cst_lastname AS s_last,
             s.cst_material_status AS s_status, s.cst_gndr AS s_gndr, s.cst_create_date AS s_date,
             s.dwh_hash_key AS s_hash, coalesce(t.dwh_hash_key <> s.dwh_hash_key, false) AS upd
      FROM t LEFT JOIN s ON t.cst_id = s.cst_id)
SELECT cst_id,
       CASE WHEN upd THEN s_key ELSE cst_key END AS cst_key,
       CASE WHEN upd THEN s_first ELSE cst_firstname END AS cst_firstname,
       CASE WHEN upd THEN s_last ELSE cst_lastname END AS cst_lastname,
       CASE WHEN upd THEN s_status ELSE cst_material_status END AS cst_material_status,
       CASE WHEN upd THEN s_gndr ELSE cst_gndr END AS cst_gndr,
       CASE WHEN upd THEN s_date ELSE cst_create_date END AS cst_create_date,
       CASE WHEN upd THEN TIMESTAMP '2026-01-02 00:00:00' ELSE dwh_load_date END AS dwh_load_date,
       dwh_source,
       CASE WHEN upd THEN s_hash ELSE dwh_hash_key END AS dwh_hash_key
FROM m
UNION ALL
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gndr, cst_create_date,
       TIMESTAMP '2026-01-02 00:00:00', dwh_source, dwh_hash_key
FROM s WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.cst_id = s.cst_id)
"""

DELETE_CUSTOMERS_WITHOUT_ID_SQL = """
SELECT *, (SELECT CAST(count(*) AS BIGINT) FROM crm_cust_info WHERE cst_id IS NULL) AS deleted_rows
FROM crm_cust_info WHERE cst_id IS NOT NULL
"""
