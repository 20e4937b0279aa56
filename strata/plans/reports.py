"""Business reports over the gold star schema and raw-extract profiles.

All are aggregates with map-side partial aggregation; top-k reports use a bounded per-task top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import row_counts, sample_per_key, top_k
from strata.plans.gold import DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, FACT_SALES_SQL, dim_customer_rows, product_categories, sales_lines, star_rows
from strata.plans.silver import build_silver, read_raw
from strata.settings import RUN_TIME, read_source

# The key column profiled in each raw table.
PROFILE_KEYS = {
    "crm_cust_info": "cst_id",
    "crm_prd_info": "prd_id",
    "crm_sales_details": "sls_ord_num",
    "erp_cust_az12": "cid",
    "erp_loc_a101": "cid",
    "erp_px_cat_g1v2": "id",
}

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01


def sales_by_category_year(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, units and amount per category and order year.

    ``products`` has one row per ``product_ref``.  Lines are summed per product first, so the best seller's
    lines are combined before the join.
    """
    year = F.year("order_date").alias("order_year")
    sums = lines.groupBy("product_ref", year).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.sum(F.col("sales_amount").cast("long")).alias("sales_amount"),
    )
    return sums.join(products, "product_ref", "left").groupBy("category", "order_year").agg(
        *[F.sum(c).alias(c) for c in ("lines", "quantity", "sales_amount")]
    )


def top_customers_by_revenue(lines: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest total sales; ties go to the smaller customer id.

    Lines are aggregated per customer before the join with the dimension, so a wholesale customer's
    lines are combined map-side.
    """
    per_customer = lines.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.col("sales_amount").cast("long")), F.lit(0).cast("long")).alias("total_sales"),
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )
    named = per_customer.join(customers.select("customer_id", "full_name", "country"), "customer_id")
    order = [F.col("total_sales").desc(), F.col("customer_id").asc()]
    ranked = top_k(named, order, k).withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank_no").cast("int"), "customer_id", "full_name", "country", "total_sales", "orders", "lines"
    )


def monthly_sales_by_country(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly amount, lines and buying customers per customer country.

    Lines are summed per customer and month first; after the join each such sum is one buying customer,
    and customers that the dimension doesn't know count in no country and as nobody.
    """
    month = F.trunc("order_date", "month").alias("month")
    sums = lines.groupBy("customer_id", month).agg(
        F.sum(F.col("sales_amount").cast("long")).alias("sales_amount"), F.count(F.lit(1)).alias("lines")
    )
    known = customers.select("customer_id", "country", F.lit(1).alias("buyer"))
    return sums.join(known, "customer_id", "left").groupBy("country", "month").agg(
        F.sum("sales_amount").alias("sales_amount"), F.sum("lines").alias("lines"), F.count("buyer").alias("customers")
    )


def customer_order_span(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """First and last order date and order and line counts of each customer with sales."""
    per_customer = lines.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_customer.join(customers, "customer_id", "left_semi")


def layer_counts(silver: dict[str, DataFrame], gold: dict[str, DataFrame]) -> DataFrame:
    return row_counts(
        {
            "dim_customers_rows": gold["dim_customers"],
            "dim_products_rows": gold["dim_products"],
            "fact_sales_rows": gold["fact_sales"],
            "silver_sales_rows": silver["crm_sales_details"],
        }
    )


def key_profile(raw: dict[str, DataFrame], keys: dict[str, str] = PROFILE_KEYS, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Rows, NULL keys and a sketch estimate of distinct keys per raw table, one scan per table.

    The HyperLogLog++ sketch merges map-side, so the estimate costs no shuffle of the keys.
    """
    out = None
    for table, col in keys.items():
        part = raw[table].agg(
            F.lit(table).alias("table_name"),
            F.lit(col).alias("column_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(col).isNull()).alias("null_count"),
            F.approx_count_distinct(col, rsd).cast("double").alias("distinct_estimate"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def birth_date_profile(raw: DataFrame, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    day = F.lit(as_of.date())
    return raw.agg(
        F.min("bdate").alias("min_bdate"),
        F.max("bdate").alias("max_bdate"),
        F.max(F.when(F.col("bdate") <= day, F.col("bdate"))).alias("max_past_bdate"),
        F.count_if(F.col("bdate").isNull()).alias("missing_bdate"),
    )


def duplicate_id_samples(raw: DataFrame) -> DataFrame:
    """Per repeated customer id: its row count and one example row (all fields from the same row).

    The example is the smallest row struct, which partial aggregation keeps map-side.
    """
    rows = raw.filter(F.col("cst_id").isNotNull())
    return sample_per_key(rows, ["cst_id"], ["cst_key", "cst_firstname", "cst_create_date"]).select(
        F.col("cst_id").cast("long"), "row_count", "cst_key", "cst_firstname", "cst_create_date"
    )


def hot_keys(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product keys and ``k`` customer ids holding the most sales lines, with their share.

    Shows before a load whether one key is large enough to need skew handling.  Lines are counted
    per key with map-side partial aggregation; only the top ``k`` per key type reach the result,
    and the line total reaches the Spark driver as a single number.
    """
    total = max(sales.count(), 1)
    parts = []
    for key_type, col in (("product", "sls_prd_key"), ("customer", "sls_cust_id")):
        per_key = sales.groupBy(F.col(col).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("lines"))
        top = top_k(per_key, [F.col("lines").desc(), F.col("key_value").asc_nulls_first()], k)
        ranked = top.withColumn(
            "rank_no", F.row_number().over(Window.orderBy(F.col("lines").desc(), F.col("key_value").asc_nulls_first()))
        )
        parts.append(ranked.select(F.lit(key_type).alias("key_type"), F.col("rank_no").cast("int"), "key_value", "lines"))
    top_all = parts[0].unionByName(parts[1])
    return top_all.select("key_type", "rank_no", "key_value", "lines", F.round(F.col("lines") / F.lit(total), 6).alias("share"))


# ---------------------------------------------------------------- jobs over raw extracts


def sales_by_category_year_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines, units and amount per product category and order year."""
    silver = build_silver(read_raw(spark, source_dir))
    return sales_by_category_year(sales_lines(silver), product_categories(silver))


def top_customers_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest total sales amount."""
    silver = build_silver(read_raw(spark, source_dir))
    customers = dim_customer_rows(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    return top_customers_by_revenue(sales_lines(silver), customers)


def monthly_sales_by_country_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales amount, lines and buying customers per customer country."""
    silver = build_silver(read_raw(spark, source_dir))
    customers = dim_customer_rows(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    return monthly_sales_by_country(sales_lines(silver), customers)


def customer_order_span_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order date and order and line counts per customer with sales."""
    silver = build_silver(read_raw(spark, source_dir))
    return customer_order_span(sales_lines(silver), silver["crm_cust_info"].select(F.col("cst_id").alias("customer_id")))


def reconcile_layer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the gold tables beside the silver sales count.

    Numbering adds or drops no row, so the counts are taken from the star before numbering.
    """
    silver = build_silver(read_raw(spark, source_dir))
    return layer_counts(silver, star_rows(silver))


def hot_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five product keys and customer ids with the most raw sales lines, with their share."""
    return hot_keys(read_source(spark, source_dir, "crm_sales_details"))


def approx_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULL keys and estimated distinct keys of every raw table."""
    return key_profile(read_raw(spark, source_dir))


def birth_date_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest, latest and latest plausible raw birth date, and how many are missing."""
    return birth_date_profile(read_source(spark, source_dir, "erp_cust_az12"))


def duplicate_key_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer ids on several rows, with their row count and one example row."""
    return duplicate_id_samples(read_source(spark, source_dir, "crm_cust_info"))




# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what each report returns, over the raw tables registered under their names.

SALES_BY_CATEGORY_YEAR_SQL = f"""
WITH f AS ({FACT_SALES_SQL}), dp AS ({DIM_PRODUCTS_SQL})
SELECT dp.category, CAST(year(f.order_date) AS INTEGER) AS order_year, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount
FROM f LEFT JOIN dp ON f.product_key = dp.product_key
GROUP BY dp.category, year(f.order_date)
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH f AS ({FACT_SALES_SQL}), dc AS ({DIM_CUSTOMERS_SQL}),
per AS (
    SELECT customer_key, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS total_sales,
           CAST(count(DISTINCT order_number) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines
    FROM f WHERE customer_key IS NOT NULL GROUP BY customer_key)
SELECT CAST(row_number() OVER (ORDER BY per.total_sales DESC, dc.customer_id ASC) AS INTEGER) AS rank_no,
       dc.customer_id, dc.full_name, dc.country, per.total_sales, per.orders, per.lines
FROM per JOIN dc ON per.customer_key = dc.customer_key
ORDER BY rank_no LIMIT 10
"""

MONTHLY_SALES_BY_COUNTRY_SQL = f"""
WITH f AS ({FACT_SALES_SQL}), dc AS ({DIM_CUSTOMERS_SQL})
SELECT dc.country, CAST(date_trunc('month', f.order_date) AS DATE) AS month,
       CAST(sum(f.sales_amount) AS BIGINT) AS sales_amount, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT f.customer_key) AS BIGINT) AS customers
FROM f LEFT JOIN dc ON f.customer_key = dc.customer_key
GROUP BY dc.country, date_trunc('month', f.order_date)
"""

CUSTOMER_ORDER_SPAN_SQL = f"""
WITH f AS ({FACT_SALES_SQL}), dc AS ({DIM_CUSTOMERS_SQL})
SELECT dc.customer_id, min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
       CAST(count(DISTINCT f.order_number) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines
FROM f JOIN dc ON f.customer_key = dc.customer_key
GROUP BY dc.customer_id
"""

RECONCILE_LAYER_COUNTS_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM ({DIM_CUSTOMERS_SQL}) a) AS dim_customers_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM ({DIM_PRODUCTS_SQL}) b) AS dim_products_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM crm_sales_details) AS fact_sales_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM crm_sales_details) AS silver_sales_rows
"""

BIRTH_DATE_EXTREMES_SQL = """
SELECT min(bdate) AS min_bdate, max(bdate) AS max_bdate,
       max(bdate) FILTER (WHERE bdate <= DATE '2026-01-01') AS max_past_bdate,
       CAST(count(*) FILTER (WHERE bdate IS NULL) AS BIGINT) AS missing_bdate
FROM erp_cust_az12
"""

DUPLICATE_KEY_SAMPLES_SQL = """
WITH r AS (
    SELECT cst_id, cst_key, cst_firstname, cst_create_date,
           count(*) OVER (PARTITION BY cst_id) AS row_count,
           row_number() OVER (PARTITION BY cst_id ORDER BY cst_key NULLS FIRST, cst_firstname NULLS FIRST,
                                                            cst_create_date NULLS FIRST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL)
SELECT cst_id, CAST(row_count AS BIGINT) AS row_count, cst_key, cst_firstname, cst_create_date
FROM r WHERE rn = 1 AND row_count > 1
"""

HOT_KEY_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS total FROM crm_sales_details),
p AS (SELECT 'product' AS key_type, sls_prd_key AS key_value, count(*) AS lines FROM crm_sales_details GROUP BY sls_prd_key),
c AS (SELECT 'customer' AS key_type, CAST(sls_cust_id AS VARCHAR) AS key_value, count(*) AS lines
      FROM crm_sales_details GROUP BY sls_cust_id),
r AS (SELECT *, row_number() OVER (PARTITION BY key_type ORDER BY lines DESC, key_value NULLS FIRST) AS rank_no
      FROM (SELECT * FROM p UNION ALL SELECT * FROM c) u)
SELECT key_type, CAST(rank_no AS INTEGER) AS rank_no, key_value, CAST(lines AS BIGINT) AS lines,
       round(lines / t.total, 6) AS share
FROM r, t WHERE rank_no <= 5
"""
