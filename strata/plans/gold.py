"""Gold layer: the customer and product dimensions and the sales fact of the star schema.

Surrogate keys are dense 1..N numbers in a stated order, built by ``dense_key`` so that numbering
the fact table never funnels its rows through one task.  Lookups compare string keys ignoring case
and trailing spaces, and every lookup side is unique per key, so no fact row is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import full_name, key_norm, prefer_source, trim_spaces
from strata.operators import current_versions, dense_key, effective_end_dates, enrich, lookup_key, unique_lookup
from strata.plans.silver import (
    BuiltOnUse,
    SILVER_CATEGORIES_SQL,
    SILVER_CUSTOMERS_SQL,
    SILVER_DEMOGRAPHICS_SQL,
    SILVER_LOCATIONS_SQL,
    SILVER_PRODUCTS_SQL,
    build_silver,
    load_silver_tables,
    read_raw,
)
from strata.plans.tables import BRONZE_ORDER
from strata.sources.store import Warehouse

_K = "_strata_join_key"

# The silver columns that the customer dimension is made of.
CUSTOMER_COLUMNS = [
    "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr", "cst_create_date",
]
DIM_CUSTOMERS_COLUMNS = [
    "customer_key", "customer_id", "customer_number", "first_name", "last_name", "full_name", "country",
    "marital_status", "gender", "birth_date", "create_date",
]
DIM_PRODUCTS_COLUMNS = [
    "product_key", "product_id", "product_number", "product_name", "category_id", "category", "subcategory",
    "maintenance", "cost", "product_line", "start_date",
]
FACT_SALES_COLUMNS = [
    "sales_key", "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
    "sales_amount", "quantity", "price",
]


def dim_customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame, *more: str) -> DataFrame:
    """The customer dimension without its surrogate key: one row per silver customer.

    Silver demographics and locations already hold one row per normalised id, so the two left joins
    keep exactly one row per customer.  ``more`` names further columns of ``customers`` to return.
    """
    demo = demographics.select(key_norm("cid").alias("_dk"), F.col("bdate").alias("_bdate"), F.col("gen").alias("_gen"))
    loc = locations.select(key_norm("cid").alias("_lk"), F.col("cntry").alias("_cntry"))
    c = customers.withColumn(_K, key_norm("cst_key"))
    return (
        c.join(demo, c[_K] == demo["_dk"], "left")
        .join(loc, c[_K] == loc["_lk"], "left")
        .select(
            F.col("cst_id").alias("customer_id"),
            F.col("cst_key").alias("customer_number"),
            trim_spaces("cst_firstname").alias("first_name"),
            trim_spaces("cst_lastname").alias("last_name"),
            full_name("cst_firstname", "cst_lastname").alias("full_name"),
            F.col("_cntry").alias("country"),
            F.col("cst_material_status").alias("marital_status"),
            prefer_source("cst_gndr", "_gen").alias("gender"),
            F.col("_bdate").alias("birth_date"),
            F.col("cst_create_date").alias("create_date"),
            *more,
        )
    )


def build_dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension; ``customer_key`` numbers customers by id.

    Numbering comes before the joins, so its passes read nothing but customers.
    """
    numbered = dense_key(customers.select(*CUSTOMER_COLUMNS), ["cst_id"], "customer_key")
    return dim_customer_rows(numbered, demographics, locations, "customer_key").select(*DIM_CUSTOMERS_COLUMNS)


# Order of the product surrogate key: start date (NULL first), product number, version id.
PRODUCT_KEY_ORDER = ["start_date", "product_number", "product_id"]


def dim_product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension without its surrogate key: current versions (open end date) with their
    category names and maintenance flag."""
    current = current_versions(products, "prd_end_dt")
    joined = enrich(current, categories, key_norm("cat_id"), key_norm("id"), ["cat", "subcat", "maintenance"], ["id"])
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension; ``product_key`` numbers versions by start date, product number and id."""
    rows = dim_product_rows(products, categories)
    keyed = dense_key(rows, PRODUCT_KEY_ORDER, "product_key")
    return keyed.select(*DIM_PRODUCTS_COLUMNS)


def _fact_columns() -> list:
    return [
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    ]


def fact_lines(sales: DataFrame, where: Column | None = None) -> DataFrame:
    """The cleaned sales lines with gold names and their ``sales_key``, numbered by order number and order date.

    Numbering comes before the lookups, so its passes read nothing but sales lines.  ``where`` returns only some lines.
    """
    lines = sales.select(*_fact_columns(), "sls_prd_key", "sls_cust_id")
    return dense_key(lines, ["order_number", "order_date"], "sales_key", where=where)


def build_fact_sales(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """One row per silver sales line with product and customer surrogate keys and a dense ``sales_key``.

    The product is the current version whatever the order date.  A line without a match keeps a
    NULL key.  The lines of a best-selling product or a wholesale customer never meet in one task, however
    large the dimensions are.
    """
    lines = lookup_key(fact_lines(sales), dim_products, key_norm("sls_prd_key"), key_norm("product_number"), "product_key")
    lines = lookup_key(lines, dim_customers, F.col("sls_cust_id"), F.col("customer_id"), "customer_key")
    return lines.select(*FACT_SALES_COLUMNS)


PRODUCT_HISTORY_COLUMNS = [
    "version_key", "product_id", "product_number", "product_name", "category_id", "category", "subcategory",
    "cost", "product_line", "valid_from", "valid_to", "is_current",
]


def build_product_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product version with its validity range, category names and a dense ``version_key``.

    The key numbers versions by product number, then start date (NULL first), then version id, so
    one product's versions carry consecutive keys.  ``valid_to`` is the derived end date; an open
    version is the current one.
    """
    rows = enrich(products, categories, key_norm("cat_id"), key_norm("id"), ["cat", "subcat"], ["id"]).select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("valid_from"),
        F.col("prd_end_dt").alias("valid_to"),
        F.col("prd_end_dt").isNull().alias("is_current"),
    )
    return dense_key(rows, ["product_number", "valid_from", "product_id"], "version_key").select(*PRODUCT_HISTORY_COLUMNS)


def star_rows(silver: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The star schema without surrogate keys, for checks that only count rows.

    Looking up keys neither adds nor drops a sales line, so the fact is not joined to anything.
    """
    return {
        "dim_customers": dim_customer_rows(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]),
        "dim_products": dim_product_rows(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
        "fact_sales": sales_lines(silver),
    }


def sales_lines(silver: Mapping[str, DataFrame]) -> DataFrame:
    """The cleaned sales lines with gold names, joined to nothing: ``customer_id`` and ``product_ref`` (the
    product number as it is compared) may be unknown to the dimensions."""
    return silver["crm_sales_details"].select(
        *_fact_columns(), F.col("sls_cust_id").alias("customer_id"), key_norm("sls_prd_key").alias("product_ref")
    )


def product_categories(silver: Mapping[str, DataFrame]) -> DataFrame:
    """The category of each product that sales lines can refer to, one row per ``product_ref``."""
    products = dim_product_rows(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    lookup = unique_lookup(products, key_norm("product_number"), ["category"], PRODUCT_KEY_ORDER)
    return lookup.select(F.col(_K).alias("product_ref"), "category")


def build_gold(silver: Mapping[str, DataFrame]) -> BuiltOnUse:
    """The three gold tables from the six silver tables, each built (and numbered) when first used."""
    tables: BuiltOnUse
    tables = BuiltOnUse(
        {
            "dim_customers": lambda: build_dim_customers(
                silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]
            ),
            "dim_products": lambda: build_dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
            "fact_sales": lambda: build_fact_sales(
                silver["crm_sales_details"], tables["dim_products"], tables["dim_customers"]
            ),
        }
    )
    return tables


def build_sales_as_of_version(sales: DataFrame, products: DataFrame, *more: str) -> DataFrame:
    """Each sales line with the product version valid on its order date (an as-of join).

    ``more`` names further columns of either table to return.

    It is an equi-join on the normalised product number with the date range as a join condition.
    Validity ranges are derived per normalised number, so those of one product never overlap and each
    line meets one version at most, however its key is written.
    """
    v = effective_end_dates(
        products.select(
            key_norm("prd_key").alias("_vk"), F.col("prd_start_dt").alias("_start"), "prd_id", F.col("prd_cost").alias("version_cost"),
            *[c for c in more if c in products.columns],
        ).where("_vk IS NOT NULL"),
        "_vk", "_start", "prd_id", "_end",
    )
    s = sales.select("sls_ord_num", "sls_prd_key", "sls_order_dt", *[c for c in more if c in sales.columns]).withColumn(_K, key_norm("sls_prd_key"))
    cond = (
        (s[_K] == v["_vk"])
        & (v["_start"] <= s["sls_order_dt"])
        & (v["_end"].isNull() | (v["_end"] >= s["sls_order_dt"]))
    )
    return s.join(v, cond, "left").select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"),
        "prd_id",
        "version_cost",
        *more,
    )


GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")


def publish_gold_tables(
    spark: SparkSession, silver: Mapping[str, DataFrame], wh: Warehouse | None = None, names: tuple[str, ...] = GOLD_TABLES,
    accepted: bool = True,
) -> dict[str, DataFrame]:
    """Write gold tables from silver frames and return the written rows.

    The two dimensions are numbered at the same time from two driver threads.  The fact is built
    from the *written* dimensions, so its surrogate keys are exactly the ones readers see in the
    dimension tables.  Unless the silver rows were ``accepted``, the tables published before stay current.
    """
    wh = wh or Warehouse(spark)

    def written(name: str, build) -> DataFrame:
        path = wh.stage("gold", name, build())
        if accepted:
            wh.commit("gold", name, path)
        return spark.read.parquet(path)

    builders = {
        "dim_customers": lambda: build_dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]),
        "dim_products": lambda: build_dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]),
    }
    wanted = [name for name in builders if name in names or "fact_sales" in names]
    with ThreadPoolExecutor(max_workers=2) as pool:
        tables = dict(zip(wanted, pool.map(lambda name: written(name, builders[name]), wanted)))
    if "fact_sales" in names:
        tables["fact_sales"] = written(
            "fact_sales", lambda: build_fact_sales(silver["crm_sales_details"], tables["dim_products"], tables["dim_customers"])
        )
    return tables


# ---------------------------------------------------------------- jobs over raw extracts

# The silver tables that each gold table is built from.
GOLD_INPUTS = {
    "dim_customers": ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"],
    "dim_products": ["crm_prd_info", "erp_px_cat_g1v2"],
    "fact_sales": list(BRONZE_ORDER),
}


def _published(spark: SparkSession, source_dir: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """Load the silver tables that ``names`` need, then publish those gold tables if all were accepted."""
    inputs = [table for table in BRONZE_ORDER if any(table in GOLD_INPUTS[name] for name in names)]
    report, silver = load_silver_tables(spark, read_raw(spark, source_dir), only=inputs)
    failed = {row["table_name"]: row["error"] for row in report.collect() if row["status"] != "OK"}
    missing = {table: error for table, error in failed.items() if table not in silver}
    if missing:
        raise RuntimeError(f"silver tables were not built: {missing}")
    return publish_gold_tables(spark, silver, names=names, accepted=not failed)


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the customer dimension built from the raw extracts."""
    return _published(spark, source_dir, ("dim_customers",))["dim_customers"]


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the product dimension built from the raw extracts."""
    return _published(spark, source_dir, ("dim_products",))["dim_products"]


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the sales fact, with its dimensions, built from the raw extracts."""
    return _published(spark, source_dir, GOLD_TABLES)["fact_sales"]


def fact_sales_as_of_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cleaned sales line with the product version that was valid on its order date."""
    silver = build_silver(read_raw(spark, source_dir, ["crm_cust_info", "crm_prd_info", "crm_sales_details",
                                                      "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]))
    return build_sales_as_of_version(silver["crm_sales_details"], silver["crm_prd_info"])


def dim_products_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product version with its validity range, built from the raw extracts."""
    silver = build_silver(read_raw(spark, source_dir, ["crm_prd_info", "erp_px_cat_g1v2"]))
    return build_product_history(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver from the raw extracts, then publish the gold star schema and report row counts."""
    tables = _published(spark, source_dir, GOLD_TABLES)
    rows = [(name, tables[name].count()) for name in GOLD_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count long")


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what each gold table holds, over the raw tables registered under their names.

DIM_CUSTOMERS_SQL = f"""
WITH c AS ({SILVER_CUSTOMERS_SQL}), d AS ({SILVER_DEMOGRAPHICS_SQL}), l AS ({SILVER_LOCATIONS_SQL})
SELECT CAST(row_number() OVER (ORDER BY c.cst_id) AS BIGINT) AS customer_key,
       c.cst_id AS customer_id,
       c.cst_key AS customer_number,
       trim(c.cst_firstname, ' ') AS first_name,
       trim(c.cst_lastname, ' ') AS last_name,
       coalesce(trim(c.cst_firstname, ' '), '') || ' ' || coalesce(trim(c.cst_lastname, ' '), '') AS full_name,
       l.cntry AS country,
       c.cst_material_status AS marital_status,
       CASE WHEN c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
       d.bdate AS birth_date,
       c.cst_create_date AS create_date
FROM c
LEFT JOIN d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
LEFT JOIN l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
"""

DIM_PRODUCTS_SQL = f"""
WITH p AS ({SILVER_PRODUCTS_SQL}), cats AS ({SILVER_CATEGORIES_SQL}),
cat1 AS (
    SELECT k, cat, subcat, maintenance FROM (
        SELECT upper(rtrim(id, ' ')) AS k, cat, subcat, maintenance,
               row_number() OVER (PARTITION BY upper(rtrim(id, ' '))
                                  ORDER BY id NULLS FIRST, cat NULLS FIRST, subcat NULLS FIRST,
                                           maintenance NULLS FIRST) AS rn
        FROM cats WHERE id IS NOT NULL) x
    WHERE rn = 1),
cur AS (
    SELECT p.*, cat1.cat, cat1.subcat, cat1.maintenance
    FROM p LEFT JOIN cat1 ON upper(rtrim(p.cat_id, ' ')) = cat1.k
    WHERE p.prd_end_dt IS NULL)
SELECT CAST(row_number() OVER (ORDER BY prd_start_dt NULLS FIRST, prd_key NULLS FIRST, prd_id NULLS FIRST) AS BIGINT)
           AS product_key,
       prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name, cat_id AS category_id,
       cat AS category, subcat AS subcategory, maintenance, prd_cost AS cost, prd_line AS product_line,
       prd_start_dt AS start_date
FROM cur
"""

# ``silver_sales`` stands for the cleaned sales lines.
FACT_SALES_SQL = f"""
WITH s AS (SELECT * FROM silver_sales), dp AS ({DIM_PRODUCTS_SQL}), dc AS ({DIM_CUSTOMERS_SQL}),
prod AS (
    SELECT k, product_key FROM (
        SELECT upper(rtrim(product_number, ' ')) AS k, product_key,
               row_number() OVER (PARTITION BY upper(rtrim(product_number, ' ')) ORDER BY product_key) AS rn
        FROM dp WHERE product_number IS NOT NULL) x
    WHERE rn = 1),
f AS (
    SELECT s.sls_ord_num AS order_number, prod.product_key, dc.customer_key, s.sls_order_dt AS order_date,
           s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
           s.sls_quantity AS quantity, s.sls_price AS price, s.sls_prd_key, s.sls_cust_id
    FROM s
    LEFT JOIN prod ON upper(rtrim(s.sls_prd_key, ' ')) = prod.k
    LEFT JOIN dc ON s.sls_cust_id = dc.customer_id)
SELECT CAST(row_number() OVER (
           ORDER BY order_number NULLS FIRST, order_date NULLS FIRST, shipping_date NULLS FIRST, due_date NULLS FIRST,
                    sales_amount NULLS FIRST, quantity NULLS FIRST, price NULLS FIRST,
                    sls_prd_key NULLS FIRST, sls_cust_id NULLS FIRST) AS BIGINT) AS sales_key,
       order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount, quantity, price
FROM f
"""

FACT_SALES_AS_OF_VERSION_SQL = f"""
WITH s AS (SELECT * FROM silver_sales), p AS ({SILVER_PRODUCTS_SQL})
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
       p.prd_id, p.prd_cost AS version_cost
FROM s
LEFT JOIN p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
           AND p.prd_start_dt <= s.sls_order_dt
           AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
"""

PUBLISH_GOLD_SQL = f"""
SELECT 'dim_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({DIM_CUSTOMERS_SQL}) a
UNION ALL SELECT 'dim_products', CAST(count(*) AS BIGINT) FROM ({DIM_PRODUCTS_SQL}) b
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM crm_sales_details
"""

DIM_PRODUCTS_HISTORY_SQL = f"""
WITH p AS ({SILVER_PRODUCTS_SQL}), cats AS ({SILVER_CATEGORIES_SQL}),
cat1 AS (
    SELECT k, cat, subcat FROM (
        SELECT upper(rtrim(id, ' ')) AS k, cat, subcat,
               row_number() OVER (PARTITION BY upper(rtrim(id, ' '))
                                  ORDER BY id NULLS FIRST, cat NULLS FIRST, subcat NULLS FIRST) AS rn
        FROM cats WHERE id IS NOT NULL) x
    WHERE rn = 1),
r AS (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
           cat1.cat AS category, cat1.subcat AS subcategory, p.prd_cost AS cost, p.prd_line AS product_line,
           p.prd_start_dt AS valid_from, p.prd_end_dt AS valid_to, p.prd_end_dt IS NULL AS is_current
    FROM p LEFT JOIN cat1 ON upper(rtrim(p.cat_id, ' ')) = cat1.k)
SELECT CAST(row_number() OVER (
           ORDER BY product_number NULLS FIRST, valid_from NULLS FIRST, product_id NULLS FIRST,
                    product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
                    subcategory NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST, valid_to NULLS FIRST,
                    is_current NULLS FIRST) AS BIGINT) AS version_key,
       product_id, product_number, product_name, category_id, category, subcategory, cost, product_line,
       valid_from, valid_to, is_current
FROM r
"""
