"""Analyses of the cleaned sales lines: repairs, margins, returning customers and products bought together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import key_norm, parse_int_date, repaired_measures
from strata.plans.gold import build_sales_as_of_version
from strata.plans.silver import build_silver, read_raw
from strata.settings import RUN_TIME, read_source


def sales_repairs(raw: DataFrame) -> DataFrame:
    """One row per raw sales line and column that the silver load blanks or repairs, with the rule that did it."""
    fixed = repaired_measures("sls_sales", "sls_quantity", "sls_price")

    def change(column: str, value: Column, rule: Column) -> Column:
        return F.struct(F.lit(column).alias("column_name"), value.cast("int").alias("silver_value"), rule.alias("rule"))

    def date(column: str) -> Column:
        value = F.col(column)
        kind = F.when(value == 0, "date_zero").when((value < 0) | (F.length(value.cast("string")) != 8), "date_length")
        return change(column, F.lit(None), F.when(value.isNotNull() & parse_int_date(column).isNull(), kind.otherwise("date_invalid")))

    def measure(column: str, rule: Column) -> Column:
        return change(column, fixed[column], F.when(~fixed[column].eqNullSafe(F.col(column)), rule))

    amount, price = F.col("sls_sales"), F.col("sls_price")
    changes = F.array(
        date("sls_order_dt"),
        date("sls_ship_dt"),
        date("sls_due_dt"),
        measure("sls_sales", F.when(amount.isNull(), "amount_missing").when(amount <= 0, "amount_not_positive").otherwise("amount_mismatch")),
        measure("sls_quantity", F.lit("quantity_negative")),
        measure("sls_price", F.when(price.isNull(), "price_missing").otherwise("price_not_positive")),
    )
    return raw.select("*", F.inline(changes)).where("rule IS NOT NULL")


def margin_by_product_line(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Amount, cost and margin per order year and product line, at the cost valid on the order date.

    Lines without a known cost, amount or quantity are counted, but add nothing to the sums.
    """
    lines = build_sales_as_of_version(sales, products, "prd_line", "sls_sales", "sls_quantity")
    costed = F.coalesce((F.col("version_cost") > 0) & F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull(), F.lit(False))
    total = lambda value: F.coalesce(F.sum(F.when(costed, value)), F.lit(0)).cast("long")
    amount, cost = F.col("sls_sales").cast("long"), F.col("sls_quantity") * F.col("version_cost")
    return lines.groupBy(F.year("order_date").alias("order_year"), F.col("prd_line").alias("product_line")).agg(
        F.count("*").alias("lines"),
        F.count_if(~costed).alias("uncosted_lines"),
        total(amount).alias("sales_amount"),
        total(cost).alias("cost_amount"),
        total(amount - cost).alias("margin"),
    )


def cohort_retention(sales: DataFrame, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    """How many customers of each first month of purchase buy again how many months later.

    Lines are reduced to one row per customer and month before months are compared.
    """
    dated = sales.where(F.col("sls_cust_id").isNotNull() & (F.col("sls_order_dt") <= F.lit(as_of.date())))
    months = dated.select("sls_cust_id", F.trunc("sls_order_dt", "month").alias("month")).distinct()
    first = months.groupBy("sls_cust_id").agg(F.min("month").alias("cohort_month"))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    active = months.join(first, "sls_cust_id").groupBy("cohort_month", later).agg(F.count("*").alias("active_customers"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_later", "cohort_size", "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention")
    )


def bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that share an order, how often, and how much more often than by chance.

    Lines are gathered into one set of products per order, which is the only time they are shuffled.  An order has few
    products, so pairing them with each other stays small.
    """
    lines = sales.select(key_norm("sls_ord_num").alias("order"), key_norm("sls_prd_key").alias("product")).dropna()
    baskets = lines.groupBy("order").agg(F.collect_set("product").alias("products"))
    orders = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    every = baskets.count()
    one = baskets.select("products", F.explode("products").alias("product_a"))
    pairs = one.select("product_a", F.explode("products").alias("product_b")).where("product_a < product_b")
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for side in "ab":
        pairs = pairs.join(orders.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together") * F.lit(every) / (F.col("orders_a") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# ---------------------------------------------------------------- jobs over raw extracts


def silver_sales_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines that the silver load changes, with the rule that changes them."""
    return sales_repairs(read_source(spark, source_dir, "crm_sales_details"))


def gross_margin_by_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales amount, cost and gross margin per product line."""
    silver = build_silver(read_raw(spark, source_dir, ["crm_prd_info", "crm_sales_details"]))
    return margin_by_product_line(silver["crm_sales_details"], silver["crm_prd_info"])


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by month of first purchase, and how many of them buy again in each later month."""
    return cohort_retention(build_silver(read_raw(spark, source_dir, ["crm_sales_details"]))["crm_sales_details"])


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products bought in the same order, for bundles and recommendations."""
    return bought_together(build_silver(read_raw(spark, source_dir, ["crm_sales_details"]))["crm_sales_details"])
