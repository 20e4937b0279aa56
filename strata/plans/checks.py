"""Data-quality checks of the warehouse, grouped into suites per table.

Checks of raw rows profile an extract before loading; checks of silver and gold rows confirm a load.
Row checks return the offending rows (no rows means pass); summaries return one ``(label, count)``
row per metric computed in a single scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import differs_from_trimmed, int_date_out_of_range, key_norm, remove_chars, standardize_country, strip_prefix
from strata.functions.measures import repaired_measures
from strata.operators import labelled_counts, not_in_parent, orphans, preview, top_k, union_all
from strata.operators.profile import distinct_values, duplicate_surplus, group_count
from strata.operators.quality import (
    REPORT_COLUMNS,
    Check,
    check_int_dates,
    check_key,
    check_range,
    check_whitespace,
    duplicate_key_check,
    failed_samples,
    out_of_order,
    outside_domain,
    report,
    sort_report,
)
from strata.plans.gold import DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, FACT_SALES_SQL, build_gold, fact_lines, star_rows
from strata.plans.silver import (
    SILVER_CATEGORIES_SQL,
    SILVER_CUSTOMERS_SQL,
    SILVER_DEMOGRAPHICS_SQL,
    SILVER_LOCATIONS_SQL,
    SILVER_PRODUCTS_SQL,
    SILVER_SALES_KEYS_SQL,
    build_silver,
    build_silver_customers,
    dated_products,
    load_silver_tables,
    read_raw,
)
from strata.settings import RUN_TIME, read_source

GENDER_LABELS = ["Male", "Female", "n/a"]
WRONG_CASE_GENDER = ["male", "female", "MALE", "FEMALE"]
FLAG_LABELS = ["Yes", "No"]
MAX_AGE_YEARS = 120


def _day(as_of: dt.datetime) -> dt.date:
    return as_of.date()


def _oldest_plausible(as_of: dt.datetime) -> dt.date:
    return as_of.date().replace(year=as_of.year - MAX_AGE_YEARS)


def _with_missing_flag(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, flag: str) -> DataFrame:
    """Add ``flag``: true when the child's key (ignoring case and trailing spaces) has no parent.

    The parent side is reduced to its distinct normalised keys before the join.
    """
    keys = parent.select(key_norm(parent_key).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    keys = keys.withColumn("_hit", F.lit(True))
    joined = child.withColumn("_ck", key_norm(child_key)).join(keys, F.col("_ck") == F.col("_pk"), "left")
    return joined.withColumn(flag, F.col("_hit").isNull()).drop("_ck", "_pk", "_hit")


# ---------------------------------------------------------------- customers


def customer_key_check(customers: DataFrame) -> DataFrame:
    return check_key(customers, "cst_id").select("cst_id", "row_count")


def customer_whitespace_check(customers: DataFrame) -> DataFrame:
    return check_whitespace(customers, ["cst_firstname", "cst_lastname"]).select("cst_id", "cst_firstname", "cst_lastname")


def customer_code_values(raw: DataFrame) -> DataFrame:
    """Row counts of every distinct raw marital and gender code, unfolded in one pass."""
    pairs = F.array(
        F.struct(F.lit("cst_material_status").alias("column_name"), F.col("cst_material_status").alias("value")),
        F.struct(F.lit("cst_gndr").alias("column_name"), F.col("cst_gndr").alias("value")),
    )
    return group_count(raw.select(F.inline(pairs)), ["column_name", "value"])


# ---------------------------------------------------------------- products


def product_key_check(products: DataFrame) -> DataFrame:
    return check_key(products, "prd_id").select("prd_id", "row_count")


def product_name_check(products: DataFrame) -> DataFrame:
    return check_whitespace(products, ["prd_nm"]).select("prd_id", "prd_nm")


def product_cost_check(products: DataFrame) -> DataFrame:
    return check_range(products, ["prd_cost"], 0, null_fails=True).select("prd_id", "prd_key", "prd_cost")


def product_date_order_check(products: DataFrame) -> DataFrame:
    return products.filter(out_of_order(["prd_start_dt", "prd_end_dt"])).select("prd_id", "prd_key", "prd_start_dt", "prd_end_dt")


def product_cleaning(raw: DataFrame) -> DataFrame:
    """Each product version's raw key, cost and dates beside their cleaned values.

    ``zero_cost`` tells a cost that was 0 ('zero') from one that never arrived ('missing').
    """
    arrived = {"raw_key": "prd_key", "raw_cost": "prd_cost", "raw_start": "prd_start_dt", "raw_end": "prd_end_dt"}
    reason = F.when(F.col("raw_cost").isNull(), "missing").when(F.col("raw_cost") == 0, "zero")
    return dated_products(raw, {name: F.col(column) for name, column in arrived.items()}).select(
        "prd_id", "raw_key", "cat_id", "prd_key", "raw_cost", "prd_cost", reason.alias("zero_cost"),
        "raw_start", "prd_start_dt", "raw_end", "prd_end_dt",
    )


# ---------------------------------------------------------------- sales


def unknown_product_keys(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct sales product keys matching no product version; keys are reduced to distinct values first."""
    keys = sales.select("sls_prd_key").distinct()
    return orphans(keys, products, key_norm("sls_prd_key"), key_norm("prd_key"))


def sales_int_date_check(raw_sales: DataFrame) -> DataFrame:
    return check_int_dates(raw_sales, ["sls_order_dt", "sls_ship_dt"], "sls_ord_num").select("column_name", "sls_ord_num", "bad_value")


def sales_date_order_check(sales: DataFrame) -> DataFrame:
    return sales.filter(out_of_order(["sls_order_dt", "sls_ship_dt", "sls_due_dt"])).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt"
    )


def sales_measure_check(raw_sales: DataFrame) -> DataFrame:
    """Distinct inconsistent (amount, quantity, price) rows beside the values the silver load gives them."""
    a, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0) | (a != q * p)
    fixed = repaired_measures("sls_sales", "sls_quantity", "sls_price")
    return (
        raw_sales.filter(bad)
        .select(
            a.alias("old_sales"),
            q.alias("sls_quantity"),
            p.alias("old_price"),
            (q * F.abs(p)).cast("int").alias("calc_sales"),
            fixed["sls_sales"].alias("fixed_sales"),
            fixed["sls_price"].alias("fixed_price"),
        )
        .distinct()
    )


# ---------------------------------------------------------------- demographics


def demographics_report(demographics: DataFrame, customers: DataFrame, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    """The ten-check PASS/FAIL report: row checks in one aggregate, plus the duplicate-key check."""
    d = _with_missing_flag(demographics, customers, "cid", "cst_key", "_missing")
    cid, bdate, gen = F.col("cid"), F.col("bdate"), F.col("gen")
    day = F.date_format(bdate, "yyyy-MM-dd")
    checks = [
        Check("Completeness", "PK cid is NULL", cid.isNull(), None, None),
        Check("Completeness", "Gender is NULL", gen.isNull(), None, None),
        Check("Validity", "Future Birth Date", bdate > F.lit(_day(as_of)), day, "max"),
        Check("Validity", "Invalid Gender Value", outside_domain(gen, GENDER_LABELS), gen, "max"),
        Check("Validity", "Unrealistic Age > 120 years", bdate < F.lit(_oldest_plausible(as_of)), day, "min"),
        Check("Validity", "CID Length > 20", F.length(F.rtrim(cid)) > 20, cid, "max"),
        Check("Consistency", "CID has leading/trailing spaces", cid != F.trim(cid), cid, "max"),
        Check("Consistency", "Gender has wrong case", gen.isin(*WRONG_CASE_GENDER), gen, "max"),
        Check("Referential", "CID not in crm_cust_info", F.col("_missing"), cid, "max"),
    ]
    rows = report(d, checks).unionByName(duplicate_key_check(demographics, "cid", "Uniqueness", "Duplicate CID"))
    return sort_report(rows).select(*REPORT_COLUMNS)


def demographics_samples(demographics: DataFrame, customers: DataFrame, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    d = _with_missing_flag(demographics, customers, "cid", "cst_key", "_missing")
    issues = {
        "Future DOB": F.col("bdate") > F.lit(_day(as_of)),
        "Invalid Gender": outside_domain("gen", GENDER_LABELS),
        "FK Missing": F.col("_missing"),
    }
    return failed_samples(d, issues, ["cid", "bdate", "gen"], 10)


def demographics_duplicates(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most repeated cleaned ids of the raw extract, with their birth-date range."""
    grouped = (
        raw.filter(F.col("cid").isNotNull())
        .select(strip_prefix("cid", "NAS").alias("clean_cid"), "bdate")
        .groupBy("clean_cid")
        .agg(F.count(F.lit(1)).alias("dup_count"), F.min("bdate").alias("min_bdate"), F.max("bdate").alias("max_bdate"))
        .filter(F.col("dup_count") > 1)
    )
    return top_k(grouped, [F.col("dup_count").desc(), F.col("clean_cid").asc()], k)


def demographics_summary(demographics: DataFrame, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    return labelled_counts(
        {
            "Total Rows": F.count(F.lit(1)),
            "NULL CID": F.count_if(F.col("cid").isNull()),
            "Duplicate CID": duplicate_surplus("cid"),
            "Future BDate": F.count_if(F.col("bdate") > F.lit(_day(as_of))),
            "Bad Gender": F.count_if(outside_domain("gen", GENDER_LABELS)),
        },
        demographics,
        "metric",
        "value",
    )


def demographics_load_report(demographics: DataFrame, customers: DataFrame, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    d = _with_missing_flag(demographics, customers, "cid", "cst_key", "_missing")
    return labelled_counts(
        {
            "Total Rows Loaded": F.count(F.lit(1)),
            "NULL Birth Dates": F.count_if(F.col("bdate").isNull()),
            "Future Birth Dates": F.count_if(F.col("bdate") > F.lit(_day(as_of))),
            "Invalid Gender": F.count_if(outside_domain("gen", GENDER_LABELS)),
            "FK Missing in CRM": F.count_if(F.col("_missing")),
        },
        d,
        "check_type",
        "cnt",
    )


# ---------------------------------------------------------------- locations


def locations_not_in_crm(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw location rows whose dash-free id is NOT IN the silver customer keys (SQL NOT IN semantics)."""
    cleaned = raw.select(remove_chars("cid", "-").alias("cid"), "cntry")
    return not_in_parent(cleaned, customers, key_norm("cid"), key_norm("cst_key")).select("cid", "cntry")


def country_audit(raw: DataFrame) -> DataFrame:
    return raw.select(F.col("cntry").alias("old_cntry")).distinct().select(
        "old_cntry", standardize_country("old_cntry").alias("cntry")
    )


def location_countries(locations: DataFrame) -> DataFrame:
    return distinct_values(locations, ["cntry"])


def locations_summary(locations: DataFrame, demographics: DataFrame) -> DataFrame:
    loc = _with_missing_flag(locations, demographics, "cid", "cid", "_missing")
    return labelled_counts(
        {
            "Total Rows": F.count(F.lit(1)),
            "NULL CID": F.count_if(F.col("cid").isNull()),
            "Duplicate CID": duplicate_surplus("cid"),
            "CID still has dash": F.count_if(F.col("cid").contains("-")),
            "FK Missing": F.count_if(F.col("_missing")),
        },
        loc,
        "check_type",
        "cnt",
    )


# ---------------------------------------------------------------- categories


def category_whitespace(raw: DataFrame) -> DataFrame:
    return check_whitespace(raw, ["cat", "subcat", "maintenance"]).select("id", "cat", "subcat", "maintenance")


def category_flags(raw: DataFrame) -> DataFrame:
    return distinct_values(raw, ["maintenance"])


def categories_summary(categories: DataFrame) -> DataFrame:
    return labelled_counts(
        {
            "Total Rows": F.count(F.lit(1)),
            "NULL ID": F.count_if(F.col("id").isNull()),
            "Duplicate ID": duplicate_surplus("id"),
            "Invalid Maintenance": F.count_if(outside_domain("maintenance", FLAG_LABELS)),
            "Empty Category": F.count_if(F.col("cat").isNull() | (F.col("cat") == "")),
            "Spaces in ID": F.count_if(F.coalesce(F.col("id") != F.trim(F.col("id")), F.lit(False))),
        },
        categories,
        "check_type",
        "cnt",
    )


# ---------------------------------------------------------------- gold


def orphan_lines(sales: DataFrame, parent: DataFrame, sales_key: str, parent_key: str, issue: str, normalise: bool) -> DataFrame:
    """Orphan sales lines counted per key: lines are aggregated per key *before* the anti join,
    so a hot key is combined map-side and the join sees one row per distinct key."""
    per_key = sales.groupBy(sales_key).agg(F.count(F.lit(1)).alias("cnt"))
    ck = key_norm(sales_key) if normalise else F.col(sales_key)
    pk = key_norm(parent_key) if normalise else F.col(parent_key)
    return orphans(per_key, parent, ck, pk).select(F.lit(issue).alias("issue_type"), sales_key, "cnt")


def gold_duplicate_keys(gold: dict[str, DataFrame]) -> DataFrame:
    """Business keys on more than one dimension row; rows without a key count as rows that share one."""
    parts = [
        check_key(gold[table], key, "cnt").where("cnt > 1").select(F.lit(table).alias("dimension"), F.col(key).cast("string").alias("business_key"), "cnt")
        for table, key in (("dim_products", "product_number"), ("dim_customers", "customer_id"))
    ]
    return union_all(parts)


def gold_null_counts(gold: dict[str, DataFrame]) -> DataFrame:
    parts = [
        gold["dim_customers"].agg(F.lit("dim_customers").alias("table_name"), F.count_if(F.col("gender").isNull()).alias("null_count")),
        gold["dim_products"].agg(F.lit("dim_products").alias("table_name"), F.count_if(F.col("product_name").isNull()).alias("null_count")),
        gold["fact_sales"].agg(F.lit("fact_sales").alias("table_name"), F.count_if(F.col("sales_amount").isNull()).alias("null_count")),
    ]
    return union_all(parts)


def negative_measure() -> Column:
    return reduce(or_, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in ("quantity", "price", "sales_amount")])


def gold_negative_measures(sales: DataFrame) -> DataFrame:
    """Gold sales rows with a negative measure, from the silver sales lines; only their neighbours are numbered."""
    return fact_lines(sales, negative_measure()).select(
        F.lit("Negative Values").alias("issue"), "sales_key", "order_number", "quantity", "price", "sales_amount"
    )


def gold_future_dates(sales: DataFrame, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    """Gold sales rows ordered after ``as_of``, from the silver sales lines."""
    return fact_lines(sales, F.col("order_date") > F.lit(_day(as_of))).select(
        F.lit("Future Date").alias("issue"), "sales_key", "order_number", "order_date"
    )


def gold_future_birth_dates(customers: DataFrame, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    return customers.filter(F.col("birth_date") > F.lit(_day(as_of))).select(
        F.lit("Invalid Birthdate").alias("issue"), "customer_key", "full_name", "birth_date"
    )


# ---------------------------------------------------------------- suites


def key_suites(silver: Mapping[str, DataFrame], gold: Mapping[str, DataFrame]) -> list[tuple[str, str, DataFrame]]:
    """Checks that compare rows with each other: suite, name, and one row per failing key."""
    cust, prod, sales = silver["crm_cust_info"], silver["crm_prd_info"], silver["crm_sales_details"]
    demo, loc, cats = silver["erp_cust_az12"], silver["erp_loc_a101"], silver["erp_px_cat_g1v2"]
    return [
        ("customers", "customer_keys", customer_key_check(cust)),
        ("products", "product_keys", product_key_check(prod)),
        ("sales", "sales_unknown_products", unknown_product_keys(sales, prod)),
        ("demographics", "demographics_duplicate_cid", check_key(demo, "cid")),
        ("demographics", "demographics_not_in_crm", orphans(demo, cust, key_norm("cid"), key_norm("cst_key"))),
        ("locations", "locations_duplicate_cid", check_key(loc, "cid")),
        ("locations", "locations_not_in_crm", orphans(loc, cust, key_norm("cid"), key_norm("cst_key"))),
        ("locations", "locations_without_demographics", orphans(loc, demo, key_norm("cid"), key_norm("cid"))),
        ("categories", "categories_duplicate_id", check_key(cats, "id")),
        ("gold", "gold_duplicate_keys", gold_duplicate_keys(gold)),
        ("gold", "gold_orphan_products", orphan_lines(sales, gold["dim_products"], "sls_prd_key", "product_number", "Orphan Product", True)),
        ("gold", "gold_orphan_customers", orphan_lines(sales, gold["dim_customers"], "sls_cust_id", "customer_id", "Orphan Customer", False)),
    ]


def row_suites(
    raw: Mapping[str, DataFrame], silver: Mapping[str, DataFrame], gold: Mapping[str, DataFrame], as_of: dt.datetime
) -> list[tuple[str, DataFrame, dict[str, Column]]]:
    """Checks that judge each row by itself: suite, table, and what makes a row fail, by check name."""
    amount, quantity, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    cid, bdate, gen, today = F.col("cid"), F.col("bdate"), F.col("gen"), F.lit(_day(as_of))
    spaces = lambda *columns: reduce(or_, [F.coalesce(differs_from_trimmed(c), F.lit(False)) for c in columns])
    return [
        ("customers", silver["crm_cust_info"], {"customer_whitespace": spaces("cst_firstname", "cst_lastname")}),
        ("products", silver["crm_prd_info"], {
            "product_names": spaces("prd_nm"),
            "product_costs": F.col("prd_cost").isNull() | (F.col("prd_cost") < 0),
            "product_date_order": out_of_order(["prd_start_dt", "prd_end_dt"]),
        }),
        ("sales", raw["crm_sales_details"], {
            "sales_order_int_dates": int_date_out_of_range("sls_order_dt"),
            "sales_ship_int_dates": int_date_out_of_range("sls_ship_dt"),
            "sales_measures": amount.isNull() | quantity.isNull() | price.isNull() | (amount <= 0) | (quantity <= 0) | (price <= 0)
            | (amount != quantity * price),
        }),
        ("sales", silver["crm_sales_details"], {"sales_date_order": out_of_order(["sls_order_dt", "sls_ship_dt", "sls_due_dt"])}),
        ("demographics", silver["erp_cust_az12"], {
            "demographics_null_cid": cid.isNull(),
            "demographics_null_gender": gen.isNull(),
            "demographics_future_dob": bdate > today,
            "demographics_age_over_120": bdate < F.lit(_oldest_plausible(as_of)),
            "demographics_invalid_gender": outside_domain(gen, GENDER_LABELS),
            "demographics_gender_case": gen.isin(*WRONG_CASE_GENDER),
            "demographics_long_cid": F.length(F.rtrim(cid)) > 20,
            "demographics_cid_spaces": spaces("cid"),
        }),
        ("locations", silver["erp_loc_a101"], {"locations_null_cid": cid.isNull(), "locations_dash_in_cid": cid.contains("-")}),
        ("categories", raw["erp_px_cat_g1v2"], {"categories_whitespace": spaces("cat", "subcat", "maintenance")}),
        ("categories", silver["erp_px_cat_g1v2"], {
            "categories_invalid_flag": outside_domain("maintenance", FLAG_LABELS),
            "categories_empty_name": F.col("cat").isNull() | (F.col("cat") == ""),
            "categories_id_spaces": spaces("id"),
        }),
        ("gold", gold["dim_customers"], {"gold_null_gender": F.col("gender").isNull(), "gold_future_birth_dates": F.col("birth_date") > today}),
        ("gold", gold["dim_products"], {"gold_null_product_name": F.col("product_name").isNull()}),
        ("gold", gold["fact_sales"], {
            "gold_null_sales_amount": F.col("sales_amount").isNull(),
            "gold_negative_measures": negative_measure(),
            "gold_future_dates": F.col("order_date") > today,
        }),
    ]


def suite_summary(
    raw: Mapping[str, DataFrame], silver: Mapping[str, DataFrame], gold: Mapping[str, DataFrame], as_of: dt.datetime = RUN_TIME
) -> DataFrame:
    """One row per check: suite, check_name, failed_rows and PASS/FAIL.

    All checks that judge single rows of a table are counted in one pass over it.
    """
    parts = [
        labelled_counts({name: F.count_if(failed) for name, failed in checks.items()}, table, "check_name", "failed_rows").withColumn("suite", F.lit(suite))
        for suite, table, checks in row_suites(raw, silver, gold, as_of)
    ]
    parts += [
        frame.agg(F.count("*").alias("failed_rows")).select(F.lit(name).alias("check_name"), "failed_rows", F.lit(suite).alias("suite"))
        for suite, name, frame in key_suites(silver, gold)
    ]
    status = F.when(F.col("failed_rows") > 0, "FAIL").otherwise("PASS").alias("status")
    return union_all(parts).select("suite", "check_name", "failed_rows", status)


# ---------------------------------------------------------------- jobs over raw extracts


def _silver(spark: SparkSession, source_dir: str) -> tuple[dict, dict]:
    raw = read_raw(spark, source_dir)
    return raw, build_silver(raw)


def dq_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customer ids that are NULL or repeated; no rows means pass."""
    return customer_key_check(_silver(spark, source_dir)[1]["crm_cust_info"])


def dq_customer_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver customers whose names still carry leading or trailing spaces."""
    return customer_whitespace_check(_silver(spark, source_dir)[1]["crm_cust_info"])


def dq_customer_code_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw marital and gender code as it arrives, with row counts."""
    return customer_code_values(read_source(spark, source_dir, "crm_cust_info"))


def dq_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product version ids that are NULL or repeated."""
    return product_key_check(_silver(spark, source_dir)[1]["crm_prd_info"])


def dq_product_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product names that still carry leading or trailing spaces."""
    return product_name_check(_silver(spark, source_dir)[1]["crm_prd_info"])


def dq_product_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product versions with a negative or missing cost."""
    return product_cost_check(_silver(spark, source_dir)[1]["crm_prd_info"])


def dq_product_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver product versions that end before they start."""
    return product_date_order_check(_silver(spark, source_dir)[1]["crm_prd_info"])


def dq_sales_unknown_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct product keys of silver sales that match no silver product version."""
    silver = _silver(spark, source_dir)[1]
    return unknown_product_keys(silver["crm_sales_details"], silver["crm_prd_info"])


def dq_sales_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines whose integer order or ship date is out of range."""
    return sales_int_date_check(read_source(spark, source_dir, "crm_sales_details"))


def dq_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales lines whose order, ship and due dates are out of order."""
    return sales_date_order_check(_silver(spark, source_dir)[1]["crm_sales_details"])


def dq_sales_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct inconsistent raw measures beside their repaired values."""
    return sales_measure_check(read_source(spark, source_dir, "crm_sales_details"))


def _demo_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    silver = _silver(spark, source_dir)[1]
    return silver["erp_cust_az12"], silver["crm_cust_info"]


def dq_demographics_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten-check PASS/FAIL report on silver demographics."""
    return demographics_report(*_demo_inputs(spark, source_dir))


def dq_demographics_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to ten example rows for each of three demographics failures."""
    return demographics_samples(*_demo_inputs(spark, source_dir))


def dq_demographics_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten latest loaded silver demographics rows, to look at after a load."""
    demographics = _silver(spark, source_dir)[1]["erp_cust_az12"]
    return preview(demographics, demographics.columns, 10, [F.col("dwh_load_date").desc_nulls_last(), F.col("cid")])


def dq_demographics_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most repeated cleaned ids in the raw demographics extract."""
    return demographics_duplicates(read_source(spark, source_dir, "erp_cust_az12"))


def dq_demographics_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five post-load counts for silver demographics."""
    return demographics_summary(_demo_inputs(spark, source_dir)[0])


def dq_demographics_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post-load report on silver demographics."""
    return demographics_load_report(*_demo_inputs(spark, source_dir))


def dq_locations_not_in_crm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw location rows whose dash-free id is not a CRM customer key."""
    raw = read_source(spark, source_dir, "erp_loc_a101")
    customers = build_silver_customers(read_source(spark, source_dir, "crm_cust_info"))
    return locations_not_in_crm(raw, customers)


def dq_country_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct raw country value beside its standard name."""
    return country_audit(read_source(spark, source_dir, "erp_loc_a101"))


def dq_location_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct countries of silver locations."""
    return location_countries(_silver(spark, source_dir)[1]["erp_loc_a101"])


def dq_locations_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five post-load counts for silver locations."""
    silver = _silver(spark, source_dir)[1]
    return locations_summary(silver["erp_loc_a101"], silver["erp_cust_az12"])


def dq_category_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw category rows whose names or flag carry leading or trailing spaces."""
    return category_whitespace(read_source(spark, source_dir, "erp_px_cat_g1v2"))


def dq_category_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw maintenance flags."""
    return category_flags(read_source(spark, source_dir, "erp_px_cat_g1v2"))


def dq_categories_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six post-load counts for silver categories."""
    return categories_summary(_silver(spark, source_dir)[1]["erp_px_cat_g1v2"])


def orphan_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sold products missing from the product dimension, with their line counts.

    The dimension holds exactly the current version of each product number, so the check needs the
    product numbers only, not the surrogate keys.
    """
    silver = _silver(spark, source_dir)[1]
    current = silver["crm_prd_info"].filter(F.col("prd_end_dt").isNull())
    return orphan_lines(silver["crm_sales_details"], current, "sls_prd_key", "prd_key", "Orphan Product", True)


def orphan_customer_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids of sales lines missing from the customer dimension, with their line counts.

    The dimension holds exactly one row per silver customer id.
    """
    silver = _silver(spark, source_dir)[1]
    return orphan_lines(silver["crm_sales_details"], silver["crm_cust_info"], "sls_cust_id", "cst_id", "Orphan Customer", False)


def _gold(spark: SparkSession, source_dir: str) -> tuple[dict, dict, dict]:
    raw, silver = _silver(spark, source_dir)
    return raw, silver, build_gold(silver)


def dq_gold_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business keys occurring more than once in the gold dimensions."""
    return gold_duplicate_keys(star_rows(_silver(spark, source_dir)[1]))


def dq_gold_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of critical gold columns."""
    return gold_null_counts(star_rows(_silver(spark, source_dir)[1]))


def dq_gold_negative_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold sales rows with a negative quantity, price or amount."""
    return gold_negative_measures(_silver(spark, source_dir)[1]["crm_sales_details"])


def dq_gold_future_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold sales rows ordered after the run time."""
    return gold_future_dates(_silver(spark, source_dir)[1]["crm_sales_details"])


def dq_gold_future_birth_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold customers born after the run time."""
    return gold_future_birth_dates(_gold(spark, source_dir)[2]["dim_customers"])


def dq_product_cleaning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product version as it arrived beside its silver values, with zero costs explained."""
    return product_cleaning(read_source(spark, source_dir, "crm_prd_info"))


def dq_all_suites(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every quality check of a fresh load, one summary row per check with its failures and status.

    The silver tables are loaded once and every check reads what was written.  The summary only counts
    offending rows, and numbering changes no count, so the gold checks run on the star before its
    surrogate keys are assigned.
    """
    raw = read_raw(spark, source_dir)
    _, silver = load_silver_tables(spark, raw)
    return suite_summary(raw, silver, star_rows(silver))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating what each check returns, over the raw tables registered under their names.

_D = "DATE '2026-01-01'"
_GENDER_OK = "('Male', 'Female', 'n/a')"

DQ_CUSTOMER_KEYS_SQL = f"""
WITH s AS ({SILVER_CUSTOMERS_SQL})
SELECT cst_id, CAST(count(*) AS BIGINT) AS row_count FROM s GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
"""

DQ_CUSTOMER_WHITESPACE_SQL = f"""
WITH s AS ({SILVER_CUSTOMERS_SQL})
SELECT cst_id, cst_firstname, cst_lastname FROM s
WHERE coalesce(cst_firstname <> trim(cst_firstname, ' '), false) OR coalesce(cst_lastname <> trim(cst_lastname, ' '), false)
"""

DQ_CUSTOMER_CODE_VALUES_SQL = """
SELECT 'cst_material_status' AS column_name, cst_material_status AS value, CAST(count(*) AS BIGINT) AS row_count
FROM crm_cust_info GROUP BY cst_material_status
UNION ALL
SELECT 'cst_gndr', cst_gndr, CAST(count(*) AS BIGINT) FROM crm_cust_info GROUP BY cst_gndr
"""

DQ_PRODUCT_KEYS_SQL = f"""
WITH p AS ({SILVER_PRODUCTS_SQL})
SELECT prd_id, CAST(count(*) AS BIGINT) AS row_count FROM p GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
"""

DQ_PRODUCT_NAMES_SQL = f"""
WITH p AS ({SILVER_PRODUCTS_SQL})
SELECT prd_id, prd_nm FROM p WHERE coalesce(prd_nm <> trim(prd_nm, ' '), false)
"""

DQ_PRODUCT_COSTS_SQL = f"""
WITH p AS ({SILVER_PRODUCTS_SQL})
SELECT prd_id, prd_key, prd_cost FROM p WHERE prd_cost < 0 OR prd_cost IS NULL
"""

DQ_PRODUCT_DATE_ORDER_SQL = f"""
WITH p AS ({SILVER_PRODUCTS_SQL})
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM p WHERE prd_end_dt < prd_start_dt
"""

DQ_SALES_UNKNOWN_PRODUCTS_SQL = f"""
WITH s AS ({SILVER_SALES_KEYS_SQL}), p AS ({SILVER_PRODUCTS_SQL})
SELECT DISTINCT sls_prd_key FROM s
WHERE NOT EXISTS (SELECT 1 FROM p WHERE upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))
"""

# ``silver_sales`` stands for the cleaned sales lines.
DQ_SALES_DATE_ORDER_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt FROM silver_sales
WHERE coalesce(sls_order_dt > sls_ship_dt, false) OR coalesce(sls_order_dt > sls_due_dt, false)
   OR coalesce(sls_ship_dt > sls_due_dt, false)
"""

_DEMO_FLAGGED = f"""
d AS ({SILVER_DEMOGRAPHICS_SQL}),
c AS ({SILVER_CUSTOMERS_SQL}),
f AS (
    SELECT d.*, NOT EXISTS (SELECT 1 FROM c WHERE upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))) AS missing
    FROM d)
"""

DQ_DEMOGRAPHICS_REPORT_SQL = f"""
WITH {_DEMO_FLAGGED},
dups AS (SELECT cid FROM d WHERE cid IS NOT NULL GROUP BY cid HAVING count(*) > 1),
r AS (
    SELECT 'Completeness' AS check_category, 'PK cid is NULL' AS check_name,
           count(*) FILTER (WHERE cid IS NULL) AS failed_rows, CAST(NULL AS VARCHAR) AS sample FROM f
    UNION ALL SELECT 'Completeness', 'Gender is NULL', count(*) FILTER (WHERE gen IS NULL), NULL FROM f
    UNION ALL SELECT 'Uniqueness', 'Duplicate CID', (SELECT count(*) FROM dups), (SELECT max(cid) FROM dups)
    UNION ALL SELECT 'Validity', 'Future Birth Date', count(*) FILTER (WHERE bdate > {_D}),
              max(strftime(bdate, '%Y-%m-%d')) FILTER (WHERE bdate > {_D}) FROM f
    UNION ALL SELECT 'Validity', 'Invalid Gender Value', count(*) FILTER (WHERE gen NOT IN {_GENDER_OK}),
              max(gen) FILTER (WHERE gen NOT IN {_GENDER_OK}) FROM f
    UNION ALL SELECT 'Validity', 'Unrealistic Age > 120 years', count(*) FILTER (WHERE bdate < DATE '1906-01-01'),
              min(strftime(bdate, '%Y-%m-%d')) FILTER (WHERE bdate < DATE '1906-01-01') FROM f
    UNION ALL SELECT 'Validity', 'CID Length > 20', count(*) FILTER (WHERE length(rtrim(cid, ' ')) > 20),
              max(cid) FILTER (WHERE length(rtrim(cid, ' ')) > 20) FROM f
    UNION ALL SELECT 'Consistency', 'CID has leading/trailing spaces', count(*) FILTER (WHERE cid <> trim(cid, ' ')),
              max(cid) FILTER (WHERE cid <> trim(cid, ' ')) FROM f
    UNION ALL SELECT 'Consistency', 'Gender has wrong case',
              count(*) FILTER (WHERE gen IN ('male', 'female', 'MALE', 'FEMALE')),
              max(gen) FILTER (WHERE gen IN ('male', 'female', 'MALE', 'FEMALE')) FROM f
    UNION ALL SELECT 'Referential', 'CID not in crm_cust_info', count(*) FILTER (WHERE missing),
              max(cid) FILTER (WHERE missing) FROM f)
SELECT check_category, check_name, CAST(failed_rows AS BIGINT) AS failed_rows,
       CASE WHEN failed_rows > 0 THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN failed_rows > 0 THEN sample END AS sample_bad_value
FROM r
"""

DQ_DEMOGRAPHICS_SAMPLES_SQL = f"""
WITH {_DEMO_FLAGGED}
(SELECT 'Future DOB' AS issue, cid, bdate, gen FROM f WHERE bdate > {_D}
 ORDER BY cid NULLS FIRST, bdate NULLS FIRST, gen NULLS FIRST LIMIT 10)
UNION ALL
(SELECT 'Invalid Gender', cid, bdate, gen FROM f WHERE gen NOT IN {_GENDER_OK}
 ORDER BY cid NULLS FIRST, bdate NULLS FIRST, gen NULLS FIRST LIMIT 10)
UNION ALL
(SELECT 'FK Missing', cid, bdate, gen FROM f WHERE missing
 ORDER BY cid NULLS FIRST, bdate NULLS FIRST, gen NULLS FIRST LIMIT 10)
"""

DQ_DEMOGRAPHICS_DUPLICATES_SQL = """
SELECT clean_cid, CAST(count(*) AS BIGINT) AS dup_count, min(bdate) AS min_bdate, max(bdate) AS max_bdate
FROM (SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS clean_cid, bdate
      FROM erp_cust_az12 WHERE cid IS NOT NULL) x
GROUP BY clean_cid HAVING count(*) > 1
ORDER BY dup_count DESC, clean_cid ASC LIMIT 10
"""

DQ_DEMOGRAPHICS_SUMMARY_SQL = f"""
WITH d AS ({SILVER_DEMOGRAPHICS_SQL})
SELECT 'Total Rows' AS metric, CAST(count(*) AS BIGINT) AS value FROM d
UNION ALL SELECT 'NULL CID', count(*) FILTER (WHERE cid IS NULL) FROM d
UNION ALL SELECT 'Duplicate CID', count(*) - count(DISTINCT cid) FROM d
UNION ALL SELECT 'Future BDate', count(*) FILTER (WHERE bdate > {_D}) FROM d
UNION ALL SELECT 'Bad Gender', count(*) FILTER (WHERE gen NOT IN {_GENDER_OK}) FROM d
"""

DQ_DEMOGRAPHICS_LOAD_REPORT_SQL = f"""
WITH {_DEMO_FLAGGED}
SELECT 'Total Rows Loaded' AS check_type, CAST(count(*) AS BIGINT) AS cnt FROM f
UNION ALL SELECT 'NULL Birth Dates', count(*) FILTER (WHERE bdate IS NULL) FROM f
UNION ALL SELECT 'Future Birth Dates', count(*) FILTER (WHERE bdate > {_D}) FROM f
UNION ALL SELECT 'Invalid Gender', count(*) FILTER (WHERE gen NOT IN {_GENDER_OK}) FROM f
UNION ALL SELECT 'FK Missing in CRM', count(*) FILTER (WHERE missing) FROM f
"""

DQ_LOCATIONS_NOT_IN_CRM_SQL = f"""
WITH c AS ({SILVER_CUSTOMERS_SQL})
SELECT replace(cid, '-', '') AS cid, cntry FROM erp_loc_a101
WHERE upper(rtrim(replace(cid, '-', ''), ' ')) NOT IN (SELECT upper(rtrim(cst_key, ' ')) FROM c)
"""

DQ_COUNTRY_AUDIT_SQL = """
SELECT DISTINCT cntry AS old_cntry,
       CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END AS cntry
FROM erp_loc_a101
"""

DQ_LOCATION_COUNTRIES_SQL = f"""
WITH l AS ({SILVER_LOCATIONS_SQL}) SELECT DISTINCT cntry FROM l
"""

DQ_LOCATIONS_SUMMARY_SQL = f"""
WITH l AS ({SILVER_LOCATIONS_SQL}), d AS ({SILVER_DEMOGRAPHICS_SQL}),
f AS (SELECT l.*, NOT EXISTS (SELECT 1 FROM d WHERE upper(rtrim(d.cid, ' ')) = upper(rtrim(l.cid, ' '))) AS missing FROM l)
SELECT 'Total Rows' AS check_type, CAST(count(*) AS BIGINT) AS cnt FROM f
UNION ALL SELECT 'NULL CID', count(*) FILTER (WHERE cid IS NULL) FROM f
UNION ALL SELECT 'Duplicate CID', count(*) - count(DISTINCT cid) FROM f
UNION ALL SELECT 'CID still has dash', count(*) FILTER (WHERE cid LIKE '%-%') FROM f
UNION ALL SELECT 'FK Missing', count(*) FILTER (WHERE missing) FROM f
"""

DQ_CATEGORY_WHITESPACE_SQL = """
SELECT id, cat, subcat, maintenance FROM erp_px_cat_g1v2
WHERE coalesce(cat <> trim(cat, ' '), false) OR coalesce(subcat <> trim(subcat, ' '), false)
   OR coalesce(maintenance <> trim(maintenance, ' '), false)
"""

DQ_CATEGORY_FLAGS_SQL = "SELECT DISTINCT maintenance FROM erp_px_cat_g1v2"

DQ_CATEGORIES_SUMMARY_SQL = f"""
WITH c AS ({SILVER_CATEGORIES_SQL})
SELECT 'Total Rows' AS check_type, CAST(count(*) AS BIGINT) AS cnt FROM c
UNION ALL SELECT 'NULL ID', count(*) FILTER (WHERE id IS NULL) FROM c
UNION ALL SELECT 'Duplicate ID', count(*) - count(DISTINCT id) FROM c
UNION ALL SELECT 'Invalid Maintenance', count(*) FILTER (WHERE maintenance NOT IN ('Yes', 'No')) FROM c
UNION ALL SELECT 'Empty Category', count(*) FILTER (WHERE cat IS NULL OR cat = '') FROM c
UNION ALL SELECT 'Spaces in ID', count(*) FILTER (WHERE id <> trim(id, ' ')) FROM c
"""

ORPHAN_PRODUCT_LINES_SQL = f"""
WITH s AS ({SILVER_SALES_KEYS_SQL}), dp AS ({DIM_PRODUCTS_SQL})
SELECT 'Orphan Product' AS issue_type, sls_prd_key, CAST(count(*) AS BIGINT) AS cnt FROM s
WHERE NOT EXISTS (SELECT 1 FROM dp WHERE upper(rtrim(dp.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))
GROUP BY sls_prd_key
"""

ORPHAN_CUSTOMER_LINES_SQL = f"""
WITH s AS ({SILVER_SALES_KEYS_SQL}), dc AS ({DIM_CUSTOMERS_SQL})
SELECT 'Orphan Customer' AS issue_type, sls_cust_id, CAST(count(*) AS BIGINT) AS cnt FROM s
WHERE NOT EXISTS (SELECT 1 FROM dc WHERE dc.customer_id = s.sls_cust_id)
GROUP BY sls_cust_id
"""

DQ_GOLD_DUPLICATE_KEYS_SQL = f"""
WITH dp AS ({DIM_PRODUCTS_SQL}), dc AS ({DIM_CUSTOMERS_SQL})
SELECT 'dim_products' AS dimension, product_number AS business_key, CAST(count(*) AS BIGINT) AS cnt
FROM dp GROUP BY product_number HAVING count(*) > 1
UNION ALL
SELECT 'dim_customers', CAST(customer_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM dc GROUP BY customer_id HAVING count(*) > 1
"""

DQ_GOLD_NULL_COUNTS_SQL = f"""
SELECT 'dim_customers' AS table_name, CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS null_count
FROM ({DIM_CUSTOMERS_SQL}) a
UNION ALL SELECT 'dim_products', count(*) FILTER (WHERE product_name IS NULL) FROM ({DIM_PRODUCTS_SQL}) b
UNION ALL SELECT 'fact_sales', count(*) FILTER (WHERE sales_amount IS NULL) FROM ({FACT_SALES_SQL}) c
"""

DQ_GOLD_NEGATIVE_MEASURES_SQL = f"""
SELECT 'Negative Values' AS issue, sales_key, order_number, quantity, price, sales_amount FROM ({FACT_SALES_SQL}) f
WHERE quantity < 0 OR price < 0 OR sales_amount < 0
"""

DQ_GOLD_FUTURE_DATES_SQL = f"""
SELECT 'Future Date' AS issue, sales_key, order_number, order_date FROM ({FACT_SALES_SQL}) f WHERE order_date > {_D}
"""

DQ_GOLD_FUTURE_BIRTH_DATES_SQL = f"""
SELECT 'Invalid Birthdate' AS issue, customer_key, full_name, birth_date FROM ({DIM_CUSTOMERS_SQL}) c
WHERE birth_date > {_D}
"""
