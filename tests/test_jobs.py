"""Jobs whose output is not fixed by SQL: laws, restarts, streaming behaviour and estimates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans import bronze, checks, gold, layers, reports
from strata.plans.tables import BRONZE_SCHEMAS
from strata.sources.store import Warehouse
from strata.streaming import jobs as streaming


def test_approx_key_profile_within_three_percent(spark, data_dir):
    src = f"{data_dir}/sf0.01"
    got = {(r["table_name"], r["column_name"]): r for r in reports.approx_key_profile(spark, src).collect()}
    for table, col in reports.PROFILE_KEYS.items():
        raw = spark.read.parquet(f"{src}/{table}.parquet")
        exact = raw.agg(F.count(F.lit(1)), F.count_if(F.col(col).isNull()), F.count_distinct(col)).first()
        row = got[(table, col)]
        assert (row["row_count"], row["null_count"]) == (exact[0], exact[1])
        assert abs(row["distinct_estimate"] - exact[2]) <= 0.03 * max(exact[2], 1)


def test_bronze_load_log_and_report_agree(spark, data_dir):
    src = f"{data_dir}/odd"
    log = bronze.bronze_load_log(spark, src).collect()
    assert [r["table_name"] for r in log][-1] == "TOTAL"
    assert all(r["status"] == "OK" and r["seconds"] >= 0 for r in log)
    report = {r["table_name"]: r["rows_loaded"] for r in bronze.load_bronze(spark, src).collect()}
    assert {r["table_name"]: r["rows_loaded"] for r in log[:-1]} == report
    assert log[-1]["rows_loaded"] == sum(report.values())


def test_repeated_and_missing_business_keys_are_reported(spark):
    products = spark.createDataFrame([("A",), ("A",), ("a",), (None,), (None,), (None,)], "product_number string")
    customers = spark.createDataFrame([(1,), (2,), (2,), (None,)], "customer_id long")
    found = checks.gold_duplicate_keys({"dim_products": products, "dim_customers": customers}).collect()
    assert sorted(map(str, map(tuple, found))) == ["('dim_customers', '2', 2)", "('dim_products', 'A', 2)", "('dim_products', None, 3)"]


def test_counting_sales_amounts_joins_nothing(spark, data_dir):
    silver_tables = checks._silver(spark, f"{data_dir}/sf0.001")[1]
    plan = gold.star_rows(silver_tables)["fact_sales"].agg(F.count_if(F.col("sales_amount").isNull()))._jdf.queryExecution().toString()
    assert "Join" not in plan


def test_create_layers_is_repeatable(spark):
    first = {(r["layer"], r["table_name"]): r["status"] for r in layers.create_layers(spark).collect()}
    second = {(r["layer"], r["table_name"]): r["status"] for r in layers.create_layers(spark).collect()}
    assert set(first) == set(second) and len(first) == 15
    assert set(second.values()) == {"exists"}
    assert spark.table("gold.fact_sales").columns[0] == "sales_key"


def test_all_suites_summary(spark, data_dir):
    rows = checks.dq_all_suites(spark, f"{data_dir}/sf0.001").collect()
    failed = {r["check_name"]: r["failed_rows"] for r in rows}
    assert len(failed) == len(rows) > 30
    assert failed["sales_unknown_products"] == checks.dq_sales_unknown_products(spark, f"{data_dir}/sf0.001").count()
    assert failed["sales_date_order"] == checks.dq_sales_date_order(spark, f"{data_dir}/sf0.001").count()
    int_dates = failed["sales_order_int_dates"] + failed["sales_ship_int_dates"]
    assert int_dates == checks.dq_sales_int_dates(spark, f"{data_dir}/sf0.001").count()
    assert rows and all(r["status"] == ("FAIL" if r["failed_rows"] > 0 else "PASS") for r in rows)
    assert {r["suite"] for r in rows} >= {"customers", "products", "sales", "gold"}


def test_sales_stream_restart_does_not_duplicate(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in range(2):
        stream = streaming.read_stream(spark, src, "crm_sales_details", BRONZE_SCHEMAS["crm_sales_details"])
        streaming.start_sales_cleanse(stream, out, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{src}/crm_sales_details.parquet").count()


def test_repeated_product_ids_and_key_cases_keep_one_row_per_line(spark):
    day = dt.date(2024, 5, 1)
    sales = spark.createDataFrame(
        [("O1", "SK-1", 1, day, day, day, 10, 2, 5)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, sls_due_dt date,"
        " sls_sales int, sls_quantity int, sls_price int",
    )
    start = dt.date(2024, 1, 1)
    products = spark.createDataFrame(
        [(7, "AC_BR", "SK-1", "a", 3, "Road", start, None), (7, "AC_HE", "sk-1", "b", 4, "Road", dt.date(2024, 2, 1), None)],
        "prd_id long, cat_id string, prd_key string, prd_nm string, prd_cost long, prd_line string, prd_start_dt date, prd_end_dt date",
    )
    categories = spark.createDataFrame([("AC_BR", "Parts", "x", "Yes"), ("AC_HE", "Gear", "y", "No")], "id string, cat string, subcat string, maintenance string")
    dated = gold.build_sales_as_of_version(sales, products).collect()
    assert [(r["prd_id"], r["version_cost"]) for r in dated] == [(7, 4)]
    silver_tables = {"crm_sales_details": sales, "crm_prd_info": products, "erp_px_cat_g1v2": categories}
    report = reports.sales_by_category_year(gold.sales_lines(silver_tables), gold.product_categories(silver_tables))
    assert [tuple(r) for r in report.collect()] == [("Parts", 2024, 1, 2, 10)]


def test_rejected_silver_leaves_published_gold(spark, data_dir):
    gold.dim_products(spark, f"{data_dir}/sf0.001")
    before = Warehouse(spark).snapshot_path("gold", "dim_products")
    assert gold.dim_products(spark, f"{data_dir}/odd").count() > 0
    assert Warehouse(spark).snapshot_path("gold", "dim_products") == before


def test_streams_restart_with_files_that_arrive_later(spark, data_dir, tmp_path):
    source, landing = str(tmp_path / "in"), str(tmp_path / "staged")
    names = {"crm_sales_details": 2, "landing_files": 2, "crm_cust_info_next": 2, "crm_cust_info": 1}
    for name, parts in names.items():
        rows = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        for part in range(parts):
            half = rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(parts)) == part)
            half.coalesce(1).write.parquet(f"{landing}/{part}/{name}")

    def arrive(part: int) -> None:
        for name, parts in names.items():
            if part < parts:
                (tmp_path / "in" / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
                file = next((tmp_path / "staged" / str(part) / name).glob("part-*.parquet"))
                file.rename(tmp_path / "in" / f"{name}.parquet" / f"{part}.parquet")

    jobs = (streaming.stream_sales_cleanse, streaming.stream_landing_counts, streaming.stream_customer_upserts)
    arrive(0)
    for job in jobs:
        assert job(spark, source, run_id="restart").count() > 0
    arrive(1)
    sales, counts, customers = (job(spark, source, run_id="restart") for job in jobs)
    whole = [job(spark, f"{data_dir}/sf0.001") for job in jobs]
    assert sales.exceptAll(whole[0]).count() == 0 == whole[0].exceptAll(sales).count()
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, whole[1].collect()))
    keys = ["cst_id", "dwh_hash_key"]
    assert sorted(map(str, customers.select(keys).collect())) == sorted(map(str, whole[2].select(keys).collect()))
    loaded = counts.where("bronze_table = 'crm_cust_info'").agg(F.sum("rows_loaded")).first()[0]
    streaming.stream_landing_counts(spark, source, run_id="restart")
    assert Warehouse(spark).read("bronze", "crm_cust_info").count() == loaded
