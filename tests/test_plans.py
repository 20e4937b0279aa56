"""Physical-plan checks: the jobs stay in the JVM and avoid single-task funnels over the data."""

import re

from pyspark.sql import functions as F

from strata.operators import keep_latest
from strata.plans import checks, gold, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_one_row_per_key_is_reduced_before_the_shuffle(spark):
    df = spark.createDataFrame([(1, "2024-01-01"), (1, "2024-02-01")], "k int, d string").withColumn("d", F.to_date("d"))
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_of(keep_latest(df, ["k"], "d"))
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    partial = text.index("Partial")
    assert "WindowGroupLimit" in text and partial > text.index("Exchange hashpartitioning")


def test_row_checks_over_several_columns_scan_once(spark, data_dir):
    text = plan_of(checks.dq_sales_int_dates(spark, f"{data_dir}/sf0.001"))
    assert text.count("FileScan parquet") == 1


def test_reports_read_only_the_tables_they_show(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    products, customers = ("prd_key", "maintenance"), ("cst_key", "bdate", "cntry")
    unread = {
        reports.top_customers_report: products,
        reports.monthly_sales_by_country_report: products,
        reports.customer_order_span_report: products,
        reports.sales_by_category_year_report: customers,
    }
    for report, columns in unread.items():
        read = " ".join(re.findall("ReadSchema: struct<(.*?)>", plan_of(report(spark, source))))
        assert "sls_" in read and not any(column in read for column in columns), report.__name__


def test_date_order_check_is_compiled(spark, data_dir, capsys):
    """Java interprets methods of more than 8000 bytes, which makes every row many times slower."""
    checks.dq_sales_date_order(spark, f"{data_dir}/sf0.001").explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert sizes and max(map(int, sizes)) <= 8000


def test_customers_are_numbered_before_their_joins(spark):
    customers = spark.createDataFrame([(7, None), (3, "a "), (5, "B"), (9, "c")], "cst_id long, cst_key string")
    texts = ["cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"]
    customers = customers.select("*", *[F.lit("n/a").alias(c) for c in texts], F.lit(None).cast("date").alias("cst_create_date"))
    born = spark.createDataFrame([("A", "2030-01-01"), ("b ", "2026-01-02"), ("c", "2026-01-01")], "cid string, day string")
    born = born.select("cid", F.to_date("day").alias("bdate"), F.lit("Male").alias("gen"))
    places = spark.createDataFrame([("b", "Germany")], "cid string, cntry string")
    table = gold.build_dim_customers(customers, born, places)
    assert sorted((r["customer_key"], r["customer_id"], r["country"]) for r in table.collect()) == [(1, 3, None), (2, 5, "Germany"), (3, 7, None), (4, 9, None)]
    assert sorted((r["customer_key"], str(r["birth_date"])) for r in checks.gold_future_birth_dates(table).collect()) == [(1, "2030-01-01"), (2, "2026-01-02")]
    text = plan_of(table.select("*"))
    assert text.rindex("LeftOuter") < text.index("Window [row_number()")
    assert gold.build_dim_customers(customers.limit(0), born, places).count() == 0
