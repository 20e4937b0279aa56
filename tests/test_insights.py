"""Sales analyses against plain Python versions over the same cleaned lines."""

import datetime as dt
import re
from itertools import combinations

import pytest

from strata.plans import insights


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_rules_of_rejects(spark):
    schema = "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    rows = [("a", "p", 1, 0, 20240230, 202401, 50, 2, -10), ("b", "p", 1, 20240101, None, -20240101, 0, 2, 0), ("c", "p", 1, None, None, None, None, -2, 5)]
    found = insights.sales_repairs(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["sls_ord_num"], r["column_name"][4:], r["silver_value"], r["rule"]) for r in found) == [
        ("a", "due_dt", None, "date_length"),
        ("a", "order_dt", None, "date_zero"),
        ("a", "price", 25, "price_not_positive"),
        ("a", "sales", 20, "amount_mismatch"),
        ("a", "ship_dt", None, "date_invalid"),
        ("b", "due_dt", None, "date_length"),
        ("c", "quantity", 2, "quantity_negative"),
        ("c", "sales", -10, "amount_missing"),
    ]


def test_products_of_odd_and_repeated_lines(spark):
    lines = [("o1", "a"), ("O1 ", "A "), ("o1", "b"), ("o1", None), (None, "a"), (None, "b"), ("o2", "a"), ("o3", ""), ("o3", "b"), ("o4", None)]
    sales = spark.createDataFrame([*lines, *[("o2", "c")] * 50], "sls_ord_num string, sls_prd_key string")
    assert sorted(map(tuple, insights.bought_together(sales).collect())) == [("", "B", 1, 1, 2, 1.5), ("A", "B", 1, 2, 2, 0.75), ("A", "C", 1, 2, 1, 1.5)]
    assert insights.bought_together(sales.limit(0)).count() == 0


def test_lines_are_shuffled_once_to_pair_their_products(spark):
    sales = spark.createDataFrame([("o1", "a"), ("o1", "b")], "sls_ord_num string, sls_prd_key string")
    plan = insights.bought_together(sales)._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\((order#.*?), \d+\)", re.sub(r"#\d+", "#", plan))) == {"order#"}
    assert not re.search(r"Join \[order#", plan)
