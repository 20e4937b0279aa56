"""Every query with reference SQL, compared with DuckDB over the same tables, on the small and the
odd tables.  The reference SQL lives beside each query's code."""

from collections import Counter

import pytest

from strata.plans import checks
from tests.oracle import duck, rows_of_spark
from tests.rules import python_measures

_connections = {}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_inconsistent_measures_match_python_rules(spark, data_dir, dataset):
    source = f"{data_dir}/{dataset}"
    expected = set()
    for amount, quantity, price in duck(source).sql("SELECT sls_sales, sls_quantity, sls_price FROM crm_sales_details").fetchall():
        values = (amount, quantity, price)
        if None in values or min(values) <= 0 or amount != quantity * price:
            product = None if None in (quantity, price) else quantity * abs(price)
            fixed_amount, _, fixed_price = python_measures(*values)
            expected.add((*values, product, fixed_amount, fixed_price))
    rows = [tuple(row) for row in checks.dq_sales_measures(spark, source).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_bad_integer_dates_match_a_plain_range_test(spark, data_dir, dataset):
    source = f"{data_dir}/{dataset}"
    expected = Counter()
    for order, ordered, shipped in duck(source).sql("SELECT sls_ord_num, sls_order_dt, sls_ship_dt FROM crm_sales_details").fetchall():
        for column, value in (("sls_order_dt", ordered), ("sls_ship_dt", shipped)):
            if value is not None and value not in range(19000101, 20500102):
                expected[column, order, value] += 1
    assert expected and rows_of_spark(checks.dq_sales_int_dates(spark, source))[1] == expected
