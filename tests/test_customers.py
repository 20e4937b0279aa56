"""The customer history against a plain Python version over the same cleaned rows."""

import datetime as dt
from collections import defaultdict

import pytest

from strata.plans import customers


def plain_versions(rows):
    """``rows``: customer id, day or None, and the five cleaned values."""
    days = defaultdict(dict)
    low = lambda values: tuple((value is not None, (value or "").encode()) for value in values)
    for customer, day, *values in rows:
        day = day or dt.date.min
        days[customer][day] = max(days[customer].get(day, values), values, key=low)
    out = set()
    for customer, found in days.items():
        starts = [day for day in sorted(found)]
        starts = [day for i, day in enumerate(starts) if i == 0 or found[day] != found[starts[i - 1]]]
        for number, (day, following) in enumerate(zip(starts, [*starts[1:], None]), 1):
            end = following and following - dt.timedelta(days=1)
            out.add((customer, number, *found[day], None if day == dt.date.min else day, end, following is None))
    return out


def test_a_name_that_returns_is_a_new_version(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [(1, "C1", name, "Lee", "S", "F", date) for name, date in [("Ann", None), ("Ann", day(2)), ("Bea", day(5)), ("Bea", day(5)), ("Ann", day(9))]]
    schema = "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_material_status string, cst_gndr string, cst_create_date date"
    found = customers.customer_versions(spark.createDataFrame(rows, schema)).orderBy("version_no").collect()
    assert [(r["cst_firstname"], r["valid_from"], r["valid_to"], r["is_current"]) for r in found] == [
        ("Ann", None, day(4), False), ("Bea", day(5), day(8), False), ("Ann", day(9), None, True),
    ]
