"""Cleansing rules in plain Python, to test the column expressions against."""

import datetime as dt


def python_int_date(v):
    if v is None or not 10000101 <= v <= 99991231:
        return None
    try:
        return dt.date(v // 10000, v // 100 % 100, v % 100)
    except ValueError:
        return None


def python_measures(a, q, p):
    calc = None if q is None or p is None else q * abs(p)
    if a is None or a <= 0 or (calc is not None and a != calc):
        sales = calc
    else:
        sales = a
    qty = None if q is None else abs(q)
    if p is None or p <= 0:
        price = None if a is None or q in (None, 0) else int(a / q)
    else:
        price = abs(p)
    return sales, qty, price
