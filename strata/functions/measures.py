"""Repair of sales amount, quantity and price from the raw values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def repaired_measures(amount: str, quantity: str, price: str) -> dict[str, Column]:
    """The three repaired measures, each computed from the *raw* amount, quantity and price.

    * amount: ``q * |p|`` when the amount is NULL, <= 0 or differs from it; a comparison with a
      NULL side is unknown, so a positive amount then stays;
    * quantity: ``|q|``;
    * price: when the price is NULL or <= 0, ``amount div q`` truncated toward zero (NULL for a zero
      or NULL quantity), otherwise ``|p|``.

    Return them as one mapping and apply it in a single projection: chaining ``withColumn`` would let
    a later rule read an already-repaired value.
    """
    a, q, p = F.col(amount), F.col(quantity), F.col(price)
    calc = q * F.abs(p)
    derived = F.expr(f"`{amount}` div nullif(`{quantity}`, 0)").cast("int")
    return {
        amount: F.when(a.isNull() | (a <= 0) | (a != calc), calc).otherwise(a).cast("int"),
        quantity: F.abs(q).cast("int"),
        price: F.when(p.isNull() | (p <= 0), derived).otherwise(F.abs(p)).cast("int"),
    }
