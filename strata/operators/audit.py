"""Audit columns stamped on every loaded row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.history import ts_ntz


def audit_columns(df: DataFrame, as_of: dt.datetime, source: str) -> DataFrame:
    """Stamp the load time and the source table name."""
    return df.withColumns({"dwh_load_date": ts_ntz(as_of), "dwh_source": F.lit(source)})
