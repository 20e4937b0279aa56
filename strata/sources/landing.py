"""Parsing landed CSV lines into typed raw rows, and sorting out the lines that cannot be loaded.

A landed line is split on every comma (the files use no quoting) and read by position into the
columns of its table.  Empty fields become NULL.  A line is bad when it is empty, has the wrong
number of fields, ends with a carriage return, holds a non-empty field that does not parse as its
column type, or a string longer than the limit.  All of it is column expressions, so lines are
checked where they are read, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegerType, LongType, StringType, StructType, TimestampNTZType

QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]

_INT_PATTERN = r"^-?[0-9]+$"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def table_of(file_name: Column, files: Mapping[str, str]) -> Column:
    """The raw table a landed file loads, chosen by the last part of its path; NULL when unknown."""
    base = F.element_at(F.split(file_name, "/"), -1)
    out = None
    for fname, table in files.items():
        out = F.when(base == fname, table) if out is None else out.when(base == fname, table)
    return out


def _parse(raw: Column, dtype: DataType, max_string: int) -> tuple[Column, Column]:
    """(typed value, ok flag) of one non-empty field."""
    if isinstance(dtype, StringType):
        return raw, F.length(raw) <= max_string
    if isinstance(dtype, (IntegerType, LongType)):
        value = raw.try_cast(dtype)
        return value, raw.rlike(_INT_PATTERN) & value.isNotNull()
    if isinstance(dtype, DateType):
        value = F.try_to_date(raw, "yyyy-MM-dd")
        return value, raw.rlike(_DATE_PATTERN) & value.isNotNull()
    if isinstance(dtype, TimestampNTZType):
        value = raw.try_cast(TimestampNTZType())
        return value, raw.rlike(_TS_PATTERN) & value.isNotNull()
    raise TypeError(f"unsupported raw column type {dtype}")


def _typed_fields(schema: StructType, max_string: int) -> tuple[list[Column], Column]:
    fields = F.split(F.col("line"), ",", -1)
    typed = []
    all_ok = F.lit(True)
    for i, field in enumerate(schema.fields):
        raw = F.try_element_at(fields, F.lit(i + 1))
        value, ok = _parse(raw, field.dataType, max_string)
        empty = raw == ""
        typed.append(F.when(empty, F.lit(None).cast(field.dataType)).otherwise(value).cast(field.dataType).alias(field.name))
        all_ok = all_ok & (empty | F.coalesce(ok, F.lit(False)))
    return typed, all_ok


def typed_columns(schema: StructType, max_string: int = 50) -> list[Column]:
    """The columns of ``schema`` read by position from ``line``."""
    return _typed_fields(schema, max_string)[0]


def line_reason(schema: StructType, max_string: int = 50) -> Column:
    """Why a data line of a table with ``schema`` cannot be loaded: 'empty', 'field_count',
    'bad_value', or NULL for a good line."""
    _, all_ok = _typed_fields(schema, max_string)
    line = F.col("line")
    return (
        F.when(line == "", "empty")
        .when(F.size(F.split(line, ",", -1)) != len(schema.fields), "field_count")
        .when(line.endswith("\r") | ~all_ok, "bad_value")
    )


def classify_lines(lines: DataFrame, schema: StructType, max_string: int = 50) -> DataFrame:
    """Typed columns of ``schema`` plus ``reason`` (NULL for a good line) for each data line.

    ``lines`` holds ``file_name``, ``line_no`` and ``line``; headers must already be removed.
    """
    return lines.select("file_name", "line_no", "line", *typed_columns(schema, max_string), line_reason(schema, max_string).alias("reason"))


def landing_reasons(landing: DataFrame, schemas: Mapping[str, StructType], files: Mapping[str, str], max_string: int = 50) -> DataFrame:
    """Every data line of every landed file with its raw table and the reason it is bad (NULL if good).

    One projection covers all tables, so the landed lines are read once.
    """
    table = table_of(F.col("file_name"), files)
    reason = None
    for name, schema in schemas.items():
        r = line_reason(schema, max_string)
        reason = F.when(table == name, r) if reason is None else reason.when(table == name, r)
    return (
        landing.filter(F.col("line_no") > 1)
        .withColumn("bronze_table", table)
        .filter(F.col("bronze_table").isNotNull())
        .withColumn("reason", reason)
    )


def data_lines(landing: DataFrame, table: str, files: Mapping[str, str]) -> DataFrame:
    """The data lines (headers dropped) of every landed file that loads ``table``.

    "The last path part is f" is written as "the name is f or ends with /f", which reaches the
    Parquet scan as pushed filters, so row groups holding other files can be skipped.
    """
    name = F.col("file_name")
    match = F.lit(False)
    for fname, target in files.items():
        if target == table:
            match = match | (name == fname) | name.endswith("/" + fname)
    return landing.filter(match & (F.col("line_no") > 1))


def good_rows(classified: DataFrame, schema: StructType) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(*schema.fieldNames())


def bad_lines(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
