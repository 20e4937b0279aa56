"""Bronze layer: landed CSV lines loaded by position into typed raw tables.

Every line is checked once and kept, with the reason if it is bad, in a folder of its table; each table is
then typed from its own folder.  Tables load one after another, CRM first, then ERP.  Good lines are loaded
as they are; bad lines go to the quarantine table with file, line number, text and reason.  Every table's
load is logged with its status, rows and seconds; a failure is logged, the remaining tables are marked
skipped, and the error is raised again, leaving earlier tables loaded.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.tables import BRONZE_ORDER, BRONZE_SCHEMAS, LANDING_FILES, MAX_RAW_STRING
from strata.settings import read_source
from strata.sources.landing import QUARANTINE_COLUMNS, landing_reasons, typed_columns
from strata.sources.loadlog import LoadLog
from strata.sources.store import Warehouse

QUARANTINE_TABLE = "quarantine"
LINES_TABLE = "landed_lines"


def quarantine_lines(landing: DataFrame) -> DataFrame:
    """Every landed data line that cannot be loaded, with the reason; one pass over the lines."""
    reasons = landing_reasons(landing, BRONZE_SCHEMAS, LANDING_FILES, MAX_RAW_STRING)
    return reasons.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def stage_lines(wh: Warehouse, lines: DataFrame) -> str:
    """Check every data line and write it to its table's folder; returns the path for ``staged_lines``."""
    checked = landing_reasons(lines, BRONZE_SCHEMAS, LANDING_FILES, MAX_RAW_STRING)
    return wh.stage("bronze", LINES_TABLE, checked, folders="bronze_table")


def staged_lines(spark: SparkSession, path: str, more: str = "") -> DataFrame:
    """The checked lines under ``path``; ``more`` declares columns that they carry besides."""
    return spark.read.schema(f"file_name string, line_no long, line string, reason string, bronze_table string{more}").parquet(path)


def typed_rows(staged: DataFrame, table: str, *more: str) -> DataFrame:
    """The good lines of one raw table by its schema, with the columns ``more`` of the lines."""
    good = staged.where((F.col("bronze_table") == table) & F.col("reason").isNull())
    return good.select(*typed_columns(BRONZE_SCHEMAS[table], MAX_RAW_STRING), *more)


def load_table(wh: Warehouse, staged: DataFrame, table: str) -> tuple[int, int, str]:
    """Load one raw table from the checked lines; returns (rows loaded, rows rejected, snapshot path)."""
    path = wh.publish("bronze", table, typed_rows(staged, table))
    good = F.col("reason").isNull()
    loaded, rejected = staged.where(F.col("bronze_table") == table).agg(F.count_if(good), F.count_if(~good)).first()
    return loaded, rejected, path


def load_quarantine(wh: Warehouse, staged: DataFrame) -> str:
    """Publish the checked lines that cannot be loaded; returns the snapshot path."""
    return wh.publish("bronze", QUARANTINE_TABLE, staged.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS))


def run_bronze_load(spark: SparkSession, landing: DataFrame, wh: Warehouse | None = None,
                    tables: list[str] | None = None) -> tuple[DataFrame, LoadLog, Exception | None]:
    """Load the raw tables in order and write the quarantine and the load log.

    Returns the per-table report (table_name, rows_loaded, rows_rejected), the log and the error
    that stopped the batch, if any.
    """
    wh = wh or Warehouse(spark)
    log = LoadLog()
    report = []
    error: Exception | None = None
    staged: DataFrame | None = None
    for table in tables or BRONZE_ORDER:
        if error is not None:
            log.record(table, "SKIPPED", 0, 0.0)
            continue
        start = time.monotonic()
        try:
            if staged is None:
                staged = staged_lines(spark, stage_lines(wh, landing))
            loaded, rejected, _ = load_table(wh, staged, table)
        except Exception as exc:  # logged, then raised again by the caller
            error = exc
            log.record(table, "FAILED", 0, time.monotonic() - start, str(exc))
            continue
        log.record(table, "OK", loaded, time.monotonic() - start)
        report.append((table, loaded, rejected))
    if error is None:
        start = time.monotonic()
        try:
            load_quarantine(wh, staged)
        except Exception as exc:  # logged, then raised again by the caller
            error = exc
            log.record(QUARANTINE_TABLE, "FAILED", 0, time.monotonic() - start, str(exc))
    log.total()
    wh.append("bronze", "load_log", log.frame(spark).withColumn("logged_at", F.current_timestamp()))
    frame = spark.createDataFrame(report, "table_name string, rows_loaded long, rows_rejected long")
    return frame, log, error


def quarantine_counts(landing: DataFrame) -> DataFrame:
    """Bad landed lines per file and reason, to decide what to fix and resend."""
    return (
        quarantine_lines(landing)
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("bad_lines"), F.min("line_no").alias("first_line_no"))
    )


# ---------------------------------------------------------------- jobs over the landed lines


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every landed file into its typed raw table; report good and bad lines per table."""
    report, _, error = run_bronze_load(spark, read_source(spark, source_dir, "landing_files"))
    if error is not None:
        raise error
    return report


def bronze_load_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed files and return the load log: one row per table plus the batch total."""
    _, log, _ = run_bronze_load(spark, read_source(spark, source_dir, "landing_files"))
    return log.frame(spark)


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bad landed lines per file and reason, with the first bad line number."""
    return quarantine_counts(read_source(spark, source_dir, "landing_files"))


def csv_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed line that cannot be loaded, with its reason, written beside the raw tables."""
    wh = Warehouse(spark)
    wh.publish("bronze", QUARANTINE_TABLE, quarantine_lines(read_source(spark, source_dir, "landing_files")))
    return wh.read("bronze", QUARANTINE_TABLE)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating which landed lines load and which are rejected, over ``landing_files``.


def _field_ok(i: int, dtype: str) -> str:
    x = f"f[{i}]"
    if dtype in ("bigint", "int"):
        cast = "BIGINT" if dtype == "bigint" else "INTEGER"
        check = f"regexp_full_match({x}, '-?[0-9]+') AND TRY_CAST({x} AS {cast}) IS NOT NULL"
    elif dtype == "date":
        check = f"regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({x}, '%Y-%m-%d') IS NOT NULL"
    elif dtype == "timestamp_ntz":
        check = (f"regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?') "
                 f"AND TRY_CAST({x} AS TIMESTAMP) IS NOT NULL")
    else:
        check = f"length({x}) <= {MAX_RAW_STRING}"
    return f"({x} = '' OR coalesce({check}, false))"


def _reason_sql(table: str) -> str:
    fields = BRONZE_SCHEMAS[table].fields
    ok = " AND ".join(_field_ok(i + 1, f.dataType.simpleString()) for i, f in enumerate(fields))
    return (f"CASE WHEN line = '' THEN 'empty' WHEN len(f) <> {len(fields)} THEN 'field_count' "
            f"WHEN suffix(line, chr(13)) OR NOT ({ok}) THEN 'bad_value' END")


LANDING_REASONS_SQL = (
    "SELECT file_name, line_no, line, bronze_table, CASE bronze_table "
    + " ".join(f"WHEN '{t}' THEN {_reason_sql(t)}" for t in BRONZE_ORDER)
    + " END AS reason FROM (SELECT file_name, line_no, line, string_split(line, ',') AS f, CASE split_part(file_name, '/', -1) "
    + " ".join(f"WHEN '{fname}' THEN '{t}'" for fname, t in LANDING_FILES.items())
    + " END AS bronze_table FROM landing_files) x WHERE line_no > 1 AND bronze_table IS NOT NULL"
)

LOAD_BRONZE_SQL = f"""
WITH r AS ({LANDING_REASONS_SQL}),
t AS (SELECT * FROM (VALUES {", ".join(f"('{t}')" for t in BRONZE_ORDER)}) v(table_name))
SELECT t.table_name,
       CAST(count(r.line_no) FILTER (WHERE r.reason IS NULL) AS BIGINT) AS rows_loaded,
       CAST(count(r.line_no) FILTER (WHERE r.reason IS NOT NULL) AS BIGINT) AS rows_rejected
FROM t LEFT JOIN r ON r.bronze_table = t.table_name
GROUP BY t.table_name
"""

CSV_QUARANTINE_SQL = f"""
SELECT file_name, line_no, line, reason FROM ({LANDING_REASONS_SQL}) r WHERE reason IS NOT NULL
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT file_name, reason, CAST(count(*) AS BIGINT) AS bad_lines, min(line_no) AS first_line_no
FROM ({LANDING_REASONS_SQL}) r WHERE reason IS NOT NULL GROUP BY file_name, reason
"""
