"""CSV files that are delivered again: each raw table holds the latest delivery of every file.

A landing folder holds one text file per delivery, under ``delivered_at=<time>/file_name=<name>``.  A delivery
replaces all that earlier deliveries of its file loaded or quarantined, even if it is shorter or has only a
header; rows from other files stay.  Loading a delivery again changes nothing, and one that arrives after
a later delivery of its file is logged but loads nothing.

The raw tables and the quarantine keep ``file_name`` and ``delivered_at`` beside their own columns, which
tells the next load what to replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.bronze import LINES_TABLE, QUARANTINE_TABLE, stage_lines, staged_lines, typed_rows
from strata.plans.tables import BRONZE_ORDER, LANDING_FILES
from strata.sources.csv import read_csv_lines
from strata.sources.landing import QUARANTINE_COLUMNS, table_of
from strata.sources.store import Warehouse

LOG_TABLE = "delivery_log"
SOURCE = ["file_name", "delivered_at"]


def counted_deliveries(lines: DataFrame, staged: DataFrame) -> DataFrame:
    """Good and bad data lines of each delivery; one with only a header has none of either."""
    good = F.col("reason").isNull()
    counts = staged.groupBy(*SOURCE).agg(F.count_if(good).alias("rows_loaded"), F.count_if(~good).alias("rows_rejected"))
    arrived = lines.where("line_no = 1").select(*SOURCE, table_of(F.col("file_name"), LANDING_FILES).alias("bronze_table"))
    return arrived.where("bronze_table IS NOT NULL").join(counts, SOURCE, "left").fillna(0, ["rows_loaded", "rows_rejected"])


def latest_deliveries(log: DataFrame) -> DataFrame:
    """One row per file: how many deliveries arrived, and the latest with its counts."""
    last = lambda name: F.max_by(name, F.struct("delivered_at", "logged_at")).alias(name)
    return log.groupBy("file_name").agg(
        last("bronze_table"),
        F.count_distinct("delivered_at").alias("deliveries"),
        F.max("delivered_at").alias("delivered_at"),
        last("rows_loaded"),
        last("rows_rejected"),
    )


def replace_files(wh: Warehouse, table: str, rows: DataFrame, files: DataFrame) -> None:
    """Publish ``table`` with ``rows`` in place of what it holds from ``files``.

    Rows that another load published without naming their file are replaced as a whole.
    """
    if wh.exists("bronze", table):
        current = wh.read("bronze", table)
        if "delivered_at" in current.columns:
            rows = rows.unionByName(current.join(files, "file_name", "left_anti"))
    wh.publish("bronze", table, rows)


def load_deliveries(spark: SparkSession, folder: str, wh: Warehouse | None = None) -> DataFrame:
    """Load all deliveries in ``folder`` into the raw tables; returns one row for each file known so far.

    Files that no raw table takes are left out.  The deliveries are logged once all tables are written, so a
    load that stopped part way is simply run again.
    """
    wh = wh or Warehouse(spark)
    lines = read_csv_lines(spark, folder).withColumn("delivered_at", F.col("delivered_at").cast("timestamp_ntz"))
    staged = staged_lines(spark, stage_lines(wh, lines), ", delivered_at timestamp_ntz")
    arrived = spark.read.parquet(wh.stage("bronze", f"{LINES_TABLE}_files", counted_deliveries(lines, staged)))

    newest = arrived.groupBy("file_name", "bronze_table").agg(F.max("delivered_at").alias("delivered_at"))
    if wh.has_appended("bronze", LOG_TABLE):
        known = wh.read_appended("bronze", LOG_TABLE).groupBy("file_name").agg(F.max("delivered_at").alias("_known"))
        newest = newest.join(known, "file_name", "left").where("_known IS NULL OR _known <= delivered_at").drop("_known")
    current = staged.join(newest.select(*SOURCE), SOURCE, "left_semi")

    touched = {row[0] for row in newest.select("bronze_table").distinct().collect()}
    for table in BRONZE_ORDER:
        if table in touched or not wh.exists("bronze", table):
            replace_files(wh, table, typed_rows(current, table, *SOURCE), newest.select("file_name"))
    bad = current.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS, "delivered_at")
    replace_files(wh, QUARANTINE_TABLE, bad, newest.select("file_name"))
    wh.append("bronze", LOG_TABLE, arrived.withColumn("logged_at", F.current_timestamp()))
    return latest_deliveries(wh.read_appended("bronze", LOG_TABLE)).select(
        "file_name", "bronze_table", "deliveries", "delivered_at", "rows_loaded", "rows_rejected"
    )
