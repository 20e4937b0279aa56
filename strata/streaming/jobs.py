"""Streaming jobs.

Each job reads its input with ``readStream``, keeps its progress in a checkpoint under the shared
checkpoint folder and writes idempotently, so a restart from the checkpoint neither loses nor
duplicates rows:

* sales cleansing is stateless and appends through the exactly-once file sink;
* landed lines are sorted per micro-batch into bronze rows, quarantined lines and per-file counts,
  each written to a folder named after the batch id, so a replayed batch overwrites itself;
* customer upserts keep, in Spark's state store, the best row per id seen so far (latest create
  date; a row arriving late never replaces a newer one); each batch writes only the merged rows of
  the ids it changed, which readers see at once on top of the snapshot, and the run compacts them
  into a new snapshot once it has caught up.

``availableNow`` triggers process everything present and stop; a long-running deployment would use
a processing-time trigger with the same code.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import keep_first, scd1_merge, violations
from strata.plans.bronze import LANDING_REASONS_SQL
from strata.plans.silver import build_silver_customers, clean_sales_rows, publish_checked
from strata.plans.tables import BRONZE_SCHEMAS, LANDING_FILES, MAX_RAW_STRING, SILVER_CONTRACTS
from strata.settings import CHECKPOINT_CONF, RUN_TIME, checkpoint_dir
from strata.sources.landing import classify_lines, data_lines, good_rows, landing_reasons, table_of
from strata.sources.store import Warehouse, parquet_or_none

QUARANTINE_TABLE, COUNTS_TABLE = "quarantine", "landing_counts"
LANDING_SCHEMA = "file_name string, line_no long, line string"


def _source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_stream(spark: SparkSession, source_dir: str, name: str, schema) -> DataFrame:
    """A streaming read of the extract ``<source_dir>/<name>.parquet``, a file or a folder of files.

    Later deliveries are picked up as new files in the folder or beside it as ``<name>.<delivery>.parquet``.
    """
    return spark.readStream.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}{{.parquet,.*.parquet}}")


def _checkpoint(spark: SparkSession, job: str, run_id: str) -> str:
    """Where a run keeps its progress: the stream checkpoints of all runs lie beside the session's own."""
    shared = spark.conf.get(CHECKPOINT_CONF, None) or checkpoint_dir(spark)
    return f"{shared.rstrip('/')}/streams/{job}/{run_id}"


def stream_snapshot(wh: Warehouse, layer: str, name: str, run_id: str) -> str:
    """The snapshot folder that one run fills batch by batch."""
    return f"{wh.table_dir(layer, name)}/stream-{run_id}"


def make_current(wh: Warehouse, layer: str, name: str, path: str) -> DataFrame:
    """Publish a run's snapshot unless it is the current one already; returns its rows."""
    if wh.snapshot_path(layer, name) != path:
        wh.commit(layer, name, path)
    return wh.spark.read.parquet(path)


# ---------------------------------------------------------------- sales cleansing


def start_sales_cleanse(stream: DataFrame, out_dir: str, ckpt: str, as_of: dt.datetime = RUN_TIME):
    """Append every arriving sales line, cleaned like the silver load, to ``out_dir``."""
    return (
        clean_sales_rows(stream, as_of)
        .writeStream.format("parquet")
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start(out_dir)
    )


def stream_sales_cleanse(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Clean the raw sales lines as a stream into the silver sales; the result is the whole table.

    A new run starts an empty snapshot.  A run called again under its ``run_id`` cleans only what arrived
    since it stopped and adds it to the same snapshot, each line once.
    """
    wh, run = Warehouse(spark), run_id or uuid.uuid4().hex
    path = stream_snapshot(wh, "silver", "crm_sales_details", run)
    stream = read_stream(spark, source_dir, "crm_sales_details", BRONZE_SCHEMAS["crm_sales_details"])
    start_sales_cleanse(stream, path, _checkpoint(spark, "sales_cleanse", run)).awaitTermination()
    return make_current(wh, "silver", "crm_sales_details", path)


# ---------------------------------------------------------------- landed lines


def landing_batch_writer(wh: Warehouse, run_id: str):
    """foreachBatch function: load good lines, quarantine bad ones and count both per file.

    Every batch writes folders named after its id, so a batch that runs again replaces its own rows.
    """

    def folder(name: str, batch_id: int) -> str:
        return f"{stream_snapshot(wh, 'bronze', name, run_id)}/batch={batch_id}"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            load(batch, batch_id)
        finally:
            batch.unpersist()

    def load(batch: DataFrame, batch_id: int) -> None:
        for table, schema in BRONZE_SCHEMAS.items():
            good = good_rows(classify_lines(data_lines(batch, table, LANDING_FILES), schema, MAX_RAW_STRING), schema)
            good.write.mode("overwrite").parquet(folder(table, batch_id))
        reasons = landing_reasons(batch, BRONZE_SCHEMAS, LANDING_FILES, MAX_RAW_STRING)
        reasons.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason").write.mode(
            "overwrite"
        ).parquet(folder(QUARANTINE_TABLE, batch_id))
        data_counts = reasons.groupBy("file_name", "bronze_table").agg(
            F.count_if(F.col("reason").isNull()).alias("rows_loaded"),
            F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"),
        )
        headers = batch.filter(F.col("line_no") <= 1).select(
            "file_name",
            table_of(F.col("file_name"), LANDING_FILES).alias("bronze_table"),
            F.lit(0).cast("long").alias("rows_loaded"),
            F.lit(0).cast("long").alias("rows_rejected"),
        )
        data_counts.unionByName(headers).write.mode("overwrite").parquet(folder(COUNTS_TABLE, batch_id))

    return write


def landing_counts(counts: DataFrame) -> DataFrame:
    """Running totals per file over every batch."""
    return (
        counts
        .groupBy("file_name", "bronze_table")
        .agg(F.sum("rows_loaded").cast("long").alias("rows_loaded"), F.sum("rows_rejected").cast("long").alias("rows_rejected"))
    )


def stream_landing_counts(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Ingest landed lines as a stream into the bronze tables and the quarantine; report lines per file.

    A run called again under its ``run_id`` reads only what arrived since it stopped.  The bronze tables
    say in ``batch`` which batch brought a row.
    """
    wh, run = Warehouse(spark), run_id or uuid.uuid4().hex
    stream = read_stream(spark, source_dir, "landing_files", LANDING_SCHEMA)
    query = (
        stream.writeStream.foreachBatch(landing_batch_writer(wh, run))
        .option("checkpointLocation", _checkpoint(spark, "landing", run))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    tables = {name: make_current(wh, "bronze", name, stream_snapshot(wh, "bronze", name, run)) for name in (*BRONZE_SCHEMAS, QUARANTINE_TABLE, COUNTS_TABLE)}
    return landing_counts(tables[COUNTS_TABLE])


# ---------------------------------------------------------------- customer upserts

_PAYLOAD = ["cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr", "cst_create_date"]


def best_row_per_id(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per customer id the row with the latest create date seen so far.

    ``min`` of a struct led by the negated day number picks the latest date (a NULL date sorts
    last) and then the smallest remaining fields, so arrival order never changes the winner.
    """
    rank = F.coalesce(-F.datediff(F.col("cst_create_date"), F.lit(dt.date(1970, 1, 1))), F.lit(2**31 - 1))
    best = F.min(F.struct(rank.alias("_rank"), *[F.col(c) for c in _PAYLOAD])).alias("best")
    return stream.filter(F.col("cst_id").isNotNull()).groupBy("cst_id").agg(best)


def upsert_batch_writer(deltas_dir: str, base: DataFrame, clock=dt.datetime.now, show: Callable[[str], None] | None = None):
    """foreachBatch function: write the merged rows of the ids whose best row changed.

    Changed ids are merged against the *base* table and written, and only they, so a batch costs the size of
    its changes.  A batch that runs again writes the same rows to another folder, so what readers have
    open never changes.  ``show`` is called with the folder once it is complete.
    """

    def write(changed: DataFrame, batch_id: int) -> None:
        as_of = clock().replace(microsecond=0)
        raw = changed.select("cst_id", *[F.col(f"best.{c}").alias(c) for c in _PAYLOAD])
        source = build_silver_customers(raw, as_of)
        merged = scd1_merge(base.join(raw.select("cst_id"), "cst_id", "left_semi"), source, ["cst_id"], as_of)
        folder = f"{deltas_dir}/batch={batch_id}/attempt=a{uuid.uuid4().hex}"
        merged.write.parquet(folder)
        if show:
            show(folder)

    return write


def customer_changes_publisher(wh: Warehouse) -> Callable[[str], None]:
    """Lets readers of the silver customers see a batch of changes, unless it breaks their contract."""

    def show(folder: str) -> None:
        if not violations(wh.spark.read.parquet(folder), SILVER_CONTRACTS["crm_cust_info"]).take(1):
            wh.commit_changes("silver", "crm_cust_info", folder, ["cst_id"])

    return show


def upserted_customers(spark: SparkSession, base: DataFrame, deltas_dir: str) -> DataFrame:
    """The base table with every id's latest delta row in place of its base row.

    Delta rows are few per id (one per batch that changed it); the newest is kept per id with a
    per-key top-1 that is reduced before its shuffle.
    """
    deltas = parquet_or_none(spark, deltas_dir)
    if deltas is None:
        return base
    latest = keep_first(deltas, ["cst_id"], [F.col("batch").desc()], tie_break=False).select(*base.columns)
    return base.join(latest.select("cst_id"), "cst_id", "left_anti").unionByName(latest)


def stream_customer_upserts(spark: SparkSession, source_dir: str, run_id: str | None = None) -> DataFrame:
    """Upsert the next customer extract, read as a stream, into freshly built silver customers.

    Readers of the silver customers see the changes of every batch as soon as it is written.  When the stream
    has caught up, the base and the changes are compacted into one new snapshot with the same rows.  A run
    called again under its ``run_id`` keeps its base and its changes and adds what arrived since it stopped.
    Without a base that keeps the contract of the table, readers keep what they had.
    """
    wh, run = Warehouse(spark), run_id or uuid.uuid4().hex
    folder = f"{wh.root}/streams/customer_upserts/{run}"
    deltas_dir = f"{folder}/deltas"
    base = parquet_or_none(spark, f"{folder}/base")
    if base is None:
        build_silver_customers(spark.read.parquet(_source_path(source_dir, "crm_cust_info")), RUN_TIME).write.parquet(f"{folder}/base")
        base = spark.read.parquet(f"{folder}/base")
    sound = not violations(base, SILVER_CONTRACTS["crm_cust_info"]).take(1)
    if sound and parquet_or_none(spark, deltas_dir) is None:
        wh.commit("silver", "crm_cust_info", f"{folder}/base")
    show = customer_changes_publisher(wh) if sound else None
    stream = read_stream(spark, source_dir, "crm_cust_info_next", BRONZE_SCHEMAS["crm_cust_info"])
    query = (
        best_row_per_id(stream)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch_writer(deltas_dir, base, show=show))
        .option("checkpointLocation", _checkpoint(spark, "customer_upserts", run))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return publish_checked(wh, "silver", "crm_cust_info", upserted_customers(spark, base, deltas_dir))[1]


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL stating the final result of the stateless streams over the whole input.


STREAM_LANDING_COUNTS_SQL = f"""
WITH r AS ({LANDING_REASONS_SQL}),
files AS (
    SELECT DISTINCT file_name, CASE split_part(file_name, '/', -1) {" ".join(f"WHEN '{f}' THEN '{t}'" for f, t in LANDING_FILES.items())} END AS bronze_table
    FROM landing_files)
SELECT files.file_name, files.bronze_table,
       CAST(count(r.line_no) FILTER (WHERE r.reason IS NULL) AS BIGINT) AS rows_loaded,
       CAST(count(r.line_no) FILTER (WHERE r.reason IS NOT NULL) AS BIGINT) AS rows_rejected
FROM files LEFT JOIN r ON r.file_name = files.file_name
GROUP BY files.file_name, files.bronze_table
"""
