"""Run-wide settings shared by every job: the run time and where tables and checkpoints live."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import DataFrame, SparkSession

# The run time every job stamps and compares against, unless a caller passes its own.
RUN_TIME = dt.datetime(2026, 1, 1, 0, 0, 0)

WAREHOUSE_CONF = "spark.strata.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def is_local(spark: SparkSession) -> bool:
    """True when the session runs in Spark's single-machine local mode."""
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage with ``DataFrame.checkpoint``.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode session without that
    setting gets a fresh temporary folder, because there the Spark driver and its executors share one disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="strata-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used wherever two passes over the same rows must see identical partitions, such as the dense
    numbering that counts rows per range partition before numbering them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the bronze, silver and gold tables.

    ``spark.strata.warehouse.dir`` wins; otherwise a ``strata`` folder under ``spark.sql.warehouse.dir``, which every
    executor must reach, as for Spark's own tables.  A shared mount looks like any local path, so none is refused.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    return configured.rstrip("/") if configured else f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/strata"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract, stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
