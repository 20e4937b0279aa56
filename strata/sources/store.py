"""A snapshot table store on plain Parquet.

Parquet has no atomic replace, so every publish writes a complete new snapshot folder first and only
then adds one entry ``(version, path)`` to the table's small snapshot log.  Each entry has a folder of its
own, so jobs that publish one table at the same time don't disturb each other.  Readers take the newest
logged snapshot.  A load that fails part way therefore never touches what readers see, and a
snapshot, once logged, never changes.  An entry may also list folders of changed rows: readers then see the snapshot with
the latest change of each key in place of its row, and small changes need no rewrite of the table.  Everything goes through Spark readers and writers, so the
root may live on any file system the cluster can reach.  Nothing is ever deleted.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from strata.settings import warehouse_dir

LOG_SCHEMA = "version long, path string, changes array<string>, keys array<string>"
LAYERS = ("bronze", "silver", "gold")

# Replacing a view drops and creates it, so threads of one session take turns.
_CATALOG = threading.Lock()


def parquet_or_none(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Read ``path`` as Parquet, or None when nothing has been written there yet.

    Spark's own file system decides what exists; any other failure is raised.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def merged_sql(path: str, changes: Sequence[str], keys: Sequence[str]) -> str:
    """The rows of ``path``, those with changes replaced by the latest one, and new keys added.

    ``changes`` are folders with the same columns, oldest first, each holding a key at most once.
    """
    if not changes:
        return f"SELECT * FROM parquet.`{path}`"
    rows = " UNION ALL ".join(f"SELECT {number} AS number, struct(*) AS row FROM parquet.`{change}`" for number, change in enumerate(changes))
    same = " AND ".join(f"kept.`{key}` <=> latest.row.`{key}`" for key in keys)
    by_key = ", ".join(f"row.`{key}`" for key in keys)
    return f"""
        WITH latest AS (SELECT max_by(row, number) AS row FROM ({rows}) GROUP BY {by_key})
        SELECT * FROM parquet.`{path}` AS kept LEFT ANTI JOIN latest ON {same}
        UNION ALL SELECT row.* FROM latest"""


class Warehouse:
    """Layered tables under one root folder: ``<root>/<layer>/<table>/<snapshot>``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_dir(spark)).rstrip("/")

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _log_dir(self, layer: str, name: str) -> str:
        return f"{self.table_dir(layer, name)}/_snapshots"

    def _newest(self, layer: str, name: str) -> Row | None:
        """``path``, ``changes`` and ``keys`` of the newest log entry."""
        log = parquet_or_none(self.spark, f"{self._log_dir(layer, name)}/*", LOG_SCHEMA)
        return None if log is None else log.agg(F.max_by(F.struct("path", "changes", "keys"), "version")).first()[0]

    def snapshot_path(self, layer: str, name: str) -> str | None:
        """Path of the newest published snapshot, or None when the table was never published."""
        newest = self._newest(layer, name)
        return newest and newest["path"]

    def exists(self, layer: str, name: str) -> bool:
        return self.snapshot_path(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        newest = self._newest(layer, name)
        if newest is None:
            raise KeyError(f"{layer}.{name} has not been published")
        return self.spark.sql(merged_sql(newest["path"], newest["changes"] or [], newest["keys"] or []))

    def stage(self, layer: str, name: str, df: DataFrame, folders: str | None = None) -> str:
        """Write ``df`` as a candidate snapshot that readers do not see yet; returns its path.

        With ``folders`` each value of that column gets a folder of its own.
        """
        path = f"{self.table_dir(layer, name)}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path, partitionBy=folders)
        return path

    def commit(self, layer: str, name: str, path: str, changes: Sequence[str] = (), keys: Sequence[str] = ()) -> None:
        """Make a staged snapshot, with any changes to it, the current one by adding it to the snapshot log."""
        entry = self.spark.createDataFrame([(time.time_ns(), path, list(changes), list(keys))], LOG_SCHEMA)
        entry.coalesce(1).write.parquet(f"{self._log_dir(layer, name)}/{uuid.uuid4().hex}")
        self.register(layer, name, path, changes, keys)

    def commit_changes(self, layer: str, name: str, path: str, keys: Sequence[str], most: int = 50) -> None:
        """Show the rows in the folder ``path`` in place of those with the same ``keys``, and add new ones.

        The table must have one writer at a time.  Once ``most`` folders of changes lie on a snapshot, the
        merged rows are written as the next one, so reading stays cheap.
        """
        newest = self._newest(layer, name)
        changes = [*(newest["changes"] or []), path]
        self.commit(layer, name, newest["path"], changes, keys)
        if len(changes) >= most:
            self.publish(layer, name, self.read(layer, name))

    def publish(self, layer: str, name: str, df: DataFrame) -> str:
        """Write ``df`` as the table's next snapshot and make it the current one."""
        path = self.stage(layer, name, df)
        self.commit(layer, name, path)
        return path

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        """Add rows to an append-only table such as a log, in a folder of their own."""
        df.write.parquet(f"{self.table_dir(layer, name)}/{uuid.uuid4().hex}")

    def read_appended(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.table_dir(layer, name)}/*")

    def has_appended(self, layer: str, name: str) -> bool:
        return parquet_or_none(self.spark, f"{self.table_dir(layer, name)}/*") is not None

    def publish_empty(self, layer: str, name: str, schema: StructType) -> str:
        return self.publish(layer, name, self.spark.createDataFrame([], schema))

    def register(self, layer: str, name: str, path: str, changes: Sequence[str] = (), keys: Sequence[str] = ()) -> None:
        """Expose the snapshot in the session catalog as the view ``<layer>.<name>``."""
        with _CATALOG:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
            self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {merged_sql(path, changes, keys)}")

    def create_layers(self, tables: dict[str, dict[str, StructType]]) -> DataFrame:
        """Create the layer namespaces and empty typed tables that do not exist yet; safe to repeat.

        ``tables`` maps layer to ``{table: schema}``.  Returns one row per table with its status.
        """
        rows = []
        for layer, defs in tables.items():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
            for name, schema in defs.items():
                newest = self._newest(layer, name)
                if newest is None:
                    self.publish_empty(layer, name, schema)
                    rows.append((layer, name, "created", len(schema.fields)))
                else:
                    self.register(layer, name, newest["path"], newest["changes"] or [], newest["keys"] or [])
                    rows.append((layer, name, "exists", len(schema.fields)))
        return self.spark.createDataFrame(rows, "layer string, table_name string, status string, columns int")


def publish_view(df: DataFrame, name: str) -> None:
    """Replace the session view ``name`` with the lazy frame ``df`` (an unmaterialised view)."""
    df.createOrReplaceTempView(name)
