"""Intermediate tables in the shared folder that the session names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from strata.settings import checkpoint_dir


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    Several later passes then share one computation, a lost executor costs no recomputation of what
    lies before, and Spark knows the table's size when it plans joins.  The folder holds only
    intermediate results; the operator of the cluster clears it as any checkpoint folder.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
