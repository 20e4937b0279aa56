"""Reading real CSV files as numbered lines, with the same line rules as landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.settings import reliable_checkpoint
from strata.sources.landing import classify_lines


def read_csv_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The lines of text files: ``file_name`` (full path), ``line_no`` from 1, and ``line``.

    Only a line feed ends a line, so a carriage return before it stays visible to the line rules.  Folders
    named ``<column>=<value>`` on the way to a file become text columns, which may replace ``file_name``.

    Large files are read in blocks by many tasks.  A task only knows where a line stands in its block, so
    the lines are checkpointed with that position, and the lines in the blocks before are added to it.
    """
    columns = spark.read.text(paths).columns
    text = spark.read.schema(", ".join(f"`{c}` string" for c in columns)).option("lineSep", "\n").text(paths)
    named = columns[1:] if "file_name" in columns else [*columns[1:], F.col("_metadata.file_path").alias("file_name")]
    lines = reliable_checkpoint(
        text.select(
            *named,
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_at"),
        )
    )
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        lines.groupBy("_file", "_block")
        .agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
        .select("_file", "_block", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    )
    numbered = lines.join(blocks, ["_file", "_block"]).withColumn("line_no", F.col("_at") + F.col("_shift"))
    return numbered.drop("_file", "_block", "_at", "_shift")


def csv_ingest(spark: SparkSession, paths: str | list[str], schema: StructType, max_string: int = 50) -> DataFrame:
    """Typed rows of the files plus ``reason`` (NULL for a loadable line); each file's first line is skipped."""
    return classify_lines(read_csv_lines(spark, paths).where("line_no > 1"), schema, max_string)
