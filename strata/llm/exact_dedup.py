"""Exact deduplication with separate paths for frequent and for ordinary texts.

Texts are equal when they match after deleting ASCII white space.  Misra-Gries summaries, one per
partition, find the few texts that hold a large share of all rows; their exact sizes and winners are
small enough to broadcast, so their copies never meet in one task.  All other texts are grouped by an
ordinary shuffle of digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.scratch import staged

SPACES = " \t\n\x0b\f\r"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without ASCII white space; null counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), SPACES, ""), 256))


def preference(text: Column, key: Column) -> Column:
    """Orders equal texts: most characters first, then the smallest id, missing ids last."""
    return F.struct((-F.length(F.coalesce(text, F.lit("")))).alias("length"), key.isNull().alias("missing"), key.alias("id"))


def frequent_values(df: DataFrame, column: str, counters: int) -> DataFrame:
    """Every value of a binary column on more than ``2 / counters`` of the rows, and few others.

    A summary keeps at most ``counters`` values: when it overflows, all counts fall by the largest
    count that has to go.  Summaries add up to counts that are too low by ``rows / counters`` at most,
    so at most ``counters`` values can pass.
    """

    def summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = {}
        for batch in batches:
            for item in batch.column(0).value_counts().to_pylist():
                counts[item["values"]] = counts.get(item["values"], 0) + item["counts"]
            if len(counts) > counters:
                fall = sorted(counts.values(), reverse=True)[counters]
                counts = {value: count - fall for value, count in counts.items() if count > fall}
        yield pa.RecordBatch.from_pydict({column: pa.array(counts, pa.binary()), "low": pa.array(counts.values(), pa.int64())})

    parts = df.select(column).mapInArrow(summary, f"`{column}` binary, low long")
    least = df.count() / counters
    return parts.groupBy(column).agg(F.sum("low").alias("low")).where(F.col("low") >= least).select(column)


def groups(docs: DataFrame, key: str, text: str, counters: int) -> tuple[DataFrame, DataFrame]:
    """One small row per document, and the size and winner of each frequent digest."""
    rows = staged(
        docs.select(
            text_digest(F.col(text)).alias("digest"),
            preference(F.col(text), F.col(key)).alias("order"),
            F.monotonically_increasing_id().alias("tag"),
        )
    )
    # Each frequent text is verified by counting its exact copies; there are at most `counters`.
    frequent = rows.join(F.broadcast(frequent_values(rows, "digest", counters)), "digest")
    sizes = frequent.groupBy("digest").agg(F.count("*").alias("group_size"), F.min(F.struct("order", "tag")).alias("best"))
    return rows, staged(sizes)


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", counters: int = 1000) -> DataFrame:
    """For every document the one that stays of its group of equal texts.

    Returns ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, one row per input row.
    Null and white-space texts are equal to the empty text.  Of rows that tie in length and id exactly
    one is kept; a missing id gives way to any other.
    """
    rows, frequent = groups(docs, key, text, counters)
    heavy = rows.join(F.broadcast(frequent), "digest")
    alike = Window.partitionBy("digest")
    light = (
        rows.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
        .withColumn("group_size", F.count("*").over(alike))
        .withColumn("best", F.min(F.struct("order", "tag")).over(alike))
    )
    return heavy.unionByName(light).select(
        F.col("order.id").alias(key),
        F.col("best.order.id").alias("keep_id"),
        "group_size",
        (F.col("tag") == F.col("best.tag")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", counters: int = 1000) -> DataFrame:
    """The documents without their exact copies, all columns unchanged.

    Copies of frequent texts are dropped where they are read; only the rest is shuffled.
    """
    _, frequent = groups(docs, key, text, counters)
    rows = docs.select(
        F.struct("*").alias("row"),
        text_digest(F.col(text)).alias("digest"),
        preference(F.col(text), F.col(key)).alias("order"),
    )
    best = F.broadcast(frequent.select("digest", F.col("best.order").alias("best")))
    left = rows.join(best, "digest", "left").where(F.col("best").isNull() | F.col("order").eqNullSafe(F.col("best")))
    first = F.row_number().over(Window.partitionBy("digest").orderBy("order"))
    return left.withColumn("place", first).where("place = 1").select("row.*")
