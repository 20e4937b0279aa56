"""Removal of passages that repeat across documents.

Repeated windows are found level by level.  The first level looks at windows of half the length, of which
each document contributes the ones with the smallest hash in every stretch that a full window spans: equal
full windows always share one.  Only windows around a half that repeats are extended to twice the
length, and only documents that have some are read for it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.llm.scratch import staged
from strata.llm.words import covered, joined, texts, window_hashes, word_hashes

LONGS = pa.list_(pa.int64())


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def half_windows(text: bytes, half: int) -> np.ndarray:
    return window_hashes(word_hashes(text.split()), half)


def repeated(rows: DataFrame) -> DataFrame:
    """The windows that occur in more than one document, with the smallest id; ``rows`` has ``id`` and ``window``."""
    ends = rows.groupBy("window").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    return staged(ends.where("first_id < last_id").select("window", "first_id"))


def repeated_windows(docs: DataFrame, key: str, text: str, length: int) -> DataFrame:
    """For each document the hashes of its windows that also start in a document with a smaller id."""
    half = length // 2

    @arrow_udf("array<long>")
    def samples(column: pa.Array) -> pa.Array:
        """The half windows that stand for the full windows they lie in."""
        out = []
        for data in texts(column):
            halves = half_windows(data, half)
            some = len(halves) > length - half
            out.append(np.unique(sliding_minima(halves, length - half + 1)).view(np.int64) if some else [])
        return pa.array(out, LONGS)

    @arrow_udf("array<long>")
    def extended(column: pa.Array, repeats: pa.Array) -> pa.Array:
        """The full windows that hold one of the repeated halves."""
        out = []
        for data, known in zip(texts(column), repeats, strict=True):
            halves = half_windows(data, half)
            starts = np.flatnonzero(np.isin(halves, np.asarray(known.values).view(np.uint64)))
            near = covered(np.maximum(starts - (length - half), 0), length - half + 1, len(halves))
            full = full_windows(data, halves, length)
            out.append(np.unique(full[near[: len(full)]]).view(np.int64))
        return pa.array(out, LONGS)

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).cast("binary").alias("text"))
    halves = staged(rows.select("id", samples("text").alias("windows"))).select("id", F.explode("windows").alias("window"))
    known = halves.join(repeated(halves), "window").groupBy("id").agg(F.collect_set("window").alias("repeats"))
    full = staged(rows.join(known, "id").select("id", extended("text", "repeats").alias("windows")))
    windows = full.select("id", F.explode("windows").alias("window"))
    later = windows.join(repeated(windows), "window").where("id > first_id")
    return later.groupBy("id").agg(F.collect_set("window").alias("repeats"))


def full_windows(text: bytes, halves: np.ndarray, length: int) -> np.ndarray:
    """Windows of twice the half length, and of one word more if the length is odd."""
    half = length // 2
    if length % 2:
        return window_hashes(word_hashes(text.split()), length)
    return joined(halves[:-half], halves[half:]) if len(halves) > half else halves[:0]


def kept_words(text: bytes, repeats: np.ndarray | None, length: int) -> tuple[int, list[bytes]]:
    """The number of words and those outside all repeated windows."""
    words = text.split()
    if repeats is None or len(words) < length:
        return len(words), words
    full = full_windows(text, half_windows(text, length // 2), length)
    gone = covered(np.flatnonzero(np.isin(full, repeats)), length, len(words))
    return len(words), [word for word, out in zip(words, gone.tolist(), strict=True) if not out]


def with_repeats(docs: DataFrame, key: str, text: str, length: int) -> tuple[DataFrame, Column]:
    """The documents in ``row`` beside their repeated windows, and the text as bytes."""
    found = staged(repeated_windows(docs, key, text, length))
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"))
    return rows.join(found, "id", "left"), F.col("row").getField(text).cast("binary")


def windows_of(repeats: pa.ListScalar) -> np.ndarray | None:
    return np.asarray(repeats.values).view(np.uint64) if repeats.is_valid else None


def repeat_report(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """What the removal leaves of each document, one row per input row.

    Returns ``key``, ``n_words``, ``n_removed`` and ``kept_sha256`` of the words that stay, joined by
    single spaces.  A word goes if a window of ``length`` words around it also starts in a document with a
    smaller id.  Null texts have no words; a document without id stays whole and repeats nobody.
    """

    @arrow_udf("struct<n_words: long, n_removed: long, kept_sha256: string>")
    def report(column: pa.Array, repeats: pa.Array) -> pa.Array:
        out = []
        for data, known in zip(texts(column), repeats, strict=True):
            count, kept = kept_words(data, windows_of(known), length)
            out.append((count, count - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        columns = list(zip(*out, strict=True)) or [[], [], []]
        types = pa.int64(), pa.int64(), pa.string()
        return pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["n_words", "n_removed", "kept_sha256"])

    rows, data = with_repeats(docs, key, text, length)
    return rows.select(F.col("id").alias(key), report(data, "repeats").alias("found")).select(key, "found.*")


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """The documents without repeated passages; texts that have none, and all other columns, stay as they are."""

    @arrow_udf("string")
    def shortened(column: pa.Array, repeats: pa.Array) -> pa.Array:
        pairs = zip(texts(column), repeats, strict=True)
        return pa.array([b" ".join(kept_words(data, windows_of(known), length)[1]).decode() for data, known in pairs], pa.string())

    rows, data = with_repeats(docs, key, text, length)
    kept = F.when(F.col("repeats").isNull(), F.col("row").getField(text)).otherwise(shortened(data, "repeats"))
    return rows.select(F.col("row").withField(text, kept).alias("row")).select("row.*")
