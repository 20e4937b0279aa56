"""A quality classifier with subword embeddings.

A document is the average of learned vectors, one for each of its words and of the character n-grams in
them, all hashed into a table of fixed size.  A softmax layer turns the average into class probabilities.
Vectors and layer are trained together by stochastic gradient descent on a bounded labelled sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.llm.labelled import held_out, labelled_sample
from strata.llm.words import texts, word_hashes

BUCKET_BITS = 16
LONGEST = 4
FACTOR, SHIFT = np.uint32(0x9E3779B1), np.uint32(32 - BUCKET_BITS)
# Stands for a word that repeats the one before.
AGAIN = np.uint64(0x9FB21C651E98DF25)
PIECE = 1 << 20


def features(text: bytes, piece: int = PIECE) -> Iterator[np.ndarray]:
    """Buckets of the text's words, of words that repeat the one before, and of the n-grams inside words.

    Long texts come in pieces that overlap by what begins in one and ends in the next, so memory stays
    bounded and everything counts once.
    """
    words = text.split()
    if not words:
        return
    step = max(1, piece >> 3)
    for at in range(0, len(words), step):
        hashes = word_hashes(words[at : at + step + 1])
        again = np.full(np.count_nonzero(hashes[1:] == hashes[:-1]), AGAIN)
        yield (np.concatenate([hashes[:step], again]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    data = np.frombuffer(b" %b " % b" ".join(words), dtype=np.uint8)
    for start in range(0, len(data), piece):
        yield grams(data[start : start + piece + LONGEST - 1].astype(np.uint32), piece)


def grams(data: np.ndarray, starts: int) -> np.ndarray:
    """Buckets of all n-grams up to ``LONGEST`` that begin at one of the first ``starts`` bytes and hold no space
    but at their ends."""
    values, inside = data * FACTOR, np.ones(len(data), dtype=bool)
    words, out = data != 32, [values[:starts] >> SHIFT]
    for size in range(2, LONGEST + 1):
        values = (values[:-1] ^ data[size - 1 :]) * FACTOR
        if size > 2:
            inside = inside[: len(values)] & words[size - 2 :][: len(values)]
            out.append(values[:starts][inside[:starts]] >> SHIFT)
        else:
            out.append(values[:starts] >> SHIFT)
    return np.concatenate(out)


def bag(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The text's buckets and how often each occurs."""
    counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    for buckets in features(text):
        counts += np.bincount(buckets, minlength=len(counts))
    found = np.flatnonzero(counts)
    return found, counts[found]


def bags(text: Column) -> Column:
    """``buckets`` and ``counts`` of each text."""

    @arrow_udf("struct<buckets: array<int>, counts: array<long>>")
    def counted(column: pa.Array) -> pa.Array:
        found = [bag(data) for data in texts(column)]
        buckets = pa.array([buckets.astype(np.int32) for buckets, _ in found], pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([buckets, pa.array([counts for _, counts in found], pa.list_(pa.int64()))], ["buckets", "counts"])

    return counted(text)


class Model(NamedTuple):
    """What each bucket adds to the log odds of label 1, before averaging, and their offset."""

    weights: np.ndarray
    offset: float

    def score(self, text: bytes) -> float:
        total, count = 0.0, 0
        for buckets in features(text):
            total += float(self.weights[buckets].sum(dtype=np.float64))
            count += len(buckets)
        return float(1 / (1 + np.exp(-np.clip(total / max(1, count) + self.offset, -50, 50))))


def train(rows: list[tuple[list[int], list[int], int]], width: int = 16, epochs: int = 6, rate: float = 2.0, seed: int = 7) -> Model:
    """Stochastic gradient descent over the buckets, counts and label of each document.

    Without both labels the model knows only their share.
    """
    dice = np.random.default_rng(seed)
    known = []
    for buckets, counts, label in rows:
        shares = np.array(counts, dtype=np.int64) / max(1, sum(counts))
        known.append((np.array(buckets, dtype=np.int32), shares.astype(np.float32), label))
    vectors = dice.uniform(-1 / width, 1 / width, (1 << BUCKET_BITS, width)).astype(np.float32)
    layer, bias = dice.normal(0, 1, (width, 2)).astype(np.float32), np.zeros(2, dtype=np.float32)
    steps, done = max(1, epochs * len(known)), 0
    for _ in range(epochs):
        for at in dice.permutation(len(known)):
            buckets, share, label = known[at]
            mean = share @ vectors[buckets]
            odds = mean @ layer + bias
            gap = np.exp(odds - odds.max())
            gap /= gap.sum()
            gap[label] -= 1
            step = np.float32(rate * (1 - done / steps))
            # Shares are small; scaling by their norm lets every document move its average equally far.
            vectors[buckets] -= np.outer(share * (step / max(share @ share, np.float32(1e-9))) * np.float32(0.05), layer @ gap)
            layer -= step * np.outer(mean, gap) * np.float32(0.1)
            bias -= step * gap * np.float32(0.1)
            done += 1
    return Model((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def scores(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", most: tuple[int, int] = (1000, 2000)) -> DataFrame:
    """How likely each document has label 1, judged by its text alone, one row per input row.

    Returns ``key``, ``held_out`` (no model learns from that third of the labels), ``score`` from 0 to 1
    and ``predicted``.  Learns from at most ``most`` documents of each label; null texts count as empty.
    """
    rows = docs.select(F.col(key), F.col(text).alias("text"))
    found = rows.select(key, held_out(F.col(key)).alias("held_out"), scorer(docs, labels, label, key, text, most)(F.col("text").cast("binary")).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def scorer(docs: DataFrame, labels: DataFrame, label: str, key: str, text: str, most: tuple[int, int]):
    """An Arrow function from texts to scores, trained on a sample of the documents."""
    sample = labelled_sample(docs, labels, label, most, key, text)
    rows = sample.select(bags(F.col("text")).alias("bag"), "label", F.xxhash64("text").alias("place")).orderBy("place", "label")
    model = train([(row["bag"]["buckets"], row["bag"]["counts"], row["label"]) for row in rows.toLocalIterator()])

    @arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array([model.score(data) for data in texts(column)], pa.float64())

    return score


def drop_low_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", text: str = "text", most: tuple[int, int] = (1000, 2000), least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, all columns unchanged."""
    score = scorer(docs, labels, label, key, text, most)
    rows = docs.select(F.struct("*").alias("row"))
    return rows.where(score(F.col("row").getField(text).cast("binary")) >= least).select("row.*")
