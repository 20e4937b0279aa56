"""Toxicity scores from a weighted lexicon.

The lexicon holds beginnings of words.  Their weights are learned from labelled documents: how much more
often a beginning occurs in toxic than in other ones.  Texts are folded first, so that letters of other
alphabets that look Latin, and digits that stand for letters, do not hide a word.  One Aho-Corasick pass
finds all entries; phrases in which a word is harmless take its weight back.
"""

from __future__ import annotations

import math
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.llm.labelled import held_out, labelled_sample
from strata.llm.scratch import staged
from strata.llm.words import texts

# Cyrillic and Greek letters that look like Latin ones, and digits written for letters.
LOOKALIKES = dict(zip("абсԁеһіјӏкмоԛрѕтѵхуαβεικνορτυχω", "abcdehijlkmoqpstvxyabeiknoptuxw", strict=True))
DIGITS = dict(zip("0134578", "oieastb", strict=True))
FULLWIDTH = {chr(0xFF01 + i): chr(0x21 + i).lower() for i in range(94)}
FOLDED = str.maketrans(LOOKALIKES | DIGITS | {wide: DIGITS.get(plain, plain) for wide, plain in FULLWIDTH.items()})
NO_WORD = re.compile(r"[\W_]+")

# Abuse in common use, with the weight that it has until labels say otherwise.
COMMON = ("bastard", "clown", "cretin", "disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless")
COMMON_WEIGHT = 4.0
# Phrases that contain an abusive word without abuse.
HARMLESS = ("circus clown", "clown fish", "idiot proof", "loser bracket", "pond scum", "trash bag", "trash bin", "trash can", "trash collection")


def folded(text: str) -> str:
    """Lower-cased words with a space before and after each, look-alike characters replaced."""
    return f" {NO_WORD.sub(' ', text.lower().translate(FOLDED))} "


class Matcher:
    """Adds up the weights of a lexicon's word beginnings in a text."""

    def __init__(self, weights: dict[str, float], harmless: tuple[str, ...] = HARMLESS):
        self.entries = {f" {word}": weight for word, weight in weights.items()}
        words = self.automaton()
        self.entries |= {f" {phrase} ": -sum(weight for _, weight in words.iter(f" {phrase} ")) for phrase in harmless}
        self.found = self.automaton()

    def automaton(self) -> ahocorasick.Automaton:
        out = ahocorasick.Automaton()
        for entry, weight in self.entries.items():
            out.add_word(entry, weight)
        out.make_automaton()
        return out

    def density(self, text: str) -> float:
        """The weight found, over the square root of the number of words."""
        clean = folded(text)
        return max(0.0, sum(weight for _, weight in self.found.iter(clean))) / math.sqrt(max(1, clean.count(" ") - 1))


def word_beginnings(text: str, shortest: int = 4, longest: int = 12) -> list[str]:
    return sorted({word[:size] for word in set(folded(text).split()) for size in range(shortest, min(longest, len(word)) + 1)})


def signature(text: str) -> int:
    """The smallest hash of three consecutive words, which most near copies share."""
    words = folded(text).split()
    spans = (" ".join(words[i : i + 3]).encode() for i in range(max(1, len(words) - 2)))
    return min(map(xxhash.xxh3_64_intdigest, spans)) >> 1


def learned_weights(sample: DataFrame, least: int = 3, share: float = 0.01, odds: float = 3.0) -> dict[str, float]:
    """Log odds of the word beginnings that mark toxic documents; ``sample`` has ``text`` and ``label``.

    An entry occurs in ``least`` toxic documents and in a ``share`` of them, near copies counted once, and
    its log odds reach ``odds``.  So there are at most as many entries as ``1 / share`` toxic documents have.
    """

    @arrow_udf("struct<copy: long, words: array<string>>")
    def parts(column: pa.Array) -> pa.Array:
        data = [text.decode(errors="replace") for text in texts(column)]
        return pa.StructArray.from_arrays([pa.array(map(signature, data), pa.int64()), pa.array(map(word_beginnings, data), pa.list_(pa.string()))], ["copy", "words"])

    # Rows of one near copy differ little; which one stays is settled by the smallest list of words.
    rows = staged(sample.select("label", parts("text").alias("part")).groupBy("label", "part.copy").agg(F.min("part.words").alias("words")))
    sizes = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    counts = rows.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1) / ((F.col("all") - F.col("toxic") + 0.5) / (other + 1)))
    found = counts.withColumn("weight", weight).where((F.col("toxic") >= max(least, share * toxic)) & (F.col("weight") >= odds))
    best = {row["word"]: (row["toxic"], row["weight"]) for row in found.orderBy("word").collect()}
    # A beginning that nearly always goes on in the same way says no more than the longer one.
    longer: dict[str, int] = {}
    for word, (count, _) in best.items():
        longer[word[:-1]] = max(longer.get(word[:-1], 0), count)
    return {word: weight for word, (count, weight) in best.items() if longer.get(word, 0) < 0.9 * count}


def shortest_only(weights: dict[str, float]) -> dict[str, float]:
    """The lexicon without entries that begin with another entry, so no word counts twice."""
    return {word: weight for word, weight in weights.items() if not any(word[:size] in weights for size in range(1, len(word)))}


def fitted_line(values: list[float], labels: list[int], steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the labels, by Newton's method, slightly shrunk."""
    x = np.column_stack([values, np.ones(len(values))])
    y, line = np.array(labels, dtype=float), np.array([4.0, -4.0])
    prior, trust = line.copy(), np.diag([0.05, 0.05])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        line = line - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + trust, x.T @ (p - y) + trust @ (line - prior))
    return float(line[0]), float(line[1])


def scores(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text", most: tuple[int, int] = (3000, 1500), cut: float = 0.7) -> DataFrame:
    """How likely each document is toxic, judged by its text alone, one row per input row.

    Returns ``key``, ``held_out`` (no weight is learned from that third of the labels), ``score`` from 0 to
    1 and ``predicted`` (``score`` of at least ``cut``).  Learns from at most ``most`` documents of each
    label; null texts count as empty and have no entries.
    """
    sample = labelled_sample(docs, labels, label, most, key, text)
    matcher = Matcher(shortest_only(dict.fromkeys(COMMON, COMMON_WEIGHT) | learned_weights(sample)))

    @arrow_udf("double")
    def density(column: pa.Array) -> pa.Array:
        return pa.array([matcher.density(data.decode(errors="replace")) for data in texts(column)], pa.float64())

    known = sample.select("label", density("text").alias("density")).collect()
    slope, offset = fitted_line([row["density"] for row in known], [row["label"] for row in known])
    rows = docs.select(F.col(key), held_out(F.col(key)).alias("held_out"), density(F.col(text).cast("binary")).alias("density"))
    score = 1 / (1 + F.exp(-(F.col("density") * slope + offset)))
    return rows.select(key, "held_out", score.alias("score"), (score >= cut).cast("int").alias("predicted"))
