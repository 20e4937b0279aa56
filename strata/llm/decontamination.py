"""Removal of benchmark passages from training documents.

The windows of all benchmark items form a hash set that every task holds.  Documents are scanned once:
their windows are hashed, looked up, and each hit is verified word by word.  A benchmark larger than one
set may hold is split into several, each applied to every document in a pass of its own, so nothing is left out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.llm.scratch import staged
from strata.llm.words import covered, texts, window_hashes, word_hashes

# Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def item_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(FOLD).split()


class Windows(NamedTuple):
    """Distinct windows of one length, sorted by hash: where each lies in the text, and the items that hold it.

    The items of window ``i`` are ``items[first[i] : first[i + 1]]``.
    """

    hashes: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    items: np.ndarray


def distinct_windows(text: bytes, hashes: np.ndarray, begin: np.ndarray, end: np.ndarray, items: np.ndarray) -> Windows:
    """Windows with the same words become one; those that only share a hash stay apart."""
    order = np.argsort(hashes, kind="stable")
    hashes, begin, end, items = hashes[order], begin[order], end[order], items[order]
    leader, seen = np.arange(len(hashes)), {}
    for i in (np.flatnonzero(hashes[1:] == hashes[:-1]) + 1).tolist():
        if i == 1 or hashes[i - 2] != hashes[i]:
            seen = {text[begin[i - 1] : end[i - 1]]: i - 1}
        leader[i] = seen.setdefault(text[begin[i] : end[i]], i)
    pairs = np.unique(np.column_stack([leader, items]), axis=0)
    found, first = np.unique(pairs[:, 0], return_index=True)
    return Windows(hashes[found], begin[found], end[found], np.append(first, len(pairs)).astype(np.uint32), pairs[:, 1].astype(np.uint32))


class WindowSet:
    """The windows of some benchmark items, in arrays of 24 bytes a window beside the text."""

    def __init__(self, items: list[tuple[str, bytes]], length: int):
        self.names = [name for name, _ in items]
        parts: dict[int, list[tuple[np.ndarray, ...]]] = defaultdict(list)
        lines, offset = [], 0
        for item, (_, text) in enumerate(items):
            words = item_words(text)
            if not words:
                continue
            size = min(length, len(words))
            ends = offset + np.cumsum([len(word) + 1 for word in words]) - 1
            begin = np.append(offset, ends[:-1] + 1)[: len(words) - size + 1]
            hashes = window_hashes(word_hashes(words), size)
            parts[size].append((hashes, begin.astype(np.uint32), ends[size - 1 :].astype(np.uint32), np.full(len(hashes), item, np.uint32)))
            lines.append(b" ".join(words))
            offset += len(lines[-1]) + 1
        self.text = b" ".join(lines)
        self.windows = {size: distinct_windows(self.text, *map(np.concatenate, zip(*found, strict=True))) for size, found in parts.items()}

    def scan(self, text: bytes) -> tuple[int, np.ndarray, set[str]]:
        """The number of words, the places of hit words, and the items with windows in the text."""
        words = item_words(text)
        hashes, hit, items = word_hashes(words), np.zeros(len(words), dtype=bool), set()
        for size, known in self.windows.items():
            windows = window_hashes(hashes, size)
            at = np.searchsorted(known.hashes, windows)
            likely = np.flatnonzero(known.hashes[np.minimum(at, len(known.hashes) - 1)] == windows)
            starts, held = [], set()
            for start, place in zip(likely.tolist(), at[likely].tolist(), strict=True):
                span = b" ".join(words[start : start + size])
                while place < len(known.hashes) and known.hashes[place] == windows[start]:
                    if self.text[known.begin[place] : known.end[place]] == span:
                        starts.append(start)
                        held.add(place)
                        break
                    place += 1
            for place in held:
                items.update(known.items[known.first[place] : known.first[place + 1]].tolist())
            if starts:
                hit |= covered(np.array(starts), size, len(words))
        return len(words), np.flatnonzero(hit), {self.names[item] for item in items} - {None}


def scanner(items: list[tuple[str, bytes]], length: int):
    """An Arrow function from texts to word count, hit places and benchmark items."""
    windows = WindowSet(items, length)

    @arrow_udf("struct<n_words: long, places: array<int>, items: array<string>>")
    def scan(column: pa.Array) -> pa.Array:
        found = [windows.scan(text) for text in texts(column)]
        return pa.StructArray.from_arrays(
            [
                pa.array([n for n, _, _ in found], pa.int64()),
                pa.array([places.astype(np.int32) for _, places, _ in found], pa.list_(pa.int32())),
                pa.array([sorted(names) for _, _, names in found], pa.list_(pa.string())),
            ],
            ["n_words", "places", "items"],
        )

    return scan


def benchmark_sets(benchmark: DataFrame, item: str, item_text: str, set_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in sets of at most ``set_bytes`` of text, or one item; one empty set if there are none."""
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).cast("binary").alias("text"))
    part: list[tuple[str, bytes]] = []
    size = 0
    for row in rows.where("text IS NOT NULL").toLocalIterator():
        if part and size + len(row["text"]) > set_bytes:
            yield part
            part, size = [], 0
        part.append((row["item"], bytes(row["text"])))
        size += len(row["text"])
    yield part


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    length: int = 13,
    set_bytes: int = 32 << 20,
) -> DataFrame:
    """The documents in ``row``, and ``found``: ``n_words``, ``places`` (hit words) and ``items`` (ids as strings).

    A window is ``length`` words of an item, or the whole item if it has fewer.  The benchmark is read
    to the Spark driver in sets of at most ``set_bytes`` of text, or one item.  Each further set takes a pass of
    its own over the written documents, so no task holds more than one.  Null texts have no words,
    and an item without id hits words but is not listed.
    """
    rows = docs.select(F.struct("*").alias("row"))
    for number, part in enumerate(benchmark_sets(benchmark, item, item_text, set_bytes)):
        found = scanner(part, length)
        if not number:
            rows = rows.select("row", found(F.col("row").getField(text).cast("binary")).alias("found"))
            continue
        rows = staged(rows).withColumn("more", found(F.col("row").getField(text).cast("binary")))
        both = F.struct(
            F.col("found.n_words").alias("n_words"),
            F.array_union("found.places", "more.places").alias("places"),
            F.array_sort(F.array_union("found.items", "more.items")).alias("items"),
        )
        rows = rows.select("row", both.alias("found"))
    return rows


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", one_in: int = 20) -> DataFrame:
    """How much of each document comes from the benchmark, one row per input row.

    Returns ``key``, ``n_words``, ``n_hit``, ``n_items``, ``items`` and ``contaminated``: true when hit
    words make up at least one in ``one_in`` words of the document.  An empty benchmark hits nothing.
    """
    hits = benchmark_hits(docs.select(*{key, text}), benchmark, text).select(F.col("row").getField(key).alias(key), "found")
    n_words, n_hit = F.col("found.n_words"), F.size("found.places").cast("long")
    return hits.select(
        key,
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.col("found.items").alias("items"),
        ((n_hit > 0) & (n_hit * one_in >= n_words)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", one_in: int = 20) -> DataFrame:
    """The documents with fewer benchmark words than one in ``one_in``, all columns unchanged."""
    rows = benchmark_hits(docs, benchmark, text)
    n_hit = F.size("found.places")
    return rows.where((n_hit == 0) | (n_hit * one_in < F.col("found.n_words"))).select("row.*")


def cut_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without their benchmark words; all other characters and columns stay."""

    @arrow_udf("string")
    def without(column: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for data, gone in zip(texts(column), places.to_pylist(), strict=True):
            dropped, parts, end = set(gone), [], 0
            for place, word in enumerate(WORD.finditer(data)):
                if place in dropped:
                    parts.append(data[end : word.start()])
                    end = word.end()
            out.append(b"".join([*parts, data[end:]]).decode())
        return pa.array(out, pa.string())

    rows = benchmark_hits(docs, benchmark, text).select("row", "found.places")
    whole = F.col("row").getField(text)
    kept = F.when(F.size("places") > 0, without(whole.cast("binary"), F.col("places"))).otherwise(whole)
    return rows.select(F.col("row").withField(text, kept).alias("row")).select("row.*")
