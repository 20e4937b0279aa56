"""Near-duplicate detection by SimHash fingerprints.

A fingerprint has a bit for each of 64 votes over the hashes of a text's word shingles; near copies
differ in few bits.  Fingerprints that may be near are those that agree outside as many bytes as bits may
differ.  Within such a group, a table of distances to reference fingerprints discards most pairs, because
two near fingerprints are almost equally far from any third one, and the survivors are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.llm.graph import components
from strata.llm.scratch import staged
from strata.llm.words import texts

SEED = 42
BLOCK = 1 << 16
PIVOTS = np.random.default_rng(64).integers(0, 1 << 63, 32, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fingerprint(text: bytes, shingle: int) -> int:
    """The signed 64-bit fingerprint of a text; zero without words."""
    words = text.lower().split()
    size = min(shingle, len(words))
    if not size:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-size])).tolist()
    ends = (ends[size - 1 :] - 1).tolist()
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at : at + BLOCK], ends[at : at + BLOCK], strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    @arrow_udf("long")
    def prints(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(data, shingle) for data in texts(column)], pa.int64())

    return prints(text.cast("binary"))


def near_links(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that connect all fingerprints at most ``bits`` apart, at most one for each fingerprint."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, links = np.arange(len(prints)), []
    while len(left):
        first, left = int(left[0]), left[1:]
        reached = [first]
        while reached and len(left):
            at = reached.pop()
            near = (np.abs(table[left] - table[at]) <= bits).all(axis=1)
            near[near] = np.bitwise_count(prints[left[near]] ^ prints[at]) <= bits
            found = left[near].tolist()
            left = left[~near]
            links += [(first, other) for other in found]
            reached += found
    return links


def near_edges(nodes: DataFrame, bits: int) -> DataFrame:
    """Edges between near fingerprints; ``nodes`` has distinct ``print`` and an ``id`` for each.

    Of the eight bytes, at most ``bits`` can differ.  So each fingerprint joins one group for every
    choice of ``bits`` bytes to ignore; a group holds no more than the values of those bytes.
    """
    ignored = [sum(0xFF << (8 * byte) for byte in out) for out in combinations(range(8), bits)]
    rests = [int(np.uint64(2**64 - 1 - some).view(np.int64)) for some in ignored]
    keys = [F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(rest)).alias("rest")) for i, rest in enumerate(rests)]
    members = nodes.select(F.explode(F.array(*keys)).alias("key"), F.struct("print", "id").alias("member"))
    groups = members.groupBy("key").agg(F.collect_list("member").alias("members")).where(F.size("members") > 1)

    @arrow_udf("array<struct<node: long, other: long>>")
    def linked(column: pa.Array) -> pa.Array:
        out = []
        for group in column:
            prints, ids = (np.asarray(group.values.field(i)) for i in (0, 1))
            out.append([{"node": ids[a], "other": ids[b]} for a, b in near_links(prints.view(np.uint64), bits)])
        return pa.array(out, pa.list_(pa.struct([("node", pa.int64()), ("other", pa.int64())])))

    return groups.select(F.explode(linked("members")).alias("edge")).select("edge.*")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, bits: int = 2) -> DataFrame:
    """The group of near copies of each document, one row per input row.

    Returns ``key``, ``print`` and ``component_id``, the smallest id reachable over fingerprints that
    differ in at most ``bits`` bits.  ``key`` is an integer column.  Texts without words share the
    fingerprint zero.  A row without id takes the group of its fingerprint, or none if no row with that
    fingerprint has an id.
    """
    rows = staged(docs.select(F.col(key).cast("long").alias("id"), fingerprints(F.col(text), shingle).alias("print")))
    nodes = staged(rows.where("id IS NOT NULL").groupBy("print").agg(F.min("id").alias("id")))
    groups = components(near_edges(nodes, bits)).withColumnRenamed("node", "id")
    found = staged(nodes.join(groups, "id", "left").select("print", F.coalesce("component", "id").alias("component_id")))
    return rows.join(found, "print", "left").select(F.col("id").alias(key), "print", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, bits: int = 2) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id, all columns unchanged.

    Ids may repeat or be missing: fingerprints form the groups, and a missing id gives way to any other.
    """
    number = F.col(key).cast("long")
    order = F.struct(number.isNull().alias("missing"), F.coalesce(number, F.lit(0)).alias("id"), F.xxhash64(text).alias("text")).alias("order")
    prints = staged(docs.select(order, fingerprints(F.col(text), shingle).alias("print")))
    nodes = staged(prints.groupBy("print").agg(F.min("order").alias("order")))
    groups = components(near_edges(nodes.select("print", F.col("print").alias("id")), bits)).withColumnRenamed("node", "print")
    kept = nodes.join(groups, "print", "left").groupBy(F.coalesce("component", "print")).agg(F.min("order").alias("order")).select("order")
    first = F.row_number().over(Window.partitionBy("order").orderBy("order"))
    rows = docs.select(F.struct("*").alias("row"), order).join(staged(kept), "order", "left_semi")
    return rows.withColumn("place", first).where("place = 1").select("row.*")
