"""Near-duplicate detection by word shingles: MinHash signatures, a multi-index Hamming join, and a check of the full sets.

A signature keeps 16 bits of each of 84 minimum hashes and is split into 14 chunks of six values.  Two
signatures that differ in at most 27 values have a chunk with at most one error, so each is filed under
every chunk with every one of its values left out, and all such pairs meet.  Pairs at a similarity of exactly 0.8
that differ in more values still meet, except for about one in three million.

Texts of equal sets are one node.  In every bucket the nodes are first compared with its first and last one, which joins
large groups of copies by few comparisons.  Only buckets whose nodes are still in several groups are then
searched in full, in blocks of bounded size; texts go to the blocks that have to compare them, so what is shuffled
grows with the nodes and not with their pairs.

Every joined table grows with the documents, and Spark takes exploded buckets and compressed texts for much smaller than
they are.  So all joins here ask for a merge: a broadcast would collect such a table on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from strata.llm.graph import components
from strata.llm.scratch import staged
from strata.llm.words import joined, texts, window_hashes, word_hashes

CHUNKS, WIDTH = 14, 6
VALUES = CHUNKS * WIDTH
FURTHEST = 36  # more different values than sets at 0.8 have, but for one pair in some millions
TURN = np.random.default_rng(11).integers(1 << 62, 1 << 63, (2, VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PIECE = 1 << 12
BLOCK = 1 << 12  # signatures compared with each other in one place
RUN = 1 << 20  # shingles of the texts checked against each other in one place
SLOT_BITS = 7  # the lowest bits of a bucket's key say which chunk it is for and what it leaves out


def shingle_hashes(text: bytes, shingle: int) -> np.ndarray:
    """Hashes of the distinct shingles in order; of the whole sequence if it is shorter, none without words."""
    words = word_hashes(text.lower().split())
    return np.unique(window_hashes(words, min(shingle, len(words)))) if len(words) else words


def signature(hashes: np.ndarray) -> np.ndarray:
    """The lowest 16 bits of the least hash under each of the hash functions."""
    least = np.full(VALUES, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(hashes), PIECE):
        np.minimum(least, ((hashes[at : at + PIECE, None] ^ TURN[0]) * TURN[1]).min(axis=0), out=least)
    return least.astype(np.uint16)


def profiles(shingle: int):
    """Set size, digest of the set and signature of each text; null where there are no words."""

    def profile(column: pa.Array) -> pa.Array:
        out = []
        for text in texts(column):
            hashes = shingle_hashes(text, shingle)
            found = (xxhash.xxh3_128_digest(hashes.tobytes()), signature(hashes).tobytes()) if len(hashes) else (None, None)
            out.append({"size": len(hashes), "digest": found[0], "signature": found[1]})
        return pa.array(out, pa.struct([("size", pa.int64()), ("digest", pa.binary()), ("signature", pa.binary())]))

    return arrow_udf(profile, "struct<size: long, digest: binary, signature: binary>")


def unpacked(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), dtype=np.uint16).reshape(-1, VALUES)


def bucket_keys(signatures: pa.Array) -> pa.Array:
    """A key for every chunk and every value left out of it."""
    values = unpacked(signatures).astype(np.uint64)
    places = np.arange(VALUES, dtype=np.uint64)
    mixed = joined(values, np.broadcast_to(places, values.shape)).reshape(-1, CHUNKS, WIDTH)
    keys = joined(mixed.sum(axis=2, keepdims=True) - mixed, places.reshape(CHUNKS, WIDTH))
    keys = keys >> np.uint64(SLOT_BITS) << np.uint64(SLOT_BITS) | places.reshape(CHUNKS, WIDTH)
    return pa.ListArray.from_arrays(np.arange(0, keys.size + 1, VALUES, dtype=np.int32), pa.array(keys.ravel().view(np.int64)))


def close(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array((unpacked(left) != unpacked(right)).sum(axis=1) <= FURTHEST)


def similar(shingle: int, percent: int):
    """Whether the shared shingles of two texts make up ``percent`` of all their shingles."""

    def shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        size = min(shingle, len(words))
        return set(zip(*(words[i : len(words) - size + 1 + i] for i in range(size)), strict=True))

    def verdicts(left: pa.Array, right: pa.Array) -> pa.Array:
        out, last, one = [], None, set()
        for a, b in zip(texts(left), texts(right), strict=True):
            if a != last:
                last, one = a, shingles(a)
            other = shingles(b)
            shared = len(one & other)
            out.append(100 * shared >= percent * (len(one) + len(other) - shared))
        return pa.array(out)

    return arrow_udf(verdicts, "boolean")


def open_pairs(block: pa.ListScalar, slot: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each node of a block the later ones it has to be checked against.

    They are in another group, have a close signature, and share no bucket before this one, so that every pair is
    checked only once.  Of two blocks that meet, only pairs between them count.
    """
    parts, half = (np.asarray(block.values.field(name)) for name in ("component", "half"))
    values, alone = unpacked(block.values.field("signature")), len(np.unique(half)) == 1
    for i in range(len(parts) - 1):
        others = np.flatnonzero((parts[i + 1 :] != parts[i]) & (alone | (half[i + 1 :] != half[i]))) + i + 1
        wrong = (values[others] != values[i]).reshape(-1, CHUNKS, WIDTH)
        errors = wrong.sum(axis=2)
        chunk = (errors <= 1).argmax(axis=1)
        first = chunk * WIDTH + wrong[np.arange(len(others)), chunk].argmax(axis=1)
        yield i, others[(errors.sum(axis=1) <= FURTHEST) & (first == slot)]


def doubtful(blocks: pa.Array, slots: pa.Array) -> pa.Array:
    """The nodes of each block that have to be checked against another one, dealt out to tiles.

    A block is cut into runs of a bounded number of shingles, and the nodes of every two runs with something to check
    form a tile.  All but blocks of very long texts are one run.
    """
    out = []
    for block, slot in zip(blocks, slots.to_pylist(), strict=True):
        half, size = (np.asarray(block.values.field(name)) for name in ("half", "size"))
        run = np.unique(np.column_stack((half, np.cumsum(size) // RUN)), axis=0, return_inverse=True)[1].ravel()
        tiles: dict[tuple[int, int], set[int]] = {}
        for i, others in open_pairs(block, slot):
            for j in others.tolist():
                tiles.setdefault((min(run[i], run[j]), max(run[i], run[j])), set()).update((i, j))
        rows = [{"tile": f"{a}-{b}", "half": run[i], "at": i} for (a, b), nodes in tiles.items() for i in sorted(nodes)]
        found = block.values.take(pa.array([row.pop("at") for row in rows], pa.int64())).to_pylist()
        out.append([node | row for node, row in zip(found, rows, strict=True)])
    return pa.array(out, pa.list_(pa.struct([*blocks.type.value_type, pa.field("tile", pa.string())])))


def missing_links(shingle: int, percent: int):
    """Links between similar texts of a block, no more than it takes to join their groups."""

    def links(blocks: pa.Array, slots: pa.Array) -> pa.Array:
        out = []
        for block, slot in zip(blocks, slots.to_pylist(), strict=True):
            sets = [set(shingle_hashes(text, shingle).tolist()) for text in texts(block.values.field("text"))]
            nodes, parts = (block.values.field(name).to_pylist() for name in ("node", "component"))
            group, found = {part: part for part in parts}, []
            for i, others in open_pairs(block, slot):
                for j in others.tolist():
                    shared = len(sets[i] & sets[j]) if group[parts[i]] != group[parts[j]] else 0
                    if shared and 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                        old, new = group[parts[i]], group[parts[j]]
                        group = {part: new if now == old else now for part, now in group.items()}
                        found.append({"node": nodes[i], "other": nodes[j]})
            out.append(found)
        return pa.array(out, pa.list_(pa.struct([("node", pa.int64()), ("other", pa.int64())])))

    return arrow_udf(links, "array<struct<node: long, other: long>>")


def linked(pairs: DataFrame, nodes: DataFrame, rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs of nodes (``node``, ``other``) whose full sets are similar enough."""
    ordered = pairs.select(F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other")).where("node < other").distinct()
    signs = nodes.select("node", "signature")
    near = ordered.join(signs.hint("merge"), "node").join(signs.toDF("other", "second").hint("merge"), "other")
    near = staged(near.where(arrow_udf(close, "boolean")("signature", "second")).select("node", "other"))
    words = rows.select(F.col("tag").alias("node"), F.col("text").cast("binary").alias("text"))
    both = near.join(words.hint("merge"), "node").join(words.toDF("other", "second").hint("merge"), "other")
    return staged(both.where(similar(shingle, percent)("text", "second")).select("node", "other"))


def grouped(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` with the smallest node they reach as ``component``."""
    found = nodes.join(components(links).hint("merge"), "node", "left")
    return staged(found.withColumn("component", F.coalesce("component", "node")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies of each document, one row per input row.

    Two documents are linked if the distinct word shingles they share are at least ``percent`` (80 or more) of all
    they have.  Returns ``key``, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept`` (the
    document that gives the group its id).  A text with fewer words is a single shingle; one without words, or
    null, is linked with nothing.  A row without id takes the id of its group, if that has one, and is never ``kept``.
    """
    profile = profiles(shingle)(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), profile.alias("set"), F.monotonically_increasing_id().alias("tag"))
    rows = staged(rows.select("id", "text", "tag", "set.*"))
    nodes = rows.where("size > 0").groupBy("digest").agg(F.min("tag").alias("node"), F.min("id").alias("id"), F.first("size").alias("size"), F.first("signature").alias("signature"))
    nodes = staged(nodes)

    filed = nodes.select("node", F.explode(arrow_udf(bucket_keys, "array<long>")("signature")).alias("bucket"))
    buckets = filed.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count("*").alias("members"))
    members = staged(filed.join(staged(buckets.where("members > 1")).hint("merge"), "bucket"))
    ends = members.select("node", F.explode(F.array("first", "last")).alias("other"))
    links = linked(ends, nodes, rows, shingle, percent)

    parts = grouped(nodes, links).select("node", "component", "size", "signature")
    members = members.select("bucket", "node", "members").join(parts.hint("merge"), "node")
    split = members.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    blocks = F.ceil(F.col("members") / BLOCK)
    half, block = F.pmod(F.xxhash64("node"), blocks), ["bucket", "low", "high"]
    dealt = members.join(staged(split).hint("merge"), "bucket").select("*", half.alias("half"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("next"))
    dealt = dealt.withColumns({"low": F.least("half", "next"), "high": F.greatest("half", "next")})
    met = dealt.groupBy(*block).agg(F.collect_list(F.struct("node", "component", "half", "size", "signature")).alias("nodes"))
    slot = F.col("bucket").bitwiseAND((1 << SLOT_BITS) - 1)
    member = "node: long, component: long, half: long, size: long, signature: binary"
    doubts = met.select(*block, F.explode(arrow_udf(doubtful, f"array<struct<{member}, tile: string>>")("nodes", slot)).alias("one"))
    words = rows.select(F.col("tag").alias("node"), F.col("text").cast("binary").alias("text"))
    doubts = staged(doubts.select(*block, "one.*")).join(words.hint("merge"), "node")
    met = doubts.groupBy(*block, "tile").agg(F.collect_list(F.struct("node", "component", "half", "signature", "text")).alias("nodes"))
    rest = met.select(F.explode(missing_links(shingle, percent)("nodes", slot)).alias("pair")).select("pair.*")
    links = links.unionByName(staged(rest))

    groups = grouped(nodes, links)
    names = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    named = staged(groups.join(staged(names).hint("merge"), "component").select("digest", "component_id"))
    found = rows.select("id", "size", "digest").join(named.hint("merge"), "digest", "left")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id"))
    kept = F.coalesce(F.col("id") == component, F.lit(False))
    return found.select(F.col("id").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"), kept.alias("kept"))
