"""Mixing sources to target weights by thresholds on a hash of each document.

Every document has a fixed place between 0 and 1 given by its hash.  A source takes all documents as many
whole times as its target holds them, and once more those below a threshold.  The threshold comes from
histograms: words are summed by source and hash bucket, the bucket in which the budget runs out is found,
and only that bucket is divided further.  Nothing is sorted, and taking the documents is a filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.scratch import staged

WORD = r"[^\x20\x09-\x0D]+"
# Low bits of the place that each level of the histogram leaves open; places have 63 bits.
LEVELS = (51, 39, 27, 0)


def place(key: Column, text: Column) -> Column:
    """The document's place, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(key, text), 1)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """The words that each source gives to the mix; ``sizes`` has ``source`` and ``source_size``.

    Sources in order, null last, take the weights in turn and divide ``share`` of all words.  A source
    gives at most ``most`` times its words; what is above goes to the others by weight.  Sources fill up
    in the order of ``limit / weight``, so the level that the others reach is the first one that leaves
    a source below its limit.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), turn + 1)
    limits = sizes.select("*", weight.alias("weight"), (F.col("source_size") * most).alias("limit"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after, whole = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing), Window.partitionBy(F.lit(1))
    rest = F.sum("source_size").over(whole) * share - F.coalesce(F.sum("limit").over(before), F.lit(0))
    levels = limits.withColumn("level", rest / F.sum("weight").over(after))
    below = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    return levels.withColumn("level", F.max(below).over(whole)).select(
        "source", "source_size", F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("limit")), F.col("limit")).cast("double").alias("target")
    )


def thresholds(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """For each source its target, how often it takes all documents, and below which place once more.

    ``sizes`` has ``source``, ``size`` and ``place`` of every document.  At the last level a bucket is
    one place; it is taken if that brings the source closer to its target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    target = source_targets(totals, weights, share, most)
    times = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    state = staged(
        target.withColumn("times", times)
        .withColumn("need", F.col("target") - F.col("times") * F.col("source_size"))
        .withColumn("bucket", F.lit(0).cast("long"))
    )
    above = 63
    for bits in LEVELS:
        edge = state.select(F.col("source").alias("s"), "need", F.col("bucket").alias("b"))
        inside = sizes.join(edge, F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("place", above) == F.col("b")))
        sums = inside.groupBy("source", "need", F.shiftright("place", bits).alias("bucket")).agg(F.sum("size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        first = (
            sums.withColumn("running", running)
            .where("running >= need")
            .groupBy(F.col("source").alias("s"))
            .agg(F.min(F.struct("bucket", "running", "words")).alias("edge"))
        )
        left = F.least(F.col("need") - (F.col("edge.running") - F.col("edge.words")), F.col("edge.words"))
        state = staged(
            state.join(first, F.col("source").eqNullSafe(F.col("s")), "left").select(
                "source", "source_size", "target", "times", F.coalesce(left, F.lit(0.0)).alias("need"), F.coalesce("edge.bucket", F.lit(0)).alias("bucket"), F.col("edge.words").alias("words")
            )
        )
        above = bits
    closer = (F.col("need") * 2 > F.col("words")).cast("long")
    return staged(state.select("source", "source_size", "target", "times", (F.col("bucket") + F.coalesce(closer, F.lit(0))).alias("cut")))


def document_sizes(docs: DataFrame, key: str, text: str, source: str) -> DataFrame:
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col(key).alias("key"), F.col(source).alias("source"), words.alias("size"), place(F.col(key), F.col(text)).alias("place"))


def copies(rows: DataFrame, cuts: DataFrame, source: Column, where: Column) -> DataFrame:
    """Adds how often the mix takes each row.  The thresholds are a written table with one row per
    source, which Spark broadcasts if it is small."""
    cuts = cuts.select(F.struct("*").alias("mix"))
    return rows.join(cuts, source.eqNullSafe(F.col("mix.source")), "left").withColumn(
        "copies", F.col("mix.times") + (where < F.col("mix.cut")).cast("int")
    )


def mix_plan(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """How many words of each document the mix takes, repeats counted, one row per input row.

    Returns ``key``, ``size``, ``source_size``, ``target`` and ``taken``.  A document is taken whole or
    not at all, up to ``most`` times, so a source misses its target by half a document at most.  Missing
    sources form a source of their own; rows that repeat in id and text are taken together.
    """
    sizes = staged(document_sizes(docs, key, text, source))
    cuts = thresholds(sizes, weights, share, most)
    return copies(sizes, cuts, F.col("source"), F.col("place")).select(
        F.col("key").alias(key),
        "size",
        F.col("mix.source_size").alias("source_size"),
        F.col("mix.target").alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """The mixed corpus: the documents taken, each as often as it is taken, all columns unchanged."""
    cuts = thresholds(staged(document_sizes(docs, key, text, source)), weights, share, most)
    rows = docs.select(F.struct("*").alias("row"))
    column = F.col("row").getField
    taken = copies(rows, cuts, column(source), place(column(key), column(text))).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
