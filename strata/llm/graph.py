"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import staged


def smallest(pairs: DataFrame) -> DataFrame:
    """The smallest neighbour of each node.  Written out, so that the join with it sees two plain
    shuffles and adaptive execution can split the neighbours of a large node."""
    return staged(pairs.groupBy("node").agg(F.min("other").alias("least")))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches; ``edges`` has the columns ``node`` and ``other``.

    Alternates two steps until nothing changes: every node ties its larger neighbours to its smallest
    one, then its smaller neighbours and itself.  The edges never become more, long chains shrink by
    half and more in each round, and in the end every edge leads to the smallest node.  Returns ``node`` and
    ``component``, without the smallest nodes themselves and without nodes that have no edge.
    """
    ends = F.greatest("node", "other"), F.least("node", "other")
    pairs = staged(edges.where("node != other").select(ends[0].alias("node"), ends[1].alias("other")).distinct())
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.withColumnRenamed("other", "component")
        state = now
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = both.join(smallest(both), "node").where("other > node")
        larger = staged(larger.select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())
        least = smallest(larger)
        smaller = larger.join(least, "node").where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other"))
        pairs = staged(smaller.unionByName(least.withColumnRenamed("least", "other")).distinct())
