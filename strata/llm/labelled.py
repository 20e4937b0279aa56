"""Labelled documents for training, apart from those held out for testing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import staged


def held_out(key: Column) -> Column:
    """True for the third of all documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: tuple[int, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` (binary) and ``label`` of at most ``most[0]`` documents labelled 0 and ``most[1]`` labelled 1.

    Takes the first documents in the order of a hash of their ids.  Missing labels and ids don't count.
    """
    known = labels.where(F.col(key).isNotNull() & ~held_out(F.col(key))).select(F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
    picks = [known.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(count) for value, count in enumerate(most)]
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    return staged(rows.join(F.broadcast(reduce(DataFrame.unionByName, picks)), "id").select("text", "label"))
