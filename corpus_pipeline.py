"""The corpus pipeline: from raw documents to a training mix.

Each stage reads what the one before has kept and is written as Parquet, so a lost executor or a restart
costs one stage.  ``run`` applies all stages to the documents of a corpus folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import decontamination, exact_dedup, mixing, quality, simhash
from strata.llm.scratch import staged
from strata.settings import read_source


def keep_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Rejects documents that the quality classifier scores below one half."""
    return quality.drop_low_quality(docs, read_source(spark, source_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints differ in at most two bits."""
    return simhash.drop_near_duplicates(docs, shingle=3, bits=2)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Rejects documents of which a twentieth or more comes from benchmark items."""
    return decontamination.drop_contaminated(docs, read_source(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes documents so that sources reach their target weights, some of them twice."""
    return mixing.mix(docs)


STAGES = [
    ("quality classifier", keep_quality),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training mix made from ``<source_dir>/documents.parquet``."""
    docs = read_source(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir))
    return docs
