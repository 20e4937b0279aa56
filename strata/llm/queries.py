"""The operators applied to the tables of a corpus folder; each query takes ``(spark, source_dir)``."""

from __future__ import annotations

from hashlib import sha256
from secrets import token_bytes

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import clustering, conversations, decontamination, exact_dedup, minhash, mixing, pii, quality, secrets, simhash, substring_dedup, toxicity, url_filter
from strata.llm.url_filter import Rule
from strata.settings import read_source

SITE_RULES = [
    Rule("allow", "||org/"),
    Rule("block", "||example.org/es/"),
    Rule("block", "||example.org/en/1"),
    Rule("allow", "||com/fr/"),
    Rule("block", "||com/de/"),
]


# Names the secret that pseudonyms depend on.
PSEUDONYM_KEY_CONF = "spark.strata.pseudonym.key"
EMPTY_SHA256 = sha256().hexdigest()


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages to crawl or keep by their URL, and the site rule that says so."""
    found = url_filter.judged_urls(read_source(spark, source_dir, "pages"), SITE_RULES)
    return found.select("row.page_id", "host", "path", F.ltrim("rule", F.lit("|")).alias("rule"), "verdict", "pattern")


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many secrets every document holds, and where."""
    found = secrets.secret_spans(read_source(spark, source_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda span: span["kind"] < 3)
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secrets.listed(base), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is prose worth training on."""
    return quality.scores(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is abusive."""
    return toxicity.scores(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels"))


def private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal data, and how many values of each form it had.

    Without a key in the session one is drawn for this call, and nobody can turn its pseudonyms back.
    """
    key = spark.conf.get(PSEUDONYM_KEY_CONF, "").encode() or token_bytes(32)
    docs = read_source(spark, source_dir, "documents")
    return docs.select("doc_id", pii.pseudonyms(F.col("text"), key).alias("new")).select("doc_id", "new.text", "new.found")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the copy that stays when equal texts are removed."""
    return exact_dedup.exact_duplicates(read_source(spark, source_dir, "documents"))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near copies."""
    found = simhash.near_duplicates(read_source(spark, source_dir, "documents"), shingle=3, bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones."""
    return substring_dedup.repeat_report(read_source(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document go into a mix with fixed source weights."""
    return mixing.mix_plan(read_source(spark, source_dir, "documents"))


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    found = decontamination.contamination(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", items, "contaminated")


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of every conversation of ``turns``."""
    report, repaired = conversations.repair(turns)
    found = report.join(conversations.transcript_digests(repaired), F.col("conversation").eqNullSafe(F.col("name")), "left")
    digest = F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("repaired_sha256")
    return found.select(F.col("conversation").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", digest)


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every embedding and how tight it is."""
    return clustering.clusters(read_source(spark, source_dir, "embeddings"))


def shingle_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of every document among those that share four fifths of their word pairs."""
    return minhash.near_duplicates(read_source(spark, source_dir, "documents"), shingle=2)
