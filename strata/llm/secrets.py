"""Scanning documents for credentials, including those whose parts stand apart.

Some strings are secrets by their form alone.  Others are too weak to report by themselves: a login, a short
password, a server address.  Those are reported only where complementary parts meet: a secret within the
same scope as an identifier or an endpoint.  Parts are joined on cells as long as the scope, so each part
meets only its neighbours.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.scratch import staged

ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
NAMED = "(?i:password|passwd|secret|token|api_?key)"
PLAIN = "[A-Za-z0-9+/_.=-]"
SIGNS = "[A-Za-z0-9+/_.=@!#%&*$^~?:-]"
# Follows a name whose value ``assign`` reports whole.
WHOLE = f"{ASSIGNED}{PLAIN}{{8,}}(?!{SIGNS})"


class Kind(NamedTuple):
    """A pattern; ``value`` is the group that needs ``least`` characters, ``weak`` kinds need a partner."""

    name: str
    secret: bool
    weak: bool
    pattern: str
    value: int = 0
    least: int = 1


# In the order in which kinds are listed where spans start together.
KINDS = (
    Kind("assign", True, False, f"({NAMED}){ASSIGNED}({PLAIN}+)", 2, 8),
    Kind("access", False, False, "AKIA[A-Z0-9]{12,}"),
    Kind("hex", True, False, "[0-9a-f]{32,}"),
    Kind("login", False, True, rf"(?i:user|username|login|account|client_?id){ASSIGNED}[A-Za-z0-9+/_.=@-]{{3,}}"),
    Kind("pass", True, True, f"(?:{NAMED}(?!{WHOLE})|(?i:pwd|pass|credential|private_?key)){ASSIGNED}{SIGNS}{{4,}}"),
    Kind("mixed", True, True, "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"),
    Kind("endpoint", False, True, r"""(?i:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[A-Za-z0-9.:@/_-]{4,}"""),
)


def matches(text: Column, number: int, kind: Kind) -> Column:
    """The lengths of a kind's leftmost non-overlapping matches and of the text before each."""
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hit"))
    long = lambda hit: F.length(F.regexp_extract(hit, kind.pattern, kind.value)) >= kind.least if kind.value else F.lit(True)
    return F.transform(
        F.filter(parts, lambda part: part["hit"].isNotNull()),
        lambda part, place: F.struct(
            F.lit(number).alias("kind"),
            place.alias("place"),
            F.length(part["before"]).alias("before"),
            F.length(part["hit"]).alias("length"),
            long(part["hit"]).alias("valid"),
        ),
    )


def linked(spans: DataFrame, scope: int) -> DataFrame:
    """The weak spans of which some part lies within ``scope`` characters of a complementary part."""
    secret = F.element_at(F.array(*(F.lit(kind.secret) for kind in KINDS)), F.col("kind") + 1)
    weak = F.element_at(F.array(*(F.lit(kind.weak) for kind in KINDS)), F.col("kind") + 1)
    cell = lambda place: F.floor(place / scope)
    parts = spans.select(
        F.col("doc").alias("other_doc"),
        (~secret).alias("wanted"),
        (F.col("start") - scope).alias("low"),
        (F.col("end") + scope).alias("high"),
        F.explode(F.sequence(cell(F.col("start") - scope), cell(F.col("end") + scope))).alias("other_cell"),
    )
    cells = F.explode(F.sequence(cell(F.col("start")), cell(F.col("end"))))
    candidates = spans.where(weak).withColumn("secret", secret).withColumn("cell", cells)
    near = (
        (F.col("doc") == F.col("other_doc"))
        & (F.col("cell") == F.col("other_cell"))
        & (F.col("secret") == F.col("wanted"))
        & (F.col("start") <= F.col("high"))
        & (F.col("end") >= F.col("low"))
    )
    return candidates.join(parts, near, "left_semi").select(spans.columns).distinct()


def secret_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = 200) -> DataFrame:
    """Where each document holds secrets, one row per input row.

    Returns ``key`` and ``spans``: an array of ``start``, ``kind`` (its place in ``KINDS``) and ``end`` in
    characters, the end exclusive, in that order.  Null and empty texts have none.  Rows are told apart by
    a tag of their own, so ids may repeat or be missing.
    """
    hits = F.concat(*(matches(F.col(text), number, kind) for number, kind in enumerate(KINDS)))
    rows = staged(docs.select(F.monotonically_increasing_id().alias("doc"), F.col(key).alias("id"), hits.alias("hits")))
    upto = Window.partitionBy("doc", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("before") + F.col("length")).over(upto)
    spans = rows.select("doc", F.inline("hits")).withColumn("end", end).where("valid")
    spans = staged(spans.select("doc", (F.col("end") - F.col("length")).alias("start"), "kind", "end"))
    strong = spans.where(F.col("kind").isin([number for number, kind in enumerate(KINDS) if not kind.weak]))
    found = strong.unionByName(linked(spans, scope)).groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    none = F.array().cast("array<struct<start: long, kind: int, end: long>>")
    return rows.join(found, "doc", "left").select(F.col("id").alias(key), F.coalesce("spans", none).alias("spans"))


def listed(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(kind.name) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
