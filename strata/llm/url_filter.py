"""URL filtering with many pattern rules.

Each rule is filed under the rarest word that every matching URL must contain, counted over the URLs at
hand.  A URL's own words fetch the few rules filed under them, and only those run as regular expressions.

Patterns are written over ``host/path``: ``||`` at the start means the host or any of its subdomains,
``*`` any characters, ``^`` an edge between words; everything else stands for itself.
"""

from __future__ import annotations

import re
from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf


class Rule(NamedTuple):
    verdict: str
    pattern: str


# Words in host names or paths that mark advertising, gambling and adult sites, and pages without prose.
BLOCKED_WORDS = (
    "adserver", "ads", "adult", "banner", "bets", "betting", "bonus", "cart", "casino", "checkout", "coupon",
    "escort", "gambling", "jackpot", "login", "lottery", "payday", "poker", "porn", "signin", "slots", "spam",
    "torrent", "track", "tracker", "tracking", "viagra", "warez", "xxx",
)
DEFAULT_RULES = tuple(Rule("block", f"^{word}^") for word in BLOCKED_WORDS)

SIGNS = {"*": ".*", "^": r"(?:(?<![a-zA-Z0-9])|(?![a-zA-Z0-9]))"}


def expression(pattern: str, flags: int = 0) -> re.Pattern[str]:
    """The pattern as a regular expression to search for in ``host/path``."""
    start, rest = (r"^(?:[^/]*\.)?", pattern[2:]) if pattern.startswith("||") else ("", pattern)
    return re.compile(start + "".join(SIGNS.get(c) or re.escape(c) for c in rest), re.DOTALL | flags)


def literal_words(pattern: str) -> list[str]:
    """Whole words that every match contains: runs of letters and digits with an edge on both sides."""
    fixed = pattern if pattern.startswith(("||", "^")) else f"*{pattern}"
    return [w.lower() for w in re.findall(r"(?<![a-zA-Z0-9*])[a-zA-Z0-9]+(?=[^a-zA-Z0-9*])", fixed)]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path without query and fragment; both empty without ``://``."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"^(?s:.*?)://", "")), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def word_counts(addresses: DataFrame, words: set[str]) -> dict[str, int]:
    """In how many addresses each of the rules' words occurs; the result is no longer than ``words``."""
    split = F.array_distinct(F.split(F.lower("address"), "[^a-z0-9]+"))
    found = F.array_intersect(split, F.array(*map(F.lit, sorted(words)))) if words else F.array()
    rows = addresses.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return {row["word"]: row["count"] for row in rows}


class RuleIndex:
    """Rules by their rarest word; those without a whole word are tried on every URL."""

    def __init__(self, rules: list[Rule], counts: dict[str, int], flags: int = 0):
        self.rules = [(rule, expression(rule.pattern, flags)) for rule in rules]
        self.filed: dict[str, list[int]] = defaultdict(list)
        for number, rule in enumerate(rules):
            words = literal_words(rule.pattern)
            self.filed[min(words, key=lambda w: (counts.get(w, 0), w)) if words else ""].append(number)
        self.filed = dict(self.filed)

    def best(self, address: str) -> Rule | None:
        """The longest rule that fits; of equally long ones the first."""
        words = {"", *(word.lower() for word in re.findall("[a-zA-Z0-9]+", address))}
        tried = sorted(number for word in words for number in self.filed.get(word, ()))
        fitting = [self.rules[n][0] for n in tried if self.rules[n][1].search(address)]
        return max(fitting, key=lambda rule: len(rule.pattern), default=None)


def judged_urls(pages: DataFrame, site_rules: list[Rule], url: str = "url", rules: tuple[Rule, ...] = DEFAULT_RULES, otherwise: str = "allow") -> DataFrame:
    """All columns of ``pages`` in ``row``, and ``host``, ``path``, ``rule``, ``pattern`` and ``verdict``.

    ``site_rules`` decide first, the longest that fits; ``rule`` names it.  Else the longest fitting one
    of the general ``rules`` decides (``pattern``), else ``otherwise``.  Only site rules tell upper from
    lower case in paths.  A missing URL has empty parts and
    fits no rule.
    """
    host, path = url_parts(F.col(url))
    parts = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    every = [*site_rules, *rules]
    counts = word_counts(parts.select(F.concat("host", "path").alias("address")), {w for r in every for w in literal_words(r.pattern)})
    first, then = RuleIndex(site_rules, counts), RuleIndex(list(rules), counts, re.IGNORECASE)

    @arrow_udf("struct<rule: string, pattern: string, verdict: string>")
    def judge(addresses: pa.Array) -> pa.Array:
        out = []
        for address in addresses.to_pylist():
            site = first.best(address)
            general = None if site else then.best(address)
            out.append({"rule": site and site.pattern, "pattern": general and general.pattern, "verdict": (site or general or Rule(otherwise, "")).verdict})
        return pa.array(out, pa.struct([("rule", pa.string()), ("pattern", pa.string()), ("verdict", pa.string())]))

    return parts.withColumn("found", judge(F.concat("host", "path"))).select("row", "host", "path", "found.*")
