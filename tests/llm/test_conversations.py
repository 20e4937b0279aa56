"""Conversation repair against a plain search over all edits.  All turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from strata.llm import conversations, queries

SCHEMA = "conv_id long, turn long, role string, text string, tag string, conv string"
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        words = text.strip(" \t\n\x0b\f\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns, found):
    """Least (cost, letters, lines) over all edits, by a table of the rest of the conversation for every role before it."""
    rest = {last: (0, "", ()) if last in ("", "a") else (99, "", ()) for last in NEXT}
    rest["u"] = (2, "I", ("assistant:",))
    rest["s"] = (4, "II", ("user:", "assistant:"))
    for (_, role, text), fault in reversed(list(zip(turns, found, strict=True))):
        now = {}
        for last in NEXT:
            add = lambda cost, letter, line, to: (rest[to][0] + cost, letter + rest[to][1], line + rest[to][2])
            ways = [add(3, "D", (), last)]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role[:1] == NEXT[last] or (role[:1] == "s" and last == ""):
                    ways.append(add(extra, "K", (f"{role}:{text}",), role[:1]))
                ways.append(add(2 + extra, "R", (f"{NAMES[NEXT[last]]}:{text}",), NEXT[last]))
            now[last] = min(ways)
        for _ in range(6):
            for last, to in NEXT.items():
                now[last] = min(now[last], (now[to][0] + 2, "I" + now[to][1], (f"{NAMES[to]}:", *now[to][2])))
        rest = now
    return rest[""]


def expected(rows):
    out = {}
    for conv, group in itertools.groupby(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), key=lambda r: r[0]):
        turns = [(turn, " " if role is None else role, " " if text is None else text) for _, turn, role, text in group]
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.sha256(t[2].encode()).digest()))
        found = faults(turns)
        numbers = {t for t, _, _ in turns if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
        cost, audit, lines = cheapest(turns, found)
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        out[conv] = (conv, gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)
    return out


def invented(seed, count, length):
    dice = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "Go on", "", " \n", None, "End. ", "x\x85"] + [f"Line {i}." for i in range(9)]
    rows = []
    for conv in range(count):
        for turn in range(dice.randint(1, length)):
            rows.append((conv, dice.choice([turn, turn, turn, turn + 3, None]), dice.choice(roles), dice.choice(texts)))
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*row, "t", "c") for row in rows], SCHEMA)


def test_repairs_match_a_plain_search(spark):
    rows = invented(1, 400, 12) + [(None, i, "user", "Hm.") for i in range(3)] + [(900, None, "user", f"N{i}") for i in range(3)]
    found = {r["conv_id"]: tuple(r) for r in queries.repaired_conversations(frame(spark, rows).repartition(7)).collect()}
    assert found == expected(rows)


def test_one_long_conversation_is_spread_over_tasks(spark):
    rows = [(5, *row[1:]) for row in invented(2, 900, 4)] + invented(3, 20, 5)[:40]
    rows = [(conv, i if turn is not None else None, role, text and f"{text}{i % 700}.") for i, (conv, turn, role, text) in enumerate(rows)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        report, repaired = conversations.repair(frame(spark, rows))
        places = repaired.where("conversation = 5").select("place.part").distinct().count()
        found = {r["conv_id"]: tuple(r) for r in queries.repaired_conversations(frame(spark, rows)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert places > 4
    assert found == expected(rows)
    for audit in [r["audit"] for r in report.collect()]:
        assert re.fullmatch("[DIKR]+", audit)


def test_repaired_turns_alternate(spark):
    rows = invented(4, 60, 9)
    _, repaired = conversations.repair(frame(spark, rows))
    roles = {}
    for row in repaired.orderBy("place").collect():
        roles[row["conversation"]] = roles.get(row["conversation"], "") + row["role"][0]
    assert roles and all(re.fullmatch("s?(ua)+", word) for word in roles.values())


@pytest.mark.parametrize("rows", [[], [(1, 0, None, None)]])
def test_no_turns_and_only_blank_ones(spark, rows):
    found = [tuple(r) for r in queries.repaired_conversations(frame(spark, rows)).collect()]
    assert found == [(1, 0, 1, 0, 0, 0, 3, "D", hashlib.sha256().hexdigest())][: len(rows)]
