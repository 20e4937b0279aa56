"""URL rules, benchmark decontamination and mixing against brute-force versions."""

import re
import time

import numpy as np
import pytest

from strata.llm import decontamination, mixing, url_filter
from strata.llm.queries import SITE_RULES
from strata.llm.url_filter import Rule
from tests.llm.corpus import SCHEMA, documents, passages, texts

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def test_urls_follow_the_longest_site_rule(spark):
    urls = {
        "https://a.example.org/es/5": ("a.example.org", "/es/5", "example.org/es/", "block"),
        "http://EXAMPLE.org/en/12?x=/es/": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2#top": ("example.org", "/en/2", "org/", "allow"),
        "https://org/": ("org", "/", "org/", "allow"),
        "https://org?q": ("org", "", None, "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://x.com/fr/casino": ("x.com", "/fr/casino", "com/fr/", "allow"),
        "https://x.com/FR/casino": ("x.com", "/FR/casino", None, "block"),
        "https://x.com/Casino/": ("x.com", "/Casino/", None, "block"),
        "https://x.com/a/LOGIN": ("x.com", "/a/LOGIN", None, "block"),
        "https://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "https://free-bets.net/a": ("free-bets.net", "/a", None, "block"),
        "https://alphabets.net/a": ("alphabets.net", "/a", None, "allow"),
        "x.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([*((u, "h") for u in urls), (None, "h")], "url string, host string")
    found = {r["row"]["url"]: r for r in url_filter.judged_urls(pages, SITE_RULES).collect()}
    assert tuple(found.pop(None))[1:3] == ("", "")
    assert {u: (r["host"], r["path"], r["rule"] and r["rule"].strip("|"), r["verdict"]) for u, r in found.items()} == urls


def test_rule_index_agrees_with_trying_every_rule():
    rules = [Rule("block", p) for p in ("||a.b/c", "^x^", "x*z", "||b/", "*-y^", "b/c", "||a.*/q^")]
    index = url_filter.RuleIndex(rules, {"a": 5, "b": 1})
    for address in ("a.b/c", "q.a.b/cd", "x/z", "ax/yz", "b/", "n-y/", "ab/c", "a.n/q", "a.n/qq", "", "Kx/-Y"):
        fits = [r for r in rules if url_filter.expression(r.pattern).search(address)]
        assert index.best(address) == max(fits, key=lambda r: len(r.pattern), default=None)


def plain_hits(text, items, length=13):
    words, hit, names = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), set(), set()
    for name, item in items:
        own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        size = min(length, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if size else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in windows:
                hit.update(range(at, at + size))
                names.add(name)
    return len(words), len(hit), sorted(names)


@pytest.mark.parametrize("set_bytes", [32 << 20, 200])
def test_benchmark_hits_match_brute_force(spark, set_bytes):
    values = texts()
    shared = passages(77, 6, 30)
    values += [f"{values[20]} {s.upper().replace(' ', ', ')}" for s in shared] + [s[:60] for s in shared]
    docs = documents(spark, values)
    items = [("10", shared[0]), ("9", shared[1]), ("8", shared[0] + " more"), ("7", "one"), ("6", None), ("5", ""), ("4", values[30])]
    benchmark = spark.createDataFrame([*items, (None, shared[2])], "item_id string, text string")
    hits = decontamination.benchmark_hits(docs, benchmark, set_bytes=set_bytes)
    found = {r["doc_id"]: (r["h"]["n_words"], len(r["h"]["places"]), r["h"]["items"]) for r in hits.select("row.doc_id", hits["found"].alias("h")).collect()}
    assert hits._jdf.queryExecution().optimizedPlan().toString().count("scan(") == 1
    by_id = {r["doc_id"]: r["text"] for r in docs.collect()}
    expected = {i: plain_hits(t, [*items, ("", shared[2])]) for i, t in by_id.items()}
    assert found == {i: (n, h, [x for x in names if x]) for i, (n, h, names) in expected.items()}
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    clean = {i for i, (n, h, _) in expected.items() if h == 0 or 20 * h < n}
    assert {r["doc_id"] for r in left.collect()} == clean and 0 < len(clean) < len(by_id)
    cut = {r["doc_id"]: r["text"] for r in decontamination.cut_spans(docs, benchmark).collect()}
    for i, (n, h, _) in expected.items():
        assert cut[i] == by_id[i] if h == 0 else len(WORD.findall(cut[i])) == n - h


def test_repetitive_texts_take_one_comparison_per_window():
    text = b"again " * 100_000
    windows = decontamination.WindowSet([("a", text), ("b", text), (None, text)], 13)
    assert len(windows.windows[13].hashes) == 1
    began = time.monotonic()
    n_words, places, items = windows.scan(text)
    assert (n_words, len(places), items) == (100_000, 100_000, {"a", "b"})
    assert time.monotonic() - began < 10


def test_a_window_set_takes_few_times_its_text():
    text = " ".join(passages(8, 1, 200_000)).encode()
    found = decontamination.WindowSet([("a", text)], 13)
    assert len(found.text) + sum(array.nbytes for array in found.windows[13]) < 9 * len(text)


def test_windows_that_share_a_hash_stay_apart():
    text, one = b"aa bb aa cc", np.ones(4, np.uint64)
    begin, items = np.array([0, 3, 6, 9], np.uint32), np.array([0, 0, 1, 1], np.uint32)
    found = decontamination.distinct_windows(text, one, begin, begin + 2, items)
    assert found.begin.tolist() == [0, 3, 9] and found.first.tolist() == [0, 2, 3, 4] and found.items.tolist() == [0, 1, 0, 1]


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, spare = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    while spare > 1e-9:
        free = [s for s in sizes if target[s] < most * sizes[s] - 1e-9]
        whole, given = sum(weight[s] for s in free), spare
        for s in free:
            target[s] += given * weight[s] / whole
            spare -= given * weight[s] / whole
        for s in free:
            over = max(0, target[s] - most * sizes[s])
            target[s] -= over
            spare += over
    return target


def test_mix_reaches_the_targets(spark):
    docs = documents(spark, texts() * 3)
    rows = mixing.mix_plan(docs).collect()
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    size = {r["doc_id"]: len(re.findall("[^\x20\x09-\x0d]+", r["text"] or "")) for r in docs.collect()}
    assert {r["doc_id"]: r["size"] for r in rows} == size
    totals, taken, largest = {}, {}, {}
    for r in rows:
        s = source[r["doc_id"]]
        totals[s] = totals.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r["taken"]
        largest[s] = max(largest.get(s, 0), r["size"])
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    target = plain_targets(totals)
    for r in rows:
        s = source[r["doc_id"]]
        assert r["source_size"] == totals[s]
        assert r["target"] == pytest.approx(target[s])
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix_plan(docs.repartition(3)).collect()))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    often = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert all(often.get(r["doc_id"], 0) * r["size"] == r["taken"] for r in rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert mixing.mix_plan(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert decontamination.contamination(none, benchmark).count() == 0
    docs = documents(spark, texts())
    assert decontamination.drop_contaminated(docs, benchmark).count() == docs.count()
    assert url_filter.judged_urls(spark.createDataFrame([], "url string"), SITE_RULES).count() == 0
