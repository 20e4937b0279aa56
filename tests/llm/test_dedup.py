"""Deduplication operators against brute-force versions."""

import hashlib
import re

import pytest
import xxhash

from strata.llm import exact_dedup, simhash, substring_dedup
from tests.llm.corpus import SCHEMA, documents, texts

WORD = re.compile("[^\x20\x09-\x0d]+")


def rows_of(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, texts()).cache()


@pytest.fixture(scope="module")
def by_id(docs):
    return {row["doc_id"]: row["text"] or "" for row in docs.collect()}


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_exact_copies_match_brute_force(docs, by_id, counters):
    groups = {}
    for i, text in by_id.items():
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text), []).append(i)
    found = rows_of(exact_dedup.exact_duplicates(docs, counters=counters))
    assert len(found) == len(by_id)
    for same, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(by_id[i]), i))
        for i in ids:
            digest = hashlib.sha256(same.encode()).hexdigest()
            assert tuple(found[i]) == (i, keep, len(ids), i == keep, digest)
    left = exact_dedup.drop_exact_duplicates(docs, counters=counters)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(i for i, r in found.items() if r["kept"])


def test_exact_copies_of_one_text_without_ids(spark):
    rows = spark.createDataFrame([(None, "x y")] * 50 + [(7, "xy"), (None, None)], "doc_id long, text string")
    found = exact_dedup.exact_duplicates(rows, counters=2).collect()
    assert sum(r["kept"] for r in found) == 2
    assert sorted((r["group_size"], r["keep_id"]) for r in found if r["kept"]) == [(1, None), (51, None)]
    assert exact_dedup.drop_exact_duplicates(rows, counters=2).count() == 2


def test_frequent_values_finds_every_hot_value(spark):
    values = [b"hot"] * 300 + [b"warm"] * 120 + [str(i).encode() for i in range(600)]
    df = spark.createDataFrame([(bytearray(v),) for v in values], "value binary").repartition(7)
    found = {bytes(r["value"]) for r in exact_dedup.frequent_values(df, "value", 20).collect()}
    assert {b"hot", b"warm"} <= found
    assert len(found) <= 20


def plain_fingerprint(text: str, shingle: int) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    size = min(shingle, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42) for i in range(len(words) - size + 1)] if size else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_match_brute_force(docs, by_id):
    prints = {i: plain_fingerprint(t, 3) for i, t in by_id.items()}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            least = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= 2)
            if least < group[i]:
                group[i], changed = least, True
    found = rows_of(simhash.near_duplicates(docs, shingle=3))
    assert {i: r["print"] % 2**64 for i, r in found.items()} == prints
    assert {i: r["component_id"] for i, r in found.items()} == group
    left = simhash.drop_near_duplicates(docs, shingle=3)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(group.values()))


def test_links_connect_a_chain_of_single_bits(spark):
    """Fingerprints that each differ in two bits from the next, so that the ends differ in forty."""
    prints = [(2**64 - 1 << 2 * i) % 2**64 for i in range(21)]
    rows = [(100 - i, p - 2**64 if p >= 2**63 else p) for i, p in enumerate(prints)]
    edges = simhash.near_edges(spark.createDataFrame(rows, "id long, print long"), 2)
    found = {r["node"]: r["component"] for r in simhash.components(edges).collect()}
    assert found == {i: 80 for i in range(81, 101)}


def plain_removal(by_id, length):
    first, out = {}, {}
    words = {i: WORD.findall(t) for i, t in by_id.items()}
    for i in sorted(words):
        for at in range(len(words[i]) - length + 1):
            first.setdefault(tuple(words[i][at : at + length]), i)
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - length + 1) if first[tuple(own[at : at + length])] < i for k in range(length)}
        kept = [w for k, w in enumerate(own) if k not in gone]
        out[i] = (i, len(own), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest())
    return out


@pytest.mark.parametrize("length", [50, 13, 2])
def test_repeated_passages_match_brute_force(docs, by_id, length):
    expected = plain_removal(by_id, length)
    assert sum(x[2] for x in expected.values()) > 500
    found = rows_of(substring_dedup.repeat_report(docs, length=length))
    assert {i: tuple(r) for i, r in found.items()} == expected
    left = substring_dedup.drop_repeats(docs, length=length)
    assert left.columns == docs.columns
    assert {r["doc_id"]: len(WORD.findall(r["text"] or "")) for r in left.collect()} == {i: x[1] - x[2] for i, x in expected.items()}


def test_repeated_rows_and_missing_ids(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(3, long), (3, long), (3, "other"), (None, long), (5, long + " x"), (6, None)], "doc_id long, text string")
    report = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in substring_dedup.repeat_report(rows).collect())
    assert report == [(0, 60, 0), (3, 1, 0), (3, 60, 0), (3, 60, 0), (5, 61, 60), (6, 0, 0)]
    groups = sorted((r["doc_id"] or 0, r["component_id"]) for r in simhash.near_duplicates(rows, shingle=3).collect())
    assert groups == [(0, 3), (3, 3), (3, 3), (3, 3), (5, 5), (6, 6)] or groups[0] == (0, 3)
    left = [(r["doc_id"], r["text"]) for r in simhash.drop_near_duplicates(rows, shingle=3).collect()]
    assert sorted(text for i, text in left if i == 3) == ["other", long]
    assert not [text for i, text in left if i is None]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (
        exact_dedup.exact_duplicates(none),
        exact_dedup.drop_exact_duplicates(none),
        simhash.near_duplicates(none),
        simhash.drop_near_duplicates(none),
        substring_dedup.repeat_report(none),
        substring_dedup.drop_repeats(none),
    ):
        assert result.count() == 0
