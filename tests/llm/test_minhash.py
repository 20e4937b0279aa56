"""Near-duplicate groups by shingles against a comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import minhash
from tests.llm.corpus import SCHEMA, documents, passages, texts


def shingle_set(text, size):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def plain(by_id, size, percent=80):
    sets = {i: shingle_set(text, size) for i, text in by_id.items()}
    group = {i: i for i in sets}
    links = [(a, b) for a, x in sets.items() for b, y in sets.items() if a < b and x and 100 * len(x & y) >= percent * len(x | y)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            if (group[a], group[b]) != (least, least):
                group[a] = group[b] = least
                changed = True
    return {i: (i, len(sets[i]), group[i], group[i] == i) for i in sets}


def edited(seed, count):
    """Texts with a few words replaced, so that similarities spread around the threshold."""
    dice, out = random.Random(seed), []
    for text in passages(seed, count, 60):
        words = text.split()
        for _ in range(4):
            copy = list(words)
            for _ in range(dice.randrange(9)):
                copy[dice.randrange(len(copy))] = f"new{dice.randrange(99)}"
            out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_a_comparison_of_all_pairs(spark, size):
    docs = documents(spark, texts() + edited(7, 60)).cache()
    by_id = {row["doc_id"]: row["text"] for row in docs.collect()}
    expected = plain(by_id, size)
    assert 20 < sum(not row[3] for row in expected.values()) < len(by_id) - 50
    found = {row["doc_id"]: tuple(row) for row in minhash.near_duplicates(docs, shingle=size).collect()}
    assert found == expected


@pytest.mark.parametrize(("size", "run"), [(3, 1 << 20), (99, 100)])
def test_a_large_bucket_is_searched_in_blocks(spark, monkeypatch, size, run):
    """A chain of texts, each near the next only, in buckets larger than a block."""
    monkeypatch.setattr(minhash, "BLOCK", size)
    monkeypatch.setattr(minhash, "RUN", run)
    words = passages(5, 1, 220)[0].split()
    chain = [" ".join(words[3 * i : 3 * i + 60]) for i in range(50)]
    docs = documents(spark, chain).cache()
    by_id = {row["doc_id"]: row["text"] for row in docs.collect()}
    found = {row["doc_id"]: tuple(row) for row in minhash.near_duplicates(docs, shingle=2).collect()}
    assert found == plain(by_id, 2)
    assert {row[2] for row in found.values()} == {0}


def test_signatures_within_the_distance_share_a_bucket():
    dice = np.random.default_rng(3)

    for _ in range(300):
        one = dice.integers(0, 1 << 16, minhash.VALUES, dtype=np.uint16)
        other = one.copy()
        other[dice.permutation(minhash.VALUES)[: 2 * minhash.CHUNKS - 1]] ^= 1
        keys = minhash.bucket_keys(pa.array([one.tobytes(), other.tobytes()])).to_pylist()
        assert set(keys[0]) & set(keys[1])


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b c"), (None, "x"), (3, "A b c"), (3, "a b  c"), (2, None), (1, "")], "doc_id long, text string")
    found = sorted(map(str, map(tuple, minhash.near_duplicates(rows, shingle=2).collect())))
    assert found == sorted(
        ["(None, 2, 3, False)", "(None, 1, None, False)", "(3, 2, 3, True)", "(3, 2, 3, True)", "(2, 0, 2, True)", "(1, 0, 1, True)"]
    )
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_table_is_collected_for_a_broadcast(spark, monkeypatch):
    """Even tables that look small are merged, because exploded buckets hold many times what Spark expects."""
    plans, staged = [], minhash.staged

    def planned(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return staged(df)

    monkeypatch.setattr(minhash, "staged", planned)
    found = minhash.near_duplicates(documents(spark, texts()))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in plan for plan in plans) > 5
    assert not any("Broadcast" in plan for plan in plans)
