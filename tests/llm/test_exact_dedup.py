"""Exact duplicates, against grouping by the text itself.  All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib

import numpy as np

from martkit.llm import exact_dedup

SCHEMA = "doc_id long, text string, keep_id string, shard string"


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(rows):
    groups = collections.defaultdict(list)
    for i, text in rows:
        groups[lowered(text)].append(i)
    return sorted((i, max(groups[lowered(t)]), len(groups[lowered(t)]), i == max(groups[lowered(t)]),
                   hashlib.sha256(lowered(t).encode()).hexdigest()) for i, t in rows)


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4), dtype=np.uint64)
    keys[1:100, :3] = keys[0, :3]
    fields = exact_dedup.perfect_hash(keys)
    assert sorted(exact_dedup.slots(fields, keys)) == list(range(5000))
    assert exact_dedup.perfect_hash(keys[:0]) == []


def test_equals_grouping(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SHARD_TEXTS", 20)
    monkeypatch.setattr(exact_dedup, "TASK_ROWS", 7)
    texts = [None, "", "É", "é", "A b", "a B", "a b ", "x" * 200_000, "X" * 200_000] + [f"Text {i % 60}" for i in range(200)]
    rows = list(enumerate(texts)) + [(400 + i, "hot") for i in range(100)]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], SCHEMA)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == expected(rows)


def test_texts_seen_before_stay_where_they_are(spark):
    old = spark.createDataFrame([(5, "one"), (9, "one"), (6, "two")], "doc_id long, text string")
    new = spark.createDataFrame([(10, "ONE"), (1, "three"), (2, "three"), (6, "two")], "doc_id long, text string")
    known = exact_dedup.build_index(exact_dedup.text_digests(old))
    found = {tuple(r)[:4] for r in exact_dedup.exact_duplicates(new, known).collect()}
    assert found == {(10, 9, 2, False), (1, 2, 2, False), (2, 2, 2, True), (6, 6, 1, True)}


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id long, text string")
    found = sorted(tuple(r)[:4] for r in exact_dedup.exact_duplicates(docs).collect() if r[0])
    assert found == [(1, 1, 3, True)] * 2
    assert exact_dedup.exact_duplicates(docs.limit(0)).collect() == []
