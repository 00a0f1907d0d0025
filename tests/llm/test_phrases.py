"""Phrase mining, against counting every run of words.  All texts are made up for the tests."""

from __future__ import annotations

import collections
import os
import random
import re

from martkit.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n string, block string"


def expected(rows, least=30, percent=80, top=2000):
    counts, totals = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = lang or "und"
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= percent * f[p[i:j]]}
        ranked = []
        for p, a in candidates.items():
            if p not in held:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n, p.decode(), -a, l, r, totals[lang], -s)
                for n, (s, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def texts():
    rng = random.Random(5)
    common = ["the", "of", "New", "york", "City", "new", "hall", "é", "日", "a b", "x" * 50]
    rows = [(None, "en"), ("", None), (" \t\n", "de"), ("New York City Hall. " * 40, None), ("a b a b a b " * 30, "fr")]
    for i in range(300):
        words = rng.choices(common, k=rng.randint(0, 30))
        rows.append(("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for w in words), rng.choice(["en", "de", None, "und"])))
    return rows


def test_equals_counting_all_runs(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 1500)
    rows = texts()
    docs = spark.createDataFrame([(i, t, g, "clash", "clash") for i, (t, g) in enumerate(rows)], SCHEMA).repartition(3)
    assert sorted(map(tuple, phrases.phrases(docs).collect())) == expected(rows)
    assert sorted(map(tuple, phrases.phrases(docs, top=7).collect())) == expected(rows, top=7)


def test_places_leave_the_disk_when_they_are_extended(spark, monkeypatch):
    written, write = [], phrases.staged
    monkeypatch.setattr(phrases, "staged", lambda *args: written.append((write(*args))) or written[-1])
    docs = spark.createDataFrame([(1, "New York City Hall. " * 40, "en", None, None)], SCHEMA)
    assert phrases.phrases(docs).count() > 0
    places = [df for df in written if "places" in df.columns]
    assert len(places) == 4
    assert not any(os.path.exists(file.removeprefix("file://")) for df in places for file in df.inputFiles())


def test_empty_table(spark):
    assert phrases.phrases(spark.createDataFrame([], SCHEMA)).collect() == []
