"""Exact search, graph components and curve-ordered shards, against plain versions."""

from __future__ import annotations

import numpy as np
import pytest

from martkit.llm import top_k
from martkit.llm.components import components
from martkit.llm.sharding import hilbert_index, place_in_shards


@pytest.mark.parametrize("shard_rows", [50_000, 300])
def test_search_equals_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(top_k, "SHARD_ROWS", shard_rows)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 8))
    vectors[::3] = vectors[0]  # a third of all rows are equal
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5050, []), (5100, [float("nan")] * 8), (5150, [None] + [1.0] * 7), (None, [1.0] * 8)]
    found = top_k.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    whole = np.floor(vectors * 256).astype(int)
    want = set()
    for q in range(0, 1500, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:5]
        want |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want


def test_components_reach_the_smallest_id(spark):
    edges = [(i, i + 1) for i in range(0, 60) if i % 20] + [(100, 3), (200, 200), (7, 7)]
    found = {r.id: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: i // 20 * 20 + 1 for i in range(61) if i % 20 != 1 and i > 1 and i % 20},
                     20: 1, 40: 21, 60: 41, 100: 1}


def test_curve_visits_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1)
    order = cells[:, np.argsort(hilbert_index(cells, 3))]
    assert sorted(hilbert_index(cells, 3)) == list(range(512))
    assert (np.abs(np.diff(order)).sum(0) == 1).all()


@pytest.mark.parametrize("n", [0, 5, 203])
def test_shards_are_even_and_gapless(spark, n):
    rows = [(i, "same" if i % 3 else None, None if i % 5 else "en", f"site{i % 7}", i % 11) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    slots: dict[int, list[int]] = {}
    for r in place_in_shards(docs).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(slots.get(s, [])) for s in range(8)]
    assert sum(sizes) == n and max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
