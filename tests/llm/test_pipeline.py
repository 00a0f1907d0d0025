"""The corpus pipeline over a small corpus that is made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

import corpus_pipeline
from martkit.llm import line_dedup
from martkit.llm.texts import chunks

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, toxic int, quality int"


def write_tables(spark, folder, documents):
    rows = [(i, t, "en", "web", len(t or "")) for i, t in documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{folder}/labels.parquet")


def story(seed, size=120):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(size)]


def test_all_stages_on_odd_rows(spark, tmp_path):
    near = story(1)
    near[60] = "changed"
    texts = [(1, " ".join(story(1))), (2, " ".join(near)), (3, " ".join(story(3))),
             (3, " ".join(story(3))), (4, None), (5, ""), (6, " ".join(story(6)).upper())]
    write_tables(spark, tmp_path, texts)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    found = sorted(r.doc_id for r in rows)
    assert len(found) == len(set(found))
    assert {1, 3, 6} <= set(found) and 2 not in found
    assert all(len(r.ids) == r.length and r.ids[-1] == 1 for r in rows)


def test_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_each_id_and_text_stays_once(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, None), (2, None), (3, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline._without_repeats(docs).collect()
    assert sorted(map(tuple, left), key=str) == sorted(set(rows), key=str)


def test_line_stage_counts_the_words_of_every_document(spark, monkeypatch):
    counted, count = [], line_dedup._common_parts
    monkeypatch.setattr(line_dedup, "_common_parts", lambda *args: counted.append(count(*args)) or counted[-1])
    rows = [(i, " ".join(["often", *story(i, 5)]), "en", "web", 41) for i in range(30)]
    left = corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, DOCUMENTS), "").count()
    assert left == 30
    lines = line_dedup.Lines(next(chunks(pa.array([row[1] for row in rows]))))
    part, times = np.unique(lines.parts(lines.size > 0, 1)[1], return_counts=True)
    rank = counted[0][part % np.uint64(line_dedup.SLOTS)]
    assert rank[times == 30] == [line_dedup.SLOTS - 1]
    assert rank.min() >= line_dedup.SLOTS - 301  # 151 words and 150 pairs; unused slots rank below them
