"""Operators that work on whole texts, against plain versions of what they compute.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import os
import pathlib
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm import (language_id, line_dedup, near_dedup, packing, piece_bpe, quality_classifier,
                         quality_rules, toxicity)
from martkit.llm.statistics import count_chunk
from martkit.llm.texts import SPACE, chunks, staged
from martkit.llm.word_table import WordTable
from martkit.session import shared_root

ODD = [None, "", "  ", "\n", "x", "a b c a b c\n\n\na b c\na b c", "é ß 日本 🙂", "▁ <s> \x00\r\n", "Z" * 5000,
       "one two three four five six\none two three four five six"]
WORD = r"[^\x20\x09-\x0D]+"
DOCS = "doc_id long, text string, lang string, predicted string"


def documents(spark, texts):
    """Documents with an extra column named like one that the operators add."""
    return spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)], DOCS)


def test_statistics_equal_plain_counts():
    found = count_chunk(next(chunks(pa.array(ODD))))
    for i, text in enumerate(t or "" for t in ODD):
        words = re.findall(WORD, text)
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        runs = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if runs[tuple(words[i:i + 3])] > 1}
        assert [int(found[k][i]) for k in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)]


def test_pieces_equal_the_library():
    encoder = piece_bpe.PieceEncoder(os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model")
    library: sentencepiece.SentencePieceProcessor = encoder.library
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "th", "ing", "é", "日", "▁", "\x00", "1", ".", "...", "<s>", "🙂", " " * 17]
    texts = [t or "" for t in ODD] + ["".join(rng.choices(parts, k=rng.randint(0, 15))) for _ in range(1500)]
    texts += ["".join(rng.choices("abcdeghilmnorstu ", k=30)) for _ in range(1500)]
    for text in texts:
        ids = library.encode(text)
        assert encoder.encode(text) == ids
        assert encoder.decode(ids) == library.decode(ids)


def test_very_long_words_are_encoded_in_linear_time():
    model = piece_bpe.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    word = "".join(random.Random(3).choices("etaoinshr", k=1_000_000))
    start = time.process_time()
    ids = model.encode(word)
    assert time.process_time() - start < 30
    assert ids == model.library.encode(word)


def test_packing_holds_every_token_once(spark):
    texts = ODD + ["word " * n for n in (1, 3, 20, 45, 70, 99, 100, 250)]
    rows = packing.pack(documents(spark, texts), size=100, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    held = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert len(held[r.doc_id]) == r.start and len(r.ids) == r.length <= 100
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        held[r.doc_id] += r.ids
    assert held == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 100


def test_parts_of_words_are_encoded_once_and_like_whole_texts(monkeypatch):
    tables, table = [], packing.WordTable
    monkeypatch.setattr(packing, "WordTable", lambda *args: tables.append(table(*args)) or tables[-1])
    file = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    words, tokenizer = packing._words.__wrapped__(file), Tokenizer.from_file(file)

    def encoded(text):
        chunk = next(chunks(pa.array([text])))
        return words.ids(chunk, *chunk.spans(SPACE))[0].tolist()

    encoded("Word word. WORD, (word) word's word42")
    assert set(tables[0].known) == {b"word", b".", b",", b"(", b")", b"'s", b"4", b"2"}
    rng = random.Random(3)
    signs = ["a", "B", "don", "'s", "'", "'LL", "5", "42", "...", "=", "\u0338", "e\u0301", "Σ", "İ", "…", "日本", "\u00a0",
             "\x1c", "\x00", "|>", "<|endoftext|>", "<|ENDOFTEXT|>", " ", "\n", "½", "🙂", "’"]
    for _ in range(500):
        text = "".join(rng.choices(signs, k=12))
        assert encoded(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_learning_toxicity_holds_little_more_than_its_texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=9)) for _ in range(3000)]
    texts = pa.array([" ".join(rng.choices(words, k=2000) + ["awful"] * (i % 2)) for i in range(400)])
    labels = np.arange(400) % 2
    toxicity.fit(texts[:4], labels[:4], rounds=1)
    tracemalloc.start()
    toxicity.fit(texts, labels, rounds=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300 * 800_000  # bytes for each word


def test_plan_uses_every_piece_and_little_room():
    rng = np.random.default_rng(3)
    counts = dict(collections.Counter(rng.integers(1, 500, 4000).tolist()))
    plans = packing.plan(counts, 512)
    used = collections.Counter()
    for lengths, times in plans:
        assert sum(lengths) <= 512
        for length in lengths:
            used[length] += times
    assert used == counts
    assert sum(n for _, n in plans) <= 1.02 * sum(k * n for k, n in counts.items()) / 512 + 1


def test_plan_combines_lengths_that_never_fill_a_sequence():
    # Nine sequences hold 6, 6, 6 and 12 of these pieces; longest first needs ten and a half.
    plans = packing.plan({2060: 600, 1040: 600, 1030: 600, 1000: 1200}, 4096)
    assert sum(n for _, n in plans) <= 905


def near_copies(rng, groups=6, size=9):
    """Texts of 60 words; each group has copies with more and more changed words."""
    words = [f"w{i}" for i in range(3000)]
    out = []
    for _ in range(groups):
        base = rng.choices(words, k=60)
        for changes in range(size):
            text = list(base)
            for at in rng.sample(range(60), changes // 3):
                text[at] = rng.choice(words)
            out.append(" ".join(text))
        out.append(" ".join(base).upper())
    return out


@pytest.mark.parametrize("block", [1000, 3])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    texts = ODD + near_copies(random.Random(2))
    sets = []
    for text in texts:
        words = re.findall(WORD, (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r for r in near_dedup.near_duplicates(documents(spark, texts)).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == list(map(len, sets))


def test_repeated_lines_equal_all_pairs(spark):
    rng = random.Random(4)
    base = [[f"w{rng.randint(0, 40)}" for _ in range(rng.randint(3, 9))] for _ in range(12)]
    lines = []
    for _ in range(120):
        line = list(rng.choice(base))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(line))
            line[at:at + rng.randint(0, 1)] = [f"w{rng.randint(0, 40)}"] * rng.randint(0, 1)
            line = line or ["w"]
        lines.append(line)
    texts = ODD[:5] + ["\n".join(" ".join(x) for x in lines[i:i + 7]) for i in range(0, 120, 7)]
    kept, seen, gone = [], [], set()
    for doc, text in enumerate(texts):
        for number, line in enumerate((text or "").split("\n")):
            words = line.split()
            near = [x for x in kept if min(len(words), len(x)) >= 5 and line_dedup.near(words, x)]
            if words and (near or words in seen):
                gone.add((doc, number))
            else:
                kept.append(words)
            seen.append(words)
    result = line_dedup.remove_repeated_lines(documents(spark, texts)).collect()
    assert {(r.doc_id, x.line) for r in result for x in r.removed} == gone
    for r in result:
        kept = [x for i, x in enumerate((texts[r.doc_id] or "").split("\n")) if (r.doc_id, i) not in gone]
        assert (r.text or "") == "\n".join(kept)


def test_edits_allowed_grow_with_the_line(spark):
    rng = random.Random(6)
    lines = [[f"w{rng.randint(0, 60)}" for _ in range(n)] for n in (12, 20, 35, 90, 90, 200)]
    for line in lines[:6] * 12:
        line = list(line)
        for _ in range(rng.randint(0, len(line) // 7)):
            at = rng.randrange(len(line))
            line[at:at + rng.randint(0, 1)] = [f"w{rng.randint(0, 60)}"] * rng.randint(0, 1)
        lines.append(line)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    gone = set()
    for i, a in enumerate(lines):
        if any(distance(a, b) <= max(1, min(len(a), len(b)) // 10) for j, b in enumerate(lines[:i]) if j not in gone):
            gone.add(i)
    assert 10 < len(gone) < len(lines) - 10
    found = line_dedup.repeated_lines(documents(spark, ["\n".join(map(" ".join, lines))])).collect()
    assert {r.line for r in found} == gone


def test_words_are_ranked_by_all_texts(spark):
    texts = [" ".join([*(f"common{k}" for k in range(5)), *(f"rare{i}x{k}" for k in range(5))]) for i in range(40)]
    rows = documents(spark, texts).selectExpr("doc_id as id", "text")
    common = line_dedup._common_parts(rows, 5)
    lines = line_dedup.Lines(next(chunks(pa.array(texts))))
    part, times = np.unique(lines.parts(lines.size > 0, 1)[1], return_counts=True)
    rank = common[part % np.uint64(line_dedup.SLOTS)]
    assert sorted(times) == [1] * 200 + [40] * 5
    assert rank[times == 1].max() < rank[times == 40].min()
    assert rank[times == 1].min() >= line_dedup.SLOTS - len(part) * 2  # every word was counted


def test_short_lines_go_only_when_repeated_exactly(spark):
    texts = ["see also\nsee also\n\n\nsee below", "See  also\nnew"]
    rows = line_dedup.remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["see also\n\n\nsee below", "new"]


def removed(spark, texts):
    rows = line_dedup.remove_repeated_lines(documents(spark, texts)).collect()
    return {(r.doc_id, x.line) for r in rows for x in r.removed}


def test_lines_are_compared_with_lines_that_stay(spark):
    # Each line changes one more word of the first, so only neighbours are near.
    chain = [" ".join(["new"[:2] + str(k) if k < i else f"w{k}" for k in range(10)]) for i in range(11)]
    assert removed(spark, ["\n".join(chain)]) == {(0, i) for i in range(1, 11, 2)}


@pytest.mark.parametrize("few", [0, 2000])
def test_many_altered_copies_never_meet_pair_by_pair(spark, monkeypatch, few):
    # Copies of one line that are all alike, of which some are near each other.
    monkeypatch.setattr(line_dedup, "FEW", few)
    rng = random.Random(8)
    base = [f"w{i}" for i in range(40)]
    lines = [[f"x{rng.randint(0, 1)}" if k in at else w for k, w in enumerate(base)]
             for at in (set(rng.sample(range(0, 40, 4), 5)) for _ in range(60))]
    compared, compare = [], line_dedup._compared
    monkeypatch.setattr(line_dedup, "_compared", lambda *args: compared.append(compare(*args)) or compared[-1])
    stay = []
    for i, line in enumerate(lines):
        if not any(line_dedup.near(lines[j], line) for j in stay):
            stay.append(i)
    assert 5 < len(stay) < 55
    assert removed(spark, ["\n".join(map(" ".join, lines))]) == {(0, i) for i in range(60) if i not in stay}
    assert sum(pairs.count() for pairs in compared) < 60 * 59 / 4


def test_removing_lines_leaves_no_working_tables(spark):
    rng = random.Random(10)
    base = [f"w{k}" for k in range(12)]
    texts = [" ".join(f"x{rng.randint(0, 9)}" if k in (i % 12, i % 7) else w for k, w in enumerate(base)) for i in range(40)]
    runs = pathlib.Path(shared_root(spark).removeprefix("file:")) / "martkit" / "line_dedup"
    before = set(runs.glob("*/rows"))
    assert any(r.n_removed for r in line_dedup.remove_repeated_lines(documents(spark, texts)).collect())
    columns = {c for path in set(runs.glob("*/rows")) - before for c in spark.read.parquet(str(path)).columns}
    assert "of" in columns or "_removed" in columns
    assert not columns & {"text", "key", "low", "copies"}


def test_shuffles_are_deleted_once_their_rows_are_written(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles():
        return {file for file in disk.getAllFiles().mkString("|").split("|") if "shuffle_" in file}

    before = shuffles()
    rows = staged(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "test")
    for _ in range(50):
        if not shuffles() - before:
            break
        time.sleep(0.1)
    assert not shuffles() - before
    assert rows.count() == 7


def test_a_full_word_table_keeps_words_that_come_back():
    encoded = []

    def encode(words):
        encoded.extend(words)
        return np.frombuffer(b"".join(words), np.uint8).astype(np.int32), np.array([len(w) for w in words])

    table = WordTable(encode, 20)
    for i in range(10):
        text = " ".join(["often", "again", *(f"new{i}x{k}" for k in range(8))])
        chunk = next(chunks(pa.array([text])))
        ids, counts = table.ids(chunk, *chunk.spans(SPACE))
        assert bytes(ids.tolist()).decode() == text.replace(" ", "") and counts.tolist() == [len(w) for w in text.split()]
    assert encoded.count(b"often") == encoded.count(b"again") == 1


def test_altered_copies_are_paired_with_one_line_each(spark):
    rng = random.Random(9)
    base = [f"w{k}" for k in range(30)]
    lines = [" ".join(base)] + [" ".join(f"x{i}" if k == at else w for k, w in enumerate(base))
                                for i, at in enumerate(rng.choices(range(30), k=400))]
    chunk = line_dedup.Lines(next(chunks(pa.array(["\n".join(lines)]))))
    low, high = chunk.signatures().view(np.int64)
    rows = spark.createDataFrame(
        [(1, (0, i), i, 30, int(low[i]), int(high[i]), None) for i in range(401)],
        "key long, place struct<id: long, line: int>, hash long, size int, low long, high long, last long")
    pairs = line_dedup._paired(rows).where("near_hash is not null").collect()
    assert sorted((r.hash, r.near_hash, r.near.line) for r in pairs) == [(i, 0, 0) for i in range(1, 401)]
    assert removed(spark, ["\n".join(lines)]) == {(0, i) for i in range(1, 401)}


def test_words_end_at_ascii_space_only(spark):
    assert removed(spark, ["a\u00a0b c d e f\na\u00a0b c d e g\n\u00c4 b c d h\n\u00e4 b c x h"]) == {(0, 1)}


def test_repeated_rows_count_once_and_long_texts_finish(spark):
    docs = documents(spark, ["x y\nx y", "one more line of text\n" * 100_000])
    rows = line_dedup.remove_repeated_lines(docs.unionByName(docs)).collect()
    assert sorted((r.doc_id, r.text, r.n_removed) for r in rows) == [
        (0, "x y", 1), (0, "x y", 1), (1, "one more line of text\n", 99_999), (1, "one more line of text\n", 99_999)]
    assert line_dedup.remove_repeated_lines(docs.limit(0)).collect() == []


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame(
        [(i, "en", "the cat sat on the mat") for i in range(9)]
        + [(10, None, "\U0001F600 \U0001F680\U0001F389"), (11, None, "12 + 3"), (12, None, None),
           (13, None, "\U00010330\U00010331\U00010332")],  # Gothic letters
        "doc_id long, lang string, text string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify(docs).collect()}
    assert [found[i] for i in (10, 11, 12, 13)] == ["und", "und", "und", "en"]


def test_most_pieces_are_placed_by_the_program(monkeypatch):
    left = []
    best_fit = packing._fill_best
    monkeypatch.setattr(packing, "_fill_best", lambda c, size: left.append(sum(c.values())) or best_fit(c, size))
    draw = random.Random(5)
    counts = collections.Counter(min(512, int(draw.lognormvariate(4.5, 0.8)) + 1) for _ in range(20_000))
    sequences = sum(n for _, n in packing.plan(counts, 512))
    assert left[0] < 10_000
    assert sequences <= 1.001 * sum(n for _, n in best_fit(dict(counts), 512))


def test_chain_equals_stepwise_tags():
    rng = np.random.default_rng(5)
    text = np.sort(rng.integers(0, 6, 50))
    odds, ties = rng.uniform(0.1, 4, 50), np.array([[1.3, 0.6], [0.4, 2.5]])
    ahead, behind = toxicity.forward_backward(odds, text, ties)
    for t in np.unique(text):
        at = np.flatnonzero(text == t)
        own = [np.array([1, o]) for o in odds[at]]
        before, after = [own[0]], [np.ones(2)]
        for o in own[1:]:
            before.append(before[-1] @ ties * o)
        for o in own[:0:-1]:
            after.append(ties @ (o * after[-1]))
        want = [b[1] * a[1] / (b[0] * a[0]) for b, a in zip(before, after[::-1])]
        assert np.allclose(ahead[at] * behind[at], want)


def test_toxicity_learns_from_long_documents(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices([f"w{k}" for k in range(50)] + ["vile"] * 5 * (i % 2), k=3000)) for i in range(60)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    result = toxicity.score_toxicity(docs, labels).orderBy("doc_id").collect()
    assert [r.predicted for r in result] == [i % 2 for i in range(60)]
    assert toxicity.longest_window(np.array([10, 1, 10]), 15) == 7
    assert not any(r.predicted for r in toxicity.score_toxicity(docs, labels.limit(0)).collect())


@pytest.mark.parametrize("empty", [True, False])
def test_learned_operators_take_odd_and_empty_tables(spark, empty):
    docs = documents(spark, [] if empty else ODD)
    labels = spark.createDataFrame([(i, i % 2, None) for i in range(0 if empty else 8)],
                                   "doc_id long, quality int, toxic int")
    for result in (quality_classifier.score_quality(docs, labels), toxicity.score_toxicity(docs, labels),
                   quality_rules.apply_rules(docs, labels), language_id.identify(docs)):
        rows = result.collect()
        assert len(rows) == (0 if empty else len(ODD))
        assert all(0 <= r.score <= 1 for r in rows if "score" in result.columns)


def test_held_out_accuracy(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    share = lambda rows, test: np.mean([test(r) for r in rows])
    good = quality_classifier.score_quality(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert share(good, lambda r: r.predicted == r.quality) > 0.95
    bad = toxicity.score_toxicity(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert share(bad, lambda r: r.predicted == r.toxic) > 0.95
    langs = language_id.identify(docs.drop("source")).join(docs.select("doc_id", "lang"), "doc_id")
    assert share(langs.where("held_out").collect(), lambda r: r.lang_pred == r.lang) > 0.97
    rules = quality_rules.apply_rules(docs, labels).join(labels, "doc_id").where("not base_failed").collect()
    assert share(rules, lambda r: r.kept == (r.quality == 1)) > 0.95
