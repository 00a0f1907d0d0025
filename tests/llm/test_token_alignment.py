"""Token alignment, against comparing every pair of tokens.  All texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from martkit.llm import blocks, token_alignment

SCHEMA = "doc_id long, text string, n_a string, pair string"
PARTS = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "a", "th", "ing", "The", "é", "日本", " ", " ", "　", "12", "345", ".", "...",
         "-", "'s", "'", "\"", "(", "<|endoftext|>", "<s>", "🙂", "🙂🙂", " " * 17, "=" * 40, "word,", "one: two", "x" * 30]
ODD = [None, "", " ", "  ", "\n", " \n ", "a▁b c", "don't stop", "a\x00b", "Z" * 3000, "ha " * 300, "é", "\u0085 x"]


def texts():
    rng = random.Random(3)
    return ODD + ["".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(400)] + ["same text, twice."] * 2


@pytest.fixture(scope="module")
def tokens():
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = {c: i for i, c in enumerate(token_alignment._byte_letters())}

    def cut(text):
        if not text:
            return [], []
        a = [(i, bytes(letters[c] for c in left.id_to_token(i))) for i in left.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i)
              else right.id_to_piece(i).replace("▁", " ").encode()) for i in right.encode(text)]
        whole = (" " + text).encode()
        return (a, b) if b"".join(x for _, x in a) == whole == b"".join(x for _, x in b) else ([], [])

    return cut


def expected(rows, cut):
    documents, counts = [], collections.Counter()
    for i, text in rows:
        sides = cut(text)
        ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in sides]
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[t for (t, _), e in zip(side, at) if start < e <= end] for side, at in zip(sides, ends)])
            start = end
        links = [(a, b) for left, right in groups for a in left for b in right]
        counts.update(set(links))
        documents.append((i, len(sides[0]), len(sides[1]), groups, links))
    best = collections.Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return {i: (n_a, n_b, len(groups), len(links), sum(counts[x] == best[x[0]] for x in links),
                sum(counts[x] for x in links),
                hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode()).hexdigest()
                if groups else "") for i, n_a, n_b, groups, links in documents}


def test_equals_comparing_all_tokens(spark, tokens, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(token_alignment, "MOST_WORDS", 100)
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], SCHEMA).repartition(3)
    found = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokens(docs).collect()}
    wanted = expected(rows, tokens)
    assert found.keys() == wanted.keys()
    for i, text in rows:
        assert found[i] == wanted[i], (i, text)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert token_alignment.align_tokens(docs).collect() == []


def test_packed_numbers_come_back():
    for values in ([], [0], [1, 2 ** 32 - 1, 70000]):
        assert blocks.unpack(blocks.pack(np.array(values, np.int64))).tolist() == values
