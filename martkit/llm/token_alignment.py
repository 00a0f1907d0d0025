"""How two tokenizers cut the same texts.

Each token covers some bytes of its text.  Where tokens of both tokenizers end
at the same byte, the text can be cut, and the tokens between two such places
form a group: the smallest parts that both tokenizers spell in full.  Every
pair of tokens in a group is linked, and the number of documents that link a
pair tells which tokens of one vocabulary stand for which of the other.

Lists of tokens are flat Arrow arrays beside the text that each token is in.
Byte ends are cumulative sums within a text; joins on (text, end) find the
common ends, and joins on the group find the links.  Neither tokenizer joins
two words, so each distinct word is cut and aligned once in a task, and
documents take over the links of their words.  Spark adds up what the tasks
have counted.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm.blocks import BLOCK_BYTES, numbered, pack, text_blocks, unpack
from martkit.llm.piece_bpe import SPACE, Spelling, spell, spelled
from martkit.llm.texts import Chunk, chunks, staged
from martkit.llm.word_table import distinct_words

MOST_WORDS = 250_000


def _among(*codes: int) -> np.ndarray:
    out = np.zeros(256, bool)
    out[list(codes)] = True
    return out


# Bytes that begin a character which is surely no white space; letters and digits; signs.
_VISIBLE = _among(*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xF5))
_LETTER = _among(*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B))
_SIGN = _among(*b'.,;:!?()"-')


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where texts can be cut so that both tokenizers treat the parts alone as they do together.

    That is before a space between two other characters, between a letter or
    digit and a sign, and around a line break between two of those.
    """
    cut = np.zeros(len(data), bool)
    if len(data) > 2:
        last, here, after = data[:-2], data[1:-1], data[2:]
        cut[1:-1] = (here == 0x20) & (last != 0x20) & _VISIBLE[after]
        plain = _LETTER | _SIGN
        cut[1:] |= (_LETTER[data[:-1]] & _SIGN[data[1:]]) | (_SIGN[data[:-1]] & _LETTER[data[1:]])
        cut[1:] |= plain[data[:-1]] & (data[1:] == 0x0A)
        cut[2:] |= plain[last] & (here == 0x0A) & plain[after]
    return cut


def byte_ends(tokens: pa.ListArray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each token: its text, its id and where it ends in the text's bytes."""
    ids = pc.list_flatten(tokens).to_numpy()
    text = pc.list_parent_indices(tokens).to_numpy().astype(np.int64)
    total = np.cumsum(sizes[ids])
    counts = np.diff(tokens.offsets.to_numpy())
    filled = counts > 0
    first = (np.cumsum(counts) - counts)[filled]
    before = np.zeros(len(counts), np.int64)
    before[filled] = total[first] - sizes[ids[first]]
    return text, ids, total - before[text]


def groups(a: pa.ListArray, b: pa.ListArray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[pa.Table, pa.Table]:
    """Tokens of both sides (``text``, ``id``, ``group``) of texts that both cover to the end.

    Groups are numbered over all texts, in order.
    """
    sides = []
    for tokens, sizes in ((a, a_sizes), (b, b_sizes)):
        text, ids, end = byte_ends(tokens, sizes)
        sides.append(pa.table({"text": text, "id": ids.astype(np.int64), "end": text << 32 | end}))
    common = sides[0].select(["end"]).join(sides[1].select(["end"]), "end", join_type="inner", use_threads=False)
    cuts = np.sort(common["end"].to_numpy())
    return tuple(side.select(["text", "id"]).append_column("group", pa.array(np.searchsorted(cuts, side["end"].to_numpy())))
                 for side in sides)


def links(a: pa.Table, b: pa.Table) -> pa.Table:
    """``text``, ``a``, ``b`` and ``times`` of every linked pair.

    A token that a group repeats is counted before the join, so a long group of
    one token gives one row.
    """
    sides = [side.group_by(["text", "group", "id"], use_threads=False).aggregate([([], "count_all")]) for side in (a, b)]
    found = sides[0].join(sides[1].drop(["text"]), "group", join_type="inner", right_suffix="_b", use_threads=False)
    times = pc.multiply(found["count_all"], found["count_all_b"])
    return (pa.table({"text": found["text"], "a": found["id"], "b": found["id_b"], "times": times})
            .group_by(["text", "a", "b"], use_threads=False).aggregate([("times", "sum")])
            .rename_columns(["text", "a", "b", "times"]))


class WordAligner:
    """Aligns the words of two tokenizers and keeps what it found for each word."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        letters = {c: bytes([i]) for i, c in enumerate(_byte_letters())}
        a_names = [b"".join(letters.get(c, b"?") for c in self.a.id_to_token(i)) for i in range(self.a.get_vocab_size())]
        self.width = self.b.get_piece_size()
        b_names = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i)
                   else self.b.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.width)]
        self.names = spelled(a_names), spelled(b_names)
        # Each id with what may follow it: another token, the other side, the next group.
        most = max(len(a_names), self.width)
        self.numbers = spelled(str(i).encode() + c for c in (b",", b"|", b";") for i in range(most))
        self.most = most
        self._clear()

    def _clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.found = self._align([])

    def _align(self, words: list[bytes]) -> pa.Table:
        """One row a word: ``n_a``, ``n_b``, ``n_groups``, ``groups`` and the linked ``pairs`` with their ``times``.

        Words that a tokenizer does not spell have ``same`` false and nothing else.
        """
        texts = [w.decode() for w in words]
        sides = [[e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)],
                 self.b.encode([t[1:] if t[0] == " " else "\n" + t for t in texts], num_threads=1)]
        # The library puts a space in front, which a line break keeps off words without one.
        sides[1] = [ids if t[0] == " " else ids[2:] for t, ids in zip(texts, sides[1])]
        a, b = (pa.array(side, pa.list_(pa.int32())) for side in sides)
        spelling = pa.array(words, pa.large_binary())
        same = pc.and_(pc.equal(spelling, _spellings(a, self.names[0])), pc.equal(spelling, _spellings(b, self.names[1])))
        if pc.all(same).as_py() is False:
            nothing = pa.scalar([], a.type)
            a, b = pc.if_else(same, a, nothing), pc.if_else(same, b, nothing)
        left, right = groups(a, b, self.names[0][2], self.names[1][2])
        linked = links(left, right).sort_by("text")
        n = len(words)

        def lists(values: np.ndarray) -> pa.ListArray:
            ends = np.searchsorted(linked["text"].to_numpy(), np.arange(n + 1))
            return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))

        g, h = left["group"].to_numpy(), right["group"].to_numpy()
        count = (int(g[-1]) + 1) if len(g) else 0
        a_ends, b_ends = np.searchsorted(g, np.arange(count), "right"), np.searchsorted(h, np.arange(count), "right")
        # Tokens in the order of the groups, first those of one side, then those of the other.
        ids = np.empty(len(g) + len(h), np.int64)
        mark = np.zeros(len(ids), np.int64)
        ids[np.arange(len(g)) + np.append(0, b_ends)[g]] = left["id"].to_numpy()
        ids[np.arange(len(h)) + a_ends[h]] = right["id"].to_numpy()
        mark[a_ends - 1 + np.append(0, b_ends)[:count]] = 1
        mark[b_ends - 1 + a_ends] = 2
        at = ids + mark * self.most
        per_word = np.bincount(left["text"], minlength=n) + np.bincount(right["text"], minlength=n)
        written = np.append(0, np.cumsum(self.numbers[2][at]))[np.append(0, np.cumsum(per_word))]
        return pa.table({
            "same": same,
            "n_a": np.bincount(left["text"], minlength=n), "n_b": np.bincount(right["text"], minlength=n),
            "n_groups": np.bincount(left["text"].to_numpy()[a_ends - 1], minlength=n),
            "groups": pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [
                None, pa.py_buffer(written), pa.py_buffer(spell(self.numbers, at))]),
            "pairs": lists(linked["a"].to_numpy() * self.width + linked["b"].to_numpy()),
            "times": lists(linked["times"].to_numpy())})

    def words(self, chunk: Chunk) -> tuple[np.ndarray, pa.Table]:
        """Text and alignment of each word of some texts, which all begin with a space.

        Here a word is what lies between two places where texts can be cut.
        """
        data = chunk.data
        cut = word_starts(data)
        cut[chunk.offsets[:-1][np.diff(chunk.offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        found = distinct_words(chunk, starts, np.append(starts[1:], len(data)))
        names = found.dictionary.to_pylist()
        if len(self.known) > MOST_WORDS:
            self._clear()
        at = list(map(self.known.get, names))
        if None in at:
            new = [w for w, i in zip(names, at) if i is None]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.found = pa.concat_tables([self.found, self._align(new)]).combine_chunks()
            at = list(map(self.known.get, names))
        return chunk.text_of(starts), self.found.take(pa.array(np.array(at, np.int64)[found.indices.to_numpy()]))


def _spellings(tokens: pa.ListArray, names: Spelling) -> pa.LargeBinaryArray:
    """The bytes that each list of ids spells."""
    ids = tokens.values.to_numpy()
    ends = np.append(0, np.cumsum(names[2][ids]))[tokens.offsets.to_numpy()]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(tokens), [
        None, pa.py_buffer(ends), pa.py_buffer(spell(names, ids))])


def _byte_letters() -> list[str]:
    """The letters that stand for the bytes 0 to 255 in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the others are numbered
    from U+0100.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(i if i in plain else next(others)) for i in range(256)]


@lru_cache(maxsize=2)
def aligner(byte_file: str, piece_file: str) -> WordAligner:
    """One aligner for each process and pair of vocabularies."""
    return WordAligner(byte_file, piece_file)


def _sums(values: pa.ChunkedArray, text: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(text, weights=values.to_numpy(), minlength=n).astype(np.int64)


def align_texts(model: WordAligner, texts: pa.Array) -> tuple[pa.Table, pa.Table]:
    """A row for each text, and a row for each text and pair that is linked in it."""
    rows, pairs, first = [], [], 0
    nothing, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    texts = texts.cast(pa.large_string())
    spaced = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(nothing, texts, space))
    for chunk in chunks(spaced):
        n = chunk.rows
        text, found = model.words(chunk)
        bad = np.bincount(text[~found["same"].to_numpy()], minlength=n) > 0
        if bad.any():
            keep = ~bad[text]
            text, found = text[keep], found.filter(pa.array(keep))
        found = found.combine_chunks()
        spelling = found["groups"].chunk(0) if found.num_rows else pa.array([], pa.large_binary())
        whole = memoryview(spelling.buffers()[2] or b"")
        at = np.frombuffer(spelling.buffers()[1], np.int64)[spelling.offset:][np.searchsorted(text, np.arange(n + 1))] \
            if found.num_rows else np.zeros(n + 1, np.int64)
        listed = found["pairs"].combine_chunks()
        owner = text[pc.list_parent_indices(listed).to_numpy()]
        linked = pa.table({"text": owner, "pair": pc.list_flatten(listed),
                           "times": pc.list_flatten(found["times"].combine_chunks())})
        linked = linked.group_by(["text", "pair"], use_threads=False).aggregate([("times", "sum")]).sort_by("text")
        rows.append(pa.table({
            **{c: _sums(found[c], text, n) for c in ("n_a", "n_b", "n_groups")},
            "n_links": _sums(linked["times_sum"], linked["text"].to_numpy(), n),
            "groups_sha256": [hashlib.sha256(whole[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(at, at[1:])]}))
        pairs.append(pa.table({"text": linked["text"].to_numpy() + first, "pair": linked["pair"], "times": linked["times_sum"]}))
        first += n
        pa.default_memory_pool().release_unused()  # tables of words come and go, which would leave holes
    return pa.concat_tables(rows), pa.concat_tables(pairs)


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def align_tokens(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups and links between the tokens of two tokenizers in every document.

    Returns one row for each row of ``docs``: ``n_a`` and ``n_b`` tokens,
    ``n_groups``, ``n_links``; ``n_best``, the links whose pair is in more
    documents than any other of its first token, ties included; ``count_sum``,
    the documents of each link's pair, added up; and ``groups_sha256`` of all
    groups, written as ``a1,a2|b1;a3|b2``.  The first tokenizer gets a space and
    the text, like the second, which puts the space there itself.  Null and
    empty texts, and those with characters that a tokenizer replaces, have no
    tokens.  Rows that repeat an id count as documents of their own.  The files
    default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    ``$TOKENIZER_DIR``.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = (byte_file or os.path.join(folder, "byte_bpe_50k.json"),
             piece_file or os.path.join(folder, "piece_bpe_32k.model"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = aligner(*files)
        for block, rows in numbered(text_blocks(batches, BLOCK_BYTES // 2)):
            found, linked = align_texts(model, rows["text"])
            pairs = linked["pair"].combine_chunks().dictionary_encode()
            at = pairs.indices.to_numpy()
            yield pa.RecordBatch.from_pydict({
                "block": [block], "id": pa.array([rows["id"]], pa.list_(rows["id"].type)),
                **{c: [found[c].to_numpy()] for c in COUNTS}, "groups_sha256": [found["groups_sha256"].to_pylist()],
                "links": [pack(np.bincount(linked["text"], minlength=rows.num_rows))],
                "at": [pack(at)], "times": [pack(linked["times"].to_numpy())],
                "pairs": [pairs.dictionary.to_numpy()], "docs": [np.bincount(at, minlength=len(pairs.dictionary))]})

    schema = (f"block long, id array<{kind}>, " + "".join(f"{c} array<long>, " for c in COUNTS)
              + "groups_sha256 array<string>, links binary, at binary, times binary, pairs array<long>, docs array<long>")
    blocks = staged(texts.mapInArrow(run, schema), "token_alignment")
    width = aligner(*files).width
    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "docs")).alias("entry", "p")).select(
        "block", "entry", F.col("p.pairs").alias("pair"), F.col("p.docs").alias("docs"))
    totals = listed.groupBy("pair").agg(F.sum("docs").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.floor(F.col("pair") / width)))
    totals = staged(totals.withColumn("best", F.col("n") == most), "token_alignment")
    counted = listed.join(totals, "pair").select(F.col("block").alias("of"), "entry", "n", "best")

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        links, at, times = (unpack(block[c][0].as_py()) for c in ("links", "at", "times"))
        n, best = np.zeros(counts.num_rows, np.int64), np.zeros(counts.num_rows, np.int64)
        n[counts["entry"].to_numpy()] = counts["n"].to_numpy()
        best[counts["entry"].to_numpy()] = counts["best"].to_numpy()
        ends = np.append(0, np.cumsum(links))

        def total(values: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(values * times))[ends])

        return pa.table({"id": block["id"].chunk(0).flatten(), **{c: block[c].chunk(0).flatten() for c in COUNTS},
                         "n_best": total(best[at]), "count_sum": total(n[at]),
                         "groups_sha256": block["groups_sha256"].chunk(0).flatten()})

    own = blocks.drop("pairs", "docs")
    out = own.groupBy("block").cogroup(counted.groupBy("of")).applyInArrow(
        score, f"id {kind}, " + "".join(f"{c} long, " for c in (*COUNTS, "n_best", "count_sum")) + "groups_sha256 string")
    return out.withColumnRenamed("id", id_col)
