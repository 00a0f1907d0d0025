"""Removal of lines that repeat an earlier line, exactly or but for a few words.

The unit of an edit is a word, and a line may differ from an earlier one by one
edit for every ten words of the shorter of the two, and by one at least.

Near lines are found by their deletion neighbourhoods.  A line is stood for by
its rarest words, two more than the edits allowed.  With k edits, lines keep at
least two of these k + 2 words in common, so deleting k of them in every possible
way gives both lines an equal variant.  Variants are hashed, and equal ones join.
Long lines would have too many variants of two words.  They are stood for by
pairs of neighbouring words, of which an edit changes two: 2k of the rarest
2k + 1 are deleted.

Lines are told apart by a 128-bit signature first: a word flips one bit, so k
edits change at most 2k bits.  Among the lines that share a variant, each is paired
with only the earliest one that its signature allows, so a line with many altered
copies costs one pair for each.  The words decide, and what they settle is left out
before lines are paired again, until few lines are left, which are settled in order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.blocks import pack, text_blocks, unpack
from martkit.llm.texts import _BASE, _INVERSE, SPACE, Chunk, _power, chunks, discard, gather, mix, staged

WORDS_PER_EDIT = 10
LONG = 20
SLOTS = 1 << 20
SHARES = 64
MARK_BITS = 26
FEW = 2000
PART_BITS = 10
VARIANT = np.dtype([("key", "<u4"), ("size", "u1"), ("hash", "<i8")])


class Lines:
    """The lines with words of some texts.  Line i has the words ``first[i]`` to
    ``last[i]``, is in text ``text[i]`` and is its ``number[i]``-th line from 0.
    Words are compared without regard to the case of A to Z."""

    def __init__(self, chunk: Chunk):
        lowered = chunk.lowered()
        starts, ends = lowered.spans(SPACE)
        breaks = np.flatnonzero(chunk.data == 10)
        self.first = np.unique(np.searchsorted(starts, np.concatenate([chunk.offsets[:-1], breaks])))
        self.first = self.first[self.first < len(starts)]
        self.last = np.append(self.first[1:], len(starts))[:len(self.first)]
        self.text = lowered.text_of(starts[self.first])
        self.number = np.searchsorted(breaks, starts[self.first]) - np.searchsorted(breaks, chunk.offsets[self.text])
        self.size = self.last - self.first
        self.words = lowered.word_hashes(starts, ends)
        self.data, self.starts, self.ends = lowered.data, starts, ends
        self.sums = np.zeros(len(starts) + 1, np.uint64)
        np.cumsum(self.words * _power(_BASE, len(starts), "up"), out=self.sums[1:])

    def span(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the words ``first`` to ``last``, before mixing."""
        return (self.sums[last] - self.sums[first]) * _power(_INVERSE, len(self.sums) + 1, "down")[first]

    def parts(self, chosen: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The line and hash of each word (``width`` 1) or pair of neighbouring
        words (2) in the ``chosen`` lines, in order of lines."""
        line = np.repeat(np.arange(len(self.first)), self.size)
        if width == 1:
            at = np.flatnonzero(chosen[line])
            return line[at], self.words[at]
        at = np.flatnonzero(chosen[line[:-1]] & (line[1:] == line[:-1])) if len(line) else line
        return line[at], mix(self.words[at] * _BASE + self.words[at + 1])

    def _rarest(self, chosen: np.ndarray, width: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Line, rank and hash of the parts of ``chosen`` lines, rare ones first.

        A part's second occurrence in a line differs from its first.
        """
        line, part = self.parts(chosen, width)
        part = common[part % np.uint64(SLOTS)].astype(np.uint64) << np.uint64(24) | part >> np.uint64(40)
        # The line goes above the 44 bits of the part, so that plain numbers are sorted.
        part |= line.astype(np.uint64) << np.uint64(44)
        blocks = np.searchsorted(line, np.arange(1 << 20, len(self.first), 1 << 20))
        part = np.concatenate([np.sort(block) for block in np.split(part, blocks)])
        place = np.arange(len(part))

        def since(new: np.ndarray) -> np.ndarray:
            return place - np.maximum.accumulate(np.where(np.append(True, new)[:len(place)], place, 0))

        nth = since((part[1:] != part[:-1]) | (line[1:] != line[:-1]))
        part = (part & np.uint64((1 << 44) - 1)) + (nth.astype(np.uint64) << np.uint64(44))
        return line, since(line[1:] != line[:-1]), mix(part)

    def variants(self, chosen: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The line and hash of the variants of the ``chosen`` lines, where ``common``
        ranks the slots of words and pairs, rare ones first."""
        edits = edits_allowed(self.size)
        line, rank, part = self._rarest(chosen & (self.size < LONG), 1, common)
        first = rank < edits[line] + 2
        line, part = line[first], part[first]
        lines, keys = [], []
        for apart in range(1, int(edits_allowed(np.array(LONG))) + 2):
            first = np.flatnonzero(line[apart:] == line[:-apart])
            lines.append(line[first])
            keys.append(mix(part[first] * _BASE + part[first + apart]))
        line, rank, part = self._rarest(chosen & self.paired(), 2, common)
        first = rank <= 2 * edits[line]
        return np.concatenate([*lines, line[first]]), np.concatenate([*keys, mix(part[first])])

    def paired(self) -> np.ndarray:
        """Which lines have variants of neighbouring words: long ones, and those just
        under the limit, which can be near one that is over it."""
        return self.size + edits_allowed(self.size) >= LONG

    def hashes(self) -> np.ndarray:
        """Hash of the words of each line."""
        return mix(self.span(self.first, self.last))

    def texts(self, chosen: np.ndarray) -> pa.Array:
        """The ``chosen`` lines from first to last word, with spaces for all white space."""
        starts = self.starts[self.first[chosen]]
        lengths = self.ends[self.last[chosen] - 1] - starts
        data = gather(self.data, starts, lengths)
        data[SPACE[data]] = 0x20
        offsets = np.append(0, np.cumsum(lengths))
        return pa.LargeStringArray.from_buffers(len(chosen), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())

    def once(self, min_words: int) -> np.ndarray:
        """Which lines have enough words and repeat no earlier line of these texts."""
        new = np.zeros(len(self.first), bool)
        new[np.unique(self.hashes(), return_index=True)[1]] = True
        return new & (self.size >= min_words)

    def signatures(self) -> np.ndarray:
        """128 bits for each line, each flipped by the words that hash to it."""
        bit = np.uint64(1) << (self.words & np.uint64(63))
        upper = (self.words >> np.uint64(6) & np.uint64(1)).astype(bool)
        if not len(bit):
            return np.zeros((2, 0), np.uint64)
        return np.stack([np.bitwise_xor.reduceat(np.where(half, bit, np.uint64(0)), self.first)
                         for half in (upper, ~upper)])


def edits_allowed(words: np.ndarray) -> np.ndarray:
    """How many edits a line of so many words may be away from a longer one."""
    return np.maximum(1, words // WORDS_PER_EDIT)


def words_of(line: str) -> list[str]:
    """The words of a line whose white space is all spaces."""
    return [word for word in line.split(" ") if word]


def near(a: list[str], b: list[str]) -> bool:
    """Whether few enough words must be added, dropped or replaced to turn a into b.

    ``ahead[d]`` is how far into ``a`` the edits so far reach when ``b`` is read
    ``d`` words further on, so the work grows with the edits and not with the
    product of the lengths.
    """
    if len(a) > len(b):
        a, b = b, a
    bound, shift = max(1, len(a) // WORDS_PER_EDIT), len(b) - len(a)
    if shift > bound or (Counter(b) - Counter(a)).total() > bound:
        return False
    ahead: dict[int, int] = {}
    for edits in range(bound + 1):
        reached = {}
        for d in range(-edits, edits + 1):
            i = max(ahead.get(d, -1) + 1, ahead.get(d - 1, -1), ahead.get(d + 1, -2) + 1) if edits else 0
            i = min(i, len(a), len(b) - d)
            if i < max(0, -d):
                continue
            while i < len(a) and i + d < len(b) and a[i] == b[i + d]:
                i += 1
            reached[d] = i
        if reached.get(shift, -1) >= len(a):
            return True
        ahead = reached
    return False


def _common_parts(rows: DataFrame, min_words: int) -> np.ndarray:
    """The rank of each slot by how often its words and pairs occur in all texts.

    A line that is repeated within a chunk of texts counts once there, as it does
    among the variants.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                lines = Lines(chunk)
                chosen = lines.once(min_words)
                for width, some in ((1, chosen), (2, chosen & lines.paired())):
                    _, part = lines.parts(some, width)
                    total += np.bincount((part % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        yield pa.RecordBatch.from_pydict({"share": pa.array(np.arange(SHARES, dtype=np.int32)),
                                          "counts": [pack(some) for some in np.split(total, SHARES)]})

    def add(rows: pa.Table) -> pa.Table:
        total = np.zeros(SLOTS // SHARES, np.int64)
        for counts in rows["counts"]:
            total += unpack(counts.as_py())
        return pa.table({"share": rows["share"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    kind = "share int, counts binary"
    found = rows.select("text").mapInArrow(run, kind).groupBy("share").applyInArrow(add, kind).toArrow()
    count = np.zeros((SHARES, SLOTS // SHARES), np.int64)
    for share, counts in zip(found["share"].to_pylist(), found["counts"].to_pylist()):
        count[share] = np.frombuffer(counts, np.int64)
    count = count.ravel()
    common = np.empty(SLOTS, np.uint32)
    common[np.argsort(count, kind="stable")] = np.arange(SLOTS, dtype=np.uint32)
    return common


def _line_table(rows: DataFrame) -> DataFrame:
    """(id, line, hash, size, low, high) of every line with words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                lines = Lines(chunk)
                low, high = lines.signatures().view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column(0).slice(chunk.row, chunk.rows).take(pa.array(lines.text)),
                    "line": pa.array(lines.number.astype(np.int32)),
                    "hash": pa.array(lines.hashes().view(np.int64)),
                    "size": pa.array(lines.size.astype(np.int32)), "low": pa.array(low), "high": pa.array(high)})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, line int, hash long, size int, low long, high long")


def _variant_table(rows: DataFrame, min_words: int) -> DataFrame:
    """(part, variants): the variants of every line, dealt by the first bits of their keys.

    A row holds those of some megabytes of text as ``VARIANT`` records: the next bits
    of the key, and the hash and number of the line's words.  Numbers end at 255, which
    only makes longer lines look closer in length.  A line that is repeated within a
    chunk of texts counts once there, so a very common line sends few records.
    """
    shared = rows.sparkSession.sparkContext.broadcast(_common_parts(rows, min_words))

    def variants(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        lines = Lines(chunk)
        line, keys = lines.variants(lines.once(min_words), shared.value)
        found = np.empty(len(keys), VARIANT)
        found["key"] = keys >> np.uint64(32 - PART_BITS) & np.uint64(0xFFFFFFFF)
        found["size"] = np.minimum(lines.size, 255)[line]
        found["hash"] = lines.hashes().view(np.int64)[line]
        return (keys >> np.uint64(64 - PART_BITS)).astype(np.uint16), found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            part, found = map(np.concatenate, zip(*map(variants, chunks(block.column(0)))))
            found = found[np.argsort(part, kind="stable")]
            many = np.bincount(part, minlength=1 << PART_BITS)
            used = np.flatnonzero(many)
            ends = np.append(0, np.cumsum(many[used]) * VARIANT.itemsize).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(used.astype(np.int32)),
                "variants": pa.BinaryArray.from_buffers(pa.binary(), len(used), [
                    None, pa.py_buffer(ends), pa.py_buffer(found.tobytes())])})

    return rows.select("text").mapInArrow(run, "part int, variants binary")


def _sharing(variants: DataFrame) -> DataFrame:
    """(key, hash) of the lines that share a variant with another one of about their length."""
    def with_next(same: np.ndarray) -> np.ndarray:
        return np.append(same, False) | np.append(False, same)

    def run(rows: pa.Table) -> pa.Table:
        found = np.frombuffer(b"".join(rows["variants"].to_pylist()), VARIANT)
        found = found[np.argsort(found["key"])]
        found = found[with_next(found["key"][1:] == found["key"][:-1])]
        found = found[np.lexsort((found["hash"], found["size"], found["key"]))]
        found = found[np.append(True, found[1:] != found[:-1])[:len(found)]]
        # If any line of a variant is close enough in length, the next shorter or longer one is.
        key, size = found["key"].astype(np.int64), found["size"].astype(np.int64)
        close = with_next((key[1:] == key[:-1]) & (np.diff(size) <= edits_allowed(size[:-1])))[:len(key)]
        return pa.table({"key": key[close] | rows["part"][0].as_py() << 32, "hash": found["hash"][close]})

    return variants.groupBy("part").applyInArrow(run, "key long, hash long")


def _alike(size: np.ndarray, low: np.ndarray, high: np.ndarray, a: np.ndarray | int, b: np.ndarray) -> np.ndarray:
    """Whether the lines ``a`` may be near the lines ``b`` by their sizes and signatures."""
    bound = np.maximum(1, np.minimum(size[a], size[b]) // WORDS_PER_EDIT)
    bits = (np.bitwise_count((low[a] ^ low[b]).view(np.uint64)).astype(np.int64)
            + np.bitwise_count((high[a] ^ high[b]).view(np.uint64)))
    return (bits <= 2 * bound) & (np.abs(size[a] - size[b]) <= bound)


def _earliest_alike(rows: pa.Table) -> np.ndarray:
    """For each line of ``rows``, the first one before it under its key that may be near it, or -1.

    ``rows`` are sorted by key and place.  Lines may be near when their sizes and
    signatures allow it.  Where ``last`` is not null, only lines after that one count.
    """
    key, hashed, size, low, high = (rows[c].to_numpy() for c in ("key", "hash", "size", "low", "high"))
    last, waits = rows["last"].fill_null(0).to_numpy(), rows["last"].is_valid().to_numpy().copy()
    found = np.full(len(key), -1)
    place = np.arange(len(key))
    start = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), place, 0))
    open_rows, other = place, start
    while True:
        more = other < open_rows
        open_rows, other = open_rows[more], other[more]
        if not len(open_rows):
            return found
        alike = _alike(size, low, high, open_rows, other) & ~waits[open_rows]
        found[open_rows[alike]] = other[alike]
        waits[open_rows[last[open_rows] == hashed[other]]] = False
        open_rows, other = open_rows[~alike], other[~alike] + 1


def _paired(lines: DataFrame) -> DataFrame:
    """``lines`` with the hash and place of the first earlier line like each (``near_hash``, ``near``).

    Keys without any such pair are left out.
    """
    def pair(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held).combine_chunks()
        found = _earliest_alike(rows)
        at = pa.array(found, mask=found < 0)
        key = rows["key"].to_numpy()
        group = np.cumsum(np.append(True, key[1:] != key[:-1])) - 1
        kept = pa.array(np.bincount(group, found >= 0)[group] > 0)
        rows = rows.append_column("near_hash", rows["hash"].take(at)).append_column("near", rows["place"].take(at))
        yield from rows.filter(kept).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            key = batch["key"].to_numpy()
            cut = int(np.flatnonzero(np.append(True, key[1:] != key[:-1]))[-1])  # where the last key begins
            if held and (cut or held[-1]["key"][-1].as_py() != key[0]):
                yield from pair([*held, batch.slice(0, cut)])
                held = []
            elif cut:
                yield from pair([batch.slice(0, cut)])
            held.append(batch.slice(cut))
        if held:
            yield from pair(held)

    place = lines.schema["place"].dataType.simpleString()
    columns = ["key", "place", "hash", "size", "low", "high", "last"]
    return lines.select(columns).repartition("key").sortWithinPartitions("key", "place").mapInArrow(
        run, f"key long, place {place}, hash long, size int, low long, high long, last long, near_hash long, near {place}")


def _marks(lines: DataFrame) -> np.ndarray:
    """A bit for each slot that a hash in any column of ``lines`` falls in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = np.unique(np.concatenate([_slot(column.to_numpy()) for column in batch.columns]))
            yield pa.RecordBatch.from_pydict({"slots": [pack(slots)]})

    marks = np.zeros(1 << MARK_BITS - 3, np.uint8)
    for slots in lines.mapInArrow(run, "slots binary").toArrow()["slots"]:
        at = unpack(slots.as_py())
        np.bitwise_or.at(marks, at >> 3, (1 << (at & 7)).astype(np.uint8))
    return marks


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = _slot(hashes)
    return (marks[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def _texts_of(lines: DataFrame, rows: DataFrame) -> DataFrame:
    """(hash, text) of some lines, and of the few others that share their marks.

    Lines are picked where their documents are read, so no whole text is moved.
    """
    shared = rows.sparkSession.sparkContext.broadcast(_marks(lines.select("hash")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                found = Lines(chunk)
                hashes = found.hashes()
                at = np.flatnonzero(_marked(shared.value, hashes))
                at = at[np.unique(hashes[at], return_index=True)[1]]
                yield pa.RecordBatch.from_pydict({"hash": pa.array(hashes[at].view(np.int64)), "text": found.texts(at)})

    return staged(rows.select("text").mapInArrow(run, "hash long, text string").dropDuplicates(["hash"]), "line_dedup")


def _only_marked(texts: DataFrame, marks: np.ndarray) -> DataFrame:
    """The rows of ``texts`` whose hash is marked."""
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_marked(shared.value, batch["hash"].to_numpy())))

    return texts.mapInArrow(run, texts.schema)


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (hash, near_hash, near) and whether their lines are near each other (``same``)."""
    same = F.udf(lambda a, b: near(words_of(a), words_of(b)), "boolean", useArrow=True)
    # Each side meets the pairs first, so that few pairs leave most texts where they are.
    other = pairs.select("hash", "near_hash").join(
        texts.select(F.col("hash").alias("near_hash"), F.col("text").alias("other")), "near_hash")
    return staged(pairs.join(texts, "hash").join(other, ["hash", "near_hash"]).select(
        "hash", "near_hash", "near", same("text", "other").alias("same")), "line_dedup")


def _settled(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """(hash, near) of those of a few ``lines`` that go, each compared with the earlier ones that stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        rows = pa.Table.from_batches(held).combine_chunks()
        size, low, high = (rows[c].to_numpy() for c in ("size", "low", "high"))
        words = [words_of(text) for text in rows["text"].to_pylist()]
        stay, gone, kept = np.zeros(len(words), np.int64), [], 0
        for i, own in enumerate(words):
            earlier = stay[:kept]
            found = next((j for j in earlier[_alike(size, low, high, i, earlier)].tolist() if near(words[j], own)), None)
            if found is None:
                stay[kept] = i
                kept += 1
            else:
                gone.append((i, found))
        at, other = np.array(gone, np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays([rows["hash"].take(pa.array(at)).combine_chunks(),
                                          rows["place"].take(pa.array(other)).combine_chunks()], ["hash", "near"])

    place = lines.schema["place"].dataType.simpleString()
    return staged(lines.join(texts, "hash").select("hash", "place", "size", "low", "high", "text").repartition(1)
                  .sortWithinPartitions("place").mapInArrow(run, f"hash long, near {place}"), "line_dedup")


def _near_lines(rows: DataFrame, firsts: DataFrame, min_words: int) -> DataFrame:
    """(hash, near): the lines that are near an earlier one that stays, and its place.

    Each line is paired with the first earlier line like it under each of its keys.
    A line without any such pair stays, and the lines that are paired with it are
    compared with it.  Those near it go, and the others look for the next line like
    them.  Chains of lines can take many such rounds, so the last ``FEW`` lines are
    settled in order by one task.
    """
    shared = staged(_sharing(_variant_table(rows, min_words)), "line_dedup")
    line = firsts.select("hash", F.col("first").alias("place"), "size", "low", "high", F.lit(None).cast("long").alias("last"))
    left = staged(_paired(shared.join(line, "hash")), "line_dedup")
    discard(shared)
    texts = _texts_of(left, rows)

    near_ones = [firsts.select("hash", F.col("first").alias("near")).limit(0)]
    while True:
        pairs = staged(left.where("near_hash is not null").select("hash", "near_hash", "near").distinct(), "line_dedup")
        marks = _marks(pairs.select("hash", "near_hash"))
        if not marks.any():
            break
        if np.bitwise_count(marks).sum() <= FEW:
            rest = left.select("hash", "place", "size", "low", "high").distinct()
            if rest.count() <= FEW:
                near_ones.append(_settled(rest, texts))
                break
        stay = pairs.select("near_hash").distinct().join(pairs.select(F.col("hash").alias("near_hash")), "near_hash", "left_anti")
        found = _compared(pairs.join(stay, "near_hash", "left_semi"), _only_marked(texts, marks))
        gone = staged(found.where("same").groupBy("hash").agg(F.min("near").alias("near")), "line_dedup")
        near_ones.append(gone)
        passed = found.where("not same").select("hash", "near_hash", F.col("near_hash").alias("passed"))
        used, left = left, staged(_paired(
            left.join(gone, "hash", "left_anti").join(passed, ["hash", "near_hash"], "left")
            .withColumn("last", F.coalesce("passed", "last"))), "line_dedup")
        discard(used)
    discard(left)
    discard(texts)
    return staged(reduce(DataFrame.unionByName, near_ones), "line_dedup")


def repeated_lines(docs: DataFrame, min_words: int = 5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(``id``, ``line``, ``of``): each line that repeats an earlier one, and the place of that one.

    Lines are ordered by document id and line number.  One goes when an earlier
    line that stays has its words with at most one in ten, or one, added, dropped
    or replaced, or when any earlier line has exactly its words.
    Lines under ``min_words`` words only go when an earlier one has the same words.
    Words end at ASCII white space; the case of A to Z does not count.  Rows that
    repeat an id and text count once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where(
        F.col("id").isNotNull())
    lines = staged(_line_table(rows), "line_dedup")
    place = F.struct("id", "line")
    firsts = staged(lines.groupBy("hash").agg(
        F.min(place).alias("first"), F.count("*").alias("copies"),
        *[F.first(c).alias(c) for c in ("size", "low", "high")]), "line_dedup")
    found = _near_lines(rows, firsts, min_words)
    gone = firsts.select("hash", "first", "copies").join(found, "hash", "left").where("copies > 1 or near is not null")
    repeated = staged(lines.select("id", "line", "hash").join(gone, "hash").where(
        F.col("near").isNotNull() | (F.struct("id", "line") != F.col("first"))).select(
        "id", "line", F.coalesce("near", "first").alias("of")).distinct(), "line_dedup")
    discard(lines)
    discard(firsts)
    return repeated


def remove_repeated_lines(docs: DataFrame, min_words: int = 5, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The documents without their repeated lines, and which lines those were.

    Adds ``n_removed`` and ``removed``, an array of (line, of) with the place of
    the earlier line.  A null text stays null and a text that loses all lines is
    empty.  An id must name one text; rows that repeat one are treated alike.
    """
    found = staged(repeated_lines(docs, min_words, id_col, text_col).groupBy(F.col("id").alias("_removed_id")).agg(
        F.sort_array(F.collect_list(F.struct("line", "of"))).alias("_removed")), "line_dedup")
    # Only texts that lose lines, and the few others that share their marks, are moved to the join.
    marks = docs.sparkSession.sparkContext.broadcast(_marks(found.select(F.xxhash64("_removed_id"))))
    loses = F.pandas_udf(lambda ids: pd.Series(_marked(marks.value, ids.to_numpy())), "boolean")(F.xxhash64(id_col))
    joined = docs.where(loses).join(found, F.col(id_col) == F.col("_removed_id"), "left").withColumn(
        "_lines", F.when(F.col("_removed").isNotNull(), F.split(F.col(text_col), "\n", -1)))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.transform("_removed", lambda r: r["line"]))
    text = F.when(F.col("_removed").isNull(), F.col(text_col)).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"))
    columns = [c for c in docs.columns if c not in ("n_removed", "removed")]
    none = F.array().cast(found.schema["_removed"].dataType)
    changed = joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in columns],
                            F.coalesce(F.size("_removed"), F.lit(0)).alias("n_removed"),
                            F.coalesce("_removed", none).alias("removed"))
    return changed.unionByName(docs.where(~loses).select(
        *columns, F.lit(0).alias("n_removed"), none.alias("removed")))
