"""Phrases whose words stand together more often than apart, mined as relations.

The relation of length k holds every place where a frequent phrase of k words
begins, sorted by piece of text and position.  Merging it with itself at the next
position gives the places of phrases one word longer.  These are grouped and
counted over the whole corpus, and a semi-join with the frequent groups leaves
the next relation, which is written before it is extended, and takes the place of
the last one on disk.  Only phrases whose
parts are frequent can be frequent, so each relation is smaller than the last.

A block of texts holds its part of the relation as one array.  Phrases are known
by the first place in the corpus that lists them, never by a hash, so all counts
are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martkit.llm.blocks import BLOCK_BYTES, ENTRY_BITS, numbered, pack, text_blocks, unpack
from martkit.llm.texts import chunks, discard, staged
from martkit.llm.word_table import distinct_words

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True
TOP_SPLITS = 64


# --------------------------------------------------- occurrences in a block

def word_places(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The words of some texts in order, as positions from 1 in the distinct ones.

    A 0 stands between two pieces of text.
    """
    words, breaks = [], []
    before = 0
    for chunk in chunks(texts):
        chunk = chunk.lowered()
        starts, ends = chunk.spans(_GAP)
        words.append(distinct_words(chunk, starts, ends))
        piece = np.cumsum(_BREAK[chunk.data])[starts] + chunk.text_of(starts)
        new = np.ones(len(starts), bool)
        new[1:] = piece[1:] != piece[:-1]
        breaks.append(np.flatnonzero(new) + before)
        before += len(starts)
    if not before:
        return np.zeros(0, np.int64), pa.array([], pa.string())
    found = pa.chunked_array(words).unify_dictionaries()
    at = np.concatenate([c.indices.to_numpy() for c in found.chunks]).astype(np.int64) + 1
    return np.insert(at, np.concatenate(breaks), 0), found.chunk(0).dictionary.cast(pa.large_string()).cast(pa.string())


def extend(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge phrases with those that begin at the next position.

    Returns the places of the longer phrases and, for each distinct one, the
    entries of its two parts.
    """
    left, right = at[:-1], at[1:]
    both = (left > 0) & (right > 0)
    most = int(at.max(initial=0)) + 1
    found = pa.array(left[both] * most + right[both]).dictionary_encode()
    pairs = found.dictionary.to_numpy()
    order = np.argsort(pairs)  # rows that share a part lie together, which shuffles compress well
    entry = np.empty(len(pairs), np.int64)
    entry[order] = np.arange(1, len(pairs) + 1)
    longer = np.zeros(len(left), np.int64)
    longer[both] = entry[found.indices.to_numpy()]
    return longer, np.stack(np.divmod(pairs[order], most)) - 1


def _semi_join(at: np.ndarray, entries: int, frequent: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Leave the places whose entry is frequent; returns them and the entries' ids."""
    new = np.zeros(entries + 1, np.int64)
    new[frequent["entry"].to_numpy() + 1] = np.arange(1, frequent.num_rows + 1)
    at = new[at]
    again = (at[1:] == 0) & (at[:-1] == 0)
    return at[np.append(True, ~again)] if len(at) else at, frequent["id"].to_numpy()


# ------------------------------------------------------------- relations

RELATION = "block long, places binary, ids binary"


def _words(docs: DataFrame, text_col: str, group: Column) -> DataFrame:
    """One row for each block and group of texts: its places, words and their counts."""
    texts = docs.select(F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), group.alias("lang"))

    def by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
        for rows in text_blocks(batches, 2 * BLOCK_BYTES):
            for lang in pc.unique(rows["lang"]):
                yield lang.as_py(), rows["text"].filter(pc.equal(rows["lang"], lang))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, (lang, rows) in numbered(by_group(batches)):
            at, words = word_places(rows)
            if len(at):
                yield pa.RecordBatch.from_pydict({
                    "block": [block], "lang": [lang], "places": [pack(at)],
                    "words": pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words),
                    "counts": [np.bincount(at, minlength=len(words) + 1)[1:]]})

    return texts.mapInArrow(run, "block long, lang string, places binary, words array<string>, counts array<long>")


def _longer(relation: DataFrame) -> DataFrame:
    """The distinct extended phrases of each block, with their number there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, places, ids in zip(*(batch[c].to_pylist() for c in ("block", "places", "ids"))):
                at, parts = extend(unpack(places))
                ids = np.frombuffer(ids, np.int64)
                n = parts.shape[1]
                yield pa.RecordBatch.from_pydict({
                    "place": (block << ENTRY_BITS) + np.arange(n), "left": ids[parts[0]], "right": ids[parts[1]],
                    "n": np.bincount(at, minlength=n + 1)[1:]})

    return relation.mapInArrow(run, "place long, left long, right long, n long")


def _frequent(listed: DataFrame, keys: list[str], least: int) -> DataFrame:
    """Entries of phrases that the corpus holds ``least`` times.

    A phrase has one ``id`` in all blocks, the first of its places.  The row of
    that place alone also has the keys and the count ``a``.
    """
    same = Window.partitionBy(*keys)
    counted = listed.select("place", *keys, F.sum("n").over(same).alias("a"), F.min("place").over(same).alias("id"))
    first = F.col("place") == F.col("id")
    return staged(counted.where(F.col("a") >= least).select(
        "place", "id", *[F.when(first, F.col(c)).alias(c) for c in (*keys, "a")]), "phrases")


def _next_relation(relation: DataFrame, frequent: DataFrame, words: bool) -> DataFrame:
    """The places of frequent phrases: of words as they are, of others after merging neighbours."""
    def keep(rows: pa.Table, found: pa.Table) -> pa.Table:
        kept: dict[str, list] = {"block": [], "places": [], "ids": []}
        if rows.num_rows and found.num_rows:
            at = unpack(rows["places"][0].as_py())
            if not words:
                at, _ = extend(at)
            at, ids = _semi_join(at, int(at.max(initial=0)), found)
            kept = {"block": [rows["block"][0].as_py()], "places": [pack(at)], "ids": [ids.astype(np.int64).tobytes()]}
        return pa.table(kept, pa.schema([("block", pa.int64()), ("places", pa.binary()), ("ids", pa.binary())]))

    entries = frequent.select(F.shiftright("place", ENTRY_BITS).alias("of"),
                              F.col("place").bitwiseAND((1 << ENTRY_BITS) - 1).alias("entry"), "id")
    kept = relation.select("block", "places").groupBy("block").cogroup(entries.groupBy("of")).applyInArrow(keep, RELATION)
    return staged(kept, "phrases")


# --------------------------------------------------------------- scoring

def _described(frequent: DataFrame, shorter: DataFrame) -> DataFrame:
    """Each frequent phrase once, with the counts of all its beginnings and endings."""
    own = frequent.where(F.col("place") == F.col("id")).select("id", "left", "right", "a")
    left = shorter.select(F.col("id").alias("left"), "lang", "phrase", "heads")
    right = shorter.select(F.col("id").alias("right"), "last", "tails")
    a = F.array("a")
    return own.join(left, "left").join(right, "right").select(
        "id", "left", "right", "a", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last",
        F.concat("heads", a).alias("heads"), F.concat("tails", a).alias("tails"))


def _worst_cut(words: int) -> Column:
    """The cut with the lowest score, which is exact: products are decimals."""
    def cut(k: int) -> Column:
        l, r = F.col("heads")[k - 1], F.col("tails")[words - k - 1]
        score = F.expr(f"(cast(a as decimal(20, 0)) * 2000000) div (heads[{k - 1}] + tails[{words - k - 1}])")
        return F.struct(score.alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r"))

    return F.array_min(F.array(*[cut(k) for k in range(1, words)]))


def _not_contained(phrases: DataFrame, longer: DataFrame | None, percent: int) -> DataFrame:
    """Phrases that no longer one holds in ``percent`` or more of their places.

    Among the longer ones, those with one more word are the most frequent.
    """
    if longer is None:
        return phrases
    held = longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("held"))
    held = held.groupBy("id").agg(F.max("held").alias("held"))
    share = F.expr(f"cast(held as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {percent}")
    return phrases.join(held, "id", "left").where(~F.coalesce(share, F.lit(False))).drop("held")


def phrases(docs: DataFrame, most_words: int = 4, least: int = 30, percent: int = 80, top: int = 2000,
            text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each group of documents, best first.

    Texts are lower-cased (A to Z), and cut into pieces at ``.,;:!?`` and line
    breaks and into words at spaces and tabs.  A phrase has 2 to ``most_words``
    words of one piece and occurs ``least`` times or more in its group.  Its
    score is two million times its count ``a``, by the counts ``l`` and ``r`` of
    the two parts it is cut into, where the score is lowest.  Phrases that a
    longer one holds in ``percent`` of their places or more are left out.  ``n``
    counts all words of the group.  Null texts are empty, a null group is
    ``und``, and repeated rows count each.
    """
    group = F.coalesce(F.col(group_col).cast("string"), F.lit("und"))
    words = staged(_words(docs, text_col, group), "phrases")
    listed = words.select((F.shiftleft("block", ENTRY_BITS)).alias("block"), "lang",
                          F.posexplode(F.arrays_zip("words", "counts")).alias("entry", "w")).select(
        (F.col("block") + F.col("entry")).alias("place"), "lang", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    totals = staged(words.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda x, y: x + y).alias("n")
                          ).groupBy("lang").agg(F.sum("n").alias("n")), "phrases")
    frequent = _frequent(listed, ["lang", "word"], least)
    relation = _next_relation(words, frequent, words=True)
    discard(words)
    one = F.array("a")
    described = [frequent.where(F.col("place") == F.col("id")).select(
        "id", "lang", "a", F.col("word").alias("phrase"), F.col("word").alias("last"), one.alias("heads"), one.alias("tails"))]
    for length in range(2, most_words + 1):
        frequent = _frequent(_longer(relation), ["left", "right"], least)
        described.append(staged(_described(frequent, described[-1]), "phrases"))
        if length < most_words:
            longer = _next_relation(relation, frequent, words=False)
            discard(relation)
            relation = longer
    discard(relation)
    found = []
    for length, (own, longer) in enumerate(zip(described[1:], [*described[2:], None]), 2):
        kept = _not_contained(own, longer, percent).withColumn("cut", _worst_cut(length))
        found.append(kept.select("id", "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]

    def first(df: DataFrame, *by: Column | str) -> DataFrame:
        return df.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long")
                             ).where(F.col("rank") <= top)

    # A large group is ranked in parts before their best rows meet.
    best = first(reduce(DataFrame.unionByName, found), "lang", F.pmod(F.xxhash64("id"), F.lit(TOP_SPLITS)))
    return first(best, "lang").join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
