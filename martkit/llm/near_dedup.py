"""Near-duplicate documents by SuperMinHash, banding, verification and components.

A document is the set of its five-word shingles.  Each shingle visits the slots
of the signature in an order of its own, and a slot keeps the lowest (visit
number, fraction) it sees.  Visit numbers are ranks of one permutation, so a
shingle that comes late to one slot came early to another, which lowers the
variance, and visits stop once no later one can lower any slot.

1. Documents with equal sets form one class, which the smallest id stands for.
2. Classes that share a band of the signature are candidates; chains of them
   form neighbourhoods.
3. Within a neighbourhood the full sets are compared.  A large one is cut into
   blocks by set size, and each pair of blocks that can hold links is one piece
   of work; it returns a spanning forest of its links, not all pairs.
4. Components of the verified links are the groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.components import components
from martkit.llm.texts import SPACE, Chunk, chunks, map_texts, mix, staged, windows

SLOTS = 149  # a prime, so that any step visits every slot
BAND = 4
BLOCK = 1000
_FRACTION = np.uint64(0xFFFFFFFF)


def shingles(chunk: Chunk, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes with the text of each, in order of text.

    A text of fewer words than ``width`` has its whole word sequence as its one
    shingle; a text without words has none.
    """
    chunk = chunk.lowered()
    starts, ends = chunk.spans(SPACE)
    text, words = chunk.text_of(starts), chunk.hashes(starts, ends)
    found, first = windows(words, text, width)
    owner = text[first]
    size = np.bincount(text, minlength=chunk.rows)
    for n in range(1, width):
        short, at = windows(words, text, n)
        few = size[text[at]] == n
        found = np.concatenate([found, short[few] + np.uint64(n)])
        owner = np.concatenate([owner, text[at][few]])
    keys = mix(found + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    one = np.unique(keys, return_index=True)[1]
    one = one[np.argsort(owner[one], kind="stable")]
    return found[one], owner[one]


def signatures(found: np.ndarray, owner: np.ndarray, rows: int) -> np.ndarray:
    """SuperMinHash signature of each text, one row of ``SLOTS`` values each."""
    table = np.full((rows, SLOTS), np.iinfo(np.uint64).max)
    place = (found % np.uint64(SLOTS)).astype(np.int64)
    step = 1 + (mix(found) % np.uint64(SLOTS - 1)).astype(np.int64)
    open_rows = np.unique(owner)
    for visit in range(SLOTS):
        value = (mix(found + np.uint64(visit + 1)) & _FRACTION) | np.uint64(visit << 32)
        np.minimum.at(table.reshape(-1), owner * SLOTS + place, value)
        done = table[open_rows].max(1) < np.uint64((visit + 1) << 32)
        if done.any():
            finished = np.zeros(rows, bool)
            finished[open_rows[done]] = True
            open_rows = open_rows[~done]
            keep = ~finished[owner]
            found, owner, place, step = found[keep], owner[keep], place[keep], step[keep]
        if not len(open_rows):
            break
        place = (place + step) % SLOTS
    return table


def _describe(chunk: Chunk) -> dict:
    found, owner = shingles(chunk)
    table = signatures(found, owner, chunk.rows)
    bands = SLOTS // BAND
    keys = np.zeros((chunk.rows, bands), np.uint64)
    for i in range(BAND):
        keys = mix(keys * np.uint64(31) + table[:, i:bands * BAND:BAND] + np.arange(bands, dtype=np.uint64))
    edges = np.searchsorted(owner, np.arange(chunk.rows + 1))
    total = lambda x: np.diff(np.append(np.uint64(0), np.cumsum(x, dtype=np.uint64))[edges]).view(np.int64)
    flat = pa.array(keys.view(np.int64).reshape(-1))
    offsets = pa.array(np.arange(0, chunk.rows * bands + 1, bands, dtype=np.int32))
    return {"n_shingles": np.diff(edges).astype(np.int64), "digest_a": total(found),
            "digest_b": total(mix(found)), "bands": pa.ListArray.from_arrays(offsets, flat)}


def _links(sets: list[np.ndarray], side: np.ndarray, share: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the pairs whose sets overlap by ``share`` percent.

    Sets of side 1 are compared with those of side 2, and sets of side 0 with
    each other.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    edges = np.append(0, np.cumsum(sizes))
    flags = np.zeros(len(codes), np.int32)
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(sets)):
        if side[i] == 2:
            continue
        own = codes[edges[i]:edges[i + 1]]
        flags[own] = 1
        common = np.add.reduceat(flags[codes], edges[:-1])
        flags[own] = 0
        linked = 100 * common >= share * (sizes + sizes[i] - common)
        linked &= side == 2 if side[i] else np.arange(len(sets)) > i
        for j in np.flatnonzero(linked):
            a, b = root(i), root(int(j))
            if a != b:
                parent[max(a, b)] = min(a, b)
                yield i, int(j)


def _verified(texts: DataFrame, near: DataFrame, share: int) -> DataFrame:
    """Links (a, b) between the documents of each neighbourhood.

    ``near`` holds (id, root, n_shingles).  Sets whose sizes differ by more than
    the share allows cannot link, so a neighbourhood over ``BLOCK`` documents is
    split into size classes, only equal and neighbouring classes meet, and a
    class over ``BLOCK`` is split again by hash.
    """
    kind = F.floor(F.log(F.col("n_shingles").cast("double")) / math.log(100 / share)).cast("int")
    near = near.withColumn("kind", kind)
    whole = near.groupBy("root").agg(F.count("*").alias("members"))
    small = near.join(whole.where(F.col("members") <= BLOCK), "root")
    lots = F.greatest(F.lit(1), F.ceil(F.lit(near.count() / BLOCK)))
    work = small.select("id", "root", F.lit(0).alias("side"), F.lit(0).alias("cell"),
                        F.pmod(F.xxhash64("root"), lots).alias("lot"))

    large = near.join(whole.where(F.col("members") > BLOCK).select("root"), "root")
    cells = large.groupBy("root", "kind").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    after = cells.select("root", (F.col("kind") - 1).alias("kind"), F.col("parts").alias("next"))
    before = cells.select("root", (F.col("kind") + 1).alias("kind"), F.col("parts").alias("last"))
    large = (large.join(cells.join(after, ["root", "kind"], "left").join(before, ["root", "kind"], "left"),
                        ["root", "kind"])
             .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")))
    # Each piece of work: (class and part of the first block, class and part of the second).
    piece = lambda k1, p1, k2, p2, side: F.struct(k1.alias("k1"), p1.alias("p1"), k2.alias("k2"),
                                                  p2.alias("p2"), F.lit(side).alias("side"))
    k, p = F.col("kind"), F.col("part")
    span = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    none = lambda c: F.coalesce(F.col(c), F.lit(0))
    pieces = F.concat(
        F.array(piece(k, p, k, p, 0)),
        F.transform(F.filter(span(F.col("parts")), lambda x: x > p), lambda x: piece(k, p, k, x, 1)),
        F.transform(F.filter(span(F.col("parts")), lambda x: x < p), lambda x: piece(k, x, k, p, 2)),
        F.transform(span(none("next")), lambda x: piece(k, p, k + 1, x, 1)),
        F.transform(span(none("last")), lambda x: piece(k - 1, x, k, p, 2)))
    large = large.select("id", "root", F.explode(pieces).alias("w"))
    work = work.unionByName(large.select(
        "id", "root", F.col("w.side").alias("side"), F.lit(1).alias("cell"),
        F.xxhash64("root", "w.k1", "w.p1", "w.k2", "w.p2").alias("lot")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["root", "id"], ignore_index=True)
        sets: list[np.ndarray] = []
        for chunk in chunks(pa.array(rows["text"], pa.large_string())):
            found, owner = shingles(chunk)
            sets += np.split(found, np.searchsorted(owner, np.arange(1, chunk.rows)))
        ids, side = rows["id"].to_numpy(), rows["side"].to_numpy()
        out = []
        for at in rows.groupby("root").indices.values():
            if len(at) > 1:
                out += [(ids[at[i]], ids[at[j]]) for i, j in _links([sets[k] for k in at], side[at], share)]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return (texts.join(work, "id").select("id", "root", "side", "cell", "lot", "text")
            .groupBy("cell", "lot").applyInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, share: int = 75, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Two documents are linked when their sets share at least ``share`` percent of
    their union; ``component_id`` is the smallest id that links reach, and only
    that document is kept.  Null texts and texts without words are linked with
    nothing and kept.  Ids are whole numbers; rows that repeat an id are
    returned once for each.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    described = staged(map_texts(rows, "n_shingles long, digest_a long, digest_b long, bands array<long>",
                                 _describe, "id"), "near_dedup")
    digest = ["digest_a", "digest_b", "n_shingles"]
    classes = described.where("n_shingles > 0").groupBy(*digest).agg(F.min("id").alias("first"))
    firsts = described.join(classes.select(F.col("first").alias("id")), "id", "left_semi")

    banded = firsts.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("top"))
    shared = shared.where("top > hub").select("band", "hub")
    hoods = components(banded.join(shared, "band").select(F.col("id").alias("a"), F.col("hub").alias("b")))
    hoods = staged(hoods.unionByName(hoods.select(F.col("root").alias("id"), "root").distinct()), "near_dedup")

    near = hoods.join(described.select("id", "n_shingles").dropDuplicates(["id"]), "id")
    groups = components(_verified(rows.dropDuplicates(["id"]), near, share))
    classes = classes.join(groups, classes["first"] == groups["id"], "left").select(
        *digest, F.coalesce("root", "first").alias("component"))
    component = F.coalesce("component", "id")
    return described.join(classes, digest, "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        (F.col("id") == component).alias("kept"))
