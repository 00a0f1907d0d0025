"""Exact duplicates through minimal perfect hashes over known texts.

An index holds every distinct text once, by its SHA-256 digest, in shards of
bounded size.  In a shard each digest has a slot of its own: the digests are
hashed into a bit field about twice their number, those alone in their place
take a slot there, and the others go on to a smaller field.  A slot holds the
whole digest, which document stays and how many have that text.  Documents meet
the shard that would hold their text and compare all bytes of the digest found
in their slot, so a text that the index lacks is never taken for another.

Copies are counted before texts are dealt out, and a shard that many documents
look into is copied to several tasks.  A text that makes up a third of all rows
therefore costs no task more than others.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.texts import mix, staged

SHARD_TEXTS = 10_000
TASK_ROWS = 20_000

INDEX = "shard int, shards int, fields array<binary>, digests binary, winners array<long>, counts array<long>"


# ------------------------------------------------------- perfect hashing

def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where 32-byte keys, as rows of four integers, fall in the field of a level."""
    turn = np.uint64((level * 2 + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    return mix(keys[:, level % 4] ^ mix(keys[:, (level + 1) % 4] + turn)) % np.uint64(size)


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Bit fields that give each of some distinct keys a slot from 0 to their number."""
    fields: list[np.ndarray] = []
    while len(keys):
        size = 2 * len(keys) + 6
        at = _places(keys, len(fields), size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        fields.append(alone)
        keys = keys[~alone[at]]
    return fields


def slots(fields: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key; -1 for some keys that have none, any slot for others."""
    out = np.full(len(keys), -1)
    waiting, before = np.arange(len(keys)), 0
    for level, field in enumerate(fields):
        at = _places(keys[waiting], level, len(field))
        here = field[at]
        rank = np.cumsum(field) - 1 + before
        out[waiting[here]] = rank[at[here]]
        waiting, before = waiting[~here], rank[-1] + 1
    return out


def _keys(digests: pa.ChunkedArray | pa.Array) -> np.ndarray:
    joined = b"".join(digests.to_pylist())
    return np.frombuffer(joined, np.uint64).reshape(-1, 4)


# ----------------------------------------------------------------- index

def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``digest`` of each document, blind to the case of A to Z; null is empty."""
    lowered = F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")),
                          string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.unhex(F.sha2(lowered, 256)).alias("digest"))


def build_index(texts: DataFrame) -> DataFrame:
    """An index over the distinct texts of ``texts`` (``id``, ``digest``), one row a shard.

    Of equal texts the largest id stays.  The index may be written and used for
    later documents.
    """
    distinct = staged(texts.groupBy("digest").agg(F.max("id").alias("winner"), F.count(F.lit(1)).alias("n")),
                      "exact_dedup")
    shards = -(-distinct.count() // SHARD_TEXTS) or 1

    def build(rows: pa.Table) -> pa.Table:
        keys = _keys(rows["digest"])
        fields = perfect_hash(keys)
        order = np.argsort(slots(fields, keys))
        return pa.Table.from_pydict({
            "shard": rows["shard"][:1], "shards": pa.array([shards], pa.int32()),
            "fields": [[np.packbits(f).tobytes() + bytes([-len(f) % 8]) for f in fields]],
            "digests": [keys[order].tobytes()],
            "winners": [rows["winner"].take(order).to_pylist()],
            "counts": [rows["n"].take(order).to_pylist()]})

    return _dealt(distinct, shards).groupBy("shard").applyInArrow(build, INDEX)


def _dealt(texts: DataFrame, shards: int) -> DataFrame:
    return texts.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))


def look_up(texts: DataFrame, index: DataFrame) -> DataFrame:
    """``texts`` with ``keep_id`` and ``group_size`` from the index, null where it lacks the text."""
    first = index.select("shards").first()
    texts = _dealt(texts, first[0] if first else 1)
    # A shard's documents are split into lots, each of which gets a copy of the shard.
    lots = staged(texts.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / TASK_ROWS).cast("int").alias("lots")),
                  "exact_dedup")
    rows = texts.join(lots, "shard").select(
        "shard", F.pmod(F.xxhash64("id"), "lots").cast("int").alias("lot"), "id", "digest")
    copies = index.join(lots, "shard").withColumn("lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)))

    def find(rows: pa.Table, shard: pa.Table) -> pa.Table:
        winners, counts = pa.nulls(rows.num_rows, pa.int64()), pa.nulls(rows.num_rows, pa.int64())
        if rows.num_rows and shard.num_rows:
            packed = shard["fields"][0].as_py()
            fields = [np.unpackbits(np.frombuffer(f, np.uint8, len(f) - 1))[:8 * (len(f) - 1) - f[-1]].astype(bool)
                      for f in packed]
            held = np.frombuffer(shard["digests"][0].as_py(), np.uint64).reshape(-1, 4)
            keys = _keys(rows["digest"])
            at = slots(fields, keys)
            same = (at >= 0) & (held[at] == keys).all(axis=1)
            at = pa.array(at, mask=~same)
            winners, counts = shard["winners"][0].values.take(at), shard["counts"][0].values.take(at)
        return pa.Table.from_arrays([rows["id"], rows["digest"], winners, counts],
                                    ["id", "digest", "keep_id", "group_size"])

    by = ["shard", "lot"]
    return rows.groupBy(*by).cogroup(copies.select(*by, "fields", "digests", "winners", "counts").groupBy(*by)
                                     ).applyInArrow(find, "id long, digest binary, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Which document stays for the text of each document.

    Texts are equal when they are identical after lower-casing A to Z; a null
    text is empty.  Returns one row per row of ``docs``: ``id_col``, ``keep_id``
    (the largest id with that text), ``group_size``, ``kept`` and
    ``text_sha256``.  ``known`` is the index of documents that came before:
    their texts stay where they are, whatever the ids, and ``group_size`` counts
    the earlier documents.  Rows that repeat an id and its text count each and
    have equal results; a null id never stays beside another.
    """
    texts = staged(text_digests(docs, id_col, text_col), "exact_dedup")
    if known is None:
        found = look_up(texts, build_index(texts))
    else:
        seen = staged(look_up(texts, known), "exact_dedup")
        fresh = seen.where(F.col("group_size").isNull()).select("id", "digest")
        found = seen.where(F.col("group_size").isNotNull()).unionByName(look_up(fresh, build_index(fresh)))
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size",
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("digest")).alias("text_sha256"))
