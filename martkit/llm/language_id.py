"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are
bound by multiplying their vectors, shifted by position, and a text's profile
bundles (adds) the vectors of all its letter triples; white space and other
signs count as one gap.  A language's prototype is the bundle of its learning
texts, and a text gets the language whose prototype has the highest cosine
with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.labels import fold
from martkit.llm.texts import Chunk, chunks, map_texts

UNKNOWN = "und"
_BLOCK = 256


def _letter_classes() -> np.ndarray:
    """0 for signs, 1 to 26 for a to z, 27 to 127 for other letters by code point."""
    out = np.zeros(0x10000, np.int64)
    for code in range(0x10000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            low = ord(low) if len(low) == 1 else code
            out[code] = low - 96 if 97 <= low <= 122 else 27 + low % 101
    return out


_CLASSES = _letter_classes()


def _letter_vectors(size: int) -> np.ndarray:
    return np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (128, size))


def triples(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Code of each letter triple and the text it is in."""
    whole = chunk.data.tobytes().decode("utf-8", "replace")
    codes = np.frombuffer(whole.encode("utf-32-le", "replace"), np.uint32)
    text = np.repeat(np.arange(chunk.rows), np.diff(chunk.offsets))[(chunk.data & 0xC0) != 0x80]
    kinds = _CLASSES[np.minimum(codes, 0xFFFF)]
    high = np.flatnonzero(codes > 0xFFFF)
    if len(high):  # letters of rare scripts, but also symbols such as emoji
        distinct, which = np.unique(codes[high], return_inverse=True)
        kinds[high] = np.array([27 + c % 101 if chr(c).isalpha() else 0 for c in distinct.tolist()])[which]
    edges = np.repeat(np.searchsorted(text, np.arange(chunk.rows + 1)), 2)[1:-1]
    kinds = np.insert(kinds, edges, 0)
    text = np.insert(text, edges, np.repeat(np.arange(chunk.rows), 2))
    keep = np.ones(len(kinds), bool)
    keep[1:] = (kinds[1:] > 0) | (kinds[:-1] > 0) | (text[1:] != text[:-1])
    kinds, text = kinds[keep], text[keep]
    inside = text[2:] == text[:-2]
    return ((kinds[:-2] << 14) | (kinds[1:-1] << 7) | kinds[2:])[inside], text[2:][inside]


def bind(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """The vectors of letter triples."""
    out = np.roll(letters, 2, 1)[codes >> 14]
    out *= np.roll(letters, 1, 1)[(codes >> 7) & 127]
    out *= letters[codes & 127]
    return out


def prototypes(texts: DataFrame, size: int) -> tuple[list[str], np.ndarray]:
    """Unit prototype of each ``lang`` over all rows of (lang, text).

    Each task counts triples by language and bundles them once, so what is
    gathered is one vector for each task and language.
    """
    def totals(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        letters = _letter_vectors(size)
        for name in sorted(counts):
            total = np.zeros(size)
            count = counts.pop(name)
            seen = np.flatnonzero(count)
            for part in np.array_split(seen, len(seen) // 4096 + 1):
                total += count[part].astype(np.float64) @ bind(part, letters)
            yield pa.RecordBatch.from_pandas(pd.DataFrame(
                {"lang": name, "at": np.arange(size), "value": total}), preserve_index=False)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in chunks(batch.column(1)):
                codes, text = triples(chunk)
                own = langs[chunk.row:chunk.row + chunk.rows]
                names, which = np.unique(own.astype(str), return_inverse=True)
                for k, name in enumerate(names):
                    found = np.bincount(codes[which[text] == k], minlength=1 << 21)
                    counts[name] = counts.get(name, 0) + found
                    if len(counts) == 16:  # a table of counts takes 16 MB
                        yield from totals(counts)
        yield from totals(counts)

    sums = (texts.select("lang", "text").mapInArrow(bundle, "lang string, at long, value double")
            .groupBy("lang", "at").agg(F.sum("value").alias("value")).toPandas())
    if sums.empty:
        return [], np.zeros((0, size))
    wide = sums.pivot(index="lang", columns="at", values="value").sort_index()
    vectors = wide.to_numpy(float)
    return list(wide.index), vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def identify(docs: DataFrame, size: int = 1024, id_col: str = "doc_id", text_col: str = "text",
             lang_col: str = "lang") -> DataFrame:
    """``id_col``, ``held_out``, ``lang_pred`` and ``score`` for every document.

    Prototypes are learned from rows with a language outside fold 1 of 3.  A
    text that is null or has no letter, and every text when there is nothing to
    learn from, is ``und`` with a score of 0.  Equal cosines go to the first
    language by name.
    """
    held_out = fold(id_col, 3) == 1
    known = docs.where(~held_out & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    names, vectors = prototypes(known.select(F.col(lang_col).cast("string").alias("lang"),
                                             F.col(text_col).cast("string").alias("text")), size)
    labels = np.array([*names, UNKNOWN], object)
    vectors = vectors.astype(np.float32)

    def score(chunk: Chunk) -> dict:
        codes, text = triples(chunk)
        letters = _letter_vectors(size)
        best = np.full(chunk.rows, len(names))
        cosine = np.zeros(chunk.rows)
        place = np.zeros(1 << 21, np.int64)
        for first in range(0, chunk.rows if names else 0, _BLOCK):
            rows = min(_BLOCK, chunk.rows - first)
            a, b = np.searchsorted(text, [first, first + rows])
            part = codes[a:b]
            place[part] = 1
            seen = np.flatnonzero(place)
            place[seen] = np.arange(len(seen))
            counts = np.bincount((text[a:b] - first) * len(seen) + place[part],
                                 minlength=rows * len(seen)).reshape(rows, len(seen))
            place[seen] = 0
            profile = counts.astype(np.float32) @ bind(seen, letters)
            near = profile @ vectors.T / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9)
            filled = counts.any(1) if len(seen) else np.zeros(rows, bool)
            best[first:first + rows] = np.where(filled, near.argmax(1), len(names))
            cosine[first:first + rows] = np.where(filled, near.max(1), 0)
        return {"lang_pred": pa.array(labels[best], pa.string()), "score": np.clip(cosine, 0, 1)}

    found = map_texts(docs, "lang_pred string, score double", score, id_col, text_col)
    return found.select(id_col, held_out.alias("held_out"), "lang_pred", "score")
