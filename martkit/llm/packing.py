"""Packing tokenized documents into as few fixed-size sequences as possible.

The plan depends only on how many pieces there are of each length, so it takes
the same work for any corpus.  A linear program picks how often to use each
configuration (a set of lengths that fits one sequence).  It is solved by
multiplicative weights: lengths that are still short of cover get a higher
price, and a knapsack over the prices finds the next configuration.  The result
is rounded to whole sequences, the program is solved again for the pieces that
rounding leaves, and the few left at the end are packed best fit, longest first.
Pieces then find their place by their rank among equal lengths.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martkit.llm.texts import SPACE, Chunk, chunks, staged, translated
from martkit.llm.word_table import WordTable, joined, per_text

Pattern = tuple[tuple[int, ...], int]  # lengths in one sequence, number of such sequences
TOGETHER = 50
MOST_PARTS = 350_000  # what a worker remembers


# Where a word may be cut: [class of a byte, class of the next one], for white space,
# letters, digits, other signs, apostrophes and bytes of longer characters.
_KIND = np.full(256, 3, np.uint8)
_KIND[128:] = 5
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[48:58] = 2
_KIND[ord("'")] = 4
_KIND[SPACE] = 0
_CUT = np.zeros((16, 16), bool)
_CUT[1, [2, 3, 4]] = _CUT[2, 1:5] = _CUT[[3, 4], 2] = _CUT[3, 1] = True


def _parts(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the runs of letters, digits and other signs in each text.

    Nothing is cut next to a character beyond ASCII, which may combine with its
    neighbour, or after an apostrophe, which may begin an ending such as 's.
    """
    kind = translated(chunk.data, _KIND)
    cut = np.ones(len(kind) + 1, bool)
    cut[1:-1] = translated(kind[:-1] << 4 | kind[1:], _CUT)
    cut[chunk.offsets] = True
    inside = kind > 0
    gap = np.append(True, ~inside)
    starts = np.flatnonzero(inside & (cut[:-1] | gap[:-1]))
    gap[:-1] = gap[1:]
    gap[-1] = True
    return starts, np.flatnonzero(inside & (cut[1:] | gap[1:])) + 1


class PartTable:
    """Ids of words, for a tokenizer that drops white space, folds case and never joins
    letters with digits or other signs.

    Texts are cut into such parts, which repeat more often than words do, and only
    new parts are encoded, many in one text.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.added = [token.content.lower().encode() for token in tokenizer.get_added_tokens_decoder().values()]
        self.parts = WordTable(self._encode_together, MOST_PARTS)

    def _encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return joined([e.ids for e in self.tokenizer.encode_batch_fast(
            [w.decode("utf-8", "replace") for w in words], add_special_tokens=False)])

    def _encode_together(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [w.decode("utf-8", "replace") for w in words]
        groups = [" ".join(texts[i:i + TOGETHER]) for i in range(0, len(texts), TOGETHER)]
        found = self.tokenizer.encode_batch(groups, add_special_tokens=False)
        ids, many = joined([e.ids for e in found])
        at = np.fromiter(chain.from_iterable(chain.from_iterable(e.offsets for e in found)), np.int64, 2 * len(ids))[::2]
        before = np.cumsum([0, *(len(group) + 1 for group in groups)])[:-1]
        ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        return ids, np.bincount(np.searchsorted(ends, at + np.repeat(before, many), "right"), minlength=len(texts))

    def ids(self, chunk: Chunk, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words of ``chunk``, which are at ``starts`` to ``ends``, and how many each word has."""
        lowered = chunk.lowered()
        text = lowered.data.tobytes()
        if any(token in text for token in self.added):  # such a token is matched as it is written
            return WordTable(self._encode).ids(chunk, starts, ends)
        first, last = _parts(lowered)
        ids, counts = self.parts.ids(lowered, first, last)
        total = np.append(0, np.cumsum(counts))
        return ids, np.diff(total[np.append(np.searchsorted(first, starts), len(first))])


@lru_cache(maxsize=2)
def _words(tokenizer_file: str) -> PartTable:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PartTable(Tokenizer.from_file(tokenizer_file))


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, size: int, end_id: int, with_ids: bool,
                     id_col: str, text_col: str) -> DataFrame:
    """Pieces of at most ``size`` tokens, each with its number among the pieces
    of the same length in its task (``task``, ``nth``)."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _words(tokenizer_file)
        task = TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                starts, ends = chunk.spans(SPACE)
                ids, counts = table.ids(chunk, starts, ends)
                edges = per_text(chunk, starts, counts)
                ids = np.insert(ids, edges[1:], end_id).astype("<u4")
                edges = edges + np.arange(len(edges))
                pieces = -(-np.diff(edges) // size)
                doc = np.repeat(np.arange(chunk.rows), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = edges[doc] + piece * size
                length = np.minimum(edges[doc + 1] - first, size)
                order = np.argsort(length, kind="stable")
                same = length[order]
                nth = np.empty(len(doc), np.int64)
                nth[order] = seen[same] + np.arange(len(doc)) - np.searchsorted(same, same)
                seen += np.bincount(length, minlength=size + 1)
                columns = {"id": batch.column(0).slice(chunk.row, chunk.rows).take(pa.array(doc)),
                           "piece": pa.array(piece.astype(np.int32)), "start": pa.array(piece * size),
                           "length": pa.array(length),
                           "ids_crc32": pa.array([zlib.crc32(ids[a:a + n]) for a, n in
                                                  zip(first.tolist(), length.tolist())], pa.int64()),
                           "task": pa.array(np.full(len(doc), task, np.int32)), "nth": pa.array(nth)}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        pa.array(np.append(first, edges[-1]).astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids_crc32 long, "
                                "task int, nth long" + ", ids array<int>" * with_ids)


def _best_fillings(prices: np.ndarray, lengths: np.ndarray, size: int) -> list[int]:
    """For each room up to ``size``, the length to take next in the dearest set that
    fits it, or -1 for none that uses all of the room (unbounded knapsack)."""
    worth = np.zeros(size + 1)
    choice = [-1] * (size + 1)
    fits = np.searchsorted(lengths, np.arange(size + 1), "right").tolist()
    for room in range(1, size + 1):
        worth[room] = worth[room - 1]
        if fits[room]:
            totals = prices[:fits[room]] + worth[room - lengths[:fits[room]]]
            k = int(totals.argmax())
            if totals[k] > worth[room]:
                worth[room], choice[room] = totals[k], k
    return choice


def _configurations(lengths: np.ndarray, need: np.ndarray, size: int, step: float,
                    rounds: int) -> dict[tuple[int, ...], float]:
    """How often to use each configuration so that every length is covered.

    The price of a piece falls with the share of its length that is covered.  In
    each round, every length that is short of cover gets the dearest set that
    holds it, unless one of that set's lengths was covered in full in this round.
    The first cover only finds the prices and is not counted.  Tables with
    thousands of lengths can reach ``rounds`` before all of them are covered.
    """
    cover, start = np.zeros(len(lengths)), None
    weight: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        if start is None and cover.min() >= 1:
            start, weight = cover.copy(), {}
        if start is not None and (cover - start).min() >= 1:
            break
        prices = np.exp(-np.clip(12 * (cover - cover.min()), 0, 60)) * lengths ** 1.02 / size
        choice = _best_fillings(prices, lengths, size)
        short = np.flatnonzero(cover <= cover.min() + step)
        before = cover.copy()
        for k in short[np.argsort(cover[short], kind="stable")].tolist():
            if cover[k] > before[k] + step / 2:
                continue
            used, room = Counter([k]), size - int(lengths[k])
            while room > 0:
                if choice[room] < 0:
                    room -= 1
                else:
                    used[choice[room]] += 1
                    room -= int(lengths[choice[room]])
            if all(cover[i] < before[i] + 1 for i in used if i != k):
                amount = step * min(need[i] / n for i, n in used.items())
                for i, n in used.items():
                    cover[i] += n * amount / need[i]
                key = tuple(sorted(used.elements(), reverse=True))
                weight[key] = weight.get(key, 0) + amount
    least = 1.0 if start is None else max(1.0, (cover - start).min())
    return {key: amount / least for key, amount in weight.items()}


def _fill_best(counts: dict[int, int], size: int) -> list[Pattern]:
    """Best fit, longest first, over counts by length; equal sequences move together."""
    open_by_room: dict[int, list[list]] = {}
    for length in sorted((k for k, n in counts.items() if n), reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, groups in open_by_room.items() if r >= length and groups), default=0)
            lengths, many = open_by_room[room].pop() if room else [(), left]
            each = min((room or size) // length, left)
            full = min(many, left // each)
            if full < many and room:
                open_by_room[room].append([lengths, many - full])
            rest = (room or size) - each * length
            open_by_room.setdefault(rest, []).append([lengths + (length,) * each, full])
            left -= full * each
    return [(tuple(p), n) for groups in open_by_room.values() for p, n in groups if n]


def _round(weight: dict[tuple[int, ...], float], lengths: np.ndarray, left: np.ndarray,
           size: int) -> list[Pattern]:
    """Whole sequences of the program's configurations, taken out of ``left``.

    A configuration that fills its sequence wastes nothing, so it is used at least
    once while its pieces last.  Others would waste room that a further program may
    fill; only where none is full are their whole multiples taken.
    """
    full = {key: amount for key, amount in weight.items() if lengths[list(key)].sum() == size}
    plans: list[Pattern] = []
    for key, amount in sorted((full or weight).items(), key=lambda x: (-lengths[list(x[0])].sum(), -x[1])):
        used = Counter(key)
        times = int(min(max(amount, 1) if full else amount, *(left[i] // n for i, n in used.items())))
        if times:
            plans.append((tuple(lengths[list(key)].tolist()), times))
            for i, n in used.items():
                left[i] -= n * times
    return plans


def plan(counts: dict[int, int], size: int, step: float = 0.25, rounds: int = 120, passes: int = 3
         ) -> list[Pattern]:
    """Sequences that hold exactly ``counts[length]`` pieces of each length.

    Each of at most ``passes`` programs runs until every length is covered, in steps
    of at most the share ``step`` of a length, for at most ``rounds`` rounds, and is
    rounded.  More passes leave fewer pieces to best fit and take longer; the work
    depends on the number of lengths only.
    """
    left = {k: n for k, n in counts.items() if n}
    plans: list[Pattern] = []
    for _ in range(passes):
        if not left:
            break
        lengths = np.array(sorted(left), np.int64)
        rest = np.array([left[k] for k in lengths.tolist()], np.int64)
        found = _round(_configurations(lengths, rest, size, step, rounds), lengths, rest, size)
        if not found:
            break
        plans += found
        left = {k: n for k, n in zip(lengths.tolist(), rest.tolist()) if n}
    return plans + _fill_best(left, size)


def _places(plans: list[Pattern]) -> pd.DataFrame:
    """For each length, which ranks go to which sequences and where in them."""
    rows, base = [], 0
    for lengths, times in plans:
        at = 0
        for length in lengths:
            rows.append((length, times, base, at))
            at += length
        base += times
    out = pd.DataFrame(rows, columns=["length", "times", "sequence", "at"], dtype="int64")
    out = out.sort_values("length", kind="stable", ignore_index=True)
    out["rank"] = out.groupby("length")["times"].cumsum() - out["times"]
    return out


def pack(docs: DataFrame, tokenizer_file: str | None = None, size: int = 4096, end_id: int = 1,
         with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    A document is its token ids and then ``end_id``; only one longer than
    ``size`` is cut.  Null and empty texts are the end id alone.  Sequences are
    filled from offset 0 without gaps.  ``with_ids`` adds the piece's ids.  The
    tokenizer must drop white space, as ``word_bpe_49k.json`` in
    ``$TOKENIZER_DIR`` does, which is the default.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = staged(tokenized_pieces(docs, path, size, end_id, with_ids, id_col, text_col), "packing")
    by_task = staged(pieces.groupBy("length", "task").count(), "packing")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = _places(plan(counts, size))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = by_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(ranks, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    shared = docs.sparkSession.sparkContext.broadcast(places)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        keys = (table["length"].to_numpy() << 45) + table["rank"].to_numpy()
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = np.searchsorted(keys, (length << 45) + rank, "right") - 1
            found = table.iloc[at]
            columns = {n: batch[n] for n in batch.schema.names if n != "rank"}
            yield pa.RecordBatch.from_pydict(columns | {
                "sequence_id": pa.array(found["sequence"].to_numpy() + rank - found["rank"].to_numpy()),
                "offset": pa.array(found["at"].to_numpy())})

    kept = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    kinds = ", ".join(f"{n} {pieces.schema[n].dataType.simpleString()}" for n in kept)
    return (ranked.select(*kept, "rank").mapInArrow(place, f"{kinds}, sequence_id long, offset long")
            .withColumnRenamed("id", id_col))
