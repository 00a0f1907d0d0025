"""Arrow text columns as flat arrays.

An Arrow string column is one byte buffer and one offset per row.  The
functions here find words and lines, and hash them, with whole-array
operations over that buffer, so no Python code runs per word.  Rows are taken
in chunks of about a megabyte to keep memory flat; a text longer than that is
a chunk of its own.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_EIGHT = np.append(np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64), np.uint64(0)) - np.uint64(1)
_SHORT = 256
_powers: dict[str, np.ndarray] = {}
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_staged: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _power(base: np.uint64, n: int, name: str) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * CHUNK_BYTES:
            _powers[name] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def translated(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``table[data]`` for bytes and a table of 256 one-byte values, several times as fast."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), table.dtype)


class Chunk:
    """Some consecutive texts: ``data`` holds their bytes, text i spans
    ``offsets[i]`` to ``offsets[i + 1]``, and ``row`` is the first one's row."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, row: int):
        self.data, self.offsets, self.row = data, offsets, row
        self.rows = len(offsets) - 1

    def lowered(self) -> Chunk:
        return Chunk(translated(self.data, LOWER), self.offsets, self.row)

    def spans(self, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each run of bytes for which ``gap[byte]`` is false."""
        inside = translated(self.data, ~gap)
        beside = np.zeros(len(inside) + 1, bool)
        beside[1:] = inside
        beside[self.offsets] = False
        starts = np.flatnonzero(inside > beside[:-1])
        beside[:-1] = inside
        beside[self.offsets] = False
        ends = np.flatnonzero(inside > beside[1:]) + 1
        return starts, ends

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, start and end of each line, with empty lines."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        ends = np.concatenate([self.offsets[1:], breaks])
        text = np.concatenate([np.arange(self.rows), self.text_of(breaks)])
        order, last = np.lexsort((starts, text)), np.lexsort((ends, text))
        return text[order], starts[order], ends[last]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position is in."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal spans have equal hashes."""
        n = len(self.data)
        if "sums" not in self.__dict__:
            self.sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTE[self.data] * _power(_BASE, n, "up"), out=self.sums[1:])
        return mix((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, n + 1, "down")[starts])

    def word_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Other 64-bit hashes of byte spans, which take eight bytes at a time.

        They suit short spans that do not overlap; ``hashes`` takes any.
        """
        padded = np.append(self.data, np.zeros(8, np.uint8))
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))  # the bytes from each place on
        lengths = ends - starts
        found = lengths.astype(np.uint64)
        at = np.arange(len(starts))
        for done in range(0, _SHORT, 8):
            if done:
                at = at[lengths[at] > done]
            if not len(at):
                break
            part = eight[starts[at] + done] & _EIGHT[np.minimum(lengths[at] - done, 8)]
            part = (found[at] ^ part) * _BASE
            found[at] = part ^ part >> np.uint64(32)
        long = np.flatnonzero(lengths > _SHORT)
        if len(long):
            found[long] ^= self.hashes(starts[long], ends[long])
        return mix(found)


def chunks(column: pa.Array) -> Iterator[Chunk]:
    """The texts of a string column in order."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), n)
        yield Chunk(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], first)
        first = last


def windows(hashes: np.ndarray, text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``width`` words within one text, and its first word."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(text[:n] == text[width - 1:])
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = (out ^ hashes[i:i + n]) * _BASE + np.uint64(i)
    return mix(out[first]), first


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``flat`` that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def map_texts(docs: DataFrame, schema: str, fn: Callable[[Chunk], dict[str, np.ndarray]],
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One output row per document: its id and the columns ``fn`` returns.

    ``fn`` gets a chunk of texts and returns one value per text for each
    column of ``schema`` after the id.
    """
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                ids = batch.column(0).slice(chunk.row, chunk.rows)
                columns = {k: v if isinstance(v, pa.Array) else pa.array(v)
                           for k, v in fn(chunk).items()}
                yield pa.RecordBatch.from_arrays([ids, *columns.values()], ["id", *columns])

    kind = docs.schema[id_col].dataType.simpleString()
    return narrow.mapInArrow(run, f"id {kind}, {schema}").withColumnRenamed("id", id_col)


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor never makes earlier steps run again.
    Nothing reads the shuffles behind ``df`` after that, so Spark deletes their files
    at once and not when it next collects garbage.
    """
    from martkit.session import new_run_dir

    path = f"{new_run_dir(df.sparkSession, job)}/rows"
    conf = df.sparkSession.conf
    before = conf.get(_DROP_SHUFFLES, None)
    conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(_DROP_SHUFFLES) if before is None else conf.set(_DROP_SHUFFLES, before)
    found = df.sparkSession.read.schema(df.schema).parquet(path)
    _staged[found] = path
    return found


def discard(df: DataFrame) -> None:
    """Delete what ``staged`` wrote for ``df`` in this process, once nothing reads it any more."""
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_staged.pop(df))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
