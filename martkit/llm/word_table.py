"""Token ids of words that were seen before.

Tokenizers that never join two words can encode each distinct word once.  A
chunk's words are told apart by their bytes, and only the distinct ones are
looked up; new ones reach the tokenizer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

from martkit.llm.texts import Chunk, gather

MOST_WORDS = 500_000


def distinct_words(chunk: Chunk, starts: np.ndarray, ends: np.ndarray) -> pa.DictionaryArray:
    """The bytes of each span, as indices into the distinct ones."""
    lengths = ends - starts
    offsets = np.append(0, np.cumsum(lengths))
    if len(starts) and offsets[-1] == ends[-1] - starts[0]:  # side by side
        flat = chunk.data[starts[0]:ends[-1]]
    elif (starts[1:] >= ends[:-1]).all():
        step = np.zeros(len(chunk.data) + 1, np.int8)
        step[starts] = 1
        step[ends] -= 1
        flat = chunk.data[np.cumsum(step[:-1], dtype=np.int8).view(bool)]
    else:
        flat = gather(chunk.data, starts, lengths)
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts),
                                             [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(flat))])
    return words.dictionary_encode()


def joined(ids: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some words one after the other, and how many each word has."""
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum())), lengths


class WordTable:
    """``encode`` takes a list of new words (bytes) and returns their ids as ``joined`` does.

    When the table holds more than ``most`` words, it forgets those that no second
    chunk had since the last time, or all if that would leave more than half of it.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], most: int = MOST_WORDS):
        self.encode, self.most = encode, most
        self._clear()

    def _forget(self) -> None:
        kept = np.flatnonzero(self.uses > 1)
        if 2 * len(kept) > self.most:
            return self._clear()
        words = list(self.known)
        self.known = {words[k]: i for i, k in enumerate(kept.tolist())}
        self.flat = gather(self.flat, self.starts[kept], self.lengths[kept])
        self.lengths = self.lengths[kept]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.uses = np.zeros(len(kept), np.int32)

    def _clear(self) -> None:
        self.known: dict[bytes, int] = {}
        self.uses = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    def _add(self, words: list[bytes]) -> None:
        flat, lengths = self.encode(words)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.starts = np.append(self.starts, np.cumsum(lengths) - lengths + len(self.flat))
        self.lengths = np.append(self.lengths, lengths)
        self.flat = np.append(self.flat, flat)
        self.uses = np.append(self.uses, np.zeros(len(words), np.int32))

    def ids(self, chunk: Chunk, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at ``starts`` to ``ends``, and how many each word has."""
        found = distinct_words(chunk, starts, ends)
        words = found.dictionary.to_pylist()
        if len(self.known) > self.most:
            self._forget()
        at = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(at < 0)
        if len(new):
            at[new] = len(self.known) + np.arange(len(new))
            self._add([words[i] for i in new.tolist()])
        self.uses[at] += 1
        at = at[found.indices.to_numpy()]
        return gather(self.flat, self.starts[at], self.lengths[at]), self.lengths[at]


def per_text(chunk: Chunk, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Offsets of each text in ids whose words begin at ``starts``."""
    total = np.append(0, np.cumsum(counts))
    return total[np.searchsorted(starts, chunk.offsets)]
