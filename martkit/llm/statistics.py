"""Surface statistics of documents, shared by the quality classifier and rules.

Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from martkit.llm.texts import SPACE, Chunk, map_texts, mix, windows

# The class of each byte: 0 white space, 1 inside a character, 2 symbol, 3 upper case,
# 4 another letter or the start of a longer character, 5 digit, 6 stop, 7 the rest.
_CLASS = np.full(256, 7)
_CLASS[SPACE] = 0
_CLASS[0x80:0xC0] = 1
_CLASS[list(b"#*$%&|<>")] = 2
_CLASS[65:91] = 3
_CLASS[[*range(97, 123), *range(0xC0, 0x100)]] = 4
_CLASS[48:58] = 5
_CLASS[list(b".,;:!?")] = 6

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_upper", "n_letters", "n_digits", "n_stops", "n_lines", "n_distinct_words")


def _distinct(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A member of each group of equal (text, key), the groups' sizes, and the sorting order."""
    both = mix(keys + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    order = np.argsort(both)
    both = both[order]
    first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])[:len(both)])
    return order[first], np.diff(np.append(first, len(both))), order


def count_chunk(chunk: Chunk) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text of a chunk."""
    rows = chunk.rows
    starts, ends = chunk.spans(SPACE)
    text = chunk.text_of(starts)
    words = chunk.hashes(starts, ends)
    count = lambda t: np.bincount(t, minlength=rows).astype(np.int64)
    of = np.repeat(np.arange(0, 8 * rows, 8), np.diff(chunk.offsets))
    kinds = np.bincount(of + _CLASS[chunk.data], minlength=8 * rows).reshape(rows, 8).astype(np.int64)
    out = {"n_words": count(text), "word_chars": kinds[:, 2:].sum(1), "n_symbols": kinds[:, 2]}

    line_text, line_start, line_end = chunk.lines()
    filled = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_text = line_text[filled]
    lines = chunk.hashes(line_start[filled], line_end[filled])
    out["n_dup_lines"] = count(line_text) - count(line_text[_distinct(lines, line_text)[0]])

    keys, first = windows(words, text, 3)
    _, size, order = _distinct(keys, text[first])
    covered = np.zeros(len(words), bool)
    repeated = first[order[np.repeat(size > 1, size)]]
    for i in range(3):
        covered[repeated + i] = True
    out["n_repeat_words"] = count(text[covered])
    out |= {"n_upper": kinds[:, 3], "n_letters": kinds[:, 3:5].sum(1), "n_digits": kinds[:, 5],
            "n_stops": kinds[:, 6]}
    out["n_lines"] = count(line_text)
    out["n_distinct_words"] = count(text[_distinct(words, text)[0]])
    return out


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the counts of ``COUNTS`` (all long) for every document."""
    return map_texts(docs, ", ".join(f"{c} long" for c in COUNTS), count_chunk, id_col, text_col)
