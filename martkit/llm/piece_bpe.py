"""SentencePiece byte-pair encoding by backtracking.

The merges of byte-pair encoding need not be replayed over a text.  A sequence
of pieces is its encoding exactly when every two neighbours, merged again on
their own, stay as they are.  So the encoder walks a text with the longest
piece at each position, found by an Aho-Corasick automaton, and takes a shorter
one or steps back when neighbours do not fit.  A bit field marks positions
from which no way on exists, so none is tried twice.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.texts import Chunk, chunks, gather
from martkit.llm.word_table import WordTable, joined, per_text

SPACE = "▁"
_MOST_PAIRS = 2_000_000
_NEVER = (float("-inf"),)


Spelling = tuple[np.ndarray, np.ndarray, np.ndarray]


def spelled(names: Iterable[bytes]) -> Spelling:
    """Table of one byte string for each id."""
    names = list(names)
    lengths = np.array([len(n) for n in names])
    return np.frombuffer(b"".join(names), np.uint8), np.cumsum(lengths) - lengths, lengths


def spell(table: Spelling, ids: np.ndarray) -> bytes:
    """The byte strings of some ids, joined."""
    flat, starts, lengths = table
    return gather(flat, starts[ids], lengths[ids]).tobytes()


class PieceEncoder:
    """Encodes like the library does with the same model, without begin or end ids.

    Models must have byte fallback and keep text as it is (spaces become
    U+2581, one more goes in front, nothing else is normalised), and no piece
    may hold a space after another character; others are refused.
    """

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = self.library.get_piece_size()
        special = [self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)
                   for i in range(size)]
        self.pieces = [self.library.id_to_piece(i) for i in range(size)]
        self.scores = {p: (self.library.get_score(i), i)
                       for i, p in enumerate(self.pieces) if not special[i]}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        probe = " ﬁ  Å\t　x "
        if (self.library.normalize(probe) != SPACE + probe.replace(" ", SPACE)
                or not all(map(self.library.is_byte, self.bytes))
                or any(SPACE in p.lstrip(SPACE) for p in self.scores)):
            raise ValueError(f"{model_file} needs normalisation or lacks byte pieces")
        self.characters = {p for p in self.scores if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        self.steps: dict[int, list[tuple[float, str, str]]] = {}
        self.whole: dict[str, int] = {}
        for piece, (_, i) in self.scores.items():
            steps = self.merges(piece)
            if steps[-1][1] == piece:  # others never come out of merging
                self.steps[i] = steps
                self.whole[piece] = i
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.longest = max(map(len, self.whole))
        self.fits: dict[int, bool] = {}
        # Bytes that stand side by side in some piece, or within a character.  Text
        # can be cut between any others, since no merge crosses such a place.
        self.joins = np.zeros((256, 256), bool)
        self.joins[0xC0:, 0x80:0xC0] = self.joins[0x80:0xC0, 0x80:0xC0] = True
        for piece in self.scores:
            raw = np.frombuffer(piece.replace(SPACE, " ").encode(), np.uint8)
            self.joins[raw[:-1], raw[1:]] = True
        self.table = WordTable(lambda words: joined([
            self.encode_word(w.decode("utf-8", "replace").replace(" ", SPACE)) for w in words]))
        self.numbers = spelled(str(i).encode() + b"," for i in range(size))
        self.letters = spelled(
            bytes([self.bytes.index(i)]) if self.library.is_byte(i) else b"" if special[i]
            else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces))

    def merges(self, text: str) -> list[tuple[float, str, str]]:
        """Byte-pair encoding as defined: the best pair is merged, leftmost first.

        Returns the first and last part at the start and after each merge, each
        with the score of the merge that comes next.
        """
        parts, out = list(text), []
        while True:
            joined = [self.scores.get(a + b, _NEVER)[0] for a, b in zip(parts, parts[1:])]
            best = max(joined, default=_NEVER[0])
            out.append((best, parts[0], parts[-1]))
            if best == _NEVER[0]:
                return out
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def fit(self, left: int, right: int) -> bool:
        """Whether two pieces side by side stay as they are when merged again.

        The merges inside each piece come in the order they have alone.  They
        are replayed together, best first, until a merge across the border
        would come before both.
        """
        ours, theirs = iter(self.steps[left]), iter(self.steps[right])
        own, _, last = next(ours)
        other, first, _ = next(theirs)
        while True:
            across = self.scores.get(last + first, _NEVER)[0]
            if across > own and across >= other:
                return False
            if own == other == _NEVER[0]:
                return True
            if own >= other:
                own, _, last = next(ours)
            else:
                other, first, _ = next(theirs)

    def word(self, text: str) -> tuple[int, ...]:
        """Ids of a text whose characters all have a piece."""
        whole, fits, reach = self.whole, self.fits, self.automaton.longest_prefix
        if len(fits) > _MOST_PAIRS:
            fits.clear()
        found: list[int] = []
        ends = [0]
        at, size = 0, -1
        failed = bytearray(len(text) // 8 + 1)  # one bit for each position
        while at < len(text):
            if size < 0:
                size = reach(text[at:at + self.longest])
            left = found[-1] if found else -1
            while size:
                piece = whole.get(text[at:at + size])
                end = at + size
                if piece is not None and not failed[end >> 3] >> (end & 7) & 1:
                    key = left << 32 | piece
                    fit = left < 0 or fits.get(key)
                    if fit is None:
                        fit = fits[key] = self.fit(left, piece)
                    if fit:
                        break
                size -= 1
            if size:
                found.append(piece)
                at += size
                ends.append(at)
                size = -1
            else:  # no way on from here: take a shorter piece before it
                failed[at >> 3] |= 1 << (at & 7)
                found.pop()
                ends.pop()
                size, at = at - ends[-1] - 1, ends[-1]
        return tuple(found)

    def encode_word(self, text: str) -> tuple[int, ...]:
        """Ids of any run of text; characters without a piece become bytes."""
        if self.characters.issuperset(text):
            return self.word(text)
        out: list[int] = []
        known = ""
        for c in text:
            if c in self.characters:
                known += c
                continue
            out += self.word(known)
            out += [self.bytes[b] for b in c.encode()]
            known = ""
        return (*out, *self.word(known))

    def encode(self, text: str) -> list[int]:
        """Ids of a text."""
        return self.encode_chunk(next(chunks(pa.array([text.replace(SPACE, " ")]))))[0].tolist()

    def encode_chunk(self, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some texts and the offsets of each text in them."""
        filled = np.diff(chunk.offsets) > 0
        front = np.append(0, np.cumsum(filled))
        data = np.insert(chunk.data, chunk.offsets[:-1][filled], 0x20)
        chunk = Chunk(data, chunk.offsets + front, chunk.row)
        cut = np.ones(len(data), bool)
        cut[1:] = ~self.joins[data[:-1], data[1:]]
        cut[chunk.offsets[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        ids, counts = self.table.ids(chunk, starts, np.append(starts[1:], len(data)))
        return ids, per_text(chunk, starts, counts)

    def decode_ids(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the ids of one text; the space put in front goes."""
        return spell(self.letters, ids).removeprefix(b" ")

    def decode(self, ids: list[int]) -> str:
        return self.decode_ids(np.array(ids, np.int64)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(model_file: str) -> PieceEncoder:
    """One encoder for each process and model; the file must be on every machine."""
    return PieceEncoder(model_file)


def encode_documents(docs: DataFrame, model_file: str | None = None, with_ids: bool = True,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and, if asked
    for, ``ids`` of every document.

    The hashes are of the decimal ids joined by commas and of the text that the
    ids decode to.  A null text is encoded like an empty one, to no ids.
    ``model_file`` defaults to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(path)
        for batch in batches:
            for chunk in chunks(pc.replace_substring(batch.column(1), SPACE, " ")):
                ids, ends = model.encode_chunk(chunk)
                texts = [ids[a:b] for a, b in zip(ends, ends[1:])]
                columns = {
                    "id": batch.column(0).slice(chunk.row, chunk.rows),
                    "n_tokens": pa.array(np.diff(ends)),
                    "ids_sha256": pa.array([hashlib.sha256(spell(model.numbers, t)[:-1]).hexdigest() for t in texts]),
                    "decoded_sha256": pa.array([hashlib.sha256(model.decode_ids(t)).hexdigest() for t in texts])}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema + ", ids array<int>" * with_ids).withColumnRenamed("id", id_col)
