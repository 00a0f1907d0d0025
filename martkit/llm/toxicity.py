"""Toxic spans and document scores from a linear-chain conditional random field.

Words are tagged toxic or clean.  A word's features are its hash and those of
its first 3 to 8 bytes, looked up in a fixed table of weights, and a two by two
table of weights ties neighbouring tags.  Forward-backward gives each word's
marginal probability of being toxic; words above one half are the offending
offsets, and a logistic model turns the marginals of a document into its score.

Labels exist for documents only.  The words to learn from are labelled first:
in a toxic document, those with a feature that is far more frequent in toxic
documents than in clean ones are toxic, and all other words are clean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.labels import fold, with_label
from martkit.llm.texts import LOWER, Chunk, chunks, map_texts, mix, staged

BITS = 20
PREFIXES = (3, 4, 5, 6, 7, 8)
_GAP = np.ones(256, bool)
_GAP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(0x80, 0x100)]] = False


def _fold_case(chunk: Chunk) -> Chunk:
    """Lower-case letters, also those of two bytes that start with C3."""
    data = LOWER[chunk.data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    data[accented[(data[accented] < 0x9F) & (data[accented] != 0x97)]] += 0x20
    return Chunk(data, chunk.offsets, chunk.row)


def word_features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, end and feature slots of each word.

    A prefix as long as the word shares its slot with the whole word, so it is
    given slot 0, which has no weight.
    """
    chunk = _fold_case(chunk)
    starts, ends = chunk.spans(_GAP)
    slots = np.zeros((1 + len(PREFIXES), len(starts)), np.int32)
    slots[0] = chunk.hashes(starts, ends) >> np.uint64(64 - BITS)
    for i, n in enumerate(PREFIXES, 1):
        longer = np.flatnonzero(ends - starts > n)
        prefix = mix(chunk.hashes(starts[longer], starts[longer] + n) + np.uint64(n))
        slots[i, longer] = prefix >> np.uint64(64 - BITS)
    return chunk.text_of(starts), starts, ends, slots


def _chain(a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray) -> np.ndarray:
    """r[t] = (a[t] r[t-1] + b[t]) / (c[t] r[t-1] + d[t]), from r[-1] = 0.

    The sequence is cut into lanes that step together.  The first pass composes
    each lane's maps, which gives every lane its start, and the second pass
    fills in the values, so the result is exact for any length.
    """
    n = len(a)
    steps = max(1, int(np.sqrt(n)))
    lanes = -(-n // steps)
    pad = lanes * steps - n
    fill = lambda x, v: np.concatenate([x, np.full(pad, v)]).reshape(lanes, steps).T.copy()
    a, b, c, d = fill(a, 1.0), fill(b, 0.0), fill(c, 0.0), fill(d, 1.0)
    p, q, r, s = np.ones(lanes), np.zeros(lanes), np.zeros(lanes), np.ones(lanes)
    for t in range(steps):
        p, q, r, s = a[t] * p + b[t] * r, a[t] * q + b[t] * s, c[t] * p + d[t] * r, c[t] * q + d[t] * s
        scale = 1 / np.maximum(np.maximum(p, q), np.maximum(r, s))
        p, q, r, s = p * scale, q * scale, r * scale, s * scale
    start = np.zeros(lanes)
    for k in range(lanes - 1):
        start[k + 1] = (p[k] * start[k] + q[k]) / (r[k] * start[k] + s[k])
    out = np.empty((steps, lanes))
    for t in range(steps):
        start = (a[t] * start + b[t]) / (c[t] * start + d[t])
        out[t] = start
    return out.T.reshape(-1)[:n]


def forward_backward(odds: np.ndarray, text: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of toxic to clean at each word, from the words up to it and from those after it.

    ``odds`` are the words' own odds and ``ties[i, j]`` weighs tag i before tag j.
    Their product is the odds of the marginal.
    """
    first = np.ones(len(text), bool)
    first[1:] = text[1:] != text[:-1]
    pick = lambda at, edge, inner: np.where(at, edge, inner)
    ahead = _chain(pick(first, 0.0, odds * ties[1, 1]), pick(first, odds, odds * ties[0, 1]),
                   pick(first, 0.0, ties[1, 0]), pick(first, 1.0, ties[0, 0]))
    last = np.append(first[1:], True)
    after = np.append(odds[1:], 1.0)
    behind = _chain(*(x[::-1] for x in (
        pick(last, 0.0, after * ties[1, 1]), pick(last, 1.0, ties[1, 0]),
        pick(last, 0.0, after * ties[0, 1]), pick(last, 1.0, ties[0, 0]))))[::-1]
    return ahead, behind


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature slot, the bias, tag ties, and the document model."""

    weights: np.ndarray
    bias: float
    ties: np.ndarray
    document: np.ndarray

    def marginals(self, text: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Probability that each word is toxic."""
        if not len(text):
            return np.zeros(0)
        total = self.bias + sum(self.weights[row] for row in slots)
        ahead, behind = forward_backward(np.exp(np.clip(total, -30, 30)), text, self.ties)
        odds = ahead * behind
        return odds / (1 + odds)


def document_evidence(text: np.ndarray, words: np.ndarray, marginals: np.ndarray, rows: int) -> np.ndarray:
    """What the document model sees: the evidence that some word is toxic, its
    density, and the number of different toxic words."""
    evidence = np.bincount(text, -np.log1p(-np.minimum(marginals, 0.9999)), rows)
    size = np.bincount(text, minlength=rows)
    hits = np.flatnonzero(marginals > 0.5)
    pairs = np.unique(np.stack([text[hits], words[hits]]), axis=1)[0]
    distinct = np.bincount(pairs, minlength=rows)
    return np.stack([np.ones(rows), np.log(evidence + 0.1), np.log((evidence + 0.02) / (size + 5)),
                     np.log1p(distinct)])


def _logistic(x: np.ndarray, y: np.ndarray, share: float, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic model; ``share`` is how many of all rows have y = 1."""
    w = np.zeros(len(x))
    each = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        hessian = (x * (each * p * (1 - p))) @ x.T + ridge * np.eye(len(x))
        w += np.linalg.solve(hessian, x @ (each * (y - p)) - ridge * w)
    return w


def fit(texts: pa.Array, toxic: np.ndarray, share: float | None = None, rounds: int = 30) -> ToxicityModel:
    """Learn from texts and their labels (1: toxic).

    ``share`` is the share of toxic documents among all, if not that of the sample.
    Without texts of both classes nothing tells documents apart, and the model
    takes none for toxic.
    """
    parts = []
    for chunk in chunks(texts):
        text, _, _, slots = word_features(chunk)
        parts.append((text + chunk.row, slots))
    if not parts or len(set(toxic.tolist())) < 2:
        base = np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))
        return ToxicityModel(np.zeros(1 << BITS, np.float32), -10.0, np.ones((2, 2)),
                             np.array([min(base, -1.0), 0, 0, 0]))
    text = np.concatenate([p[0] for p in parts])
    slots = np.concatenate([p[1] for p in parts], axis=1)
    del parts
    rows = len(toxic)
    in_toxic = toxic[text] == 1

    # Copied passages count once: a word is new if no earlier text has it between
    # the same neighbours.
    own = slots[0].astype(np.int64)
    around = np.roll(own, 1) << 40 ^ own << 20 ^ np.roll(own, -1)
    new = np.zeros(len(text), bool)
    new[np.unique(around, return_index=True)[1]] = True
    del own, around

    # Words to learn from: how much more often each feature occurs in toxic
    # documents, and in how many of them.
    size = 1 << BITS
    count = lambda at: sum(np.bincount(row[at], minlength=size) for row in slots)
    bad, good = count(in_toxic & new), count(~in_toxic & new)
    lift = np.log((bad + 0.1) / (in_toxic.sum() + 1)) - np.log((good + 1.2) / ((~in_toxic).sum() + 1))
    spread = np.zeros(size, np.int64)
    for row in slots:
        seen = np.unique(row[in_toxic & new].astype(np.int64) * rows + text[in_toxic & new])
        spread += np.bincount(seen // rows, minlength=size)
    strong = (lift > np.log(12)) & (spread >= max(3, 0.01 * toxic.sum()))
    strong[0] = False
    tags = in_toxic & np.logical_or.reduce([strong[row] for row in slots])

    # Weights by gradient steps on the likelihood of the tags.  Only features
    # that occur in toxic documents, and at least three times, get one.
    usable = (bad + good >= 3) & (bad > 0)
    usable[0] = False
    kept = np.flatnonzero(usable)
    number = np.zeros(size, np.int32)
    number[kept] = np.arange(1, len(kept) + 1)
    features = number[slots]  # 0: none
    del bad, good, lift, spread, strong, usable, number
    weights, bias, ties = np.zeros(len(kept) + 1), np.log((tags.sum() + 1) / (len(tags) + 1)), np.zeros((2, 2))
    pace, tie_pace = np.full(len(kept) + 1, 1e-2), np.full((2, 2), 1e-2)
    same = text[1:] == text[:-1]
    wanted = np.array([[(same & (tags[:-1] == i) & (tags[1:] == j)).sum() for j in (0, 1)] for i in (0, 1)])
    for _ in range(rounds):
        total = np.zeros(len(text))
        for row in features:
            total += weights[row]
        total += bias
        odds = np.exp(np.clip(total, -30, 30))
        ahead, behind = forward_backward(odds, text, np.exp(ties))
        both = ahead * behind
        miss = np.where(new, tags - both / (1 + both), 0)
        slope = -0.01 * weights
        for row in features:
            np.add.at(slope, row, miss)
        slope[0] = 0
        pace += slope ** 2
        weights += 0.7 * slope / np.sqrt(pace)
        left, right = ahead[:-1][same], (odds[1:] * behind[1:])[same]
        joint = np.array([[np.ones(len(left)), right], [left, left * right]])
        joint *= np.exp(ties)[:, :, None]
        joint /= joint.sum((0, 1))
        slope = wanted - joint.sum(2) - 0.01 * ties
        del joint, left, right
        tie_pace += slope ** 2
        ties += 0.2 * slope / np.sqrt(tie_pace)
    del features
    table = np.zeros(size, np.float32)
    table[kept] = weights[1:]
    model = ToxicityModel(table, float(bias), np.exp(ties), np.zeros(4))
    evidence = document_evidence(text, slots[0], model.marginals(text, slots), rows)
    return ToxicityModel(model.weights, model.bias, model.ties, _logistic(evidence, toxic, toxic.mean() if share is None else share))


def longest_window(lengths: np.ndarray, total: int) -> int:
    """The largest bound on each text's length that keeps their sum within ``total``."""
    lengths = np.sort(lengths)
    before = np.cumsum(lengths) - lengths
    rest = len(lengths) - np.arange(len(lengths))
    over = np.flatnonzero(before + lengths * rest > total)
    return int((total - before[over[0]]) // rest[over[0]]) if len(over) else int(lengths.max(initial=0))


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = 800, sample_chars: int = 4_000_000,
          id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents of each class
    outside fold 0 of 5, and at most ``sample_chars`` characters in all.

    The two bounds are what the driver may have to hold.  If the documents have
    more characters, the longest give a window at a hashed place instead of
    their whole text.
    """
    ids = with_label(docs.where(fold(id_col, 5) != 0).select(id_col), labels, "toxic", id_col)
    share = ids.agg(F.avg("label")).first()[0]
    clean, bad = (ids.where(F.col("label") == label).orderBy(F.xxhash64(id_col), id_col).limit(sample_rows)
                  for label in (0, 1))
    chosen = staged(clean.unionByName(bad), "toxicity")
    texts = docs.select(id_col, F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), id_col)
    length = F.coalesce(F.length("text"), F.lit(0))
    lengths = texts.select(length.cast("long").alias("length")).toArrow()["length"].to_numpy()
    window = longest_window(lengths, sample_chars)
    start = F.pmod(F.xxhash64(id_col), length - window + 1).cast("int") + 1
    part = F.when(length > window, F.substr("text", start, F.lit(window))).otherwise(F.col("text"))
    rows = texts.select(id_col, part.alias("text"), "label").toArrow().sort_by(id_col)
    column = pa.concat_arrays(rows["text"].chunks) if len(rows) else pa.array([], pa.string())
    return fit(column, rows["label"].to_numpy().astype(np.int64), share)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``held_out``, ``score``, ``predicted`` and ``spans`` for every document.

    ``spans`` holds start and end of each toxic word as offsets into the UTF-8
    bytes of the text.  Null and empty texts have no spans and get the score of
    a document without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs, labels, id_col=id_col, text_col=text_col))

    def score(chunk: Chunk) -> dict:
        model = shared.value
        text, starts, ends, slots = word_features(chunk)
        marginals = model.marginals(text, slots)
        evidence = document_evidence(text, slots[0], marginals, chunk.rows)
        hits = np.flatnonzero(marginals > 0.5)
        lengths = np.bincount(text[hits], minlength=chunk.rows)
        base = chunk.offsets[text[hits]]
        pairs = pa.StructArray.from_arrays([pa.array((starts[hits] - base).astype(np.int32)),
                                            pa.array((ends[hits] - base).astype(np.int32))], ["start", "end"])
        spans = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)), pairs)
        return {"score": 1 / (1 + np.exp(-np.clip(model.document @ evidence, -30, 30))), "spans": spans}

    found = map_texts(docs, "score double, spans array<struct<start: int, end: int>>", score, id_col, text_col)
    return found.select(id_col, (fold(id_col, 5) == 0).alias("held_out"), "score",
                        (F.col("score") >= threshold).cast("int").alias("predicted"), "spans")
