"""Exact top-k search by inner product with ball trees.

The vectors are dealt into shards of bounded size.  Each shard builds a ball
tree: every node knows a centre and a radius, which bound the inner product of
a query with anything inside.  A search goes down the child with the higher
bound first and skips nodes that cannot beat the query's current k-th score.
One shard is searched first, and the k-th scores it finds are where the search
of all others starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 50_000
QUERY_ROWS = 5_000
LEAF_ROWS = 200
LOWEST = -2 ** 62 - 1  # below every score


@dataclass
class Ball:
    """Rows ``first`` to ``last`` of the tree's order, around ``centre``."""

    first: int
    last: int
    centre: np.ndarray
    radius: float
    least_id: int
    parts: tuple[Ball, Ball] | None = None


class BallTree:
    """Vectors (rows of whole numbers) in an order where each ball is a run."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.root = self._split(0, len(ids))

    def _split(self, first: int, last: int) -> Ball:
        rows = self.vectors[first:last].astype(float)
        centre = rows.mean(0)
        away = np.sqrt(((rows - centre) ** 2).sum(1))
        ball = Ball(first, last, centre, float(away.max()), int(self.ids[first:last].min()))
        if last - first > LEAF_ROWS:
            pole = rows[away.argmax()]
            other = rows[((rows - pole) ** 2).sum(1).argmax()]
            order = np.argsort(rows @ (other - pole), kind="stable")  # equal rows stay in order of id
            middle = (last - first) // 2
            order = np.concatenate([np.sort(order[:middle]), np.sort(order[middle:])])
            self.ids[first:last] = self.ids[first:last][order]
            self.vectors[first:last] = self.vectors[first:last][order]
            ball.parts = self._split(first, first + middle), self._split(first + middle, last)
        return ball

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int,
               floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the best ``k`` rows for each query, ties to smaller ids.

        Rows with the query's own id take no part.  Rows that score below the
        query's ``floor`` may be missing; empty places have id -1.
        """
        top = np.iinfo(np.int64).max
        scores = np.repeat(floor[:, None], k, axis=1)
        found = np.full((len(queries), k), top)
        norms = np.sqrt((queries.astype(float) ** 2).sum(1))
        widest = max(1, int(np.abs(queries).max(initial=0))) * max(1, int(np.abs(self.vectors).max(initial=0)))
        exact = float if widest * queries.shape[1] < 2 ** 52 else object

        def bound(ball: Ball, at: np.ndarray) -> np.ndarray:
            near = queries[at] @ ball.centre + norms[at] * ball.radius
            return np.floor(near + 1e-9 * np.abs(near) + 1e-3)

        def open_to(ball: Ball, at: np.ndarray, most: np.ndarray) -> np.ndarray:
            least, last = scores[at, -1], found[at, -1]
            return (most > least) | ((most == least) & (ball.least_id < last))

        def visit(ball: Ball, at: np.ndarray) -> None:
            if ball.parts is None:
                rows, ids = self.vectors[ball.first:ball.last], self.ids[ball.first:ball.last]
                new = queries[at].astype(exact) @ rows.T.astype(exact)
                new = np.clip(new, -2 ** 62, 2 ** 62).astype(np.int64)
                new[ids[None, :] == query_ids[at][:, None]] = LOWEST
                both = np.concatenate([scores[at], new], axis=1)
                names = np.concatenate([found[at], np.broadcast_to(ids, new.shape)], axis=1)
                order = np.lexsort((names, -both), axis=1)[:, :k]
                scores[at] = np.take_along_axis(both, order, 1)
                found[at] = np.take_along_axis(names, order, 1)
                return
            a, b = ball.parts
            first, second = bound(a, at), bound(b, at)
            ahead = (first > second) | ((first == second) & (a.least_id < b.least_id))
            for pick, one, other, one_most, other_most in ((ahead, a, b, first, second), (~ahead, b, a, second, first)):
                for part, most in ((one, one_most), (other, other_most)):
                    keep = pick.copy()
                    keep[pick] = open_to(part, at[pick], most[pick])
                    if keep.any():
                        visit(part, at[keep])

        if len(queries) and len(self.ids):
            visit(self.root, np.arange(len(queries)))
        return scores, np.where(found == top, -1, found)


def _matrix(table: pa.Table) -> np.ndarray:
    column = table["vector"].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(table), -1)


def nearest(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best rows for each row whose id is divisible by ``every``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product of the vectors after each component x became floor(scale * x).  Equal
    scores go to the smaller id.  Vectors that are null, empty or hold a null or
    non-finite component take no part, and only vectors of equal length meet.
    Rows that share an id are each other's own row; one of them is the query.
    """
    x = F.col(vector_col)
    sound = x.isNotNull() & (F.size(x) > 0) & F.col(id_col).isNotNull() & F.forall(
        x, lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(v))
    most = F.lit(2.0 ** 62)
    rows = vectors.where(sound).select(
        F.col(id_col).cast("long").alias("id"), F.size(x).alias("length"), F.transform(
            x, lambda v: F.greatest(-most, F.least(most, F.floor(v.cast("double") * scale).cast("double"))
                                    ).cast("long")).alias("vector"))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    queries = rows.where(F.col("id") % every == 0).dropDuplicates(["id"])
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks).cast("long")))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards).cast("long"))).withColumn(
        "block", F.expr(f"explode(sequence(0L, {blocks - 1}L))"))
    work = ["length", "shard", "block"]

    def search(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        ids, query_ids = theirs["id"].to_numpy(), ours["id"].to_numpy()
        scores, found = np.zeros((0, k), np.int64), np.zeros((0, k), np.int64)
        if len(ours) and len(theirs):
            floor = ours["floor"].to_numpy()
            scores, found = BallTree(ids, _matrix(theirs)).search(query_ids, _matrix(ours), k, floor)
        full = (found >= 0) & (scores > LOWEST)
        return pa.table({"query_id": np.repeat(query_ids, k)[full.ravel()] if len(full) else ids[:0],
                         "vec_id": found[full], "score": scores[full]})

    def run(questions: DataFrame, part: DataFrame) -> DataFrame:
        # Both sides come from one table; renaming gives each its own columns.
        questions, part = questions.toDF(*questions.columns), part.toDF(*part.columns)
        return questions.groupBy(*work).cogroup(part.groupBy(*work)).applyInArrow(
            search, "query_id long, vec_id long, score long")

    nothing = F.lit(LOWEST).cast("long")
    results = run(queries.withColumn("shard", F.lit(0).cast("long")).withColumn("floor", nothing),
                  rows.where("shard = 0"))
    if shards > 1:
        floors = results.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
        floors = floors.where(F.col("n") == k).select(F.col("query_id").alias("id"), "least")
        onward = queries.join(floors, "id", "left").withColumn("floor", F.coalesce("least", nothing)).drop("least")
        onward = onward.withColumn("shard", F.expr(f"explode(sequence(1L, {shards - 1}L))"))
        results = results.unionByName(run(onward, rows.where("shard > 0")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return results.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
