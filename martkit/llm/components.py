"""Connected components of a graph held as a table of edges.

Rounds of two steps pull every node toward the smallest id it can reach: the
large-star step links a node's larger neighbours to the smallest one, and the
small-star step does so for its smaller neighbours.  Both keep components as
they are, and the number of rounds grows with the logarithm of a component's
size.  A component of any size is spread over many rows, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.texts import staged


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    near = both.join(least, "a")
    if larger:
        near = near.where(F.col("b") > F.col("a"))
        linked = near.select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        linked = near.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b")))
    return linked.where(F.col("a") != F.col("b")).distinct()


def _unfinished(edges: DataFrame) -> bool:
    """Whether a node has two parents, or a parent that has one itself."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        edges.select(F.col("b").alias("id"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    nodes = ends.groupBy("id").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return not nodes.where("down > 1 or (down > 0 and up > 0)").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """(id, root) for each node of ``edges`` (a, b) that is not the smallest of
    its component; ``root`` is the smallest.  Loops and nulls are ignored."""
    clean = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = staged(clean.distinct(), "components")
    while _unfinished(edges):
        edges = staged(_star(_star(edges, larger=True), larger=False), "components")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
