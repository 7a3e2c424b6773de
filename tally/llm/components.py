"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.session import materialize


def _towards_least(edges: DataFrame, rows: DataFrame) -> DataFrame:
    """For every row (node, other) the pair (other, least neighbour of node)."""
    least = edges.groupBy("node").agg(F.min("other").alias("least"))
    return rows.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))


def connect(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (two long columns, any names, order and repeats) to the smallest of its component.

    Returns ``node`` and ``root`` for all nodes that have an edge to another one, roots left out. Edges are moved
    towards smaller nodes, alternately from a node's larger neighbours and from its smaller ones, until only stars
    around the roots are left; the rounds grow with the logarithm of the longest path. Every round is written to the
    shared folder. NULL ends are ignored.
    """
    a, b = (F.col(c) for c in edges.columns)
    now = materialize(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                      .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "edges")
    print_of = lambda table: table.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("node", "other"), 20))).first()
    before = print_of(now)
    while before[0]:
        back = now.select(F.col("other").alias("node"), F.col("node").alias("other"))
        both = now.unionByName(back)
        # A node's larger neighbours move to its least neighbour, or to itself if it has no smaller one.
        ends = both.unionByName(both.select("node", F.col("node").alias("other")))
        moved = _towards_least(ends, back).where("node != other").distinct()
        # A node's smaller neighbours, and the node itself, move to the least of them.
        moved = _towards_least(moved, moved.unionByName(moved.select("node", F.col("node").alias("other"))))
        now = materialize(moved.where("node != other").distinct(), "edges")
        after = print_of(now)
        if after == before:
            break
        before = after
    return now.select("node", F.col("other").alias("root"))
