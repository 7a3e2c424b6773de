"""Nearest neighbours by a hierarchical k-means tree with best-bin-first search.

The tree is fitted on a bounded sample and splits the space into leaves. All
vectors are dealt to their leaves. A query walks the tree with a priority queue
that always opens the nearest branch next, which ranks the leaves; it then
searches the first of them. How many leaves are searched is widened until a
calibration against exact neighbours reaches the wanted recall.

Nearness is the inner product. The tree works on vectors extended by one
component that gives all of them the same length; there, the largest inner
product is the smallest distance.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tally.session import materialize


@dataclass
class Tree:
    """Inner nodes hold the centres of their children; a child is a node (>= 0) or a leaf (~number)."""
    centres: list[np.ndarray]
    children: list[list[int]]
    leaves: int
    longest: float

    def extend(self, vectors: np.ndarray) -> np.ndarray:
        """Longer vectors than the sample's longest get no more than a zero."""
        rest = np.maximum(self.longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0)
        return np.hstack([vectors, np.sqrt(rest)[:, None]])

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector, by the nearest centre at every node."""
        points, leaf = self.extend(vectors), np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))] if self.centres else []
        while waiting:
            node, rows = waiting.pop()
            nearest = _nearest(points[rows], self.centres[node])
            for place, child in enumerate(self.children[node]):
                own = rows[nearest == place]
                if child < 0:
                    leaf[own] = ~child
                elif len(own):
                    waiting.append((child, own))
        return leaf

    def best_first(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves for one query, nearest branch first."""
        if not self.centres:
            return [0]
        point = np.append(query, 0.0)
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(~node)
                continue
            away = ((self.centres[node] - point) ** 2).sum(1)
            for distance, child in zip(away.tolist(), self.children[node]):
                heapq.heappush(queue, (distance, child))
        return found


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


def fit_tree(sample: np.ndarray, leaves: int, branches: int = 8, rounds: int = 10, seed: int = 1) -> Tree:
    """Hierarchical k-means: split the fullest part until there are ``leaves`` of them."""
    rng = np.random.default_rng(seed)
    tree = Tree([], [], 1, float(np.sqrt((sample**2).sum(1).max(initial=0))))
    points = tree.extend(sample)
    parts = [(-len(points), 0, np.arange(len(points)), None)]  # size, tie, rows, (node, place) in the parent
    done, tie = [], 0
    while parts and len(parts) + len(done) < leaves:
        _, _, rows, parent = heapq.heappop(parts)
        own = np.unique(points[rows], axis=0)
        if len(own) < 2 * branches:
            done.append(parent)
            continue
        centres = own[rng.choice(len(own), branches, replace=False)]
        for _ in range(rounds):
            nearest = _nearest(points[rows], centres)
            centres = np.array([points[rows[nearest == b]].mean(0) if (nearest == b).any() else centres[b] for b in range(branches)])
        nearest = _nearest(points[rows], centres)
        node = len(tree.centres)
        tree.centres.append(centres)
        tree.children.append([0] * branches)
        if parent:
            tree.children[parent[0]][parent[1]] = node
        for place in range(branches):
            tie += 1
            heapq.heappush(parts, (-int((nearest == place).sum()), tie, rows[nearest == place], (node, place)))
    if tree.centres:
        ends = [p for p in done + [part[3] for part in parts] if p]
        for number, (node, place) in enumerate(sorted(ends)):
            tree.children[node][place] = ~number
        tree.leaves = len(ends)
    return tree


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64).reshape(len(column), -1)


def _top(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
         meets: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers of queries and of their k best vectors, and the scores; ties go to the smaller id.

    ``meets`` tells which vectors each query is compared with, by default all. Scores are rounded once, so they don't
    depend on the order of summation."""
    scores = queries @ vectors.T
    likely = np.ones_like(scores, bool) if meets is None else meets
    if scores.shape[1] > k:
        edge = np.partition(np.where(likely, scores, -np.inf), -k, axis=1)[:, -k]
        likely = likely & (scores >= np.where(np.isfinite(edge), edge - 1e-9 * (1 + np.abs(edge)), -np.inf)[:, None])
    query, vector = np.nonzero(likely)
    exact = np.array([math.fsum(row) for row in (queries[query] * vectors[vector]).tolist()])
    order = np.lexsort((ids[vector], -exact, query))
    place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    order = order[place < k]
    return query[order], vector[order], exact[order]


def proper_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id``, ``vector`` in double precision and ``place``, its hash. Left out are NULL keys and vectors that are
    NULL or zero or hold a NULL, infinite or undefined component."""
    proper = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    return (table.select(F.col(key).cast("long").alias("id"), F.transform(F.col(vector), lambda x: x.cast("double") + 0.0).alias("vector"))
            .where(F.col("id").isNotNull() & F.coalesce(proper, F.lit(False)))
            .withColumn("place", F.xxhash64("vector")))


def distinct_vectors(rows: DataFrame, most_ids: int) -> DataFrame:
    """Each vector once, with the smallest ``most_ids`` ids that hold it; further ones could enter no result.
    Repeated rows count as one.

    Only the first rows of a group leave a task, so a vector that fills a third of the table costs nothing."""
    first = F.dense_rank().over(Window.partitionBy("place", "vector").orderBy("id"))
    return (rows.withColumn("n", first).where(F.col("n") <= most_ids)
            .groupBy("place", "vector").agg(F.sort_array(F.collect_set("id")).alias("ids")))


def pack_leaves(counts: dict[int, int], rows: int) -> dict[int, tuple[int, int]]:
    """First and next free block of each leaf. Blocks hold about ``rows`` vectors; leaves of one branch follow each other."""
    blocks, block, held = {}, 0, 0
    for leaf, count in sorted(counts.items()):
        if held and held + count > rows:
            block, held = block + 1, 0
        needed = max(1, math.ceil(count / rows))
        blocks[leaf] = block, block + needed
        block, held = (block, held + count) if needed == 1 else (block + needed, 0)
    return blocks


def nearest(table: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 20,
            recall: float = 0.98, leaf_rows: int = 200, sample_rows: int = 20_000, most_leaves: int = 4096,
            calibration_rows: int = 100, block_rows: int = 5_000) -> DataFrame:
    """The k nearest rows of ``table`` for each row of ``queries`` (the same columns), the query's own key left out.

    Returns ``query_id``, ``rank`` from 1, the neighbour's key and ``score``, its inner product in double precision;
    ties go to the smaller key. Every vector is indexed. The tree is fitted on at most ``sample_rows`` vectors, with
    one leaf per ``leaf_rows`` vectors up to ``most_leaves``; calibration compares ``calibration_rows`` queries with all
    vectors. Both bounds hold for any input. Leaves are searched in blocks of ``block_rows`` vectors and queries.

    Unusable vectors (see ``proper_vectors``) take no part; vectors of different lengths raise an error. A repeated key counts once
    per neighbour list, with its best vector. Other columns are ignored; no vectors or no queries give no rows.
    """
    spark = table.sparkSession
    schema = f"query_id long, rank int, {key} long, score double"
    vectors = materialize(distinct_vectors(proper_vectors(table, key, vector), k + 1), "vectors")
    asking = materialize(proper_vectors(queries, key, vector), "queries")
    asked = distinct_vectors(asking, 1).select("place", "vector")  # equal queries are searched once
    shortest, longest = vectors.select(F.size("vector").alias("n")).union(asking.select(F.size("vector"))).agg(F.min("n"), F.max("n")).first()
    if shortest != longest:
        raise ValueError(f"vectors have between {shortest} and {longest} components; nearness needs equal lengths")
    rows = vectors.count()
    tested = asked.orderBy("place").limit(calibration_rows).toPandas()
    if not rows or not len(tested):
        return spark.createDataFrame([], schema)
    sample = vectors.orderBy("place").limit(sample_rows).select("vector").toPandas()
    tree = fit_tree(_matrix(sample["vector"]), min(most_leaves, max(1, rows // leaf_rows)))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.assign(_matrix(batch["vector"])))

    indexed = materialize(vectors.mapInPandas(deal, "place long, vector array<double>, ids array<long>, leaf long"), "vector-leaves")

    # Calibration: in which of its leaves, in search order, does each exact neighbour of a test query lie?
    points = _matrix(tested["vector"])

    def exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                query, found, score = _top(points, _matrix(batch["vector"]), batch["ids"].str[0].to_numpy(), k + 1)
                yield pd.DataFrame({"query": query, "score": score, "leaf": batch["leaf"].to_numpy()[found],
                                    "place": batch["place"].to_numpy()[found]})

    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "place")
    true = (indexed.mapInPandas(exact, "query long, score double, leaf long, place long")
            .withColumn("n", F.row_number().over(by_score)).where(F.col("n") <= k + 1).toPandas())
    order = [{leaf: n for n, leaf in enumerate(tree.best_first(point, tree.leaves))} for point in points]
    depths = np.sort([order[q][leaf] for q, leaf, place in zip(true["query"], true["leaf"], true["place"]) if place != tested["place"][q]])
    visits = int(depths[min(len(depths) - 1, math.ceil(recall * len(depths)))]) + 1 if len(depths) else 1

    # Neighbouring leaves share a block, and a crowded leaf takes several. A query gets its best vectors once per block.
    counts = {r.leaf: r["count"] for r in indexed.groupBy("leaf").count().collect()}  # one row per leaf
    blocks = pack_leaves(counts, block_rows)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            by_block: list[dict[int, list[int]]] = []
            for point in _matrix(batch["vector"]):
                by_block.append({})
                for leaf in tree.best_first(point, visits):
                    for block in range(*blocks.get(leaf, (0, 0))):
                        by_block[-1].setdefault(block, []).append(leaf)
            yield (batch[["place", "vector"]].assign(block=[list(b) for b in by_block], leaves=[list(b.values()) for b in by_block])
                   .explode(["block", "leaves"]).dropna(subset="block"))

    visiting = materialize(asked.mapInPandas(visit, "place long, vector array<double>, block int, leaves array<long>"), "query-leaves")
    parts = F.broadcast(visiting.groupBy("block").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("parts")))  # a row per block
    left = visiting.join(parts, "block").select("block", F.pmod("place", F.col("parts")).cast("int").alias("part"), "place", "vector", "leaves")
    starts = F.broadcast(spark.createDataFrame([(leaf, *ends) for leaf, ends in blocks.items()], "leaf long, start int, end int"))
    right = (indexed.join(starts, "leaf")
             .withColumn("block", (F.col("start") + F.pmod("place", F.col("end") - F.col("start"))).cast("int")).join(parts, "block")
             .select("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "leaf", "ids", "vector"))

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        out: dict[str, list] = {"place": [], "score": [], "ids": []}
        if asking.num_rows and held.num_rows:
            points, vectors, places, ids = _lists(asking["vector"]), _lists(held["vector"]), asking["place"].to_numpy(), held["ids"].to_pylist()
            first, leaf, visited = np.array([i[0] for i in ids]), held["leaf"].to_numpy(), asking["leaves"].to_pylist()
            for start in range(0, len(points), 500):
                meets = np.array([np.isin(leaf, own) for own in visited[start:start + 500]])
                query, found, score = _top(points[start:start + 500], vectors, first, k + 1, meets)
                out["place"] += places[start + query].tolist()
                out["score"] += score.tolist()
                out["ids"] += [ids[v] for v in found]
        return pa.table(out, schema=pa.schema([("place", pa.int64()), ("score", pa.float64()), ("ids", pa.list_(pa.int64()))]))

    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")) \
        .applyInArrow(search, "place long, score double, ids array<long>")

    def first(rows: DataFrame, by: str, tie: str, most: int) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(F.desc("score"), tie))).where(F.col("rank") <= most)

    # One more than asked for at each step, as the query itself is among the found and leaves last.
    listed = first(found, "place", "ids", k + 1).select("place", F.explode("ids").alias(key), "score") \
        .groupBy("place", key).agg(F.max("score").alias("score"))
    own = asking.select("place", F.col("id").alias("query_id")).distinct().join(first(listed, "place", key, k + 1).drop("rank"), "place")
    return (first(own.where(F.col(key) != F.col("query_id")), "query_id", key, k)
            .select("query_id", "rank", key, "score"))


def _lists(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
