"""Exact nearest vectors by inner product with a dual-tree search over cover trees.

Vectors become integers, so scores are exact. Data and queries are each cut
into blocks of bounded size and indexed once: a cover tree, whose nodes have
a centre, a covering radius and children within half of it. Each block of
queries then meets each block of data. A pair of nodes is dropped when no
vector under one can reach, with any query under the other, the worst k-th
score that the query group has so far.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from outlay.llm.scratch import Scratch

DATA_BLOCK, QUERY_BLOCK = 16384, 2048
_LEAF = 64


class CoverTree:
    """Nodes of a cover tree over the rows of ``points``, as arrays; node 0 is the root."""

    def __init__(self, ids: np.ndarray, points: np.ndarray) -> None:
        self.centre: list[np.ndarray] = []
        self.radius: list[float] = []
        self.children: list[list[int]] = []
        self.rows: list[np.ndarray | None] = []
        self.ids, self.points = ids, points
        if len(ids):
            self._grow(np.arange(len(ids)), 0)

    def _grow(self, rows: np.ndarray, first: int) -> int:
        """Add the node that covers ``rows`` from the point at ``first`` of them."""
        centre = self.points[rows[first]].astype(np.float64)
        away = np.linalg.norm(self.points[rows] - centre, axis=1)
        radius = float(away.max())
        node = len(self.centre)
        self.centre.append(centre)
        self.radius.append(radius)
        self.children.append([])
        self.rows.append(None)
        if len(rows) <= _LEAF or radius == 0:
            self.rows[node] = rows
            return node
        # Children's centres are more than half the radius apart, and cover all rows within it.
        near, owner, count = away, np.zeros(len(rows), dtype=np.int64), 1
        chosen = [first]
        while near.max() > radius / 2:
            at = int(near.argmax())
            further = np.linalg.norm(self.points[rows] - self.points[rows[at]].astype(np.float64), axis=1)
            closer = further < near
            near, owner = np.where(closer, further, near), np.where(closer, count, owner)
            chosen.append(at)
            count += 1
            if count > _LEAF:
                break
        for k, at in enumerate(chosen):
            own = np.flatnonzero(owner == k)
            self.children[node].append(self._grow(rows[own], int(np.searchsorted(own, at))))
        return node


def best_pairs(queries: CoverTree, data: CoverTree, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query row its ``k`` best data rows: query ids, data ids, scores (fewer where data run out).

    Ties go to the smaller id; a query never meets its own id.
    """
    n = len(queries.ids)
    score = np.full((n, k), np.iinfo(np.int64).min)
    found = np.full((n, k), np.iinfo(np.int64).max)
    length = [float(np.linalg.norm(c)) for c in data.centre], [float(np.linalg.norm(c)) for c in queries.centre]
    under: dict[int, np.ndarray] = {}

    def rows(tree: CoverTree, node: int) -> np.ndarray:
        if tree.rows[node] is not None:
            return tree.rows[node]
        if node not in under:
            under[node] = np.concatenate([rows(tree, child) for child in tree.children[node]])
        return under[node]

    def limit(q: int, d: int) -> float:
        """No query under ``q`` scores higher with any vector under ``d``."""
        a, b = queries.radius[q], data.radius[d]
        return float(queries.centre[q] @ data.centre[d]) + length[1][q] * b + length[0][d] * a + a * b

    def compare(q: int, d: int) -> None:
        mine, theirs = rows(queries, q), data.rows[d]
        got = queries.points[mine] @ data.points[theirs].T
        other = np.broadcast_to(data.ids[theirs], got.shape)
        own = other == queries.ids[mine][:, None]
        got = np.where(own, np.iinfo(np.int64).min, got)
        other = np.where(own, np.iinfo(np.int64).max, other)
        got, other = np.hstack([score[mine], got]), np.hstack([found[mine], other])
        order = np.lexsort((other, ~got), axis=1)[:, :k]
        score[mine] = np.take_along_axis(got, order, axis=1)
        found[mine] = np.take_along_axis(other, order, axis=1)

    def meet(q: int, d: int) -> None:
        worst = score[rows(queries, q), k - 1].min()
        # A tie may still win by its smaller id.
        if limit(q, d) + 1e-6 * (1 + abs(float(worst))) < worst:
            return
        if data.rows[d] is not None:
            if queries.rows[q] is not None or queries.radius[q] <= data.radius[d]:
                compare(q, d)
            else:
                for child in queries.children[q]:
                    meet(child, d)
        elif queries.rows[q] is None and queries.radius[q] > data.radius[d]:
            for child in queries.children[q]:
                meet(child, d)
        else:
            for child in sorted(data.children[d], key=lambda x: -limit(q, x)):
                meet(q, child)

    if n and len(data.ids):
        meet(0, 0)
    at, place = np.nonzero(found < np.iinfo(np.int64).max)
    return queries.ids[at], found[at, place], score[at, place]


def _trees(table: pa.Table) -> pa.Table:
    table = table.sort_by("vec_id")
    points = np.array(table["vector"].to_pylist(), dtype=np.int64)
    tree = CoverTree(table["vec_id"].to_numpy(), points)
    return pa.table({"block": table["block"][:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})


def _searched(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, data in zip(batch["queries"], batch["tree"]):
                ids, others, scores = best_pairs(pickle.loads(queries.as_py()), pickle.loads(data.as_py()), k)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(others), pa.array(scores)], ["query_id", "vec_id", "score"])

    return run


def nearest_by_product(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` vectors with the largest inner product with each query.

    Both tables hold vec_id and vector (array<long>). A query's own vec_id is
    left out, ties go to the smaller vec_id, and rows that repeat a vec_id and
    its vector count once. Vectors that are null or hold nulls take no part;
    all others must have one dimension.
    """
    scratch = Scratch(vectors.sparkSession, "nearest-vectors")

    def indexed(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        rows = rows.where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)").distinct()
        blocks = max(1, -(-rows.count() // size))
        dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        return scratch.store(dealt.groupBy("block").applyInArrow(_trees, "block int, tree binary")), blocks

    data, blocks = indexed(vectors, DATA_BLOCK)
    asked, _ = indexed(queries, QUERY_BLOCK)
    pairs = asked.select(F.col("tree").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    best = pairs.join(data, "block").select("queries", "tree").mapInArrow(_searched(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = best.distinct().withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
