"""Exact top-k search by inner product with ball trees.

Each shard has a ball tree: nodes with a centre and a radius, halved down to small leaves. For a query
q no row in a node can score above q.centre + |q| * radius. The search goes down to the better half
first and leaves out nodes whose bound is below the kth score found so far. All queries of a block
go down the tree together, in ever smaller groups, and so share each node's work; every query keeps
its own kth score from node to node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdsift.llm import vectors

LEAF_ROWS = 512
SHARD_ROWS = 16_384


@dataclass
class BallTree:
    """Rows in tree order; node i has the children 2i + 1 and 2i + 2, and spans rows start to end."""

    ids: np.ndarray
    rows: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    start: np.ndarray
    end: np.ndarray


def build(ids: np.ndarray, matrix: np.ndarray) -> BallTree:
    """Halve the rows at the median of the coordinate that varies most, down to leaves of LEAF_ROWS."""
    depth = max(0, int(np.ceil(np.log2(max(1, len(ids)) / LEAF_ROWS))))
    nodes = 2 ** (depth + 1) - 1
    order, start, end = np.arange(len(ids)), np.zeros(nodes, int), np.zeros(nodes, int)
    centre, radius = np.zeros((nodes, matrix.shape[1])), np.zeros(nodes)
    end[0] = len(ids)
    for node in range(nodes):
        a, b = start[node], end[node]
        if a == b:
            continue
        part = matrix[order[a:b]]
        centre[node] = part.mean(axis=0)
        radius[node] = np.sqrt(((part - centre[node]) ** 2).sum(axis=1).max())
        if 2 * node + 2 < nodes:
            middle = (a + b) // 2
            split = np.argpartition(part[:, part.var(axis=0).argmax()], middle - a)
            order[a:b] = order[a:b][split]
            start[2 * node + 1], end[2 * node + 1] = a, middle
            start[2 * node + 2], end[2 * node + 2] = middle, b
    return BallTree(ids[order], matrix[order].astype(np.int64), centre, radius, start, end)


def find(tree: BallTree, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best rows of the tree for each query, by integer inner product, ties to smaller ids."""
    least = np.iinfo(np.int64).min
    none = np.iinfo(np.int64).max
    whole = queries.astype(np.int64)
    length = np.sqrt((queries**2).sum(axis=1))
    best = np.full((len(queries), k), least)
    who = np.full((len(queries), k), none)

    def bound(node: int, group: np.ndarray) -> np.ndarray:
        # A little slack for rounding, so that no row that ties with the kth is left out.
        return (queries[group] @ tree.centre[node] + length[group] * tree.radius[node]) * (1 + 1e-12) + 1e-3 + 1e-12 * (
            length[group] * np.sqrt((tree.centre[node] ** 2).sum())
        )

    def visit(node: int, group: np.ndarray, upper: np.ndarray) -> None:
        group = group[upper >= best[group, -1]]
        if not len(group) or tree.start[node] == tree.end[node]:
            return
        left, right = 2 * node + 1, 2 * node + 2
        if right >= len(tree.start):
            rows = slice(tree.start[node], tree.end[node])
            score = whole[group] @ tree.rows[rows].T
            ids = np.broadcast_to(tree.ids[rows], score.shape)
            own = ids == query_ids[group][:, None]
            score, ids = np.where(own, least, score), np.where(own, none, ids)
            score, ids = np.hstack([best[group], score]), np.hstack([who[group], ids])
            # Negating the lowest integer would overflow; ~x turns the order around without that.
            order = np.lexsort((ids, ~score), axis=1)[:, :k]
            best[group], who[group] = np.take_along_axis(score, order, 1), np.take_along_axis(ids, order, 1)
            return
        on_left, on_right = bound(left, group), bound(right, group)
        first = on_left >= on_right
        visit(left, group[first], on_left[first])
        visit(right, group[~first], on_right[~first])
        visit(right, group[first], on_right[first])
        visit(left, group[~first], on_left[~first])

    everyone = np.arange(len(queries))
    visit(0, everyone, bound(0, everyone))
    found = who != none
    return np.repeat(query_ids, found.sum(axis=1)), who[found], best[found]


def top_k(table: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest integer inner products for each query row.

    Each component x becomes floor(scale * x). Returns query_id, rank (from 1), vec_id and score. See
    :func:`crowdsift.llm.vectors.usable` for the vectors that take no part.
    """
    rows = vectors.usable(table)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return vectors.search(rows, is_query, BallTree, build, find, k, SHARD_ROWS, "long")
