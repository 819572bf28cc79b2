"""Approximate nearest neighbours by cosine with hierarchical navigable small-world graphs.

Each shard has one graph: every vector is on the lowest layer, ever fewer on those above. A search
walks greedily down the upper layers and then explores the lowest with a bounded list of the best
vectors seen. Neighbours are stored as one flat array for each layer. Equal vectors share one vertex,
which stands for the smallest ids among them, so copies neither crowd the graph nor hide ties.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from crowdsift.llm import vectors

SHARD_ROWS = 4096
LINKS = 12
BUILD_WIDTH = 40
SEARCH_WIDTH = 96
#: Ids kept for equal vectors: enough for any k up to this, besides the query's own.
COPIES = 33


@dataclass
class Graph:
    """Unit vectors of the vertices, their ids (smallest first, padded with -1), and for each layer
    the neighbours of all vertices as a flat array with ``count`` of them in use."""

    ids: np.ndarray
    vectors: np.ndarray
    units: np.ndarray
    neighbours: list[np.ndarray]
    count: list[np.ndarray]
    entry: int


def _explore(graph: Graph, layer: int, query: np.ndarray, entries: list[tuple[float, int]], width: int) -> list[tuple[float, int]]:
    """The ``width`` most similar vertices that the layer leads to from ``entries``, best first."""
    links, count, units = graph.neighbours[layer], graph.count[layer], graph.units
    seen = {vertex for _, vertex in entries}
    ahead = [(-similarity, vertex) for similarity, vertex in entries]
    heapq.heapify(ahead)
    best = list(entries)
    heapq.heapify(best)
    while ahead:
        similarity, vertex = heapq.heappop(ahead)
        if -similarity < best[0][0] and len(best) >= width:
            break
        new = [v for v in links[vertex, : count[vertex]].tolist() if v not in seen]
        if not new:
            continue
        seen.update(new)
        for value, v in zip((units[new] @ query).tolist(), new, strict=True):
            if len(best) < width:
                heapq.heappush(best, (value, v))
            elif value > best[0][0]:
                heapq.heapreplace(best, (value, v))
            else:
                continue
            heapq.heappush(ahead, (-value, v))
    return sorted(best, reverse=True)


def _diverse(units: np.ndarray, candidates: np.ndarray, similarity: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` candidates, best first, each nearer to the vertex than to those already taken;
    the best of the rest fill up what is left."""
    between = units[candidates] @ units[candidates].T
    free, taken, i = np.ones(len(candidates), bool), [], 0
    while len(taken) < most and free[i]:
        taken.append(i)
        free &= between[i] < similarity
        free[i] = False
        i = int(free.argmax())
    if len(taken) < most:
        rest = np.ones(len(candidates), bool)
        rest[taken] = False
        taken += np.flatnonzero(rest)[: most - len(taken)].tolist()
    return candidates[taken]


def build(ids: np.ndarray, matrix: np.ndarray) -> Graph:
    """Insert all vectors one by one; ``ids`` are in ascending order."""
    distinct, place = np.unique(matrix, axis=0, return_inverse=True)
    order = np.argsort(place, kind="stable")
    first = np.searchsorted(place[order], np.arange(len(distinct)))
    rank = np.arange(len(ids)) - first[place[order]]
    own = np.full((len(distinct), COPIES), -1, np.int64)
    keep = rank < COPIES
    own[place[order][keep], rank[keep]] = ids[order[keep]]

    # Insert in random order: neighbouring vectors in a row would make poor shortcuts.
    random = np.random.default_rng(0)
    shuffled = random.permutation(len(distinct))
    distinct, own = distinct[shuffled], own[shuffled]
    # Scaled by the largest component first, so that squares of very large or small ones stay finite.
    scaled = distinct / np.abs(distinct).max(axis=1, keepdims=True)
    units = scaled / np.sqrt((scaled**2).sum(axis=1, keepdims=True))
    layer_of = np.minimum((-np.log(random.random(len(distinct)) + 1e-300) / np.log(LINKS)).astype(int), 6)
    room = [2 * LINKS] + [LINKS] * int(layer_of.max())
    graph = Graph(
        own, distinct, units, [np.zeros((len(distinct), r), np.int32) for r in room], [np.zeros(len(distinct), np.int32) for _ in room], 0
    )
    for vertex in range(1, len(distinct)):
        query, top = units[vertex], int(layer_of[graph.entry])
        near = [(float(units[graph.entry] @ query), graph.entry)]
        for layer in range(top, int(layer_of[vertex]), -1):
            near = _explore(graph, layer, query, near, 1)
        for layer in range(min(top, int(layer_of[vertex])), -1, -1):
            near = _explore(graph, layer, query, near, BUILD_WIDTH)
            links, count = graph.neighbours[layer], graph.count[layer]
            chosen = _diverse(units, np.array([v for _, v in near]), np.array([s for s, _ in near]), LINKS)
            links[vertex, : len(chosen)], count[vertex] = chosen, len(chosen)
            for other in chosen.tolist():
                if count[other] < room[layer]:
                    links[other, count[other]] = vertex
                    count[other] += 1
                else:
                    rivals = np.append(links[other], vertex)
                    similarity = units[rivals] @ units[other]
                    by = np.argsort(-similarity, kind="stable")
                    links[other] = _diverse(units, rivals[by], similarity[by], room[layer])
        if layer_of[vertex] > top:
            graph.entry = vertex
    return graph


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of one vector with each row of ``b``."""
    return (b * a).sum(axis=1) / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum(axis=1)))


def find(graph: Graph, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to k rows near each query, with their exact cosines."""
    if k >= COPIES:
        raise ValueError(f"k must be below {COPIES}")
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query_id, query in zip(query_ids, queries, strict=True):
        scaled = query / np.abs(query).max()
        unit = scaled / np.sqrt((scaled**2).sum())
        near = [(float(graph.units[graph.entry] @ unit), graph.entry)]
        for layer in range(len(graph.neighbours) - 1, 0, -1):
            near = _explore(graph, layer, unit, near, 1)
        vertices = np.array([v for _, v in _explore(graph, 0, unit, near, SEARCH_WIDTH)][: 2 * k + 2])
        ids = graph.ids[vertices]
        scores = np.broadcast_to(cosine(query, graph.vectors[vertices])[:, None], ids.shape)
        real = (ids >= 0) & (ids != query_id)
        ids, scores = ids[real], scores[real]
        order = np.lexsort((ids, -scores))[:k]
        found.append((np.full(len(order), query_id), ids[order], scores[order]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def nearest(table: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """About the ``k`` rows with the largest cosine for each query row: query_id, rank, vec_id, score.

    Scores are exact, only the choice is approximate. Zero vectors take no part, nor do those that
    :func:`crowdsift.llm.vectors.usable` leaves out.
    """
    return vectors.search(vectors.usable(table, nonzero=True), is_query, Graph, build, find, k, SHARD_ROWS, "double")
