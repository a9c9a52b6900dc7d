"""Exact search for the highest inner products between sparse non-negative vectors.

Documents are the leaves' vectors, queries hold word counts. A node keeps the centroid of its vectors and,
for each coordinate, how far any of them lies from it. Inside a query's own coordinates these deviations
span a ball, and no vector of the node can score above ``centroid . query + radius * |query|``.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np

LEAF = 32
ROUNDING = 1e-6  # over all float32 steps of a bound, for each unit of the query; see bounds()


class Best:
    """The ``k`` highest (score, id) found so far; equal scores go to the smaller id."""

    def __init__(self, k: int):
        self.k = k
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)
        self.least = 1  # the lowest score that can still enter

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        enough = scores >= self.least
        if enough.any():
            scores, ids = np.concatenate([self.scores, scores[enough]]), np.concatenate([self.ids, ids[enough]])
            first = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[first], ids[first]
            if len(first) == self.k:
                self.least = int(self.scores[-1])


class BallTree:
    """``values`` (vectors by coordinates) are integers below 2**24; a coordinate's ``weights`` entry multiplies them."""

    def __init__(self, values: np.ndarray, weights: np.ndarray, ids: np.ndarray):
        self.values, self.weights, self.ids = values, weights, ids
        self.rows: list[np.ndarray | None] = []
        self.children: list[tuple[int, int] | None] = []
        centres, spreads = [], []
        vectors = values * weights.astype(np.float32)
        waiting = [(np.arange(len(ids)), -1)]
        while waiting:
            rows, parent = waiting.pop()
            node = len(centres)
            if parent >= 0:
                self.children[parent] = (*(self.children[parent] or ()), node)
            part = vectors[rows]
            centre = part.mean(0)
            away = (part - centre) ** 2
            centres.append(centre)
            spreads.append(away.max(0))
            self.children.append(None)
            leaf = len(rows) <= LEAF
            self.rows.append(rows if leaf else None)
            if not leaf:
                # Two vectors far from each other give the direction in which the node is halved.
                one = part[away.sum(1).argmax()]
                other = part[((part - one) ** 2).sum(1).argmax()]
                order = np.argsort(part @ (one - other), kind="stable")
                half = len(rows) // 2
                waiting += [(rows[order[:half]], node), (rows[order[half:]], node)]
        self.centres, self.spreads = np.array(centres), np.array(spreads)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest score possible in each node for each query (a column of word counts).

        All terms are non-negative, so float32 errors stay below ROUNDING times the sum of the query's
        counts, relative to the bound. They are added to it, and no vector is missed by rounding.
        """
        radius = np.sqrt(self.spreads @ (queries > 0).astype(np.float32))
        bound = (self.centres @ queries + radius * np.sqrt((queries**2).sum(0))).astype(np.float64)
        return bound * (1 + ROUNDING * (1 + queries.sum(0, dtype=np.float64)))

    def search(self, queries: np.ndarray, best: list[Best]) -> int:
        """Adds the vectors of the tree to the ``best`` of each query; returns how many leaves were scored."""
        bounds, scored = self.bounds(queries), 0
        for q, (found, bound) in enumerate(zip(best, bounds.T.tolist())):
            used = np.flatnonzero(queries[:, q])
            factors = queries[used, q].astype(np.int64) * self.weights[used]
            nodes = [(-bound[0], 0)]
            while nodes and -nodes[0][0] >= found.least:
                node = heappop(nodes)[1]
                rows = self.rows[node]
                if rows is None:
                    for child in self.children[node]:
                        heappush(nodes, (-bound[child], child))
                else:
                    scored += 1
                    found.add(self.values[np.ix_(rows, used)].astype(np.int64) @ factors, self.ids[rows])
        return scored
