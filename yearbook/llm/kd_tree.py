"""A KD-tree over one shard of vectors, with batched best-first search."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Metric(NamedTuple):
    """A similarity metric where higher is better.

    ``scores`` scores all query-point pairs. ``bounds`` gives each query's upper bound for its own bounding box.
    """

    scores: Callable[[np.ndarray, np.ndarray], np.ndarray]
    bounds: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.vecdot(vectors, vectors)


METRICS = {
    # The upper bound is reached at the bounding box corner in the direction of the query.
    "inner_product": Metric(
        lambda queries, points: queries @ points.T,
        lambda queries, mins, maxes: np.vecdot(
            queries, np.where(queries > 0, maxes, mins)
        ),
    ),
    # The score is the negative squared distance. The upper bound is reached at the box's closest point to the query.
    "euclidean": Metric(
        lambda queries, points: 2 * queries @ points.T
        - _squared_norms(queries)[:, None]
        - _squared_norms(points),
        lambda queries, mins, maxes: -_squared_norms(
            queries - np.clip(queries, mins, maxes)
        ),
    ),
}


class TopK:
    """The running top k (score, id) pairs per query, best first. Entries are initialized to the query's threshold."""

    def __init__(self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int):
        self._floor = threshold_scores[:, None], threshold_ids[:, None]
        self.scores, self.ids = (
            np.repeat(threshold, k, axis=1) for threshold in self._floor
        )

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge the points ``ids`` into the top k of each query whose current kth entry they outrank."""
        rows, columns = np.nonzero(
            _ranks_higher(
                scores,
                ids,
                self.scores[query_indices, -1:],
                self.ids[query_indices, -1:],
            )
        )
        updated_queries = np.unique(query_indices[rows])
        k = self.scores.shape[1]
        all_query_indices = np.concatenate(
            [np.repeat(updated_queries, k), query_indices[rows]]
        )
        all_scores = np.concatenate(
            [self.scores[updated_queries].ravel(), scores[rows, columns]]
        )
        all_ids = np.concatenate([self.ids[updated_queries].ravel(), ids[columns]])
        order = np.lexsort((all_ids, -all_scores, all_query_indices))
        top_indices = order[
            np.searchsorted(all_query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.scores[updated_queries], self.ids[updated_queries] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )

    def above_floor(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of every entry that outranks its query's initial threshold."""
        is_filled = _ranks_higher(self.scores, self.ids, *self._floor)
        return np.nonzero(is_filled)[0], self.ids[is_filled], self.scores[is_filled]


class KdTree:
    """A complete binary tree of median splits. Node 1 is the root, and node n has children 2n and 2n + 1.

    Each node splits on its widest dimension and stores the minimum bounding box of its points.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        self._ids = ids.copy()
        self._points = points.copy()
        self._first_leaf = 2 ** max(math.ceil(math.log2(len(ids) / leaf_size)), 0)
        self._spans = {1: slice(0, len(ids))}
        self._lows, self._highs = np.zeros((2, 2 * self._first_leaf, points.shape[1]))
        for node in range(1, 2 * self._first_leaf):
            span = self._spans[node]
            node_points = self._points[span]
            self._lows[node], self._highs[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self._first_leaf:
                order = np.argpartition(
                    node_points[:, np.argmax(self._highs[node] - self._lows[node])],
                    len(node_points) // 2,
                )
                self._points[span], self._ids[span] = (
                    node_points[order],
                    self._ids[span][order],
                )
                middle = span.start + len(node_points) // 2
                self._spans[2 * node], self._spans[2 * node + 1] = slice(
                    span.start, middle
                ), slice(middle, span.stop)

    def search(
        self,
        queries: np.ndarray,
        top_k: TopK,
        metric: Metric,
        excluded_ids: np.ndarray | None = None,
    ) -> int:
        """Update ``top_k`` with each query's nearest neighbors, and return the number of query-point pairs scored.

        Each query has a priority queue of nodes, stored as a row of upper bounds. In each iteration, every query
        pops its best node, and stops once that node's bound is below its kth score. Each query skips the point
        given by its entry in ``excluded_ids``.
        """
        # Scores and bounds are summed in different orders, so allow for floating-point rounding error.
        tolerance = 1e-12 * (
            _squared_norms(queries) + _squared_norms(self._points).max()
        )
        queues = np.full((len(queries), 2 * self._first_leaf), -np.inf)
        queues[:, 1] = metric.bounds(queries, self._lows[1], self._highs[1])
        active, num_scored = np.arange(len(queries)), 0
        while len(active):
            nodes = queues[active].argmax(axis=1)
            bounds = queues[active, nodes]
            can_improve = np.isfinite(bounds) & (
                bounds + tolerance[active] >= top_k.scores[active, -1]
            )
            active = active[can_improve]
            nodes = nodes[can_improve]
            queues[active, nodes] = -np.inf

            is_internal = nodes < self._first_leaf
            internal_queries = active[is_internal]
            for child in (2 * nodes[is_internal], 2 * nodes[is_internal] + 1):
                queues[internal_queries, child] = metric.bounds(
                    queries[internal_queries], self._lows[child], self._highs[child]
                )
            for leaf in np.unique(nodes[~is_internal]):
                leaf_queries = active[nodes == leaf]
                span = self._spans[leaf]
                scores = metric.scores(queries[leaf_queries], self._points[span])
                if excluded_ids is not None:
                    scores[excluded_ids[leaf_queries, None] == self._ids[span]] = (
                        -np.inf
                    )
                top_k.offer(leaf_queries, scores, self._ids[span])
                num_scored += scores.size
        return num_scored


def _ranks_higher(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))
