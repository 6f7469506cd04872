"""Exact maximum inner product search (MIPS) over one shard of integer vectors.

For a query q, the score of any vector in a ball is at most q . centre + |q| radius. The search
visits the child with the higher bound first and prunes every ball whose bound is below the current
kth best score. See Ram and Gray, "Maximum Inner-Product Search Using Cone Trees".
"""

from dataclasses import dataclass

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

# Relative tolerance added to the bounds so that rounding errors never prune a valid result.
_EPSILON = 1e-9


@dataclass
class _Ball:
    centre: np.ndarray
    radius: float
    children: tuple["_Ball", ...]
    rows: np.ndarray


class BallTree:
    """A ball tree over ``vectors`` with unique ``ids`` and at most ``leaf_rows`` rows per leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int):
        order = np.argsort(ids)
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.points = self.vectors.astype(float)
        self.root = self._build(np.arange(len(ids)), leaf_rows)

    def _build(self, rows: np.ndarray, leaf_rows: int) -> _Ball:
        points = self.points[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _EPSILON * (distances.max() + np.linalg.norm(centre))
        if len(rows) <= leaf_rows:
            return _Ball(centre, radius, (), rows)
        # Split along the axis between two distant pivots. A median split balances even duplicates.
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        halves = np.array_split(
            rows[np.argsort(points @ (pivot_a - pivot_b), kind="stable")], 2
        )
        return _Ball(
            centre, radius, tuple(self._build(half, leaf_rows) for half in halves), rows
        )


class TopKSearch:
    """Finds the top ``k`` rows of a tree for each query, excluding the row with the query's own id.

    ``min_scores`` holds, per query, a score that k rows elsewhere are known to reach, or
    ``NO_SCORE``. Lower scores are pruned. Queries that follow the same path through the tree are
    batched into one matrix multiplication.
    """

    def __init__(
        self,
        tree: BallTree,
        ids: np.ndarray,
        vectors: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ):
        self._tree = tree
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._points = vectors.astype(float)
        self._norms = np.linalg.norm(self._points, axis=1)
        max_product = self._norms.max() * np.linalg.norm(tree.points, axis=1).max()
        self._floats_are_exact = max_product < 2**52
        # Empty slots hold the minimum score and a sentinel row index that sorts last on ties.
        self._scores = np.repeat(min_scores[:, None], k, axis=1)
        self._rows = np.full((len(ids), k), len(tree.ids))
        self.products_computed = 0
        all_queries = np.arange(len(ids))
        self._visit(tree.root, all_queries, self._bounds(tree.root, all_queries))

    def hits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, row ids and scores of all results."""
        queries, slots = np.nonzero(self._rows < len(self._tree.ids))
        hit_ids = self._tree.ids[self._rows[queries, slots]]
        return self._ids[queries], hit_ids, self._scores[queries, slots]

    def _bounds(self, ball: _Ball, queries: np.ndarray) -> np.ndarray:
        return self._points[queries] @ ball.centre + self._norms[queries] * ball.radius

    def _visit(self, ball: _Ball, queries: np.ndarray, bounds: np.ndarray) -> None:
        queries = queries[bounds >= self._scores[queries, -1]]
        if not len(queries):
            return
        if not ball.children:
            self._scan(ball.rows, queries)
            return
        left, right = ball.children
        left_bounds = self._bounds(left, queries)
        right_bounds = self._bounds(right, queries)
        left_first = left_bounds >= right_bounds
        self._visit(left, queries[left_first], left_bounds[left_first])
        self._visit(right, queries, right_bounds)
        self._visit(left, queries[~left_first], left_bounds[~left_first])

    def _scan(self, rows: np.ndarray, queries: np.ndarray) -> None:
        """Score a leaf and update each query's top k with the rows that outrank its kth result."""
        scores = self._products(rows, queries)
        kth_score = self._scores[queries, -1:]
        kth_row = self._rows[queries, -1:]
        is_candidate = (scores > kth_score) | ((scores == kth_score) & (rows < kth_row))
        is_candidate &= self._tree.ids[rows] != self._ids[queries, None]
        hit_queries, hit_rows = np.nonzero(is_candidate)
        if not len(hit_queries):
            return
        updated = queries[np.unique(hit_queries)]
        all_queries = np.concatenate(
            [np.repeat(updated, self._k), queries[hit_queries]]
        )
        all_scores = np.concatenate(
            [self._scores[updated].ravel(), scores[is_candidate]]
        )
        all_rows = np.concatenate([self._rows[updated].ravel(), rows[hit_rows]])
        order = np.lexsort((all_rows, ~all_scores, all_queries))
        top_k = order[
            np.searchsorted(all_queries[order], updated)[:, None] + np.arange(self._k)
        ]
        self._scores[updated], self._rows[updated] = all_scores[top_k], all_rows[top_k]

    def _products(self, rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
        self.products_computed += len(rows) * len(queries)
        products = self._points[queries] @ self._tree.points[rows].T
        if self._floats_are_exact:
            return products.astype(np.int64)
        non_self_mask = self._tree.ids[rows] != self._ids[queries, None]
        if (np.abs(products[non_self_mask]) >= 2.0**63).any():
            raise OverflowError(
                "an inner product exceeds 64 bits; quantise with a smaller scale"
            )
        return self._vectors[queries] @ self._tree.vectors[rows].T
