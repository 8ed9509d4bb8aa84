"""An M-tree over the vectors of one tile, with best-first maximum inner product search.

The inner product is not a metric, so each row is augmented with one dimension that gives it the common norm M, and
queries are padded with a zero. Squared distance is then |q|² + M² - 2 q·x, so nearer means a larger product.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from spoolway.llm.support.vectors import TopKTracker

# Distances are square roots of rounded differences, so bounds are widened by this fraction of the vector norms.
_DISTANCE_TOLERANCE = 1e-5


class Sphere(NamedTuple):
    """The metric space for vectors whose squared norm is at most ``squared_radius``."""

    squared_radius: float

    def lift(self, rows: np.ndarray) -> np.ndarray:
        extra_component = np.sqrt(
            np.maximum(self.squared_radius - _squared_norms(rows), 0)
        )
        return np.column_stack([rows, extra_component])

    def between(self, points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
        """Return the pairwise distance matrix between two sets of augmented vectors."""
        return np.sqrt(
            np.maximum(2 * (self.squared_radius - points @ other_points.T), 0)
        )

    def from_queries(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the distance matrix from queries to augmented vectors."""
        return self._distance(
            _squared_norms(queries)[:, None], queries @ points[:, :-1].T
        )

    def reach(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return each query's search radius. Every row with at least the minimum score lies strictly inside it."""
        squared_norms = _squared_norms(queries)
        return self._distance(
            squared_norms, min_scores
        ) + _DISTANCE_TOLERANCE * np.sqrt(squared_norms + self.squared_radius + 1)

    def _distance(self, squared_norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(squared_norms + self.squared_radius - 2 * scores, 0))


class Page(NamedTuple):
    """A node's entries: ``rows``, each with its distance to the node's own pivot (routing object).

    In an internal page, the entries are pivots, each with a covering radius and the index of its child page.
    In a leaf, they are data rows sorted by parent distance, and there are no ``children``.
    """

    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray | None = None
    children: np.ndarray | None = None


class MTree:
    """An M-tree bulk-loaded top-down by assigning a page's rows to the nearest of up to ``fanout`` sampled pivots."""

    def __init__(self, rows: np.ndarray, leaf_size: int, fanout: int):
        self._sphere = Sphere(float(_squared_norms(rows).max()))
        self._points = self._sphere.lift(rows)
        self.pages: list[Page] = []
        rng = np.random.default_rng(0)
        pending = [
            (
                np.arange(len(rows)),
                self._sphere.between(self._points, self._points[:1])[:, 0],
            )
        ]
        for members, distances in pending:
            if len(members) <= leaf_size:
                order = np.argsort(distances)
                self.pages.append(Page(members[order], distances[order]))
                continue
            pivots = rng.choice(
                len(members),
                min(fanout, math.ceil(len(members) / leaf_size)),
                replace=False,
            )
            pivot_dists = self._sphere.between(
                self._points[members], self._points[members[pivots]]
            )
            # Break ties randomly so that duplicate vectors are also distributed evenly.
            nearest = np.where(
                pivot_dists == pivot_dists.min(axis=1, keepdims=True),
                rng.random(pivot_dists.shape),
                2,
            ).argmin(axis=1)
            nearest[pivots] = np.arange(len(pivots))
            groups = [
                (members[nearest == i], pivot_dists[nearest == i, i])
                for i in range(len(pivots))
            ]
            radii = np.array([group_dists.max() for _, group_dists in groups])
            self.pages.append(
                Page(
                    members[pivots],
                    distances[pivots],
                    radii,
                    len(pending) + np.arange(len(groups)),
                )
            )
            pending.extend(groups)

    def search(self, top_k: TopKTracker) -> int:
        """Offer every candidate row to ``top_k`` and return the number of distances computed.

        Each query has its own priority queue of pages, ordered by a lower bound on the distance to their rows.
        All queries pop their best page in the same step, and those that pop the same page are processed as a batch.
        """
        queue = np.full((len(top_k.queries), len(self.pages)), np.inf)
        pivot_dists = np.zeros_like(queue)
        queue[:, 0], pivot_dists[:, 0] = (
            0,
            self._sphere.from_queries(top_k.queries, self._points[:1])[:, 0],
        )
        active = np.arange(len(queue))
        n_distances = len(queue)
        while len(active):
            best_pages = queue[active].argmin(axis=1)
            search_radii = self._sphere.reach(
                top_k.queries[active], top_k.floors[active]
            )
            in_range = queue[active, best_pages] < search_radii
            active = active[in_range]
            best_pages = best_pages[in_range]
            search_radii = search_radii[in_range]
            queue[active, best_pages] = np.inf
            for page_idx in np.unique(best_pages):
                page = self.pages[page_idx]
                query_batch = active[best_pages == page_idx]
                batch_radii = search_radii[best_pages == page_idx]
                # By the triangle inequality, the stored distances give lower bounds on the true distances.
                lower_bounds = np.abs(
                    pivot_dists[query_batch, page_idx, None] - page.parent_distances
                )
                is_candidate = (
                    lower_bounds - (0 if page.radii is None else page.radii)
                    < batch_radii[:, None]
                )
                query_batch = query_batch[is_candidate.any(axis=1)]
                entry_mask = is_candidate.any(axis=0)
                n_distances += len(query_batch) * np.count_nonzero(entry_mask)
                if page.children is not None:
                    distances = self._sphere.from_queries(
                        top_k.queries[query_batch], self._points[page.rows[entry_mask]]
                    )
                    cells = np.ix_(query_batch, page.children[entry_mask])
                    pivot_dists[cells], queue[cells] = (
                        distances,
                        distances - page.radii[entry_mask],
                    )
                elif len(query_batch):
                    top_k.offer(query_batch, page.rows[entry_mask])
        return n_distances


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
