"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over one shard of integer vectors.

The inner product is not a metric, so each vector is augmented with a coordinate that raises its norm to the maximum
norm, and each query is augmented with 0 (Bachrach et al., 2014). The nearest neighbours are then the vectors with the
highest inner products.
"""

import math
from dataclasses import dataclass

import numpy as np

PAGE_ENTRIES = 64
NO_PAGE = -1
NO_SCORE = -np.iinfo(np.int64).max

# Scores are exact, but distances have rounding error. Prune only when a bound is exceeded by this fraction of the
# vector norms.
ROUNDING_MARGIN = 1e-6


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(_squared_lengths(points - centre))


def _cluster(
    points: np.ndarray, page_entries: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Assign points to the nearest randomly sampled centre, or split them evenly if that yields only one cluster."""
    num_clusters = min(math.ceil(2 * len(points) / page_entries), page_entries)
    centres = points[rng.choice(len(points), num_clusters, replace=False)]
    labels = (points @ centres.T).argmax(axis=1)
    clusters = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    return clusters if len(clusters) > 1 else np.array_split(clusters[0], num_clusters)


@dataclass(frozen=True)
class Neighbours:
    """Top-k search results: one row per query, sorted by descending score and padded with `NO_SCORE`.

    `products` is the number of inner products computed.
    """

    ids: np.ndarray
    scores: np.ndarray
    products: int = 0

    @classmethod
    def none(cls, num_queries: int, k: int) -> "Neighbours":
        return cls(
            np.zeros((num_queries, k), np.int64), np.full((num_queries, k), NO_SCORE)
        )


@dataclass(frozen=True)
class MTree:
    """An M-tree whose entries are stored as parallel arrays sorted by `page`. Page 0 is the root.

    A leaf entry is a stored vector. A routing entry copies one vector from its `child` page's subtree, and its `radius`
    covers that whole subtree. `parent_distance` is the distance from an entry to the routing entry for its own page.
    """

    page: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray
    parent_distance: np.ndarray
    radius: np.ndarray
    child: np.ndarray

    @classmethod
    def bulk_load(
        cls, ids: np.ndarray, vectors: np.ndarray, page_entries: int = PAGE_ENTRIES
    ) -> "MTree":
        squared_norms = _squared_lengths(vectors)
        points = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )
        rng, entries = np.random.default_rng(0), []
        pages: list[tuple[np.ndarray, int | None]] = [(np.arange(len(ids)), None)]
        for page_id, (members, parent) in enumerate(pages):
            if len(members) <= page_entries:
                new_entries = [(member, 0.0, NO_PAGE) for member in members]
            else:
                new_entries = []
                for cluster in (
                    members[indices]
                    for indices in _cluster(points[members], page_entries, rng)
                ):
                    centre = cluster[
                        _distances(
                            points[cluster], points[cluster].mean(axis=0)
                        ).argmin()
                    ]
                    new_entries.append(
                        (
                            centre,
                            _distances(points[cluster], points[centre]).max(),
                            len(pages),
                        )
                    )
                    pages.append((cluster, centre))
            rows = [row for row, _, _ in new_entries]
            distances = (
                np.zeros(len(new_entries))
                if parent is None
                else _distances(points[rows], points[parent])
            )
            entries += [
                (page_id, distance, *entry)
                for distance, entry in zip(distances, new_entries)
            ]
        page, parent_distance, row, radius, child = map(np.array, zip(*entries))
        return cls(page, ids[row], vectors[row], parent_distance, radius, child)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        skip_own_id: bool,
        initial: Neighbours | None = None,
    ) -> Neighbours:
        """Return each query's top `k` neighbours by inner product, merging this tree with the `initial` results.

        Ties are broken by the smaller id. The search is best-first: in each iteration, every query visits its page
        with the lowest distance bound. A query stops when no pending page can contain a vector as close as its `k`-th
        result.
        """
        num_queries = len(queries)
        max_squared_norm = float(_squared_lengths(self.vector).max())
        offsets = _squared_lengths(queries) + max_squared_norm
        page_bounds = np.searchsorted(self.page, np.arange(self.page[-1] + 2))
        slots = np.arange(np.diff(page_bounds).max())

        def score_to_distance(query: np.ndarray, score: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(offsets[query] - 2.0 * score, 0))

        # Per query and page: a lower bound on the distance to the page's vectors, and the distance to its routing entry.
        frontier = np.full((num_queries, len(page_bounds) - 1), np.inf)
        routing_dist = np.zeros((num_queries, len(page_bounds) - 1))
        frontier[:, 0] = 0
        search_radius = np.full(num_queries, np.finfo(float).max)
        initial = initial or Neighbours.none(num_queries, k)
        best_ids = initial.ids.copy()
        best_scores = initial.scores.copy()
        num_products = initial.products

        def shrink_search_radius(query_indices: np.ndarray) -> None:
            full = query_indices[best_scores[query_indices, -1] != NO_SCORE]
            search_radius[full] = score_to_distance(
                full, best_scores[full, -1]
            ) + ROUNDING_MARGIN * np.sqrt(offsets[full])

        shrink_search_radius(np.arange(num_queries))
        while (active := np.flatnonzero(frontier.min(axis=1) <= search_radius)).size:
            page = frontier.argmin(axis=1)[active]
            frontier[active, page] = np.inf
            entries = page_bounds[page, None] + slots
            in_page = entries < page_bounds[page + 1, None]
            entries = np.where(in_page, entries, 0)

            # Prune entries with the triangle inequality, using only precomputed distances.
            lower_bounds = (
                np.abs(routing_dist[active, page, None] - self.parent_distance[entries])
                - self.radius[entries]
            )
            row, slot = np.nonzero(
                in_page & (lower_bounds <= search_radius[active, None])
            )
            query, entry = active[row], entries[row, slot]
            scores = np.einsum("ij,ij->i", queries[query], self.vector[entry])
            num_products += len(scores)

            is_routing = self.child[entry] != NO_PAGE
            child_index = query[is_routing], self.child[entry[is_routing]]
            routing_dist[child_index] = score_to_distance(
                query[is_routing], scores[is_routing]
            )
            frontier[child_index] = (
                routing_dist[child_index] - self.radius[entry[is_routing]]
            )

            is_self_match = (self.vec_id[entry] == query_ids[query]) & skip_own_id
            is_candidate = (
                ~is_routing & ~is_self_match & (scores >= best_scores[query, -1])
            )
            candidate_scores = np.full(entries.shape, NO_SCORE)
            candidate_scores[row[is_candidate], slot[is_candidate]] = scores[
                is_candidate
            ]
            candidate_rows = np.unique(row[is_candidate])
            to_update = active[candidate_rows]
            all_ids = np.hstack(
                [best_ids[to_update], self.vec_id[entries[candidate_rows]]]
            )
            all_scores = np.hstack(
                [best_scores[to_update], candidate_scores[candidate_rows]]
            )
            top_k = np.lexsort((all_ids, -all_scores))[:, :k]
            best_ids[to_update], best_scores[to_update] = (
                np.take_along_axis(a, top_k, 1) for a in (all_ids, all_scores)
            )
            shrink_search_radius(to_update)
        return Neighbours(best_ids, best_scores, num_products)
