"""Task-level top-k search: prune groups of vectors by their upper bounds and score the rest.

The same tree structure is used at two levels. Its leaves are candidate shards when routing queries,
and blocks of a few hundred vectors when searching within a shard. Vectors must be non-negative.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_VECTORS = 256
_QUERIES_PER_SCAN = 512
# Exceeds the relative rounding error of a dot product, regardless of summation order.
_BOUND_EPSILON = 1e-12
_TINY = float(np.finfo(np.float64).tiny)


class Similarity(NamedTuple):
    """Scoring options for query-candidate pairs.

    Attributes:
        cosine: the vectors have unit length, and their dot products are rounded to nine decimals.
        tolerance: candidates may be missed if they beat the k-th result by no more than this
            fraction of its score or, for cosine, of its distance. 0 makes the search exact.
        with_zeros: allow zero-score pairs in the results.
    """

    cosine: bool = False
    tolerance: float = 0.0
    with_zeros: bool = False

    @property
    def lowest(self) -> float:
        """The minimum score allowed in the results."""
        return 0.0 if self.with_zeros else _TINY

    def score(self, dots: np.ndarray) -> np.ndarray:
        return np.round(dots, 9) if self.cosine else dots

    def least_dot(self, scores: np.ndarray) -> np.ndarray:
        """Return lower bounds on the computed dot products needed to reach ``scores``."""
        return scores - 1.1e-9 if self.cosine else scores * (1 - _BOUND_EPSILON)

    def promise(self, bounds: np.ndarray) -> np.ndarray:
        """Convert dot product upper bounds to tolerance-adjusted score bounds for pruning."""
        if self.cosine:
            return self.score(1 - np.maximum(1 - bounds, 0) * (1 + self.tolerance) ** 2)
        return bounds / (1 + self.tolerance)


def ordered_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing in component order so equal vectors tie exactly."""
    terms = left * right
    result = terms[:, 0].copy()
    for j in range(1, terms.shape[1]):
        result += terms[:, j]
    return result


class MedianPartitioner:
    """Splits vectors into ``2**depth`` balanced partitions by recursive median splits.

    Each split uses the highest-variance axis, with the norm treated as an extra axis. Ties are
    broken by id, so duplicate vectors are also spread across partitions.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, depth: int):
        """Fit the split points. ``ids`` must be sorted and have at least ``2**depth`` entries."""
        points = _append_norm(vectors)
        self.depth = depth
        self.axis = np.zeros(2**depth, np.intp)
        pivot = np.zeros(2**depth, np.intp)
        rows_by_node = {1: np.arange(len(points))}
        for node in range(1, 2**depth):
            rows = rows_by_node.pop(node)
            self.axis[node] = (
                points[rows[:: len(rows) // 1024 + 1]].var(axis=0).argmax()
            )
            values = points[rows, self.axis[node]]
            half = (len(rows) + 1) // 2
            median = np.partition(values, half - 1)[half - 1]
            is_left = values < median
            ties = np.flatnonzero(values == median)[: half - np.count_nonzero(is_left)]
            is_left[ties], pivot[node] = True, rows[ties[-1]]
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = (
                rows[is_left],
                rows[~is_left],
            )
        self.value = points[pivot, self.axis]
        self.id = ids[pivot]

    def assign(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the 0-based partition index of each vector."""
        points = _append_norm(vectors)
        node = np.ones(len(points), np.intp)
        for _ in range(self.depth):
            value = points[np.arange(len(points)), self.axis[node]]
            median = self.value[node]
            node = 2 * node + (
                (value > median) | ((value == median) & (ids > self.id[node]))
            )
        return node - 2**self.depth


class BoxTree:
    """Upper bounds on dot products with groups of vectors (based on Ram and Gray, 2012).

    Each group is summarized by its bounding box, maximum norm and minimum id. Node 1 is the root,
    node ``n`` has the children ``2n`` and ``2n + 1``, and the groups are the leaves.
    """

    def __init__(
        self, low: np.ndarray, high: np.ndarray, radius: np.ndarray, min_ids: np.ndarray
    ):
        self.leaves = len(radius)
        self.low = _aggregate_bottom_up(low, np.minimum)
        self.first = _aggregate_bottom_up(min_ids, np.minimum)
        self.high = _aggregate_bottom_up(high, np.maximum)
        self.radius = _aggregate_bottom_up(radius, np.maximum)

    def most_promising(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's primary leaf, found by greedily following the higher bound."""
        coordinates = _append_norm(queries).T.copy()
        node = np.ones(len(queries), np.intp)
        for _ in range(self.leaves.bit_length() - 1):
            left = self._bound(2 * node, coordinates)
            right = self._bound(2 * node + 1, coordinates)
            node = 2 * node + (right > left * (1 + _BOUND_EPSILON))
        return node - self.leaves

    def contenders(
        self,
        queries: np.ndarray,
        floor: np.ndarray,
        floor_id: np.ndarray,
        similarity: Similarity,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each unpruned leaf with the indices of the queries whose results it could improve.

        ``floor`` and ``floor_id`` are the score and id of the match to outrank for each query.
        The caller may raise these thresholds in place between leaves.
        """
        coordinates = _append_norm(queries).T.copy()
        stack = [(1, np.arange(len(queries)))]
        while stack:
            node, rows = stack.pop()
            bounds = similarity.promise(
                self._bound(node, coordinates.take(rows, axis=1))
            )
            thresholds = floor[rows]
            can_improve = bounds > thresholds
            tied = np.flatnonzero(bounds == thresholds)
            can_improve[tied] = self.first[node] < floor_id[rows[tied]]
            rows = rows[can_improve & (bounds >= similarity.lowest)]
            if len(rows) and node >= self.leaves:
                yield node - self.leaves, rows
            elif len(rows):
                stack += [(2 * node + 1, rows), (2 * node, rows)]

    def _bound(self, node: int | np.ndarray, coordinates: np.ndarray) -> np.ndarray:
        """Return the tighter of two upper bounds: the dot product with the box's upper corner, and
        that with a maximum-norm vector at the box's distance from the query's direction.

        ``coordinates`` has one row per component and a final row of query norms.
        """
        *components, norm = coordinates
        radius = self.radius[node]
        scale = radius / np.where(norm > 0, norm, 1)
        corner_bound, squared_distance = np.zeros((2, len(norm)))
        for j, weights in enumerate(components):
            low = self.low[:, j][node]
            high = self.high[:, j][node]
            offset = weights * scale
            corner_bound += weights * high
            offset -= np.minimum(np.maximum(offset, low), high)
            squared_distance += offset * offset
        max_projection = radius * (1 + _BOUND_EPSILON) - squared_distance / (
            2 * radius + _TINY
        )
        return np.minimum(corner_bound, norm * max_projection)


class ShardSearch:
    """Finds each query's top ``count`` candidates in one shard, breaking ties by lower index.

    ``scores`` and ``matches`` have one row per query, best first; unfilled slots score ``-inf``.
    """

    def __init__(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        excluded: tuple[np.ndarray, np.ndarray],
        floor: np.ndarray,
        count: int,
        similarity: Similarity,
    ):
        """Run the search.

        Args:
            excluded: parallel arrays of query and candidate indices for the pairs to omit.
            floor: the minimum score for each query.
        """
        self._queries = queries
        self._candidates = candidates
        self._similarity = similarity
        sentinel = len(candidates)
        self.scores = np.repeat(floor[:, None], count, axis=1)
        self.matches = np.full(self.scores.shape, sentinel)

        depth = ((len(candidates) - 1) // LEAF_VECTORS).bit_length()
        indices = np.arange(len(candidates))
        leaf_ids = MedianPartitioner(candidates, indices, depth).assign(
            candidates, indices
        )
        self._members = _indices_by_label(leaf_ids, 2**depth)
        self._excluded = [
            (excluded[0][pairs], excluded[1][pairs])
            for pairs in _indices_by_label(leaf_ids[excluded[1]], 2**depth)
        ]
        groups = [candidates[members] for members in self._members]
        tree = BoxTree(
            np.array([group.min(axis=0) for group in groups]),
            np.array([group.max(axis=0) for group in groups]),
            np.array([np.linalg.norm(group, axis=1).max() for group in groups]),
            np.array([members[0] for members in self._members]),
        )

        primary_leaf = tree.most_promising(queries)
        for leaf, rows in enumerate(_indices_by_label(primary_leaf, 2**depth)):
            self._scan(leaf, rows)
        kth_best = (self.scores[:, -1], self.matches[:, -1])
        for leaf, rows in tree.contenders(queries, *kth_best, similarity):
            self._scan(leaf, rows[primary_leaf[rows] != leaf])
        self.scores[self.matches == sentinel] = -np.inf

    def _scan(self, leaf: int, query_idx: np.ndarray) -> None:
        members = self._members[leaf]
        count = self.scores.shape[1]
        vectors = self._candidates[members]
        excluded_query_idx, excluded_idx = self._excluded[leaf]
        for start in range(0, len(query_idx), _QUERIES_PER_SCAN):
            rows = query_idx[start : start + _QUERIES_PER_SCAN]
            dots = self._queries[rows] @ vectors.T
            pairs = slice(*np.searchsorted(excluded_query_idx, [rows[0], rows[-1] + 1]))
            row = np.searchsorted(rows, excluded_query_idx[pairs])
            in_batch = rows[row] == excluded_query_idx[pairs]
            dots[
                row[in_batch], np.searchsorted(members, excluded_idx[pairs][in_batch])
            ] = -np.inf

            # The matrix product is only a prefilter; passing pairs are rescored in component order.
            floor = np.maximum(self.scores[rows, -1], self._similarity.lowest)
            mask = dots >= self._similarity.least_dot(floor)[:, None]
            over_limit = np.flatnonzero(np.count_nonzero(mask, axis=1) > count)
            if len(over_limit):
                kth_dot = np.partition(dots[over_limit], -count, axis=1)[:, -count]
                mask[over_limit] &= (
                    dots[over_limit] >= self._similarity.least_dot(kth_dot)[:, None]
                )
            row, col = np.divmod(np.flatnonzero(mask), len(members))
            if len(row):
                exact_dots = ordered_dot(self._queries[rows[row]], vectors[col])
                self._offer(rows[row], members[col], self._similarity.score(exact_dots))

    def _offer(
        self, query_idx: np.ndarray, matches: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge scored pairs into each query's top-k results. Pairs must be sorted by query."""
        count = self.scores.shape[1]
        rows, starts, row = np.unique(query_idx, return_index=True, return_inverse=True)
        col = count + np.arange(len(query_idx)) - starts[row]
        all_scores = np.full((len(rows), col.max() + 1), -np.inf)
        all_matches = np.full(all_scores.shape, len(self._candidates))
        all_scores[:, :count], all_scores[row, col] = self.scores[rows], scores
        all_matches[:, :count], all_matches[row, col] = self.matches[rows], matches
        top_k = np.lexsort((all_matches, -all_scores), axis=1)[:, :count]
        self.scores[rows] = np.take_along_axis(all_scores, top_k, axis=1)
        self.matches[rows] = np.take_along_axis(all_matches, top_k, axis=1)


def _append_norm(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors, np.sqrt(ordered_dot(vectors, vectors))])


def _aggregate_bottom_up(leaves: np.ndarray, merge: np.ufunc) -> np.ndarray:
    """Aggregate leaf values up a complete binary tree and return one value per node."""
    levels = [leaves]
    while len(levels[0]) > 1:
        levels.insert(0, merge(levels[0][::2], levels[0][1::2]))
    return np.concatenate([levels[0], *levels])


def _indices_by_label(labels: np.ndarray, num_labels: int) -> list[np.ndarray]:
    """Return the sorted indices at which each 0-based label occurs."""
    ends = np.cumsum(np.bincount(labels, minlength=num_labels))
    return np.split(np.argsort(labels, kind="stable"), ends[:-1])
