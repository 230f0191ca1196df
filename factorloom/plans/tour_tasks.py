"""Task-level functions for a top-k search that streams every shard to each query partition."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from factorloom.functions.arrow import (
    to_single_blob,
    to_single_list,
    find_indices,
    prepare_worker,
    to_matrix,
)
from factorloom.plans.search_tasks import BoxTree, ShardSearch, Similarity
from factorloom.plans.tile_tasks import decode_matrix


def pack_shard(shard: pa.Table, rank: int) -> pa.Table:
    """Pack a shard into one row with its sorted ids as ``matches`` and their ``vectors``."""
    shard = shard.sort_by("id")
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "matches": to_single_list(shard["id"].combine_chunks()),
            "vectors": to_single_blob(
                to_matrix(shard["features"], rank).ravel(), np.float64
            ),
        }
    )


def pack_query_group(queries: pa.Table, excluded: pa.Table, rank: int) -> pa.Table:
    """Pack a query group into one row with its ``ids``, vectors (``points``), excluded matches
    (``barred``) and the query index of each exclusion, in ascending order (``barred_for``).
    """
    if not len(queries):
        return pa.table({})
    ids = queries["id"].combine_chunks()
    query_indices = find_indices(excluded["id"], ids)
    exclusion_order = np.argsort(query_indices)[np.count_nonzero(query_indices < 0) :]
    return pa.table(
        {
            "task": queries["task"][:1],
            "ids": to_single_list(ids),
            "points": to_single_blob(
                to_matrix(queries["features"], rank).ravel(), np.float64
            ),
            "barred_for": to_single_blob(query_indices[exclusion_order], np.int32),
            "barred": to_single_list(
                excluded["match"].take(exclusion_order).combine_chunks()
            ),
        }
    )


def toured(
    batches: Iterable[pa.RecordBatch], rank: int, count: int, similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``count`` matches as ``(id, place, match, score)`` rows.

    The input cross-joins packed groups and shards. Only a group's first row needs its columns.
    """
    prepare_worker()
    groups: dict[int, _TopMatches] = {}
    for batch in batches:
        for i in range(len(batch)):
            row = {name: batch[name][i] for name in batch.column_names}
            if (task_id := row["task"].as_py()) not in groups:
                groups[task_id] = _TopMatches(row, rank, count, similarity)
            groups[task_id].search(
                row["matches"].values, decode_matrix(row["vectors"], rank)
            )
    for top_matches in groups.values():
        yield top_matches.rows()


class _TopMatches:
    """Running top-k matches for a query group. Unfilled slots have a score of ``-inf``."""

    def __init__(
        self, group: dict[str, pa.Scalar], rank: int, count: int, similarity: Similarity
    ):
        self._ids = group["ids"].values
        self._points = decode_matrix(group["points"], rank)
        self._barred_for = np.frombuffer(group["barred_for"].as_buffer(), np.int32)
        self._barred = group["barred"].values
        self._similarity = similarity
        self._scores = np.full((len(self._ids), count), -np.inf)
        placeholder_id = group["matches"].values[:1].to_numpy(zero_copy_only=False)
        self._matches = np.tile(placeholder_id, self._scores.shape)

    def search(self, candidate_ids: pa.Array, vectors: np.ndarray) -> None:
        """Merge a shard's best matches into the top-k, pruning queries by its score upper bound."""
        ids = candidate_ids.to_numpy(zero_copy_only=False)
        count = self._scores.shape[1]
        radius = np.linalg.norm(vectors, axis=1).max(keepdims=True)
        bounds = BoxTree(
            vectors.min(axis=0)[None], vectors.max(axis=0)[None], radius, ids[:1]
        )
        kth_scores = self._scores[:, -1]
        kth_ids = self._matches[:, -1]
        for _, rows in bounds.contenders(
            self._points, kth_scores, kth_ids, self._similarity
        ):
            local_indices = np.full(len(kth_scores), -1)
            local_indices[rows] = np.arange(len(rows))
            excluded_rows = local_indices[self._barred_for]
            excluded_cols = find_indices(self._barred, candidate_ids)
            in_scope = (excluded_rows >= 0) & (excluded_cols >= 0)
            excluded = excluded_rows[in_scope], excluded_cols[in_scope]
            result = ShardSearch(
                self._points[rows],
                vectors,
                excluded,
                kth_scores[rows],
                count,
                self._similarity,
            )
            scores = np.hstack([self._scores[rows], result.scores])
            match_ids = np.hstack(
                [self._matches[rows], ids.take(result.matches, mode="clip")]
            )
            top_indices = np.lexsort((match_ids, -scores), axis=1)[:, :count]
            self._scores[rows] = np.take_along_axis(scores, top_indices, axis=1)
            self._matches[rows] = np.take_along_axis(match_ids, top_indices, axis=1)

    def rows(self) -> pa.RecordBatch:
        rows, positions = np.nonzero(self._scores > -np.inf)
        return pa.record_batch(
            {
                "id": self._ids.take(rows),
                "place": (positions + 1).astype(np.int32),
                "match": pa.array(self._matches[rows, positions], self._barred.type),
                "score": self._scores[rows, positions],
            }
        )
