"""Task-level functions for the tiles of a :class:`~factorloom.plans.tiles.TiledMatrix`.

A tile holds the entries for one user block and one item block, with duplicates kept as separate
entries. Ids are stored as indices within their blocks: ``rows``, in ascending order, for the side
the tile is partitioned by, and ``cols`` for the opposite side.

A block's vectors are written in every half-step and read by every task of the next. Non-negative
fits set many weights to exactly zero, so vectors are stored as their nonzero values plus a bitmap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factorloom.functions.arrow import (
    elements,
    from_matrix,
    to_single_blob,
    to_single_list,
    find_indices,
    prepare_worker,
    to_matrix,
)
from factorloom.plans.block_tasks import HalfStep

# Entries aggregated per chunk, sized so that their terms fit in the CPU cache.
_CHUNK_ENTRIES = 4096
# Entries per batch when dictionary-encoding ids.
_BATCH_ENTRIES = 2**17
# Factor table rows per output batch.
_BATCH_IDS = 2**15

Row = dict[str, pa.Scalar]


class SumTerms(NamedTuple):
    """The terms to sum over each id's entries.

    ``of`` takes the entries' ratings, their partner vectors and, if ``needs_own`` is set, their own
    ids' vectors, and returns ``width`` rows of terms. All arrays have one column per entry.
    """

    width: int
    of: Callable[..., np.ndarray]
    needs_own: bool = False


def cut_all(
    batches: Iterable[pa.RecordBatch], item_blocks: int, users: pa.Array | None = None
) -> Iterator[pa.RecordBatch]:
    """Split a user block's entries into one tile per item block, including empty tiles.

    At this stage ``cols`` indexes into each tile's own ``items`` list. An extra row with a null
    ``partner_block`` lists the block's ``users``. These default to the users in the entries; if
    given, they must be a sorted superset of them.

    Ids are encoded incrementally and tiles are yielded one at a time, so a task holds each id once
    plus 16 bytes per entry.
    """
    prepare_worker()
    user_indexer = _IdIndexer()
    item_indexer = _IdIndexer()
    block_by_item = np.empty(0, np.int32)
    tile_chunks: dict[int, list[tuple[np.ndarray, ...]]] = {
        item_block: [] for item_block in range(item_blocks)
    }
    for entries in _coalesce_batches(batches):
        user_block = entries["block"][0].as_py()
        partner_blocks = entries["partner_block"].to_numpy()
        rows = user_indexer.of(entries["user"])
        cols = item_indexer.of(entries["item"])
        ratings = entries["rating"].to_numpy()
        block_by_item = np.resize(block_by_item, len(item_indexer.ids))
        block_by_item[cols] = partner_blocks
        for item_block, chunks in tile_chunks.items():
            indices = np.flatnonzero(partner_blocks == item_block)
            chunks.append((rows[indices], cols[indices], ratings[indices]))
    if user_indexer.ids is None:
        return

    users = user_indexer.ids.sort() if users is None else users
    items = pa.record_batch({"home": block_by_item, "id": item_indexer.ids})
    items = items.sort_by([("home", "ascending"), ("id", "ascending")])
    offsets = np.searchsorted(items["home"].to_numpy(), np.arange(item_blocks + 1))
    row_lookup = find_indices(user_indexer.ids, users)
    col_lookup = find_indices(item_indexer.ids, items["id"])
    row_template = {
        "block": np.int32([user_block]),
        "anchor": users[:1],
        "size": [len(users)],
        "users": pa.nulls(1, pa.list_(users.type)),
        "items": pa.nulls(1, pa.list_(items["id"].type)),
        "partner_block": pa.nulls(1, pa.int32()),
        **dict.fromkeys(("rows", "cols", "ratings"), pa.nulls(1, pa.binary())),
    }
    yield pa.record_batch({**row_template, "users": to_single_list(users)})
    for item_block, (start, end) in enumerate(zip(offsets, offsets[1:])):
        rows, cols, ratings = map(np.concatenate, zip(*tile_chunks.pop(item_block)))
        rows = row_lookup[rows]
        cols = col_lookup[cols] - start
        order = _argsort_cells(rows, cols)
        cells = _cells(rows[order], cols[order], ratings[order])
        partner_columns = {
            "partner_block": np.int32([item_block]),
            "items": to_single_list(items["id"][start:end]),
        }
        yield pa.record_batch({**row_template, **partner_columns, **cells})
    pa.default_memory_pool().release_unused()


def cut_for_members(members: pa.Table, entries: pa.Table, item_blocks: int) -> pa.Table:
    """Apply :func:`cut_all` to the entries whose user is in the ``ids`` of ``members``."""
    users = elements(members["ids"])
    matched_entries = entries.filter(pc.is_in(entries["user"], value_set=users))
    tile_batches = list(cut_all(matched_entries.to_batches(), item_blocks, users))
    return pa.Table.from_batches(tile_batches) if tile_batches else pa.table({})


def united(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the ``items`` of an item block's tiles into one row of sorted, distinct ``ids``.

    A popular item appears in every user block, so the lists are deduplicated incrementally.
    """
    prepare_worker()
    indexer = _IdIndexer()
    for tiles in batches:
        indexer.of(elements(tiles["items"]))
    if indexer.ids is not None:
        yield pa.record_batch(
            {"block": tiles["block"][:1], "ids": to_single_list(indexer.ids.sort())}
        )


def oriented(batches: Iterable[pa.RecordBatch], side: str) -> Iterator[pa.RecordBatch]:
    """Build the tiles for ``side`` from :func:`cut_all` tiles joined to their item block's ``ids``.

    Entries whose item is not in ``ids`` are dropped.
    """
    for tile in _iter_rows(batches):
        rows, cols, ratings = _entries(tile)
        cols = find_indices(tile["items"].values, tile["ids"].values)[cols]
        is_known = cols >= 0
        rows = rows[is_known]
        cols = cols[is_known]
        ratings = ratings[is_known]
        metadata = [tile[name] for name in ("block", "anchor", "size", "partner_block")]
        if side == "item":
            order = _argsort_cells(cols, rows)
            rows, cols, ratings = cols[order], rows[order], ratings[order]
            metadata = [
                tile["partner_block"],
                tile["ids"][0],
                len(tile["ids"]),
                tile["block"],
            ]
        fields = zip(("block", "anchor", "size", "partner_block"), metadata)
        columns = {name: pa.repeat(value, 1) for name, value in fields}
        yield pa.record_batch({**columns, **_cells(rows, cols, ratings)})


def squares(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each tile's sums of squares over raw ``entries`` and ``cells`` (duplicates summed)."""
    for rows, cols, ratings in map(_entries, _iter_rows(batches)):
        if len(ratings):
            is_first = np.append(
                True, (rows[1:] != rows[:-1]) | (cols[1:] != cols[:-1])
            )
            cells = np.add.reduceat(ratings, np.flatnonzero(is_first))
            yield pa.record_batch(
                {"entries": [ratings @ ratings], "cells": [cells @ cells]}
            )


def summed(
    batches: Iterable[pa.RecordBatch], rank: int, terms: SumTerms
) -> Iterator[tuple[Row, HalfStep]]:
    """Yield each block's metadata and half-step, with the sums of ``terms`` as ``products``.

    An input row holds either a tile with its partner block's ``vectors`` and ``moments``, or a
    block's ``own`` vectors. Only one partner block needs to be in memory at a time.
    """
    block_metadata: dict[int, Row] = {}
    steps: dict[int, HalfStep] = {}
    for row in _iter_rows(batches):
        block_id = row["block"].as_py()
        size = row["size"].as_py()
        if block_id not in steps:
            if terms.needs_own and not row["own"].is_valid:
                raise RuntimeError("a block's own vectors must come before its tiles")
            block_metadata[block_id] = {
                name: pa.repeat(row[name], 1)[0] for name in ("block", "anchor")
            }
            shapes = (size, rank), (size, terms.width), (rank, rank), rank
            steps[block_id] = HalfStep(*map(np.zeros, shapes))
        factors, sums, gram, fixed_sums = steps[block_id]
        if row["own"].is_valid:
            factors[:] = _decode_sparse(row["own"], rank)
            continue
        moments = decode_matrix(row["moments"], rank)
        gram += moments[:-1]
        fixed_sums += moments[-1]
        partner_vectors, entries = _decode_sparse(row["vectors"], rank), _entries(row)
        for start in range(0, len(entries[0]), _CHUNK_ENTRIES):
            rows, cols, ratings = (
                array[start : start + _CHUNK_ENTRIES] for array in entries
            )
            own_vectors = [factors.take(rows, axis=0).T] if terms.needs_own else []
            term_values = terms.of(
                ratings, partner_vectors.take(cols, axis=0).T.copy(), *own_vectors
            )
            row_starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            sums[rows[row_starts]] += np.add.reduceat(term_values, row_starts, axis=1).T
    for block_id in block_metadata:
        yield block_metadata[block_id], steps.pop(block_id)


def gathered(batches: Iterable[pa.RecordBatch], rank: int) -> Iterator[pa.RecordBatch]:
    """Apply :func:`encode_vector_block` to one block's id-sorted ``(block, id, features)`` rows."""
    prepare_worker()
    if batches := list(batches):
        rows = pa.Table.from_batches(batches)
        metadata = {"block": rows["block"][0], "anchor": rows["id"][0]}
        yield encode_vector_block(metadata, to_matrix(rows["features"], rank))


def factor_rows(
    batches: Iterable[pa.RecordBatch],
    width: int,
    adjust: Callable[[np.ndarray], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Expand a block's ``ids`` row and ``vectors`` row into ``(id, features)`` rows."""
    if rows := list(_iter_rows(batches)):
        (ids,) = (row["ids"].values for row in rows if row["ids"].is_valid)
        (blob,) = (row["vectors"] for row in rows if row["vectors"].is_valid)
        if rows[0]["anchor"] != rows[1]["anchor"]:
            raise RuntimeError("a block's vectors must lie in the partition of its ids")
        vectors = _decode_sparse(blob, width)
        for start in range(0, len(ids), _BATCH_IDS):
            chunk = slice(start, start + _BATCH_IDS)
            yield pa.record_batch(
                {"id": ids[chunk], "features": from_matrix(adjust(vectors[chunk]))}
            )


def encode_vector_block(metadata: Row, vectors: np.ndarray) -> pa.RecordBatch:
    """Encode a block's vectors, partial Gram matrix and partial column sums as a single row."""
    moments = np.vstack([vectors.T @ vectors, vectors.sum(axis=0)])
    return pa.record_batch(
        {
            **{name: pa.repeat(metadata[name], 1) for name in ("block", "anchor")},
            "size": [len(vectors)],
            "vectors": _encode_sparse(vectors),
            "moments": to_single_blob(moments.ravel(), np.float64),
        }
    )


def decode_matrix(blob: pa.Scalar, width: int) -> np.ndarray:
    """Decode ``blob`` as a float64 matrix with ``width`` columns."""
    return np.frombuffer(blob.as_buffer(), np.float64).reshape(-1, width)


class _IdIndexer:
    """Incremental dictionary encoder that keeps the distinct ``ids`` in first-seen order."""

    def __init__(self) -> None:
        self.ids: pa.Array | None = None

    def of(self, ids: pa.Array) -> np.ndarray:
        """Return each id's index, adding unseen ids. Indices are stable across calls."""
        seen_ids = ids[:0] if self.ids is None else self.ids
        encoded = pa.concat_arrays([seen_ids, ids]).dictionary_encode()
        self.ids = encoded.dictionary
        return encoded.indices[len(seen_ids) :].to_numpy()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _BATCH_ENTRIES:
            combined = pa.concat_batches(buffer)
            buffer = []
            num_rows = 0
            yield combined
    if num_rows:
        yield pa.concat_batches(buffer)


def _encode_sparse(vectors: np.ndarray) -> pa.BinaryArray:
    """Encode vectors as one blob: weight count, nonzero weights and a bitmap of their positions."""
    weights = vectors.astype(np.float64, copy=False).ravel()
    is_nonzero = weights != 0
    parts = (
        np.int64([len(weights)]),
        weights.compress(is_nonzero),
        np.packbits(is_nonzero),
    )
    return to_single_blob(
        np.concatenate([part.view(np.uint8) for part in parts]), np.uint8
    )


def _decode_sparse(blob: pa.Scalar, width: int) -> np.ndarray:
    """Decode a blob from :func:`_encode_sparse` into a dense matrix with ``width`` columns."""
    header, payload = np.split(np.frombuffer(blob.as_buffer(), np.uint8), [8])
    weights = np.zeros(header.view(np.int64))
    values, bitmap = np.split(payload, [len(payload) - (len(weights) + 7) // 8])
    weights[np.flatnonzero(np.unpackbits(bitmap).view(bool))] = values.view(np.float64)
    return weights.reshape(-1, width)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    prepare_worker()
    pa.default_memory_pool().release_unused()
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch[name][i] for name in batch.column_names}


def _argsort_cells(rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    return np.argsort(rows.astype(np.int64) << 32 | cols)


def _cells(
    rows: np.ndarray, cols: np.ndarray, ratings: np.ndarray
) -> dict[str, pa.Array]:
    return {
        "rows": to_single_blob(rows, np.int32),
        "cols": to_single_blob(cols, np.int32),
        "ratings": to_single_blob(ratings, np.float64),
    }


def _entries(tile: Row) -> tuple[np.ndarray, ...]:
    dtypes = {"rows": np.int32, "cols": np.int32, "ratings": np.float64}
    return tuple(
        np.frombuffer(tile[name].as_buffer(), dtype) for name, dtype in dtypes.items()
    )
