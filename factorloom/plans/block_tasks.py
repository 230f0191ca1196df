"""Executor-side operations on one block of a :class:`~factorloom.plans.blocks.BlockedMatrix`.

Blocks exchange ``(block, sender, kind, values)`` messages, shuffled by ``block``. The payload is a
matrix of doubles with one column per component. Message kinds sent to the opposite side:

``vectors``
    the sender's factor vectors referenced by the receiver's matrix entries;
``products``
    partial sums of rating times vector over the sender's entries, one per id of the receiver;
``moments``
    partial sums or rows that combine into the sending side's Gram matrix and column sums;
``shares``
    the sender's partial sums for a slice of those rows, sent to the block that reduces that slice.

Message kinds a block sends to its own block number, to carry state to later steps:

``user``, ``item``
    its own factor vectors;
``fixed_sums``
    the column sums of the side held fixed during its last update;
``summed``
    the fully aggregated sums of rating times vector per id, replacing ``vectors`` and ``products``.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

from factorloom.functions.arrow import (
    elements,
    from_blobs,
    from_matrix,
    to_single_blob,
    to_single_list,
    find_indices,
    prepare_worker,
    to_blobs,
    to_lists,
    to_matrix,
)

CELL_FIELDS = ("rows", "cols", "ratings", "partner_blocks", "partner_counts")
# Up to this many blocks exchange partial moments directly, without a separate reduce stage.
MAX_DIRECT_BLOCKS = 16


class HalfStep(NamedTuple):
    """Inputs for updating one block of factors while the opposite side is held fixed."""

    factors: np.ndarray
    products: np.ndarray
    gram: np.ndarray
    fixed_sums: np.ndarray


UpdateRule = Callable[[HalfStep], np.ndarray]
ScaleFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def pack(cells: pa.Table) -> pa.Table:
    """Pack a block's ratings into one row in COO format, with opposite-side ids grouped by block.

    Duplicate entries are summed. Ids and entries are sorted, so input order has no effect.
    """
    prepare_worker()
    ids = pc.unique(cells["id"]).sort()
    partners = cells.group_by(
        ["partner_block", "partner"], use_threads=False
    ).aggregate([])
    partners = partners.sort_by(
        [("partner_block", "ascending"), ("partner", "ascending")]
    )
    partner_ids = partners["partner"].combine_chunks()
    partner_blocks, partner_counts = np.unique(
        partners["partner_block"], return_counts=True
    )
    partners_by_block = {
        "block": partner_blocks,
        "ids": to_lists(partner_ids, partner_counts),
    }

    rows = find_indices(cells["id"], ids).astype(np.int64)
    flat_indices = rows * len(partner_ids) + find_indices(cells["partner"], partner_ids)
    unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
    rows, cols = np.divmod(unique_indices, len(partner_ids))
    return pa.table(
        {
            "block": cells["block"][:1],
            "ids": to_single_list(ids),
            "rows": to_single_blob(rows, np.int32),
            "cols": to_single_blob(cols, np.int32),
            "ratings": to_single_blob(
                np.bincount(inverse, cells["rating"].to_numpy()), np.float64
            ),
            "partner_blocks": to_single_blob(partner_blocks, np.int32),
            "partner_counts": to_single_blob(partner_counts, np.int32),
            "partners": to_single_list(
                pa.record_batch(partners_by_block).to_struct_array()
            ),
        }
    )


def link(key: tuple[pa.Scalar], packed: pa.Table, requests: pa.Table) -> pa.Table:
    """Add the ids referenced by the opposite side to a block, and record the requesting blocks."""
    prepare_worker()
    requests = requests.sort_by("sender")
    requested_ids = elements(requests["ids"])
    # The block's own ids come first, so the indices in ``rows`` stay valid.
    ids = pc.unique(pa.concat_arrays([elements(packed["ids"]), requested_ids]))
    layout = {
        "size": pa.array([len(ids)], pa.int32()),
        **{
            name: to_single_blob(from_blobs(packed[name], np.uint8), np.uint8)
            for name in CELL_FIELDS
        },
        "requested": to_single_blob(find_indices(requested_ids, ids), np.int32),
        "requesters": to_single_blob(requests["sender"].to_numpy(), np.int32),
        "request_counts": to_single_blob(
            pc.list_value_length(requests["ids"]).to_numpy(), np.int32
        ),
    }
    return pa.table(
        {
            "block": pa.array(key),
            "ids": to_single_list(ids),
            "layout": pa.StructArray.from_arrays(list(layout.values()), list(layout)),
        }
    )


class Block:
    """A deserialized linked block. A block with no ids has no row, so all its arrays are empty."""

    def __init__(
        self,
        key: tuple[pa.Scalar],
        linked: pa.Table,
        side: str,
        num_blocks: int,
        rank: int,
    ):
        prepare_worker()
        layout = linked.select(["layout"]).flatten()

        def read_ints(name: str) -> np.ndarray:
            return from_blobs(layout[f"layout.{name}"], np.int32).astype(np.intp)

        self.number = key[0].as_py()
        self.side = side
        self.blocks = num_blocks
        self.rank = rank
        self.size = sum(layout["layout.size"].to_pylist())
        self.rows = read_ints("rows")
        self.cols = read_ints("cols")
        self.ratings = from_blobs(layout["layout.ratings"], np.float64)
        self.partner_blocks = read_ints("partner_blocks")
        self.partner_counts = read_ints("partner_counts")
        self.requested = read_ints("requested")
        self.requesters = read_ints("requesters")
        self.request_counts = read_ints("request_counts")

    def update(self, messages: pa.Table, rule: UpdateRule) -> pa.Table:
        """Apply ``rule`` and return outgoing messages. Opposite-side factors pass through."""
        step = self.receive(messages)
        fixed_factors = _filter_by_kind(
            messages, "item" if self.side == "user" else "user"
        )
        fixed_sums = self._address("fixed_sums", step.fixed_sums, [self.number], [1])
        outgoing = self.send(rule(step))
        return pa.concat_tables(
            [outgoing, fixed_sums, fixed_factors.cast(outgoing.schema)]
        )

    def receive(self, messages: pa.Table) -> HalfStep:
        """Aggregate incoming messages into the inputs for a half-step."""
        products = _decode_vectors(messages, "summed", self.rank)
        if not len(products):
            vectors = _decode_vectors(messages, "vectors", self.rank)
            products = _sparse_dense_matmul(
                self.rows, self.cols, self.ratings, vectors, self.size
            )
            for j, partial_sums in enumerate(
                _decode_vectors(messages, "products", self.rank).T
            ):
                products[:, j] += np.bincount(self.requested, partial_sums, self.size)
        factors = _decode_vectors(messages, self.side, self.rank)
        return HalfStep(factors, products, *moments(messages, self.rank))

    def condense(self, messages: pa.Table) -> pa.Table:
        """Reduce per-sender partial sums to one sum per id. If partial moments were received,
        send their sum to every block."""
        products = self.receive(messages).products
        outgoing = [self._address("summed", products, [self.number], [self.size])]
        if len(shares := _filter_by_kind(messages, "shares")):
            terms = _decode_vectors(shares, "shares", self.rank).reshape(
                len(shares), -1, self.rank
            )
            outgoing.append(self._to_everyone(terms.sum(axis=0)))
        state = [
            _filter_by_kind(messages, kind) for kind in ("user", "item", "fixed_sums")
        ]
        return pa.concat_tables(
            table.cast(outgoing[0].schema) for table in outgoing + state
        )

    def keep(self, factors: np.ndarray) -> pa.Table:
        """Build the state message that holds this block's factors."""
        return self._address(self.side, factors, [self.number], [self.size])

    def send(self, factors: np.ndarray) -> pa.Table:
        """Build the state message for ``factors`` and the messages the opposite side needs."""
        counts = self.partner_counts
        products = _sparse_dense_matmul(
            self.cols, self.rows, self.ratings, factors, counts.sum()
        )
        vectors = factors[self.requested]
        return pa.concat_tables(
            [
                self.keep(factors),
                self._address("products", products, self.partner_blocks, counts),
                self._address("vectors", vectors, self.requesters, self.request_counts),
                self._contribute(np.vstack([factors.T @ factors, factors.sum(axis=0)])),
            ]
        )

    def _contribute(self, partial_moments: np.ndarray) -> pa.Table:
        if self.blocks <= MAX_DIRECT_BLOCKS:
            return self._to_everyone(partial_moments)
        slices = np.array_split(partial_moments, min(self.blocks, len(partial_moments)))
        return self._address(
            "shares", partial_moments, range(len(slices)), list(map(len, slices))
        )

    def _to_everyone(self, rows: np.ndarray) -> pa.Table:
        copies = np.tile(rows, (self.blocks, 1))
        return self._address(
            "moments", copies, range(self.blocks), [len(rows)] * self.blocks
        )

    def _address(
        self, kind: str, matrix: np.ndarray, receivers: ArrayLike, row_counts: ArrayLike
    ) -> pa.Table:
        return pa.table(
            {
                "block": pa.array(receivers, pa.int32()),
                "sender": np.full(len(receivers), self.number, np.int32),
                "kind": pa.repeat(kind, len(receivers)),
                "values": to_blobs(matrix.ravel(), np.multiply(row_counts, self.rank)),
            }
        )


def align_factors(ids: pa.Array, table: pa.Table, rank: int) -> np.ndarray:
    """Return the factor vectors in ``table`` in the order of ``ids``, zero-filling missing ids."""
    if (pc.list_value_length(table["features"]).fill_null(0).to_numpy() != rank).any():
        raise ValueError(f"every start vector must have {rank} weights")
    indices = find_indices(table["id"], ids)
    factors = np.zeros((len(ids), rank))
    factors[indices[indices >= 0]] = to_matrix(table["features"], rank)[indices >= 0]
    return factors


def unpack(
    ids: pa.Table, messages: pa.Table, rank: int, scale_fn: ScaleFunction | None
) -> pa.Table:
    """Return one ``(side, user, item, features)`` row per id, with the opposite side's id null."""
    prepare_worker()
    users = _decode_vectors(messages, "user", rank)
    items = _decode_vectors(messages, "item", rank)
    if scale_fn:
        scale = scale_fn(
            moments(messages, rank)[1], _decode_vectors(messages, "fixed_sums", rank)[0]
        )
        users, items = users / scale, items * scale
    tables = []
    for side, matrix in (("user", users), ("item", items)):
        side_ids, label, vectors = (
            elements(ids[side]),
            pa.repeat(side, len(matrix)),
            from_matrix(matrix),
        )
        null_ids = {
            name: pa.nulls(len(side_ids), ids[name].type.value_type)
            for name in ("user", "item")
        }
        tables.append(
            pa.table({"side": label, **null_ids, side: side_ids, "features": vectors})
        )
    return pa.concat_tables(tables)


def _filter_by_kind(messages: pa.Table, kind: str) -> pa.Table:
    indices = np.flatnonzero(pc.equal(messages["kind"], kind).to_numpy())
    return messages.take(indices[np.argsort(messages["sender"].to_numpy()[indices])])


def _decode_vectors(messages: pa.Table, kind: str, rank: int) -> np.ndarray:
    return from_blobs(_filter_by_kind(messages, kind)["values"], np.float64).reshape(
        -1, rank
    )


def moments(messages: pa.Table, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sending side's Gram matrix and column sums, aggregated over all its blocks."""
    total = (
        _decode_vectors(messages, "moments", rank)
        .reshape(-1, rank + 1, rank)
        .sum(axis=0)
    )
    return total[:-1], total[-1]


def _sparse_dense_matmul(
    rows: np.ndarray,
    cols: np.ndarray,
    values: np.ndarray,
    dense: np.ndarray,
    num_rows: int,
) -> np.ndarray:
    """Multiply a sparse matrix in COO format by a dense matrix."""
    result = np.empty((dense.shape[1], num_rows))
    terms = np.empty(len(values))
    for j, weights in enumerate(dense.T.copy()):
        np.take(weights, cols, out=terms, mode="clip")
        terms *= values
        result[j] = np.bincount(rows, terms, num_rows)
    return result.T
