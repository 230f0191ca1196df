"""Verify near-duplicate candidates within tiles, which are sets of texts that fit in one task.

Candidate pairs are materialised only inside a task, for one text at a time. The task emits at most
one edge per text, because only connectivity is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factorloom.functions.arrow import elements
from factorloom.llm.arrays import run_indices
from factorloom.llm.batches import iter_text_slices
from factorloom.llm.components import EDGE_SCHEMA
from factorloom.llm.minhash import SignatureLayout, build_shingle_sets
from factorloom.llm.words import dictionary_encode_hashes

_EDGES_PER_BATCH = 2**16


@dataclass(frozen=True)
class LinkRule:
    """Criteria for linking two texts: MinHash signature distance and exact Jaccard similarity."""

    shingle_words: int
    similarity: Fraction
    signatures: SignatureLayout


def link_tiles(seated: DataFrame, rule: LinkRule) -> DataFrame:
    """Return ``(node, smaller)`` edges that span the connected components within each tile.

    Args:
        seated: tile assignments as ``(tile, side, node, signature, text)`` rows. Texts on side 0
            are compared with those on side 1, or with each other if side 1 is empty. Texts with
            the same node are already connected and are not compared.
    """

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges: set[tuple[int, int]] = set()
        for _, tile_rows in groupby(_members(batches, rule), key=lambda row: row[0]):
            _, sides, nodes, symbols, shingle_sets = zip(*tile_rows)
            roots = _find_tile_components(
                sides.count(0), np.array(nodes), np.array(symbols), shingle_sets, rule
            )
            edges.update(
                (node, root)
                for node, root in zip(nodes, roots.tolist())
                if node != root
            )
            if len(edges) >= _EDGES_PER_BATCH:
                yield _to_record_batch(edges)
                edges.clear()
        if edges:
            yield _to_record_batch(edges)

    return (
        seated.select("tile", "side", "node", "signature", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(link_partition, EDGE_SCHEMA)
    )


def _members(batches: Iterable[pa.RecordBatch], rule: LinkRule) -> Iterator[tuple]:
    """Yield ``(tile, side, node, symbols, shingles)`` for each row."""
    for batch in batches:
        chunks = (
            elements(batch["signature"]).to_numpy().reshape(-1, rule.signatures.chunks)
        )
        symbols = rule.signatures.symbols(chunks)
        slices = (
            build_shingle_sets(texts, rule.shingle_words)
            for texts in iter_text_slices(batch["text"])
        )
        key_columns = (
            batch[name].to_numpy().tolist() for name in ("tile", "side", "node")
        )
        yield from zip(
            *key_columns, symbols, (shingles for sets in slices for shingles in sets)
        )


def _find_tile_components(
    n_left: int,
    nodes: np.ndarray,
    symbols: np.ndarray,
    shingle_sets: tuple,
    rule: LinkRule,
) -> np.ndarray:
    """Return, for each text in a tile, the smallest node id in its connected component."""
    roots = nodes
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    bitsets = None
    for i in range(min(n_left, len(nodes) - 1)):
        start = n_left if n_left < len(nodes) else i + 1
        candidates = start + np.flatnonzero(roots[start:] != roots[i])
        distances = (symbols[candidates] != symbols[i]).sum(axis=1)
        candidates = candidates[distances <= rule.signatures.max_distance]
        if not len(candidates):
            continue
        if bitsets is None:
            bitsets = _shared_shingle_bits(shingle_sets, sizes)
        intersection = np.bitwise_count(bitsets[candidates] & bitsets[i]).sum(
            axis=1, dtype=np.int64
        )
        union = sizes[candidates] + sizes[i] - intersection
        is_similar = (
            intersection * rule.similarity.denominator
            >= union * rule.similarity.numerator
        )
        if is_similar.any():
            roots_to_merge = np.append(roots[candidates[is_similar]], roots[i])
            roots = np.where(
                np.isin(roots, roots_to_merge), roots_to_merge.min(), roots
            )
    return roots


def _shared_shingle_bits(shingle_sets: tuple, sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset over the shingles that occur in at least two sets."""
    _, shingle_ids = dictionary_encode_hashes(np.concatenate(shingle_sets))
    is_shared = np.bincount(shingle_ids) > 1
    shared_idx = np.flatnonzero(is_shared[shingle_ids])
    bit_idx = (np.cumsum(is_shared) - 1)[shingle_ids[shared_idx]]
    width = np.count_nonzero(is_shared) // 64 + 1
    bitsets = np.zeros(len(shingle_sets) * width, np.uint64)
    # Shingles are unique within a set, so addition is equivalent to bitwise OR.
    np.add.at(
        bitsets,
        run_indices(sizes)[shared_idx] * width + (bit_idx >> 6),
        1 << (bit_idx & 63).view(np.uint64),
    )
    return bitsets.reshape(-1, width)


def _to_record_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(ids, pa.int64()) for ids in zip(*edges)], ["node", "smaller"]
    )
