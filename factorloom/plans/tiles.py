"""A tiled layout for large sparse matrices, in which a half-step writes each vector once.

Shuffling vectors, as :mod:`factorloom.plans.blocks` does, writes one copy for each block that needs
it. The block count grows with the ratings, so the shuffle data outgrows them and fills the disks.

Here the ids of both sides are hashed into blocks and the ratings are cached as tiles, one per pair
of blocks, partitioned once by user and once by item. A half-step is a nested-loop join: each
block's task streams the opposite side's checkpoint, one vector block at a time, and accumulates the
contributions to its own ids. Ratings, sums and the block's own vectors are not shuffled.

Scanning the opposite side in every task is only worthwhile with enough ratings per vector read.
:func:`plan_tiles` checks this, and that no hot key is too large for a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from factorloom.functions.arrow import elements, from_blobs, to_single_blob
from factorloom.plans.block_tasks import (
    HalfStep,
    UpdateRule,
    ScaleFunction,
    align_factors,
)
from factorloom.plans.blocks import OPPOSITE_SIDE, Layout, InitialFactors
from factorloom.plans.concurrency import map_concurrently
from factorloom.plans.lineage import clean_shuffles, new_scratch_path
from factorloom.plans.sessions import (
    bind_preserving_plan,
    declare_partitioning,
    bind_to_session,
)
from factorloom.plans.tile_tasks import (
    Row,
    SumTerms,
    cut_all,
    cut_for_members,
    factor_rows,
    gathered,
    oriented,
    squares,
    summed,
    united,
    encode_vector_block,
)
from factorloom.settings import BLOCK_VALUES, TILED_RATINGS

# Tiling a user block holds all of its tiles in Python memory. An item block only loads one tile
# at a time, so it can hold more ratings.
_BLOCK_RATINGS = {"user": 2**21, "item": 2**24}
# Skew limit: maximum ratings for a single id, as a multiple of the block size.
_HOTTEST_ID_BLOCKS = 2
# Maximum vector reads per rating in one iteration.
_READS_PER_RATING = 16
# Expected number of sampled ratings for an id that fills a block.
_SAMPLED_PER_BLOCK = 1000
# Sentinel partner block for the row that holds a block's own vectors.
_NO_BLOCK = -1
_CELLS = "partner_block int, rows binary, cols binary, ratings binary"


def plan_tiles(
    ratings: DataFrame, entries: int, width: int, partitions: int | None
) -> dict[str, int] | None:
    """Return the block count for each side, or None if tiling does not suit these usable ratings.

    ``width`` is the number of sums per id. Each count is a multiple of ``partitions``, which
    defaults to one per core.
    """
    spark = ratings.sparkSession
    if entries < TILED_RATINGS.of(spark):
        return None
    id_counts = ratings.agg(
        *(F.approx_count_distinct(side).alias(side) for side in OPPOSITE_SIDE)
    ).first()
    partitions = partitions or spark.sparkContext.defaultParallelism
    block_counts = {}
    for side, max_ratings in _BLOCK_RATINGS.items():
        # A task holds its ids' sums, plus the same amount of memory for vectors.
        min_blocks = max(
            entries / max_ratings, 2 * id_counts[side] * width / BLOCK_VALUES.of(spark)
        )
        # Use at least two blocks: Spark would reshuffle a single partition in every half-step.
        block_counts[side] = partitions * math.ceil(max(min_blocks, 2) / partitions)
    vector_reads = sum(
        block_counts[side] * id_counts[other] for side, other in OPPOSITE_SIDE.items()
    )
    if vector_reads > _READS_PER_RATING * entries:
        return None
    for side, max_ratings in _BLOCK_RATINGS.items():
        if entries > _HOTTEST_ID_BLOCKS * max_ratings:
            sample_counts = (
                ratings.sample(_SAMPLED_PER_BLOCK / max_ratings, seed=0)
                .groupBy(side)
                .count()
            )
            if (
                sample_counts.agg(F.max("count")).first()[0]
                > _HOTTEST_ID_BLOCKS * _SAMPLED_PER_BLOCK
            ):
                return None
    return block_counts


class TiledMatrix(Layout):
    """Usable ratings, cached as tiles for each side. Close it to free the cache.

    Every row of a block carries the block's smallest id as ``anchor``. Blocks use Spark's own hash
    function, so partitioning by the anchor puts each block in its own partition.
    """

    def __init__(
        self,
        ratings: DataFrame,
        block_counts: dict[str, int],
        storage_level: StorageLevel,
    ):
        super().__init__(ratings)
        self.blocks = block_counts
        user_type, item_type, item_blocks = (
            *self.id_types.values(),
            block_counts["item"],
        )
        self._pieces = f"{self.label('user')}, users array<{user_type}>, items array<{item_type}>, {_CELLS}"
        # Each partition is one block, so the shuffle needs neither a block column nor a sort.
        partitioned = ratings.select(*OPPOSITE_SIDE, "rating").repartition(
            block_counts["user"], "user"
        )
        entries = self._entries(partitioned)
        raw_tiles = self.new_checkpoint().take_and_free(
            entries.mapInArrow(partial(cut_all, item_blocks=item_blocks), self._pieces)
        )
        users = raw_tiles.filter("users IS NOT NULL").selectExpr(
            "block", "users AS ids"
        )
        tile_items = raw_tiles.filter("size(items) > 0").selectExpr(
            "partner_block AS block", "items"
        )
        tile_items = tile_items.repartitionById(item_blocks, F.col("block"))
        items = tile_items.mapInArrow(united, f"block int, ids array<{item_type}>")
        self.members = {
            side: self.new_checkpoint().take(ids)
            for side, ids in zip(OPPOSITE_SIDE, (users, items))
        }
        for side in OPPOSITE_SIDE:
            tiles = self._oriented(side, raw_tiles)
            # Tiles are built in their user block's partition, so only item tiles need a shuffle.
            if side == "item":
                tiles = self._moved = tiles.repartition(item_blocks, "anchor")
            self.cached[side] = self.in_blocks(side, tiles).persist(storage_level)

    def close(self) -> None:
        super().close()
        clean_shuffles(self._moved)

    def ids(self, side: str) -> DataFrame:
        return bind_to_session(self.members[side], self.caller).selectExpr(
            "explode(ids) AS id"
        )

    def norms(self) -> DataFrame:
        """Return one row with the Frobenius norm before and after summing duplicate entries."""
        partial_sums = self.cached["user"].mapInArrow(
            squares, "entries double, cells double"
        )
        return partial_sums.selectExpr(
            "sqrt(sum(entries)) AS rating_norm", "sqrt(sum(cells)) AS cell_norm"
        )

    def alternate(
        self,
        users: InitialFactors,
        items: InitialFactors,
        rank: int,
        *,
        warm: bool = True,
    ) -> TiledAlternatingSolver:
        return TiledAlternatingSolver(self, users, items, rank, warm)

    def tiles_of(self, ratings: DataFrame) -> DataFrame:
        """Build user tiles from other usable ratings, dropping those with an unknown user or item."""
        entries = self._entries(ratings)
        item_blocks = self.blocks["item"]
        raw_tiles = self.new_checkpoint().take_and_free(
            self.by_block("user", self.members["user"])
            .cogroup(self.by_block("user", entries))
            .applyInArrow(
                lambda ids, table: cut_for_members(ids, table, item_blocks),
                self._pieces,
            )
        )
        return self.in_blocks("user", self._oriented("user", raw_tiles))

    def label(self, side: str) -> str:
        """Return the DDL schema of the block metadata columns for ``side``."""
        return f"block int, anchor {self.id_types[side]}, size long"

    def block_of(self, side: str, id_col: str) -> str:
        """Return a SQL expression that hashes ``id_col`` to a block of ``side``."""
        return f"pmod(hash({id_col}), {self.blocks[side]})"

    def in_blocks(self, side: str, rows: DataFrame) -> DataFrame:
        """Declare ``rows`` as already partitioned by block, so that unions are partition-wise."""
        return declare_partitioning(rows, self.blocks[side], "anchor")

    def by_block(self, side: str, rows: DataFrame) -> GroupedData:
        """Group rows by ``block``, with one block per task."""
        return rows.repartitionById(self.blocks[side], F.col("block")).groupBy(
            F.col("block")
        )

    def _entries(self, ratings: DataFrame) -> DataFrame:
        return bind_to_session(ratings, self.spark).selectExpr(
            f"{self.block_of('user', 'user')} AS block",
            f"{self.block_of('item', 'item')} AS partner_block",
            "user",
            "item",
            "double(rating) AS rating",
        )

    def _oriented(self, side: str, raw_tiles: DataFrame) -> DataFrame:
        joined = _join_partner_blocks(raw_tiles.drop("users"), self.members["item"])
        return joined.mapInArrow(
            partial(oriented, side=side), f"{self.label(side)}, {_CELLS}"
        )


class TiledAlternatingSolver:
    """The tiled counterpart of :class:`~factorloom.plans.blocks.AlternatingSolver`.

    If ``warm`` is false, the update rule receives zeros instead of the current vectors.
    """

    def __init__(
        self,
        matrix: TiledMatrix,
        users: InitialFactors,
        items: InitialFactors,
        rank: int,
        warm: bool,
    ):
        self.matrix = matrix
        self.rank = rank
        self._warm = warm
        self._products = SumTerms(rank, np.multiply)
        self._checkpoints = {side: matrix.new_checkpoint() for side in OPPOSITE_SIDE}
        self._vectors: dict[str, DataFrame] = {}
        for side, start in zip(OPPOSITE_SIDE, (users, items)):
            checkpointed = self._checkpoints[side].take_and_free(
                self._start(side, start)
            )
            self._vectors[side] = matrix.in_blocks(side, checkpointed)

    def advance(
        self, rule: UpdateRule, iterations: int, terms: SumTerms | None = None
    ) -> None:
        """Update the item vectors and then the user vectors with ``rule``, ``iterations`` times.

        If ``terms`` is given, the rule receives their sums instead of the products.
        """
        for side in ("item", "user") * iterations:
            updated = self._per_id(side, terms or self._products, rule, self._warm)
            self._vectors[side] = self.matrix.in_blocks(
                side, self._checkpoints[side].take(updated)
            )

    def release(self) -> None:
        """Delete the vector checkpoints. Factor tables created with ``lasting=True`` stay valid."""
        for checkpoint in self._checkpoints.values():
            checkpoint.release()

    def user_gram(self) -> np.ndarray:
        """Return the Gram matrix of the current user vectors."""
        return self._moments("user")[:-1]

    def inspect(
        self,
        aggregate: Callable[[str], Column],
        *metrics: Callable[[HalfStep], float],
        terms: SumTerms | None = None,
    ) -> tuple[float, ...]:
        """Evaluate each metric on every item block's next half-step and aggregate over blocks."""
        names = [f"measure_{n}" for n in range(len(metrics))]

        def evaluate_metrics(_: Row, step: HalfStep) -> pa.RecordBatch:
            return pa.record_batch([[float(metric(step))] for metric in metrics], names)

        schema = ", ".join(f"{name} double" for name in names)
        block_metrics = self._per_block(
            "item", terms or self._products, evaluate_metrics, schema, True
        )
        return tuple(block_metrics.agg(*map(aggregate, names)).first())

    def totals(self, tiles: DataFrame, terms: SumTerms) -> np.ndarray:
        """Sum ``terms`` over all entries of ``tiles``, as built by :meth:`TiledMatrix.tiles_of`."""

        def sum_block(_: Row, step: HalfStep) -> pa.RecordBatch:
            return pa.record_batch(
                {"totals": to_single_blob(step.products.sum(axis=0), np.float64)}
            )

        partial_sums = self._per_block(
            "user", terms, sum_block, "totals binary", True, tiles
        ).toArrow()
        return (
            from_blobs(partial_sums["totals"], np.float64)
            .reshape(-1, terms.width)
            .sum(axis=0)
        )

    def sums(self, side: str, terms: SumTerms) -> DataFrame:
        """Return each ``id`` of ``side`` with ``terms`` summed over its entries as ``features``."""
        block_sums = self._per_id(
            side, terms, lambda step: step.products, terms.needs_own
        )
        return self._written(
            self._table(side, block_sums, terms.width, lambda sums: sums)
        )

    def factor_tables(
        self, scale_fn: ScaleFunction | None = None, *, lasting: bool = True
    ) -> tuple[DataFrame, DataFrame]:
        """Return the current vectors as user and item factor tables, rescaled by ``scale_fn``.

        If ``lasting`` is true, the tables are written to storage. Otherwise they read from the
        vector checkpoints and are only valid until the next iteration or :meth:`release`.
        """
        scale = (
            scale_fn(*(self._moments(side)[-1] for side in OPPOSITE_SIDE))
            if scale_fn
            else 1.0
        )
        scalers = {
            "user": lambda users: users / scale,
            "item": lambda items: items * scale,
        }

        def build_table(side: str) -> DataFrame:
            rows = self._table(side, self._vectors[side], self.rank, scalers[side])
            return (
                self._written(rows)
                if lasting
                else bind_preserving_plan(rows, self.matrix.caller)
            )

        return tuple(map_concurrently(self.matrix.caller, build_table, OPPOSITE_SIDE))

    def _start(self, side: str, start: InitialFactors) -> DataFrame:
        matrix, rank = self.matrix, self.rank
        if isinstance(start, Column):
            ids = matrix.members[side].selectExpr("block", "explode(ids) AS id")
            initial_factors = ids.withColumn("features", start)
            return initial_factors.mapInArrow(
                partial(gathered, rank=rank), self._schema(side)
            )

        def initialize_block(key, members, factors):
            ids = elements(members["ids"])
            metadata = {
                "block": key[0],
                "anchor": ids[0] if len(ids) else pa.scalar(None, ids.type),
            }
            return pa.table(
                encode_vector_block(metadata, align_factors(ids, factors, rank))
            )[: len(members)]

        factors_with_block = (
            bind_to_session(start, matrix.spark)
            .selectExpr(f"try_cast(id AS {matrix.id_types[side]}) AS id", "features")
            .selectExpr(f"{matrix.block_of(side, 'id')} AS block", "id", "features")
        )
        return self._with_members(
            side, factors_with_block, initialize_block, self._schema(side)
        )

    def _per_id(
        self, side: str, terms: SumTerms, rule: UpdateRule, include_own: bool
    ) -> DataFrame:
        def apply_rule(metadata: Row, step: HalfStep) -> pa.RecordBatch:
            return encode_vector_block(metadata, rule(step))

        return self._per_block(side, terms, apply_rule, self._schema(side), include_own)

    def _per_block(
        self,
        side: str,
        terms: SumTerms,
        finalize: Callable[[Row, HalfStep], pa.RecordBatch],
        schema: str,
        include_own: bool,
        tiles: DataFrame | None = None,
    ) -> DataFrame:
        matrix = self.matrix
        rank = self.rank
        partitioning = (self.matrix.blocks[side], "anchor")
        tiles = matrix.cached[side] if tiles is None else tiles
        tiles = tiles.selectExpr("*", "binary(NULL) AS own")
        fixed_vectors = self._vectors[OPPOSITE_SIDE[side]].select(
            "block", "vectors", "moments"
        )
        if include_own:
            own_vectors = self._vectors[side].selectExpr(
                "block",
                "anchor",
                "size",
                f"{_NO_BLOCK} AS partner_block",
                "vectors AS own",
            )
            # The inputs are co-partitioned, so Spark unions them partition-wise without a shuffle.
            tiles = tiles.unionByName(own_vectors, allowMissingColumns=True)
            tiles = tiles.repartition(*partitioning)
            # The join keeps the fixed side's order, so a leading sentinel puts own vectors first.
            row = "struct(block, vectors, moments)"
            sentinel = f"struct({_NO_BLOCK} AS block, X'' AS vectors, X'' AS moments)"
            fixed_vectors = (
                fixed_vectors.coalesce(1)
                .withColumn("place", F.monotonically_increasing_id())
                .selectExpr(
                    f"inline_outer(if(place = 0, array({sentinel}, {row}), array({row})))"
                )
            )
        return _join_partner_blocks(tiles, fixed_vectors).mapInArrow(
            lambda batches: (
                finalize(*block) for block in summed(batches, rank, terms)
            ),
            schema,
        )

    def _table(
        self,
        side: str,
        blocks: DataFrame,
        width: int,
        adjust: Callable[[np.ndarray], np.ndarray],
    ) -> DataFrame:
        members = self.matrix.members[side].selectExpr("ids[0] AS anchor", "ids")
        ids, vectors = (
            self.matrix.in_blocks(side, rows)
            for rows in (members, blocks.select("anchor", "vectors"))
        )
        schema = f"id {self.matrix.id_types[side]}, features array<double>"
        return (
            ids.unionByName(vectors, allowMissingColumns=True)
            .repartition(self.matrix.blocks[side], "anchor")
            .mapInArrow(partial(factor_rows, width=width, adjust=adjust), schema)
        )

    def _written(self, rows: DataFrame) -> DataFrame:
        path = new_scratch_path(self.matrix.spark)
        rows.write.option("parquet.enable.dictionary", False).parquet(path)
        return self.matrix.caller.read.schema(rows.schema).parquet(path)

    def _with_members(
        self, side: str, rows: DataFrame, task: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        members = self.matrix.by_block(side, self.matrix.members[side])
        return members.cogroup(self.matrix.by_block(side, rows)).applyInArrow(
            task, schema
        )

    def _moments(self, side: str) -> np.ndarray:
        block_moments = from_blobs(
            self._vectors[side].select("moments").toArrow()["moments"], np.float64
        )
        return block_moments.reshape(-1, self.rank + 1, self.rank).sum(axis=0)

    def _schema(self, side: str) -> str:
        return f"{self.matrix.label(side)}, vectors binary, moments binary"


def _join_partner_blocks(tiles: DataFrame, blocks: DataFrame) -> DataFrame:
    """Nested-loop join on ``partner_block``, streaming ``blocks`` without shuffling ``tiles``."""
    streamed = blocks.withColumnRenamed("block", "partner_block").coalesce(1)
    return streamed.hint("shuffle_replicate_nl").join(tiles, "partner_block")
