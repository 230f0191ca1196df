"""A block-partitioned sparse matrix for alternating user and item factor updates.

Updating one side requires the product of the ratings and the opposite side's factors. A join would
shuffle every rating in every half-step. Instead, ids are hashed into blocks and the ratings are
partitioned once by user block and cached. A half-step is then a single cogroup of those blocks with
the opposite side's messages: one vector or partial sum per id and block, regardless of how many
ratings it covers.

Hot items are therefore pre-aggregated within each block before the shuffle. Ratings of hot users
are partitioned by item instead, so those users are pre-aggregated in the same way.

Every block also needs the opposite side's Gram matrix. With few blocks, partial Gram matrices are
exchanged all-to-all. With more, a second stage per half-step reduces them once and sends the sum
to each block, so this traffic grows only linearly with the number of blocks.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructType

from factorloom.functions.arrow import elements
from factorloom.plans.block_tasks import (
    CELL_FIELDS,
    MAX_DIRECT_BLOCKS,
    Block,
    HalfStep,
    UpdateRule,
    ScaleFunction,
    align_factors,
    link,
    moments,
    pack,
    unpack,
)
from factorloom.plans.lineage import RollingCheckpoint, new_scratch_path
from factorloom.plans.sessions import get_non_adaptive_session, bind_to_session
from factorloom.plans.skew import find_hot_keys
from factorloom.settings import BLOCK_VALUES, CHECKPOINT_INTERVAL
from factorloom.sources.filesystem import child

OPPOSITE_SIDE = {"user": "item", "item": "user"}
_MESSAGE_SCHEMA = (
    StructType()
    .add("block", IntegerType())
    .add("sender", IntegerType())
    .add("kind", StringType())
    .add("values", BinaryType())
)
_CELL_SCHEMA = ", ".join(f"{name} binary" for name in CELL_FIELDS)
_LAYOUT_SCHEMA = f"struct<size int, {_CELL_SCHEMA}, requested binary, requesters binary, request_counts binary>"
# Arrow batches of narrow rows need no byte limit, and the per-row size check triples their cost.
BATCHES_BY_ROW_COUNT = ("spark.sql.execution.arrow.maxBytesPerBatch", str(2**31 - 1))
# Below this many ratings, task startup overhead exceeds compute time.
_MIN_RATINGS_PER_BLOCK = 50_000
# During packing, a rating and its ids use about as much memory as this many values.
_VALUES_PER_RATING = 8

# Initial factors for one side: a factor table, or an expression over ``id``.
InitialFactors = DataFrame | Column


def compute_num_blocks(
    spark: SparkSession, num_entries: int, rank: int, partitions: int | None
) -> int:
    """Return the block count, a multiple of ``partitions`` (by default up to one per core)."""
    if partitions is None:
        max_partitions = max(2, math.ceil(num_entries / _MIN_RATINGS_PER_BLOCK))
        partitions = min(spark.sparkContext.defaultParallelism, max_partitions)
    num_values = num_entries * max(rank, _VALUES_PER_RATING)
    return partitions * math.ceil(num_values / BLOCK_VALUES.of(spark) / partitions)


class Layout(ABC):
    """Base class for valid ratings cached for alternating updates. Close it to free the cache."""

    def __init__(self, ratings: DataFrame):
        self.caller = ratings.sparkSession
        self.spark = get_non_adaptive_session(self.caller)
        self.id_types = {side: dict(ratings.dtypes)[side] for side in OPPOSITE_SIDE}
        self.cached: dict[str, DataFrame] = {}
        self._checkpoints: list[RollingCheckpoint] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def close(self) -> None:
        """Release the cache and all checkpoints. Factor tables with ``lasting=True`` stay valid."""
        for df in self.cached.values():
            df.unpersist()
        for checkpoint in self._checkpoints:
            checkpoint.release()

    @abstractmethod
    def ids(self, side: str) -> DataFrame:
        """Return the distinct ids of ``side`` in an ``id`` column."""

    @abstractmethod
    def alternate(
        self,
        users: InitialFactors,
        items: InitialFactors,
        rank: int,
        *,
        warm: bool = True,
    ):
        """Create an alternating solver. Only ``warm`` update rules read the previous factors."""

    def ones(self, side: str) -> DataFrame:
        """Return a rank-1 factor table with weight 1 for every id of ``side``."""
        return self.ids(side).selectExpr("id", "array(1D) AS features")

    def new_checkpoint(self) -> RollingCheckpoint:
        """Create a checkpoint that is released when the matrix is closed."""
        checkpoint = RollingCheckpoint()
        self._checkpoints.append(checkpoint)
        return checkpoint


class BlockedMatrix(Layout):
    """Valid ratings, cached in ``num_blocks`` blocks per side. Close it to free the cache."""

    def __init__(
        self,
        ratings: DataFrame,
        num_blocks: int,
        storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    ):
        super().__init__(ratings)
        self.blocks = num_blocks
        self._block = F.col("block")

        hot_keys = find_hot_keys(ratings, ["user"], num_blocks)
        regular_ratings, hot_ratings = hot_keys.split(
            bind_to_session(ratings, self.spark)
        )
        hot_entries = hot_ratings.groupBy("user", "item")
        by_user = self._pack(regular_ratings, "user")
        by_item = self._pack(hot_entries.agg(F.sum("rating").alias("rating")), "item")
        # After executor loss, blocks are rebuilt from these checkpoints with identical indices.
        packed = {
            "user": self.new_checkpoint().take(by_user),
            "item": (
                self.new_checkpoint().take(by_item)
                if hot_keys
                else _empty_like(by_item)
            ),
        }
        self.linked = {
            side: self._link(packed, side).persist(storage_level)
            for side in OPPOSITE_SIDE
        }
        self.cached |= self.linked

    def ids(self, side: str) -> DataFrame:
        return bind_to_session(self.linked[side], self.caller).selectExpr(
            "explode(ids) AS id"
        )

    def alternate(
        self,
        users: InitialFactors,
        items: InitialFactors,
        rank: int,
        *,
        warm: bool = True,
    ) -> AlternatingSolver:
        tables = (
            (
                self.ids(side).withColumn("features", init)
                if isinstance(init, Column)
                else init
            )
            for side, init in zip(OPPOSITE_SIDE, (users, items))
        )
        return AlternatingSolver(self, *tables, rank)

    def block_of(self, id_col: str) -> str:
        """Return a SQL expression that hashes ``id_col`` to its block number."""
        return f"int(pmod(xxhash64({id_col}), {self.blocks}))"

    def by_block(self, df: DataFrame) -> GroupedData:
        """Group rows by ``block``, co-partitioned with the cached blocks."""
        return df.repartitionById(self.blocks, self._block).groupBy(self._block)

    def _pack(self, ratings: DataFrame, side: str) -> DataFrame:
        other_side = OPPOSITE_SIDE[side]
        cells = ratings.selectExpr(
            f"{self.block_of(side)} AS block",
            f"{side} AS id",
            f"{self.block_of(other_side)} AS partner_block",
            f"{other_side} AS partner",
            "double(rating) AS rating",
        )
        return self.by_block(cells).applyInArrow(
            pack,
            f"block int, ids array<{self.id_types[side]}>, {_CELL_SCHEMA}, "
            f"partners array<struct<block int, ids array<{self.id_types[other_side]}>>>",
        )

    def _link(self, packed: dict[str, DataFrame], side: str) -> DataFrame:
        requesters = packed[OPPOSITE_SIDE[side]].selectExpr(
            "block AS sender", "partners"
        )
        requests = requesters.selectExpr("sender", "inline(partners)")
        linked = (
            self.by_block(packed[side].drop("partners"))
            .cogroup(self.by_block(requests))
            .applyInArrow(
                link,
                f"block int, ids array<{self.id_types[side]}>, layout {_LAYOUT_SCHEMA}",
            )
        )
        return linked.repartitionById(self.blocks, self._block).sortWithinPartitions(
            self._block
        )


class AlternatingSolver:
    """Alternately updates the factors of a blocked matrix: items first, then users.

    ``users`` and ``items`` are the initial factor tables; missing ids are initialized to zero.
    """

    def __init__(
        self, matrix: BlockedMatrix, users: DataFrame, items: DataFrame, rank: int
    ):
        self.matrix = matrix
        self.rank = rank
        self._checkpoint = matrix.new_checkpoint()
        self._layouts = {
            side: linked.drop("ids").groupBy("block")
            for side, linked in matrix.linked.items()
        }
        initial_messages = self._start("user", users).union(self._start("item", items))
        self._messages = self._delivered("item", initial_messages)

    def advance(self, rule: UpdateRule, iterations: int) -> None:
        """Update both sides' factors with ``rule`` for the given number of ``iterations``."""
        interval = CHECKPOINT_INTERVAL.of(self.matrix.spark)
        for completed in range(0, iterations, interval):
            messages = self._messages
            for side in ("item", "user") * min(interval, iterations - completed):
                messages = self._delivered(
                    OPPOSITE_SIDE[side], self._half_step(side, messages, rule)
                )
            self._messages = self._checkpoint.take(messages)

    def release(self) -> None:
        """Release the solver's checkpoint. Previously returned factor tables stay valid."""
        self._checkpoint.release()

    def user_gram(self) -> np.ndarray:
        """Return the Gram matrix of the current user factors."""
        moment_messages = self._messages.where("kind = 'moments' AND block = 0")
        return moments(moment_messages.toArrow(), self.rank)[0]

    def inspect(
        self, agg_fn: Callable[[str], Column], *metrics: Callable[[HalfStep], float]
    ) -> tuple[float, ...]:
        """Evaluate each metric on every item block's next half-step and aggregate across blocks."""
        load_block = self._opener("item")
        names = [f"measure_{n}" for n in range(len(metrics))]

        def compute_metrics(key, linked, messages):
            step = load_block(key, linked).receive(messages)
            return pa.table([[float(metric(step))] for metric in metrics], names)

        metrics_df = self._cogroup(
            "item", self._messages.where("kind != 'user'")
        ).applyInArrow(compute_metrics, ", ".join(f"{name} double" for name in names))
        return tuple(metrics_df.agg(*map(agg_fn, names)).first())

    def factor_tables(
        self, scale_fn: ScaleFunction | None = None, *, lasting: bool = True
    ) -> tuple[DataFrame, DataFrame]:
        """Write the current factors and return them as user and item factor tables.

        After at least one iteration, ``scale_fn`` can map the user and item column sums to a
        per-component scale. User factors are divided by it and item factors are multiplied by it.

        Reading the factors requires a shuffle, so they are written even if ``lasting`` is false.
        """
        matrix, rank = self.matrix, self.rank
        user_ids, item_ids = (
            matrix.linked[side].selectExpr("block", f"ids AS {side}")
            for side in OPPOSITE_SIDE
        )
        id_schema = f"user {matrix.id_types['user']}, item {matrix.id_types['item']}"
        state = self._messages.where(
            "kind IN ('user', 'item', 'moments', 'fixed_sums')"
        )
        factors = (
            matrix.by_block(user_ids.unionByName(item_ids, allowMissingColumns=True))
            .cogroup(matrix.by_block(state))
            .applyInArrow(
                lambda ids, messages: unpack(ids, messages, rank, scale_fn),
                f"side string, {id_schema}, features array<double>",
            )
        )
        path = new_scratch_path(matrix.spark)
        factors.write.partitionBy("side").option(
            "parquet.enable.dictionary", False
        ).parquet(path)
        reader = matrix.caller.read.schema(f"{id_schema}, features array<double>")
        users, items = (
            reader.parquet(child(path, f"side={side}")).selectExpr(
                f"{side} AS id", "features"
            )
            for side in OPPOSITE_SIDE
        )
        return users, items

    def _start(self, side: str, factors: DataFrame) -> DataFrame:
        matrix = self.matrix
        load_block = self._opener(side)

        def init_block(key, linked, table):
            block = load_block(key, linked)
            vectors = align_factors(elements(linked["ids"]), table, block.rank)
            return block.send(vectors) if side == "user" else block.keep(vectors)

        keyed_df = (
            bind_to_session(factors, matrix.spark)
            .selectExpr(f"try_cast(id AS {matrix.id_types[side]}) AS id", "features")
            .selectExpr(f"{matrix.block_of('id')} AS block", "id", "features")
        )
        blocks = matrix.linked[side].groupBy("block")
        return blocks.cogroup(matrix.by_block(keyed_df)).applyInArrow(
            init_block, _MESSAGE_SCHEMA
        )

    def _half_step(self, side: str, messages: DataFrame, rule: UpdateRule) -> DataFrame:
        load_block = self._opener(side)
        return self._cogroup(side, messages).applyInArrow(
            lambda key, linked, incoming: load_block(key, linked).update(
                incoming, rule
            ),
            _MESSAGE_SCHEMA,
        )

    def _delivered(self, side: str, messages: DataFrame) -> DataFrame:
        """Reduce the messages for ``side`` if there are too many blocks for a direct exchange."""
        if self.matrix.blocks <= MAX_DIRECT_BLOCKS:
            return messages
        load_block = self._opener(side)
        return self._cogroup(side, messages).applyInArrow(
            lambda key, linked, incoming: load_block(key, linked).condense(incoming),
            _MESSAGE_SCHEMA,
        )

    def _cogroup(self, side: str, messages: DataFrame) -> PandasCogroupedOps:
        return self._layouts[side].cogroup(self.matrix.by_block(messages))

    def _opener(self, side: str) -> Callable[[tuple[pa.Scalar], pa.Table], Block]:
        num_blocks, rank = self.matrix.blocks, self.rank
        return lambda key, linked: Block(key, linked, side, num_blocks, rank)


def _empty_like(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the schema of ``df``.

    Unlike ``limit(0)``, it has no lineage for every later step to reanalyse.
    """
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in df.dtypes
    )
    return df.sparkSession.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
