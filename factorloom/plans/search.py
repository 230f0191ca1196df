"""Branch-and-bound top-k search between two tables of non-negative vectors.

Candidates are partitioned into shards of similar vectors, each small enough for one task. A query
first probes its primary (most promising) shard. Shards whose upper bound is below the k-th score
found there are pruned, and the query then probes the rest. A candidate is skipped only if a bound
proves that it cannot be in the top k. Queries for a hot shard are split across tasks as needed.

Each probe shuffles a query and its matches, and the number of probes grows with the shard count.
When there are few shards and more queries than candidates, an exact search can stream the shards
instead: queries are partitioned once, and each task reads the shards in turn with the same pruning.

The bounds loosen as the rank grows. Pairs are never shuffled, but at high ranks most are scored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.arguments import require_at_least
from factorloom.functions import vectors
from factorloom.functions.arrow import elements, find_indices, prepare_worker, to_matrix
from factorloom.plans.lineage import materialize, new_scratch_path
from factorloom.plans.search_tasks import (
    BoxTree,
    ShardSearch,
    Similarity,
    MedianPartitioner,
)
from factorloom.plans.skew import add_group_position, lookup_join
from factorloom.plans.tour_tasks import pack_query_group, pack_shard, toured
from factorloom.settings import SHARD_VECTORS
from factorloom.sources.filesystem import child

# Together these cap the sample and the tree sent to tasks, regardless of the candidate count.
_MAX_SHARD_DEPTH = 15
_SAMPLE_PER_SHARD = 32
# With fewer queries than this, shard setup dominates a task's run time.
_MIN_QUERIES_PER_TASK = 500
# Maximum number of replicas of a shard that a single task may have to write.
_MAX_REPLICAS = 16
# Maximum number of shards in a streamed search, where every task reads every shard.
_MAX_STREAMED_SHARDS = 64


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    excluded: DataFrame | None,
    rank: int,
    count: int,
    similarity: Similarity = Similarity(),
    stream_shards: bool = False,
) -> DataFrame:
    """Return the top ``count`` candidates for each query as ``(id, place, match, score)``.

    ``place`` is 1-based, and ties are broken by ascending ``match``.

    Args:
        queries, candidates: factor tables.
        excluded: ``(id, match)`` pairs to omit from the results; duplicates are allowed. If None,
            self-matches are excluded.
        stream_shards: when applicable, partition queries once and have each task read all shards.
    """
    require_at_least(1, count=count)
    require_at_least(0, tolerance=similarity.tolerance)
    queries = queries.select("id", "features")
    candidates = candidates.select("id", "features")
    index = _ShardedIndex(candidates, excluded, rank, count, similarity)
    if index.tree is None:
        return index.visit(index.route_home(queries))

    # Handle zero vectors separately: all their candidates tie, so they would probe every shard.
    is_zero = F.expr("array_max(features) = 0")
    queries, zero_ids = queries.filter(~is_zero), queries.filter(is_zero).select("id")
    add_zeros = similarity.with_zeros and not zero_ids.isEmpty()
    zero_dfs = (
        [_zero_score_matches(zero_ids, candidates, excluded, count)]
        if add_zeros
        else []
    )
    if stream_shards and (num_tasks := index.plan_tour(queries)):
        ranked_zero_dfs = (_best(matches, count) for matches in zero_dfs)
        return reduce(DataFrame.union, ranked_zero_dfs, index.tour(queries, num_tasks))
    first_pass = materialize(index.visit(index.route_home(queries)))
    cutoffs = first_pass.filter(F.col("place") == count).selectExpr(
        "id", "score AS floor", "match"
    )
    second_pass = index.visit(index.route_onward(queries.join(cutoffs, "id", "left")))
    return _best(reduce(DataFrame.union, [first_pass, second_pass, *zero_dfs]), count)


def _best(matches: DataFrame, count: int) -> DataFrame:
    by_score = Window.partitionBy("id").orderBy(F.desc("score"), "match")
    return matches.withColumn("place", F.row_number().over(by_score)).filter(
        F.col("place") <= count
    )


def _zero_score_matches(
    ids: DataFrame, candidates: DataFrame, excluded: DataFrame | None, count: int
) -> DataFrame:
    """Return zero-score matches that include each query's ``count`` smallest non-excluded ids.

    It is enough to consider the first ``count`` candidates by id, plus one more per exclusion.
    """
    if excluded is None:
        excluded = ids.selectExpr("id", "id AS match")
    exclusions = materialize(lookup_join(excluded, ids, "id", "left_semi").distinct())
    extra_positions = add_group_position(exclusions, ["id"], ["match"], "position")
    positions = ids.selectExpr(
        "id", f"explode(sequence(0L, {count - 1})) AS position"
    ).union(extra_positions.select("id", F.col("position") + count))
    candidate_ids = candidates.selectExpr("id AS match", "0 AS place")
    numbered = materialize(
        add_group_position(candidate_ids, ["place"], ["match"], "position")
    )
    allowed = lookup_join(positions, numbered, "position").join(
        exclusions, ["id", "match"], "left_anti"
    )
    query_id = F.col("id").cast(ids.schema["id"].dataType)
    return allowed.select(query_id, "place", "match", F.lit(0.0).alias("score"))


class _ShardedIndex:
    """A sharded index of candidates. A *probe* is a row ``(id, features, shard, floor)``."""

    def __init__(
        self,
        candidates: DataFrame,
        excluded: DataFrame | None,
        rank: int,
        count: int,
        similarity: Similarity,
    ):
        self.spark = candidates.sparkSession
        self.rank = rank
        self.count = count
        self.similarity = similarity
        self.shard_vectors = SHARD_VECTORS.of(self.spark)
        self.tree: BoxTree | None = None
        self.size = num_candidates = candidates.count()
        if num_candidates > self.shard_vectors:
            self.shards = materialize(self._cut(candidates, num_candidates))
            self.tree = self._bound_shards()
        else:
            self.shards = candidates.withColumn("shard", F.lit(0))
        self._pairs = excluded

    @cached_property
    def excluded(self) -> DataFrame | None:
        """The ``excluded`` matches, grouped by ``id`` and ``shard``."""
        return None if self._pairs is None else self._list_by_shard(self._pairs)

    def plan_tour(self, queries: DataFrame) -> int | None:
        """Return the task count for :meth:`tour`, or None if shard streaming does not apply."""
        if self._pairs is None or self.similarity.tolerance:
            return None
        id_types = [
            ("id", dict(queries.dtypes)["id"]),
            ("match", dict(self.shards.dtypes)["id"]),
        ]
        if self.tree.leaves > _MAX_STREAMED_SHARDS or self._pairs.dtypes != id_types:
            return None
        size = queries.count()
        cores = self.spark.sparkContext.defaultParallelism
        return (
            cores * math.ceil(size / self.shard_vectors / cores)
            if size > self.size
            else None
        )

    def tour(self, queries: DataFrame, num_tasks: int) -> DataFrame:
        """Return each query's top matches by streaming all shards through its task."""
        rank, (id_type, match_type) = self.rank, dict(self._pairs.dtypes).values()
        group_fields = {
            "ids": f"array<{id_type}>",
            "points": "binary",
            "barred_for": "binary",
            "barred": f"array<{match_type}>",
        }
        grouped_queries, grouped_exclusions = (
            df.withColumn("task", F.expr(f"int(pmod(xxhash64(id), {num_tasks}))"))
            .repartitionById(num_tasks, "task")
            .groupBy("task")
            for df in (queries, self._pairs.dropna().distinct())
        )
        packed_queries = grouped_queries.cogroup(grouped_exclusions).applyInArrow(
            lambda task_queries, excluded: pack_query_group(
                task_queries, excluded, rank
            ),
            ", ".join(["task int", *map(" ".join, group_fields.items())]),
        )
        shards = self._packed_shards().withColumn(
            "turn", F.monotonically_increasing_id()
        )
        first_row_exprs = (
            f"if(turn = 0, {name}, NULL) AS {name}" for name in group_fields
        )
        return (
            shards.hint("shuffle_replicate_nl")
            .crossJoin(packed_queries)
            .selectExpr("task", "matches", "vectors", *first_row_exprs)
            .mapInArrow(
                partial(
                    toured, rank=rank, count=self.count, similarity=self.similarity
                ),
                f"id {id_type}, place int, match {match_type}, score double",
            )
        )

    def route_home(self, queries: DataFrame) -> DataFrame:
        """Create one probe per query, targeting its primary shard."""
        tree, rank = self.tree, self.rank
        probes = queries.withColumns({"shard": F.lit(0), "floor": F.lit(-math.inf)})
        if tree is None:
            return probes

        def select_shard(features: pa.Array) -> pa.Array:
            return pa.array(tree.most_promising(to_matrix(features, rank)), pa.int32())

        return materialize(
            probes.withColumn("shard", F.arrow_udf(select_shard, "int")("features"))
        )

    def route_onward(self, queries: DataFrame) -> DataFrame:
        """Create probes for non-primary shards that could outrank ``match`` at score ``floor``."""
        tree = self.tree
        rank = self.rank
        similarity = self.similarity

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            prepare_worker()
            for batch in batches:
                query_vectors = to_matrix(batch["features"], rank)
                floor = batch["floor"].fill_null(-math.inf).to_numpy()
                # Without a score threshold there is no tie to break, so any placeholder id works.
                floor_id = _ids(batch["match"].fill_null(tree.first[1]))
                primary_shard = tree.most_promising(query_vectors)
                for shard, rows in tree.contenders(
                    query_vectors, floor, floor_id, similarity
                ):
                    rows = rows[primary_shard[rows] != shard]
                    probes = batch.select(["id", "features"]).take(rows)
                    probes = probes.append_column(
                        "shard", np.full(len(rows), shard, np.int32)
                    )
                    yield probes.append_column("floor", floor[rows])

        schema = queries.selectExpr("id", "features", "0 AS shard", "floor").schema
        return materialize(queries.mapInArrow(route, schema))

    def visit(self, probes: DataFrame) -> DataFrame:
        """Return the top matches for each probe within its shard."""
        rank = self.rank
        count = self.count
        similarity = self.similarity
        plan, num_tasks = self._plan_tasks(probes)
        if self.excluded is None:
            probes = probes.withColumn("excluded", F.array("id"))
        else:
            probes = probes.join(self.excluded, ["id", "shard"], "left")
        query_df = (
            probes.join(plan, "shard")
            .withColumn("task", F.expr("first_task + int(pmod(xxhash64(id), tasks))"))
            .select("task", "id", "features", "floor", "excluded")
        )
        cores = self.spark.sparkContext.defaultParallelism
        shards = (
            self.shards.repartition(cores, "id")
            if num_tasks > _MAX_REPLICAS
            else self.shards
        )
        replica_df = shards.join(plan, "shard").selectExpr(
            "explode(sequence(first_task, first_task + tasks - 1)) AS task",
            "id AS match",
            "features AS vector",
        )
        id_type = dict(query_df.dtypes)["id"]
        match_type = dict(replica_df.dtypes)["match"]
        left, right = (
            df.repartitionById(num_tasks, "task").groupBy("task")
            for df in (query_df, replica_df)
        )
        return left.cogroup(right).applyInArrow(
            lambda queries, shard: _search_shard(
                queries, shard, rank, count, similarity
            ),
            f"id {id_type}, place int, match {match_type}, score double",
        )

    def _packed_shards(self) -> DataFrame:
        """Return one row per shard in a single partition, largest norms first to prune the most."""
        rank = self.rank
        path = new_scratch_path(self.spark)
        schema = f"matches array<{dict(self.shards.dtypes)['id']}>, vectors binary"
        packed = (
            self.shards.repartitionById(self.tree.leaves, "shard")
            .groupBy("shard")
            .applyInArrow(lambda shard: pack_shard(shard, rank), f"shard int, {schema}")
        )
        packed.write.partitionBy("shard").parquet(path)
        shard_order = np.argsort(-self.tree.radius[self.tree.leaves :])
        reader = self.spark.read.schema(schema)
        shards = (
            reader.parquet(child(path, f"shard={shard}")) for shard in shard_order
        )
        return reduce(DataFrame.union, shards).coalesce(1)

    def _plan_tasks(self, probes: DataFrame) -> tuple[DataFrame, int]:
        """Return each probed shard's task range, sized by probe count, and the total task count."""
        load = probes.groupBy("shard").count().toArrow()
        probe_counts = load["count"].to_numpy()
        probes_per_core = (
            probe_counts.sum() / self.spark.sparkContext.defaultParallelism
        )
        per_task = min(
            self.shard_vectors, max(_MIN_QUERIES_PER_TASK, math.ceil(probes_per_core))
        )
        task_counts = np.ceil(probe_counts / per_task).astype(np.int32)
        first_task = np.cumsum(task_counts, dtype=np.int32) - task_counts
        plan = pa.table(
            {"shard": load["shard"], "first_task": first_task, "tasks": task_counts}
        )
        # Safe to broadcast: the plan has one row per shard, and the shard count is capped.
        return F.broadcast(self.spark.createDataFrame(plan)), max(
            1, int(task_counts.sum())
        )

    def _cut(self, candidates: DataFrame, num_candidates: int) -> DataFrame:
        """Add a ``shard`` column. Split points are sampled candidates, so no shard is empty."""
        rank = self.rank
        depth = min(
            ((num_candidates - 1) // self.shard_vectors).bit_length(), _MAX_SHARD_DEPTH
        )
        fraction = min(1.0, _SAMPLE_PER_SHARD * max(2**depth, 64) / num_candidates)
        sample = candidates.sample(fraction, seed=0).toArrow().sort_by("id")
        depth = min(depth, len(sample).bit_length() - 1)
        partitioner = MedianPartitioner(
            to_matrix(sample["features"], rank), _ids(sample["id"]), depth
        )

        def assign_shard(ids: pa.Array, features: pa.Array) -> pa.Array:
            return pa.array(
                partitioner.assign(to_matrix(features, rank), _ids(ids)), pa.int32()
            )

        return candidates.withColumn(
            "shard", F.arrow_udf(assign_shard, "int")("id", "features")
        )

    def _list_by_shard(self, excluded: DataFrame) -> DataFrame:
        """Collect distinct excluded ids per query and shard. The shard size bounds each array."""
        exclusions = (
            lookup_join(
                excluded,
                self.shards.selectExpr("id AS match", "shard", "id AS own"),
                "match",
            )
            .groupBy("id", "shard")
            .agg(F.collect_set("own").alias("excluded"))
        )
        return exclusions if self.tree is None else materialize(exclusions)

    def _bound_shards(self) -> BoxTree:
        components = range(self.rank)
        boxes = self.shards.groupBy("shard").agg(
            vectors.vector(f"min(features[{j}])" for j in components).alias("low"),
            vectors.vector(f"max(features[{j}])" for j in components).alias("high"),
            F.sqrt(F.max(vectors.dot("features", "features", self.rank))).alias(
                "radius"
            ),
            F.min("id").alias("first"),
        )
        boxes = boxes.toArrow().sort_by("shard")
        low, high = (to_matrix(boxes[corner], self.rank) for corner in ("low", "high"))
        return BoxTree(low, high, boxes["radius"].to_numpy(), _ids(boxes["first"]))


def _search_shard(
    queries: pa.Table, shard: pa.Table, rank: int, count: int, similarity: Similarity
) -> pa.Table:
    prepare_worker()
    shard = shard.sort_by("match")
    candidate_ids = shard["match"].combine_chunks()
    exclusion_counts = pc.list_value_length(queries["excluded"]).fill_null(0).to_numpy()
    excluded_idx = find_indices(elements(queries["excluded"]), candidate_ids)
    query_idx = np.repeat(np.arange(len(queries)), exclusion_counts)
    result = ShardSearch(
        to_matrix(queries["features"], rank),
        to_matrix(shard["vector"], rank),
        (query_idx[excluded_idx >= 0], excluded_idx[excluded_idx >= 0]),
        queries["floor"].to_numpy(),
        count,
        similarity,
    )
    row, col = np.nonzero(result.scores > -np.inf)
    return pa.table(
        {
            "id": queries["id"].take(row),
            "place": (col + 1).astype(np.int32),
            "match": candidate_ids.take(result.matches[row, col]),
            "score": result.scores[row, col],
        }
    )


def _ids(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)
