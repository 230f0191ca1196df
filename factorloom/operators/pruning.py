"""K-core filtering to remove users and items with too few cells to fit a factor vector."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.operators.hals import training_matrix
from factorloom.operators.matrix import SIDES, cells
from factorloom.plans.block_tasks import HalfStep
from factorloom.plans.lineage import materialize
from factorloom.plans.skew import lookup_join

_PASSES_PER_CHECK = 3


def filter_k_core(ratings: DataFrame, min_cells: int) -> DataFrame:
    """Return the largest subset of cells in which every user and item has at least ``min_cells``.

    Each id has a flag that is 1 until it is pruned. Multiplying the binary adjacency matrix by the
    flags counts each id's remaining cells, so a pruning pass is a rank-1 half-step. Only flags and
    counts are shuffled, regardless of the number of passes.
    """
    matrix_cells = materialize(cells(ratings))
    nnz = matrix_cells.count()
    if not nnz:
        return matrix_cells

    def prune(step: HalfStep) -> np.ndarray:
        return step.factors * (step.products >= min_cells)

    with training_matrix(
        matrix_cells.withColumn("rating", F.lit(1.0)), nnz, rank=1
    ) as adjacency:
        flags = adjacency.alternate(*(adjacency.ones(side) for side in SIDES), rank=1)
        flags.advance(prune, _PASSES_PER_CHECK)
        while flags.inspect(F.sum, lambda step: np.sum(step.factors - prune(step)))[0]:
            flags.advance(prune, _PASSES_PER_CHECK)
        flag_tables = flags.factor_tables()

    k_core = matrix_cells
    for side, flag_table in zip(SIDES, flag_tables):
        retained_ids = flag_table.filter("features[0] > 0").selectExpr(f"id AS {side}")
        k_core = lookup_join(
            k_core, retained_ids, side, "left_semi", keys_from=matrix_cells
        )
    return k_core.select("user", "item", "rating")
