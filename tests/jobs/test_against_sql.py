"""Compare every job that has a reference SQL query against DuckDB."""

from importlib import import_module

import pytest

from factorloom.cli import jobs
from factorloom.queries.evaluation import residual_norm
from tests.support.compare import assert_matches_sql


def get_reference_sql(job):
    return getattr(import_module(f"{job.__module__}_sql"), job.__name__.upper(), None)


exact_jobs = pytest.mark.parametrize(
    "job",
    [
        pytest.param(job, id=name)
        for name, job in jobs().items()
        if get_reference_sql(job)
    ],
)


@exact_jobs
def test_matches_sql_on_small_dataset(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), small_dir, get_reference_sql(job))


@exact_jobs
def test_matches_sql_on_edge_cases_with_large_scale_plans(
    spark, odd_dir, large_scale, job
):
    result = job(spark, odd_dir)
    assert_matches_sql(result, odd_dir, get_reference_sql(job))
    plan = result._jdf.queryExecution().executedPlan().toString()
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan


def test_residual_norm_uses_two_joins(spark, odd_dir):
    plan = (
        residual_norm(spark, odd_dir)._jdf.queryExecution().optimizedPlan().toString()
    )
    assert plan.count("Join ") == 2
