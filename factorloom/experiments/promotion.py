"""Model promotion: replace the current model only if a candidate has better holdout results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.experiments.validation import confirmed_recommendations
from factorloom.operators.factors import Factorization
from factorloom.operators.matrix import distinct_ids
from factorloom.plans.concurrency import map_concurrently
from factorloom.sources.committed import Commit, CommittedFolder
from factorloom.sources.filesystem import child
from factorloom.sources.models import ModelStore, write_factors


class ModelRegistry:
    """Registry of named model versions under ``path``, exactly one of which is current.

    Promotion commits a single marker with the version name, so both factor tables switch
    atomically and an interrupted job leaves the previous version current.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.versions = ModelStore(spark, child(path, "versions"))
        self._choices = CommittedFolder(spark, child(path, "current"))

    def add(
        self, name: str, model: Factorization, metrics: DataFrame | None = None
    ) -> None:
        """Register a version with optional evaluation metrics. The first one becomes current."""
        if not self.versions.has(name):
            with self.versions.commit(name) as version:
                write_factors(model, version.folder)
                if metrics is not None:
                    metrics.write.parquet(child(version.folder, "figures"))
        if self.current() is None:
            self.make_current(name)

    def make_current(self, name: str) -> None:
        """Promote a registered version to current."""
        with self._choices.commit(self._version(name).name):
            pass

    def current(self) -> str | None:
        """Return the name of the current version, or None if there is none."""
        latest_commit = self._choices.latest()
        return latest_commit.name if latest_commit else None

    def load(self, name: str | None = None) -> Factorization:
        """Load a model version, defaulting to the current one."""
        return self.versions.load(self._version(name or self.current()))

    def figures(self, name: str) -> DataFrame:
        """Read the evaluation metrics saved with a version."""
        return self.versions.spark.read.parquet(
            child(self._version(name).folder, "figures")
        )

    def _version(self, name: str | None) -> Commit:
        for version in self.versions.commits():
            if version.name == name:
                return version
        raise KeyError(f"{self.versions.path} has no version named {name!r}")


def promote_if_better(
    registry: ModelRegistry,
    name: str,
    candidate: Factorization,
    training: DataFrame,
    holdout: DataFrame,
    count: int = 10,
) -> DataFrame:
    """Register ``candidate`` as ``name`` and promote it if it has more hits than the current model.

    Returns the saved :func:`compute_holdout_metrics` of both models with an ``is_current`` flag.
    Retrying with the same name completes an interrupted call without recomputing saved metrics.
    """
    if not registry.versions.has(name):
        models = {registry.current(): registry.load(), name: candidate}
        registry.add(
            name, candidate, compute_holdout_metrics(models, training, holdout, count)
        )
    metrics = registry.figures(name)
    hits = dict(metrics.select("model", "hits").collect())
    if registry.current() in hits and hits[name] > hits[registry.current()]:
        registry.make_current(name)
    return metrics.withColumn("is_current", F.col("model") == registry.current())


def compute_holdout_metrics(
    models: Mapping[str, Factorization],
    training: DataFrame,
    holdout: DataFrame,
    count: int,
) -> DataFrame:
    """Evaluate recommendations on the holdout set, returning one row per ``model``.

    ``users`` counts holdout users, ``served_users`` counts those recommended at least one unseen
    item with a positive score, and ``hits`` counts recommended pairs rated in the holdout set.
    """
    spark = holdout.sparkSession
    num_users = distinct_ids(holdout, "user").count()

    def evaluate_model(name: str) -> tuple[str, int, int, int]:
        recs = confirmed_recommendations(
            models[name], training, holdout, count, with_zero_scores=False
        )
        return (
            name,
            num_users,
            *recs.selectExpr("count_if(place = 1)", "count_if(hit)").first(),
        )

    rows = map_concurrently(spark, evaluate_model, models)
    schema = "model string, users long, served_users long, hits long"
    return spark.createDataFrame(rows, schema).coalesce(1)
