"""Persistence and versioning for model factor tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.operators.factors import Factorization
from factorloom.operators.matrix import SIDES
from factorloom.plans.concurrency import map_concurrently
from factorloom.plans.lineage import write_table
from factorloom.sources.committed import Commit, CommittedFolder
from factorloom.sources.filesystem import child


def write_factors(model: Factorization, model_dir: str) -> Factorization:
    """Write both factor tables to ``model_dir`` and return the model read back from storage."""

    def write_side(side: str) -> DataFrame:
        factors = model.side(side).withMetadata("features", {"rank": model.rank})
        return write_table(factors, child(model_dir, f"{side}Factors"))

    return Factorization(
        *map_concurrently(model.users.sparkSession, write_side, SIDES), model.rank
    )


def read_factors(spark: SparkSession, model_dir: str) -> Factorization:
    """Read a model written to ``model_dir`` by :func:`write_factors`."""
    users, items = (
        spark.read.parquet(child(model_dir, f"{side}Factors")) for side in SIDES
    )
    return Factorization(users, items, users.schema["features"].metadata["rank"])


class ModelStore(CommittedFolder):
    """A store of named model versions. A version's two factor tables are committed atomically."""

    def publish(self, name: str, model: Factorization) -> Factorization:
        """Commit ``model`` as the latest version and return it read back from storage."""
        with self.commit(name) as commit:
            return write_factors(model, commit.folder)

    def load(self, version: Commit | None = None) -> Factorization:
        """Load a model version from :meth:`commits`, defaulting to the latest."""
        version = version or self.latest()
        if version is None:
            raise FileNotFoundError(f"{self.path} holds no complete model")
        return read_factors(self.spark, version.folder)
