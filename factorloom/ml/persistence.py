"""Saving and loading of the estimator and its model.

Each save writes a numbered version, and loading reads the latest committed one. Overwriting adds
a version without deleting anything, so a failed save cannot corrupt the previous model, and a
model can be saved to the same path it is being read from.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from typing import Generic, TypeVar

from pyspark.ml.param import Params
from pyspark.ml.util import DefaultParamsReader, MLReader, MLWriter
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from factorloom.operators.factors import Factorization
from factorloom.sources import filesystem
from factorloom.sources.committed import CommittedFolder
from factorloom.sources.models import write_factors

Stage = TypeVar("Stage", bound=Params)


class VersionWriter(MLWriter):
    """Writes the parameters of ``stage`` and, for a model, its factor tables."""

    def __init__(self, stage: Params, factors: Factorization | None = None):
        super().__init__()
        self._stage, self._factors = stage, factors

    def save(self, path: str) -> None:
        if not self.shouldOverwrite and filesystem.exists(self.sparkSession, path):
            raise FileExistsError(
                f"{path} already exists; use write().overwrite().save(path)"
            )
        self.saveImpl(str(path))

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        with CommittedFolder(spark, path).commit("version") as version:
            self._write_metadata(version.folder)
            if self._factors is not None:
                write_factors(self._factors, version.folder)
            # Pipeline loading reads the stage's class from the top-level metadata.
            if not filesystem.exists(spark, filesystem.child(path, "metadata")):
                self._write_metadata(path)

    def _write_metadata(self, path: str) -> None:
        """Write the parameters in ``pyspark.ml`` format without starting Python workers."""
        stage, spark = self._stage, self.sparkSession
        params = stage.extractParamMap()
        metadata = {
            "class": _class_name(type(stage)),
            "timestamp": time.time_ns() // 1_000_000,
            "sparkVersion": spark.version,
            "uid": stage.uid,
            "paramMap": {
                p.name: value for p, value in params.items() if stage.isSet(p)
            },
            "defaultParamMap": {
                p.name: value for p, value in params.items() if not stage.isSet(p)
            },
        }
        metadata_df = spark.range(1, numPartitions=1).select(
            F.lit(json.dumps(metadata))
        )
        metadata_df.write.text(filesystem.child(path, "metadata"))


class VersionReader(MLReader[Stage], Generic[Stage]):
    """Builds a stage from the latest version using ``factory`` and restores its parameters."""

    def __init__(
        self, stage_class: type[Stage], factory: Callable[[SparkSession, str], Stage]
    ):
        super().__init__()
        self._class_name = _class_name(stage_class)
        self._build = factory

    def load(self, path: str) -> Stage:
        spark = self.sparkSession
        version = CommittedFolder(spark, path).latest()
        if version is None:
            raise FileNotFoundError(f"{path} holds no complete save")
        metadata = DefaultParamsReader.loadMetadata(version.folder, spark)
        if metadata["class"] != self._class_name:
            raise TypeError(
                f"{path} holds a {metadata['class']}, not a {self._class_name}"
            )
        stage = self._build(spark, version.folder)._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


def _class_name(stage_class: type) -> str:
    return f"{stage_class.__module__}.{stage_class.__name__}"
