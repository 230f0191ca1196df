"""Params shared by the NMF estimator and model. Values are validated when they are set."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, Self

from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasPredictionCol, HasSeed

from factorloom.arguments import STORAGE_LEVELS, require_at_least


def _make_param(
    name: str, doc: str, type_converter: Callable[[Any], Any] = TypeConverters.toString
) -> Param:
    return Param(Params._dummy(), name, doc, type_converter)


def _make_numeric_param(name: str, doc: str, minimum: int | float) -> Param:
    to_number = (
        TypeConverters.toInt if isinstance(minimum, int) else TypeConverters.toFloat
    )

    def convert(value: Any) -> int | float:
        number = to_number(value)
        require_at_least(minimum, **{name: number})
        return number

    return _make_param(name, f"{doc} (>= {minimum})", convert)


def _make_storage_level_param(
    name: str, doc: str, disallowed: tuple[str, ...] = ()
) -> Param:
    allowed = sorted(set(STORAGE_LEVELS) - set(disallowed))

    def validate(value: Any) -> str:
        if value not in allowed:
            raise ValueError(f"{name} must be one of {allowed}, not {value!r}")
        return value

    return _make_param(name, doc, validate)


class NMFParams(HasPredictionCol, HasSeed):
    """NMF params and their getters, plus the setters that also apply to a fitted model."""

    userCol = _make_param("userCol", "column of user ids")
    itemCol = _make_param("itemCol", "column of item ids")
    ratingCol = _make_param(
        "ratingCol", "column of ratings; empty to give every row the rating 1"
    )
    rank = _make_numeric_param("rank", "number of components", 1)
    partitions = _make_numeric_param(
        "partitions", "least number of blocks that the ratings are split into", 1
    )
    maxIter = _make_numeric_param(
        "maxIter", "most iterations, each over the items and then the users", 0
    )
    maxInternIter = _make_numeric_param(
        "maxInternIter", "sweeps over the components in one update", 1
    )
    regParam = _make_numeric_param(
        "regParam", "weight of the penalty on the vectors' squared length", 0.0
    )
    tol = _make_numeric_param(
        "tol", "stop at this share of the first projected gradient; 0 never stops", 0.0
    )
    intermediateStorageLevel = _make_storage_level_param(
        "intermediateStorageLevel",
        "storage level of the ratings during training",
        ("NONE",),
    )
    finalStorageLevel = _make_storage_level_param(
        "finalStorageLevel", "storage level of the factor tables"
    )

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            userCol="user",
            itemCol="item",
            ratingCol="rating",
            rank=10,
            partitions=10,
            maxIter=10,
            maxInternIter=10,
            regParam=0.0,
            tol=0.0,
            seed=0,
            intermediateStorageLevel="MEMORY_AND_DISK",
            finalStorageLevel="MEMORY_AND_DISK",
        )

    def getUserCol(self) -> str:
        return self.getOrDefault(self.userCol)

    def getItemCol(self) -> str:
        return self.getOrDefault(self.itemCol)

    def getRatingCol(self) -> str:
        return self.getOrDefault(self.ratingCol)

    def getRank(self) -> int:
        return self.getOrDefault(self.rank)

    def getPartitions(self) -> int:
        return self.getOrDefault(self.partitions)

    def getMaxIter(self) -> int:
        return self.getOrDefault(self.maxIter)

    def getMaxInternIter(self) -> int:
        return self.getOrDefault(self.maxInternIter)

    def getRegParam(self) -> float:
        return self.getOrDefault(self.regParam)

    def getTol(self) -> float:
        return self.getOrDefault(self.tol)

    def getIntermediateStorageLevel(self) -> str:
        return self.getOrDefault(self.intermediateStorageLevel)

    def getFinalStorageLevel(self) -> str:
        return self.getOrDefault(self.finalStorageLevel)

    def setUserCol(self, value: str) -> Self:
        return self._set(userCol=value)

    def setItemCol(self, value: str) -> Self:
        return self._set(itemCol=value)

    def setPredictionCol(self, value: str) -> Self:
        return self._set(predictionCol=value)
