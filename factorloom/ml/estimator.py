"""The ``NMF`` estimator and its fitted ``NMFModel``."""

from __future__ import annotations

from typing import Any, Self

from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from factorloom.arguments import STORAGE_LEVELS
from factorloom.functions.ids import checked_id
from factorloom.ml.params import NMFParams
from factorloom.ml.persistence import VersionReader, VersionWriter
from factorloom.operators.factors import Factorization
from factorloom.operators.hals import train
from factorloom.operators.ratings import to_ratings
from factorloom.operators.scoring import predict
from factorloom.sources.models import read_factors


class NMF(Estimator["NMFModel"], NMFParams, MLWritable, MLReadable["NMF"]):
    """Non-negative matrix factorization of ``(user, item, rating)`` rows using HALS.

    Ratings for duplicate user-item pairs are summed, and missing pairs are treated as zero. Integer
    and string ids are used as is; ids of a fractional type must hold 32-bit integer values. Fitting
    fails on an invalid id or a null or non-finite rating. See ``explainParams()`` for the keyword
    arguments.

    Example::

        model = NMF(rank=20, userCol="customer", itemCol="part", ratingCol="quantity").fit(sales)
        model.transform(pairs)
    """

    def __init__(self, **params: Any):
        super().__init__()
        self.setParams(**params)

    def setParams(self, **params: Any) -> Self:
        return self._set(**params)

    def setRatingCol(self, value: str) -> Self:
        return self._set(ratingCol=value)

    def setRank(self, value: int) -> Self:
        return self._set(rank=value)

    def setPartitions(self, value: int) -> Self:
        return self._set(partitions=value)

    def setMaxIter(self, value: int) -> Self:
        return self._set(maxIter=value)

    def setMaxInternIter(self, value: int) -> Self:
        return self._set(maxInternIter=value)

    def setRegParam(self, value: float) -> Self:
        return self._set(regParam=value)

    def setTol(self, value: float) -> Self:
        return self._set(tol=value)

    def setSeed(self, value: int) -> Self:
        return self._set(seed=value)

    def setIntermediateStorageLevel(self, value: str) -> Self:
        return self._set(intermediateStorageLevel=value)

    def setFinalStorageLevel(self, value: str) -> Self:
        return self._set(finalStorageLevel=value)

    def write(self) -> VersionWriter:
        return VersionWriter(self)

    @classmethod
    def read(cls) -> VersionReader[NMF]:
        return VersionReader(cls, lambda spark, path: cls())

    def _fit(self, dataset: DataFrame) -> NMFModel:
        id_columns = {"user": self.getUserCol(), "item": self.getItemCol()}
        ratings = to_ratings(dataset, *id_columns.values(), self.getRatingCol())
        for id_col, input_col in id_columns.items():
            if isinstance(ratings.schema[id_col].dataType, FractionalType):
                ratings = ratings.withColumn(
                    id_col, checked_id(F.col(id_col), input_col)
                )
        factors = train(
            ratings,
            self.getRank(),
            self.getMaxIter(),
            self.getMaxInternIter(),
            seed=self.getSeed(),
            ridge=self.getRegParam(),
            tol=self.getTol(),
            partitions=self.getPartitions(),
            storage_level=STORAGE_LEVELS[self.getIntermediateStorageLevel()],
            strict=True,
        ).model
        final_level = STORAGE_LEVELS[self.getFinalStorageLevel()]
        if final_level != StorageLevel.NONE:
            factors.users.persist(final_level)
            factors.items.persist(final_level)
        return self._copyValues(NMFModel(factors)._resetUid(self.uid))


class NMFModel(Model, NMFParams, MLWritable, MLReadable["NMFModel"]):
    """Model fitted by :class:`NMF`, holding the user and item factors and training parameters.

    ``transform`` adds a prediction column, which is null if the user or item has no factor vector.
    ``factors`` is the underlying ``Factorization`` accepted by the library's operators.
    """

    def __init__(self, factors: Factorization, **params: Any):
        super().__init__()
        self.factors = factors
        self._setDefault(rank=factors.rank)._set(**params)
        if self.getRank() != factors.rank:
            raise ValueError(
                f"rank is {self.getRank()} but the factors have rank {factors.rank}"
            )

    @property
    def userFactors(self) -> DataFrame:
        """User factors as a DataFrame of ``(id, features)``."""
        return self.factors.users

    @property
    def itemFactors(self) -> DataFrame:
        """Item factors as a DataFrame of ``(id, features)``."""
        return self.factors.items

    def write(self) -> VersionWriter:
        return VersionWriter(self, self.factors)

    @classmethod
    def read(cls) -> VersionReader[NMFModel]:
        return VersionReader(cls, lambda spark, path: cls(read_factors(spark, path)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict(
            dataset,
            self.factors,
            self.getUserCol(),
            self.getItemCol(),
            self.getPredictionCol(),
        )
