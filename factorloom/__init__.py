"""Non-negative matrix factorization of large sparse tables on Apache Spark."""

import sys

from pyspark import cloudpickle
from factorloom.ml import NMF, NMFModel
from factorloom.operators.factors import Factorization
from factorloom.operators.hals import train
from factorloom.operators.metrics import all_cells_error, reconstruction_error
from factorloom.operators.ratings import to_ratings, usable, validate
from factorloom.operators.recommend import most_similar, recommend
from factorloom.operators.scoring import predict

__all__ = [
    "NMF",
    "Factorization",
    "NMFModel",
    "all_cells_error",
    "most_similar",
    "predict",
    "recommend",
    "reconstruction_error",
    "to_ratings",
    "train",
    "usable",
    "validate",
]

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
