"""NMF as a ``pyspark.ml`` estimator, for use in pipelines and hyperparameter tuning."""

from factorloom.ml.estimator import NMF, NMFModel

__all__ = ["NMF", "NMFModel"]
