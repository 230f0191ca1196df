"""Isolated Spark sessions for training loops, leaving the caller's configuration unchanged."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

# Adaptive query execution (AQE) would hide the partitioning of cached ratings and replan after
# every half-step, although there is nothing to optimize in a loop with fixed partitioning.
_DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}
# Limit the Arrow batch size so that rows holding whole blocks are sent to Python a few at a time.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}
# Each session has its own Python workers, so a caller's cloned session is cached and reused.
_MAX_CACHED_SESSIONS = 16

_lock = threading.Lock()
_session_cache: dict[str, tuple[SparkSession, dict[str, str]]] = {}


def get_non_adaptive_session(spark: SparkSession) -> SparkSession:
    """Return a clone of ``spark`` with its current configuration and caches, but AQE disabled."""
    target_conf = {**spark.conf.getAll, **_DISABLE_AQE_CONF, **_SMALL_BATCH_CONF}
    session_id = spark._jsparkSession.sessionUUID()
    with _lock:
        if session_id in _session_cache:
            cloned_session, current_conf = _session_cache.pop(session_id)
        else:
            cloned_session = SparkSession(
                spark.sparkContext, spark._jsparkSession.cloneSession()
            )
            current_conf = cloned_session.conf.getAll
        for name in current_conf.keys() - target_conf.keys():
            cloned_session.conf.unset(name)
        for name, value in target_conf.items() - current_conf.items():
            cloned_session.conf.set(name, value)
        _session_cache[session_id] = cloned_session, target_conf
        if len(_session_cache) > _MAX_CACHED_SESSIONS:
            del _session_cache[next(iter(_session_cache))]
    return cloned_session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind ``df`` to ``spark`` so that it is planned and run with that session's settings."""
    return _dataframe_from_plan(df._jdf.queryExecution().analyzed(), spark)


def bind_preserving_plan(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind ``df`` to ``spark``, keeping the physical plan from its original session."""
    jrdd = df._jdf.queryExecution().toRdd()
    schema = df._jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(jrdd, schema, False), spark
    )


def declare_partitioning(df: DataFrame, num_partitions: int, key: str) -> DataFrame:
    """Mark ``df`` as hash-partitioned by ``key`` without shuffling it.

    The data must already match ``df.repartition(num_partitions, key)``. Spark drops partitioning
    metadata when rows pass through Python, even if no row changes partition.

    The result has no size estimate. A checkpoint inherits its plan's estimate and a join multiplies
    those of its inputs, so in a loop the estimates would grow until planning hangs.
    """
    spark = df.sparkSession
    jrdd = df._jdf.queryExecution().toRdd()
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        jrdd, df._jdf.schema(), False
    )
    partitioned_df = DataFrame(jdf_without_stats, spark).repartition(
        num_partitions, key
    )
    logical_rdd = getattr(
        getattr(spark._jvm, "org.apache.spark.sql.execution.LogicalRDD$"), "MODULE$"
    )
    return _dataframe_from_plan(
        logical_rdd.fromDataset(jrdd, partitioned_df._jdf, False), spark
    )


def _dataframe_from_plan(plan: object, spark: SparkSession) -> DataFrame:
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, plan), spark)
