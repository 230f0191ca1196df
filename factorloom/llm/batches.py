"""Utilities for passing text to NumPy-based operators as size-bounded Arrow batches."""

from __future__ import annotations

import ctypes
import math
import pickle
import sys
import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegralType, StructType

from factorloom.functions.arrow import prepare_worker
from factorloom.functions.columns import column, require_columns, total, get_column_type
from factorloom.llm.arrays import bounded_slices
from factorloom.plans.skew import shuffle_partitions

# Small enough for the arrays derived from one slice to fit in the CPU's last-level cache.
SLICE_BYTES = 2**19
# Fixed per-row overhead, so that empty texts also count towards slice and group sizes.
_ROW_BYTES = 256

Value = TypeVar("Value")
TextFields = Callable[[pa.StringArray], Mapping[str, ArrayLike]]


def get_text_column(df: DataFrame, name: str) -> Column:
    """Return the named column cast to string, with nulls replaced by empty strings."""
    require_columns(df, name)
    return F.coalesce(column(name).cast("string"), F.lit(""))


def get_id_column(df: DataFrame, name: str) -> Column:
    """Return the named integer column cast to long."""
    data_type = get_column_type(df, name)
    if not isinstance(data_type, IntegralType):
        raise TypeError(
            f"column {name!r} must hold integers, not {data_type.simpleString()}"
        )
    return column(name).cast("long")


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def share(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast a size-bounded value with its classes, so executors need not install them."""
    return spark.sparkContext.broadcast(_Pickled(value))


class _Pickled:
    """Wrapper that serialises a value with cloudpickle and unpickles as the value itself."""

    def __init__(self, value: object):
        self._data = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple[Callable[[bytes], object], tuple[bytes]]:
        return pickle.loads, (self._data,)


def release_memory() -> None:
    """Release this process's freed memory to the operating system.

    Arrow and glibc both cache freed memory, so a reused worker would otherwise retain the peak
    usage of both allocators, across every operator it has run.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.StringArray]:
    """Yield consecutive slices of at most ``max_bytes``; an oversized text gets its own slice."""
    prepare_worker()
    release_memory()
    for row_slice in bounded_slices(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, max_bytes
    ):
        yield texts[row_slice].cast(pa.string())


def with_text_fields(
    docs: DataFrame,
    text_col: str,
    fields: str,
    compute: TextFields,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``compute`` derives from each slice of texts, without a shuffle.

    Null texts are passed as empty strings. The new columns replace any with the same name.

    Args:
        fields: DDL schema string for the new columns.
    """
    schema = StructType.fromDDL(fields)
    arrow_type = to_arrow_type(schema)

    def compute_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch, slice_bytes):
                values = compute(texts)
                arrays = [
                    pa.array(values[field.name], field.type) for field in arrow_type
                ]
                yield pa.StructArray.from_arrays(arrays, fields=list(arrow_type))

    # Mark the UDF nondeterministic so Spark does not duplicate it in filters on the new columns.
    fields_udf = F.arrow_udf(compute_fields, schema).asNondeterministic()
    result_col = make_temp_column_name()
    return (
        docs.withColumn(result_col, fields_udf(get_text_column(docs, text_col)))
        .withColumns({name: F.col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def count_groups(texts: DataFrame, group_bytes: int) -> int:
    """Return the number of ``group_bytes``-sized groups needed for ``text`` (at least one)."""
    total_bytes = texts.agg(
        total(F.octet_length("text").cast("long") + _ROW_BYTES)
    ).first()[0]
    return max(1, math.ceil(total_bytes / group_bytes))


def assign_groups(texts: DataFrame, num_groups: int) -> DataFrame:
    """Add a deterministic ``group`` column by hashing each row's ``(id, text)``.

    Groups are balanced regardless of data source, row order or duplicate texts.
    """
    return texts.withColumn(
        "group", F.pmod(F.xxhash64("id", "text"), F.lit(num_groups)).cast("int")
    )


def repartition_round_robin(df: DataFrame, index_col: str, count: int) -> DataFrame:
    """Repartition round-robin on ``index_col`` (values below ``count``) to avoid hash skew."""
    max_partitions = max(
        shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartitionById(max(1, min(count, max_partitions)), index_col)
