"""Memory-mapped broadcast of large arrays, with one copy per executor, not per Python worker."""

from __future__ import annotations

import mmap
from collections.abc import Sequence
from functools import cached_property

import numpy as np
from pyspark.sql import SparkSession

from factorloom.llm.arrays import offsets

# Marks the start of the array data in the pickle. Together with the 7-byte pickle header of a
# large value, the marker's length aligns the data to an 8-byte boundary.
_MARKER = b"numbers follow ->"


class MappedBroadcast:
    """A broadcast of read-only uint64 arrays, built from blobs whose sizes are already validated.

    Spark delivers a Python broadcast as a file on each executor, and each worker normally loads its
    own copy. Memory-mapping the file lets workers share it. Encrypted broadcasts fall back to
    normal loading.
    """

    def __init__(self, spark: SparkSession, blobs: Sequence[bytes]):
        self._bounds = offsets([len(blob) // 8 for blob in blobs])
        self._broadcast = spark.sparkContext.broadcast(b"".join([_MARKER, *blobs]))

    @cached_property
    def arrays(self) -> list[np.ndarray]:
        """The broadcast arrays, for use within a task."""
        broadcast = self._broadcast
        if not hasattr(broadcast, "_value"):
            # The worker caches the broadcast value across tasks, even if Spark evicts the file.
            with open(broadcast._path, "rb") as file:
                broadcast._value = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        buffer = broadcast.value
        data_offset = buffer.find(_MARKER) + len(_MARKER)
        values = np.frombuffer(buffer, np.uint64, self._bounds[-1], data_offset)
        return np.split(values, self._bounds[1:-1])
