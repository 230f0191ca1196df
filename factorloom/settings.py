"""Session settings that control task sizing. None of them affects job results."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting, read from the session config under ``key``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1, not {value}")
        return value


# Row count at which a key is treated as skewed and split across several tasks.
HOT_KEY_ROWS = Setting("spark.factorloom.hotKeyRows", 100_000)
# Values per block of a training matrix, counted as ratings * max(rank, 8). The tiled layout
# counts the block's sums and weights instead.
BLOCK_VALUES = Setting("spark.factorloom.blockValues", 2**24)
# Rating count at which training switches to the tiled layout, if the matrix is suitable.
TILED_RATINGS = Setting("spark.factorloom.tiledRatings", 2**20)
# Training iterations between checkpoints.
CHECKPOINT_INTERVAL = Setting("spark.factorloom.checkpointInterval", 5)
# Vectors per task on each side of a top-k search.
SHARD_VECTORS = Setting("spark.factorloom.shardVectors", 2**17)

_lock = threading.Lock()
_ref_counts: Counter[tuple[int, str]] = Counter()
_original_values: dict[tuple[int, str], str | None] = {}


@contextmanager
def overridden(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session option. The last thread to exit restores the original."""
    override_key = (id(spark), key)
    with _lock:
        if not _ref_counts[override_key]:
            _original_values[override_key] = spark.conf.get(key, None)
            spark.conf.set(key, value)
        _ref_counts[override_key] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[override_key] -= 1
            if not _ref_counts[override_key]:
                del _ref_counts[override_key]
                original_value = _original_values.pop(override_key)
                if original_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)
