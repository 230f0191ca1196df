"""Argument validation for public functions, run before any Spark job starts."""

from __future__ import annotations

from pyspark import StorageLevel

# Spark storage levels by name. PySpark always serializes, so it does not define the _SER names.
STORAGE_LEVELS = {
    **{name: level for name, level in vars(StorageLevel).items() if name.isupper()},
    "MEMORY_ONLY_SER": StorageLevel.MEMORY_ONLY,
    "MEMORY_ONLY_SER_2": StorageLevel.MEMORY_ONLY_2,
    "MEMORY_AND_DISK_SER": StorageLevel.MEMORY_AND_DISK,
    "MEMORY_AND_DISK_SER_2": StorageLevel.MEMORY_AND_DISK_2,
}


def require_at_least(minimum: float, **values: float | None) -> None:
    """Raise ValueError if any keyword argument is NaN or below ``minimum``. None is allowed."""
    for name, value in values.items():
        if value is not None and not value >= minimum:
            raise ValueError(f"{name} must be at least {minimum}, not {value}")


def resolve_storage_level(level: StorageLevel | str) -> StorageLevel:
    """Resolve and validate the storage level (instance or name) used to cache training ratings."""
    if not isinstance(level, StorageLevel):
        if level not in STORAGE_LEVELS:
            raise ValueError(
                f"the storage level {level!r} is none of {sorted(STORAGE_LEVELS)}"
            )
        level = STORAGE_LEVELS[level]
    if level == StorageLevel.NONE:
        raise ValueError(
            "training needs its ratings cached; the storage level cannot be NONE"
        )
    return level
