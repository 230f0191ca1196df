"""Parquet directories with atomic, named commits, so an interrupted job can safely be rerun.

Each write goes to a new subdirectory and is committed once an empty marker file of the same name
exists in ``_commits``. Nothing is renamed, overwritten or deleted, which also suits object stores.
A subdirectory without a marker is an incomplete write and is ignored. Each directory supports only
one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from factorloom.sources.filesystem import child, create_marker, list_names

_MARKERS = "_commits"
_NAME = r"[A-Za-z0-9_.-]+"
_SUBFOLDER = re.compile(rf"(?P<number>\d{{10}})-(?P<name>{_NAME})-[0-9a-f]{{12}}")


class Commit(NamedTuple):
    """A commit's 1-based sequence number, name and data directory."""

    number: int
    name: str
    folder: str


class CommittedFolder:
    """A directory of committed writes, rooted at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)
        self._markers: list[str] = []

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        self._markers = list_names(
            self.spark, child(self.path, _MARKERS), known=self._markers
        )
        matches = map(_SUBFOLDER.fullmatch, self._markers)
        return [
            Commit(int(m["number"]), m["name"], child(self.path, m[0]))
            for m in matches
            if m
        ]

    def latest(self) -> Commit | None:
        return max(self.commits(), default=None)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.commits())

    def has(self, name: str) -> bool:
        """Return whether a write with this name has been committed."""
        return any(commit.name == name for commit in self.commits())

    @contextmanager
    def commit(self, name: str) -> Iterator[Commit]:
        """Yield a pending commit to write to, and finalize it if the block exits without error."""
        if not re.fullmatch(_NAME, name):
            raise ValueError(
                f"a commit name holds letters, digits, '_', '.' and '-', not {name!r}"
            )
        latest = self.latest()
        commit_number = latest.number + 1 if latest else 1
        subdir = f"{commit_number:010d}-{name}-{uuid.uuid4().hex[:12]}"
        yield Commit(commit_number, name, child(self.path, subdir))
        create_marker(self.spark, child(self.path, _MARKERS, subdir))
        self._markers = sorted({*self._markers, subdir})


class AppendTable(CommittedFolder):
    """An append-only table."""

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows``, creating the table if needed. No-op if ``name`` is already committed."""
        if not self.has(name):
            with self.commit(name) as commit:
                rows.write.parquet(commit.folder)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        if not (commits := self.commits()):
            raise FileNotFoundError(f"{self.path} holds no complete write")
        return self.spark.read.parquet(*(commit.folder for commit in commits))
