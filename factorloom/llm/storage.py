"""Task-side I/O on a shared file system, for file formats that Spark does not support.

A file gets its final name only once it is complete, and that name includes a checksum of its
content. A retried or speculative task therefore never changes a file that another attempt has
recorded in the manifest, a table committed by Spark that lists the output files.
"""

from __future__ import annotations

import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from factorloom.sources import filesystem
from factorloom.sources.filesystem import child


def resolve_task_uri(spark: SparkSession, path: str) -> str:
    """Return the URI that tasks use for an existing directory, resolving defaults and mounts."""
    fs, hadoop_path = filesystem.get_filesystem_and_path(spark, path)
    uri = fs.resolvePath(hadoop_path).toUri()
    # Hadoop and PyArrow use different URI schemes for S3.
    scheme = {"s3a": "s3"}.get(uri.getScheme(), uri.getScheme())
    return f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"


def create_output_dir(spark: SparkSession, path: str, subdir: str) -> str:
    """Create ``subdir`` under ``path``, which must not exist yet, and return its URI for tasks."""
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    fs, hadoop_path = filesystem.get_filesystem_and_path(spark, child(path, subdir))
    fs.mkdirs(hadoop_path)
    return resolve_task_uri(spark, child(path, subdir))


def open_file(dir_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, dir_path = FileSystem.from_uri(dir_uri)
    return fs.open_input_file(child(dir_path, name))


class TaskFile:
    """An output file of the current task, identified within that task by ``file_index``."""

    def __init__(self, dir_uri: str, file_index: int, suffix: str):
        self._storage, self._folder = FileSystem.from_uri(dir_uri)
        self._stem = f"{TaskContext.get().partitionId():07d}-{file_index:05d}"
        self._suffix = suffix
        self._pending = child(self._folder, f".{uuid.uuid4().hex}.pending")
        self._stream = self._storage.open_output_stream(
            self._pending, None, buffer_size=2**20
        )
        self._checksum = 0
        self.size = 0

    def write(self, data: bytes) -> None:
        """Append bytes, updating the checksum and ``size``."""
        self._stream.write(data)
        self._checksum = zlib.crc32(data, self._checksum)
        self.size += len(data)

    def publish(self) -> str:
        """Close and rename the file. Returned names sort by partition id, then file index."""
        self._stream.close()
        name = f"{self._stem}-{self._checksum:08x}{self._suffix}"
        self._storage.move(self._pending, child(self._folder, name))
        return name
