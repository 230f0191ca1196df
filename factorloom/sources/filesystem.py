"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def child(parent: str, *segments: str) -> str:
    """Join path ``segments`` onto ``parent``."""
    return "/".join([str(parent).rstrip("/"), *segments])


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isFile()
    )


def list_names(
    spark: SparkSession, directory: str, known: Sequence[str] = ()
) -> list[str]:
    """Return the sorted entry names of an append-only directory, or ``[]`` if it does not exist.

    Fetching each name requires JVM calls, so ``known`` is reused if the entry count is unchanged.
    """
    filesystem, hadoop_path = get_filesystem_and_path(spark, directory)
    entries = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    if len(entries) == len(known):
        return sorted(known)
    return sorted(entry.getPath().getName() for entry in entries)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories. Fails if the file exists."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    filesystem.create(hadoop_path, False).close()


def publish(spark: SparkSession, staging_dir: str, target_dir: str) -> None:
    """Rename a completed staging directory to ``target_dir``, which must not exist."""
    filesystem, destination = get_filesystem_and_path(spark, target_dir)
    if filesystem.exists(destination):
        raise FileExistsError(f"{target_dir} already exists")
    if not filesystem.rename(
        get_filesystem_and_path(spark, staging_dir)[1], destination
    ):
        raise OSError(f"could not rename {staging_dir} to {target_dir}")


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Fails if the path exists."""
    filesystem, hadoop_path = get_filesystem_and_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
