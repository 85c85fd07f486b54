"""Utilities for any Hadoop-compatible file system (``hdfs://``, ``s3a://``, ``file:``)."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

Paths = str | Sequence[str]


def to_path_list(paths: Paths) -> list[str]:
    """Normalize a single path or a sequence of paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that readers match it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system's scheme and host."""
    return _resolve_path(spark, path)[1].toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute ``path``, without scheme or host."""
    return _resolve_path(spark, path)[1].toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_directory(spark: SparkSession, path: str) -> None:
    """Create ``path`` and any missing parents."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``folder``, or ``[]`` if it is missing."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching the glob ``pattern``, sorted by name."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path by name matching the glob ``pattern``, or ``None`` if none match.

    Only that path is transferred from the JVM to Python.
    """
    file_system, hadoop_path = _resolve_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small metadata file into memory."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small metadata file, failing if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not exist."""
    file_system, destination = _resolve_path(spark, target)
    if file_system.exists(destination):
        raise FileExistsError(target)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(_resolve_path(spark, source)[1], destination):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a new temporary directory under ``parent`` and delete only that directory on exit."""
    temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        file_system.delete(hadoop_path, True)


def parent_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified parent directory of ``path``."""
    return _resolve_path(spark, path)[1].getParent().toString()


def move_to_trash(spark: SparkSession, path: str, parent: str) -> str:
    """Move ``path`` to a new hidden directory under ``parent`` for a retention job to delete."""
    trash_path = f"{parent.rstrip('/')}/_replaced-{uuid.uuid4().hex}"
    rename(spark, path, trash_path)
    return trash_path


def replace_path(spark: SparkSession, source: str, target: str, parent: str) -> None:
    """Move ``source`` to ``target``, backing up any existing target and restoring it on failure."""
    backup_path = (
        move_to_trash(spark, target, parent) if exists(spark, target) else None
    )
    try:
        rename(spark, source, target)
    except BaseException:
        if backup_path:
            rename(spark, backup_path, target)
        raise


@contextmanager
def staged(spark: SparkSession, target: str, replace: bool = False) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``target`` if the block succeeds.

    On file systems with atomic rename, such as HDFS, readers never see partial output. With
    ``replace``, an existing ``target`` is moved to trash just before the rename; otherwise
    ``target`` must not exist.
    """
    if not replace and exists(spark, target):
        raise FileExistsError(target)
    parent = parent_path(spark, target)
    with temporary_folder(spark, parent, "_staging") as staging_dir:
        yield f"{staging_dir}/draft"
        if replace:
            replace_path(spark, f"{staging_dir}/draft", target, parent)
        else:
            rename(spark, f"{staging_dir}/draft", target)
