"""Helpers for small files and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Without this option, a stream skips files that are a week older than the newest one it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# Cap the micro-batch size so that a failure while processing a backlog repeats only one batch.
BATCH_SIZE_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(64 << 30)}

RETIRED_FOLDER = "_retired"

_GLOB_CHARACTERS = frozenset("\\*?[]{},")


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if the path resolves to a non-`file` scheme."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def escape_glob(path: str) -> str:
    """Escape glob characters so that the path is matched literally."""
    return "".join(f"\\{char}" if char in _GLOB_CHARACTERS else char for char in path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List paths under a directory that match a glob pattern; empty if the directory is missing."""
    file_system, glob = resolve_hadoop_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    return [
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    ]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a hidden staging file and rename it, so that readers never see a partial write."""
    file_system, target = resolve_hadoop_path(spark, path)
    _, staging_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(staging_path, target):
        raise OSError(f"could not create {path}")


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory that replaces `path` if the block succeeds.

    Existing data is moved to a sibling `_retired` directory so a bad refresh can be rolled back.
    """
    file_system, target = resolve_hadoop_path(spark, path)
    parent = file_system.makeQualified(target).getParent().toString()
    token = uuid.uuid4().hex
    _, staging_path = resolve_hadoop_path(spark, f"{parent}/_draft-{token}")
    backup_name = f"{target.getName()}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{token[:8]}"
    _, backup_path = resolve_hadoop_path(
        spark, f"{parent}/{RETIRED_FOLDER}/{backup_name}"
    )
    try:
        yield staging_path.toString()
        target_existed = file_system.exists(target)
        if target_existed:
            file_system.mkdirs(backup_path.getParent())
            if not file_system.rename(target, backup_path):
                raise OSError(f"could not retire {path}")
        if not file_system.rename(staging_path, target):
            if target_existed:
                file_system.rename(backup_path, target)
            raise OSError(f"could not replace {path}")
    finally:
        file_system.delete(staging_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_or_create_json[T](
    spark: SparkSession, path: str, factory: Callable[[], T]
) -> T:
    """Read a small JSON value, persisting `factory()` on first use so it is stable across restarts."""
    if not exists(spark, path):
        write_text(spark, path, json.dumps(factory()))
    return json.loads(read_text(spark, path))
