"""Utilities for the cluster's shared file system, accessed through Spark's Hadoop configuration."""

from __future__ import annotations

import atexit
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch output, under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a folder for this run.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = context.getCheckpointDir()
    if current_dir and (
        not configured_dir
        or urlparse(configured_dir).path.rstrip("/") + "/" in current_dir
    ):
        return current_dir
    if not configured_dir and not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(configured_dir or _get_temporary_folder())
    return context.getCheckpointDir()


def generate_unique_name() -> str:
    """Generate a short random name that is unique across runs."""
    return uuid.uuid4().hex[:16]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a percent-encoded URI, in the format Spark uses to report input file paths."""
    _, hadoop_path = _resolve_hadoop_path(spark, qualify_path(spark, path))
    return hadoop_path.toUri().toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def list_files_by_fingerprint(
    spark: SparkSession, path: str, unchanging: str
) -> dict[str, str]:
    """Return the files Spark would read at or under ``path``, keyed by name, size and modification time.

    A subfolder with the prefix ``unchanging`` is treated as immutable and returned as one entry, keyed by its name.
    """
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    paths_by_fingerprint = {}
    for entry in filesystem.listStatus(hadoop_path):
        entry_path = entry.getPath().toString()
        if (name := posixpath.basename(entry_path)).startswith(("_", ".")):
            continue
        if entry.isFile():
            paths_by_fingerprint[
                f"{name}@{entry.getLen()}@{entry.getModificationTime()}"
            ] = entry_path
        elif name.startswith(unchanging):
            paths_by_fingerprint[name] = entry_path
        else:
            paths_by_fingerprint |= {
                f"{name}/{key}": file
                for key, file in list_files_by_fingerprint(
                    spark, entry_path, unchanging
                ).items()
            }
    return paths_by_fingerprint


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Must only be called on folders the caller created during this run."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.delete(hadoop_path, True)


def move_files(spark: SparkSession, paths: Iterable[str], folder: str) -> None:
    """Move files into a folder on the same file system, preserving their names."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)
    path_class = _get_hadoop_path_class(spark)
    for path in paths:
        if not filesystem.rename(
            path_class(path), path_class(f"{folder}/{posixpath.basename(path)}")
        ):
            raise OSError(f"Could not move {path} into {folder}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a copybook."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    with created_atomically(spark, path) as staging_path:
        filesystem, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        stream = filesystem.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


@contextmanager
def created_atomically(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path to write to, and rename it to ``path`` if the block succeeds.

    An existing ``path`` is never overwritten. If the block fails, only the staging path is deleted.
    """
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    staging_path = posixpath.join(
        posixpath.dirname(path.rstrip("/")), f"_draft-{generate_unique_name()}"
    )
    _, staging_hadoop_path = _resolve_hadoop_path(spark, staging_path)
    try:
        yield staging_path
        if filesystem.exists(hadoop_path):
            raise FileExistsError(path)
        if not filesystem.rename(staging_hadoop_path, hadoop_path):
            raise OSError(f"Could not rename {staging_path} to {path}")
    except BaseException:
        filesystem.delete(staging_hadoop_path, True)
        raise


def _get_temporary_folder() -> str:
    folder = tempfile.TemporaryDirectory(
        prefix="feedwright-", ignore_cleanup_errors=True
    )
    atexit.register(folder.cleanup)
    return folder.name


def _get_hadoop_path_class(spark: SparkSession) -> JavaClass:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
