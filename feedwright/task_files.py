"""Executor-side file I/O for operations that Spark's built-in readers and writers do not support.

This module is pickled by value with the functions that use it, so executors do not need the package installed.
"""

from __future__ import annotations

import gzip
import io
import re
import string
import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

from pyarrow import fs
from pyspark import TaskContext, cloudpickle

COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"
# Formats that only Hadoop's codecs can decompress.
HADOOP_COMPRESSED_FILE_PATTERN = r"\.(deflate|lz4|snappy)$"
# Job markers, checksums and in-progress writes. Any other name is treated as data, even if it starts with _ or a dot.
_NON_DATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|\..*\.crc|_temporary|_spark_metadata|_(draft|attempt)-[0-9a-f]+|.*\._COPYING_"
)
_HADOOP_ESCAPE_PATTERN = re.compile(r'[\x00-\x20"#%<>?\[\\\]^`{|}\x7f-\x9f\s]')
_READ_BYTES = 4 * 2**20


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style URI."""
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=string.punctuation)
    )


def iter_entries(uri: str) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield the URI and ``FileInfo`` of each file and subfolder in a folder, skipping non-data entries.

    If ``uri`` is a file, yield only that file.
    """
    filesystem, path = resolve_filesystem(uri)
    if (file_info := filesystem.get_file_info(path)).is_file:
        yield uri, file_info
        return
    for entry in filesystem.get_file_info(fs.FileSelector(path)):
        if not _NON_DATA_FILE_PATTERN.fullmatch(entry.base_name):
            yield f"{uri.rstrip('/')}/{_HADOOP_ESCAPE_PATTERN.sub(lambda match: quote(match[0]), entry.base_name)}", entry


def iter_files(uri: str, at_any_depth: bool) -> Iterator[tuple[str, fs.FileInfo]]:
    """Yield the files from ``iter_entries``, recursing into subfolders if ``at_any_depth`` is true."""
    for entry_uri, entry in iter_entries(uri):
        if entry.is_file:
            yield entry_uri, entry
        elif at_any_depth:
            yield from iter_files(entry_uri, at_any_depth)


def fault_of(uri: str, size_bytes: int) -> str | None:
    """Return an error message if a file is unreadable, else None. Gzip files are fully read to verify checksums."""
    filesystem, path = resolve_filesystem(uri)
    try:
        with filesystem.open_input_stream(path, compression=None) as file:
            if size_bytes and uri.endswith(".gz"):
                with gzip.open(file) as gzip_file:
                    while gzip_file.read(_READ_BYTES):
                        pass
    except (OSError, EOFError, zlib.error) as error:
        return str(error)
    return None


def read_line_blocks(uri: str, start: int, stop: int) -> Iterator[bytes]:
    """Yield the lines that start within a byte range, in blocks of a few MB. Compressed files are read in full."""
    if re.search(HADOOP_COMPRESSED_FILE_PATTERN, uri):
        raise OSError(f"{uri} is compressed in a way that cannot be undone here")
    filesystem, path = resolve_filesystem(uri)
    is_compressed = re.search(COMPRESSED_FILE_PATTERN, uri)
    with io.BufferedReader(
        filesystem.open_input_stream(path)
        if is_compressed
        else filesystem.open_input_file(path)
    ) as file:
        if start:
            file.seek(start - 1)
            file.readline()
        while block := file.read(
            _READ_BYTES
            if is_compressed
            else min(_READ_BYTES, max(stop - file.tell(), 0))
        ):
            yield block if block.endswith(b"\n") else block + file.readline()


def write_task_files(
    folder_uri: str, files: Iterable[Iterable[bytes]], suffix: str
) -> None:
    """Write this task's ``files``, each an iterable of byte chunks, as ``part-<partition>-<index><suffix>``.

    Each task attempt writes to hidden staging paths and renames them once all files are complete. A retried or
    speculative task therefore overwrites an earlier attempt's output instead of duplicating it.
    """
    filesystem, folder = resolve_filesystem(folder_uri)
    staging_paths = []
    for chunks in files:
        staging_paths.append(f"{folder}/_attempt-{uuid.uuid4().hex}")
        with filesystem.open_output_stream(
            staging_paths[-1], compression=None, buffer_size=2**20
        ) as file:
            for chunk in chunks:
                file.write(chunk)
    for file_index, staging_path in enumerate(staging_paths):
        filesystem.move(
            staging_path,
            f"{folder}/part-{TaskContext.get().partitionId():05}-{file_index:05}{suffix}",
        )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
