"""Utilities for directories, header lines and small JSON files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import os
import posixpath
from contextlib import closing
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

_created_dirs: set[str] = set()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI as it appears in Spark's ``_metadata.file_path`` column."""
    fs, hadoop_path = _resolve(spark, path)
    return (
        _resolve(spark, fs.makeQualified(hadoop_path).toString())[1].toUri().toString()
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's entry names, a file's own name, or an empty list if the path does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    return (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` if it is a file, otherwise the first non-hidden file under it, if any."""
    if not is_dir(spark, path):
        return path
    fs, hadoop_path = _resolve(spark, path)
    for status in fs.listStatus(hadoop_path):
        child = status.getPath()
        if not child.getName().startswith(("_", ".")) and (
            data_file := find_first_data_file(spark, child.toString())
        ):
            return data_file
    return None


def list_data_files(spark: SparkSession, path: str, unless: str) -> dict[str, int]:
    """Recursively list non-hidden files and their sizes, skipping directories with a marker file named ``unless``."""
    fs, hadoop_path = _resolve(spark, path)
    statuses = {
        status.getPath().toString(): status for status in fs.listStatus(hadoop_path)
    }
    files: dict[str, int] = {}
    if unless not in map(posixpath.basename, statuses):
        for child, status in sorted(statuses.items()):
            if not posixpath.basename(child).startswith(("_", ".")):
                files |= (
                    list_data_files(spark, child, unless)
                    if status.isDirectory()
                    else {child: status.getLen()}
                )
    return files


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or nested, after qualifying them and resolving local symlinks."""

    def canonicalize(path: str) -> str:
        scheme, host, uri_path, *_ = urlsplit(get_qualified_uri(spark, path))
        uri_path = os.path.realpath(unquote(uri_path)) if scheme == "file" else uri_path
        return f"{scheme}://{host}{uri_path.rstrip('/')}/"

    shorter, longer = sorted([canonicalize(first), canonicalize(second)], key=len)
    return longer.startswith(shorter)


def read_first_line(spark: SparkSession, path: str, encoding: str) -> str:
    """Return the first line of a file without reading the rest."""
    fs, hadoop_path = _resolve(spark, path)
    java_io = spark._jvm.java.io
    with closing(
        java_io.BufferedReader(
            java_io.InputStreamReader(fs.open(hadoop_path), encoding)
        )
    ) as reader:
        return reader.readLine() or ""


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory, failing if the destination already exists."""
    fs, destination_path = _resolve(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    fs.mkdirs(destination_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], destination_path):
        raise OSError(f"could not move {source} to {destination}")


def create_dir(spark: SparkSession, path: str, temporary: bool = False) -> None:
    """Create a directory, failing if the path exists. A ``temporary`` directory is deleted on application exit."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    _created_dirs.add(path)
    if temporary:
        fs.deleteOnExit(hadoop_path)


def remove_created_dir(spark: SparkSession, path: str) -> None:
    """Delete a directory created by :func:`create_dir` in this run. Any other path raises ``KeyError``."""
    _created_dirs.remove(path)
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    write_bytes(spark, path, json.dumps(content, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Parse a JSON file. Return ``None`` if it is missing or malformed, e.g. after an interrupted write."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None
