"""Helpers for directories and small JSON state files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified, percent-encoded URI, resolved as Spark's readers do."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path, without a scheme or percent-encoding."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_hidden_files(spark: SparkSession, directory: str) -> set[str]:
    """List the hidden files that Spark's file sources skip, as paths relative to ``directory``.

    A file is hidden if its name, or that of a parent directory, starts with ``_`` or ``.``.
    """
    fs, glob_path = _resolve(spark, directory)
    root = absolute_path(spark, directory).rstrip("/") + "/"
    hidden = set()
    while fs.globStatus(glob_path.suffix("/*")):
        for status in fs.globStatus(glob_path.suffix("/[_.]*")):
            hidden.update(
                path.removeprefix(root) for path in _list_files_recursively(fs, status)
            )
        glob_path = glob_path.suffix("/*")
    return hidden


def _list_files_recursively(fs, status) -> Iterator[str]:
    if status.isDirectory():
        for child in fs.listStatus(status.getPath()):
            yield from _list_files_recursively(fs, child)
    else:
        yield status.getPath().toUri().getPath()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory at ``path`` and any missing parents, unless it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, temp_dir = _resolve(spark, path)
    fs.mkdirs(temp_dir)
    fs.deleteOnExit(temp_dir)
    return path


def read_json_record(spark: SparkSession, path: str) -> dict | None:
    """Read the JSON record at ``path``, or return None if the file does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json_record(spark: SparkSession, path: str, record: dict) -> None:
    """Write a JSON record via a temp file and rename, so readers never see a partial write."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(json.dumps(record).encode())
    finally:
        stream.close()

    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(temp_path, hadoop_path, options)
