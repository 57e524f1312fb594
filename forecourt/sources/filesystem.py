"""Lightweight metadata operations through the Hadoop FileSystem API, using Spark's configuration."""

import os
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded URI of a path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def numbered_file_path(folder: str, number: int) -> str:
    """Return the path of a file in a folder whose files are numbered consecutively from 1."""
    return f"{folder}/{number:010d}"


def find_last_file_number(spark: SparkSession, folder: str, last_known: int = 0) -> int:
    """Return the highest file number, or 0, by exponential search from `last_known` instead of listing the folder."""
    step = 1
    while step:
        last_known, step = (
            (last_known + step, 2 * step)
            if exists(spark, numbered_file_path(folder, last_known + step))
            else (last_known, step // 2)
        )
    return last_known


def remove_scratch_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch folder that the caller created under a unique name."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Raise `FileExistsError` if it already exists.

    Only one of two concurrent writers succeeds on a local disk, NFS or HDFS. On an object store, both may succeed.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    try:
        if fs.getUri().getScheme() == "file":
            # Use a hard link, because a local rename would overwrite an existing file.
            os.link(
                *(
                    fs.makeQualified(file_path).toUri().getPath()
                    for file_path in (temp_path, hadoop_path)
                )
            )
        elif fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(path)
    finally:
        fs.delete(temp_path, False)
