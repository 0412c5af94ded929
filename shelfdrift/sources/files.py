"""File utilities for any file system accessible from the cluster.

A JVM call costs far more than listing or renaming a file on a mounted file system, so operations
that run once per published file bypass the JVM when the path is mounted.
"""

import os
import re
from collections.abc import Iterator

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under a path and their total size in bytes."""
    file_system, hadoop_path = _locate(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files in a folder."""
    return get_file_count_and_size(spark, path)[1]


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def list_child_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the subfolder names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    children = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return [status.getPath().getName() for status in children if status.isDirectory()]


def list_data_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield relative file paths, skipping those that Spark treats as hidden."""
    if mounted_path := get_mounted_path(spark, folder):
        yield from (
            _list_mounted_data_files(mounted_path)
            if os.path.exists(mounted_path)
            else ()
        )
        return
    file_system, hadoop_path = _locate(spark, folder)
    for status in (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    ):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isDirectory():
            yield from (
                f"{name}/{child}"
                for child in list_data_files(spark, f"{folder}/{name}")
            )
        else:
            yield name


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = _without_checksums(spark, file_system).create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically."""
    write_bytes(spark, f"{path}.draft", text.encode())
    move(spark, f"{path}.draft", path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, atomically replacing any existing file at the target path."""
    if (src := get_mounted_path(spark, source)) and (
        dst := get_mounted_path(spark, target)
    ):
        os.makedirs(os.path.dirname(dst), exist_ok=True)
        os.replace(src, dst)
        return
    (file_system, src), (_, dst) = _locate(spark, source), _locate(spark, target)
    file_system = _without_checksums(spark, file_system)
    file_system.mkdirs(dst.getParent())
    if file_system.getUri().getScheme() != "file" and file_system.exists(dst):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(src, dst, options)
    elif not file_system.rename(src, dst):
        raise OSError(f"could not publish {target}")


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder. Jobs use :func:`shelfdrift.sources.workspace.delete_or_expire` instead."""
    file_system, hadoop_path = _locate(spark, folder)
    file_system.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that its file system need not be resolved again."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or ``None`` if the path is not on a mounted file system."""
    uri = path if re.match(r"[\w+.-]+:/", path) else qualify_path(spark, path)
    match = re.fullmatch(r"file:(?://)?(/(?!/).*)", uri, re.DOTALL)
    return match[1] if match and os.name == "posix" else None


def _list_mounted_data_files(folder: str) -> Iterator[str]:
    for entry in list(os.scandir(folder)):
        if entry.name.startswith(("_", ".")):
            continue
        if entry.is_dir():
            yield from (
                f"{entry.name}/{child}"
                for child in _list_mounted_data_files(entry.path)
            )
        else:
            yield entry.name


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _without_checksums(spark: SparkSession, file_system):
    """Bypass local checksum files, which cannot be replaced atomically with their data files."""
    checksum_class = "org.apache.hadoop.fs.ChecksumFileSystem"
    has_checksums = is_instance_of(
        spark.sparkContext._gateway, file_system, checksum_class
    )
    return file_system.getRawFileSystem() if has_checksums else file_system
