"""File utilities for any Hadoop-compatible file system."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Join path components onto a base path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that ``location`` is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", str(location))


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path, including its scheme."""
    return resolve_hadoop_path(spark, location)[1].toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def size(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in ``directory``, or an empty list if it does not exist."""
    filesystem, path = resolve_hadoop_path(spark, directory)
    if not filesystem.exists(path):
        return []
    return [entry.getPath().getName() for entry in filesystem.listStatus(path)]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, path = resolve_hadoop_path(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    filesystem, path = resolve_hadoop_path(spark, location)
    temp_path = path.suffix(".draft")
    stream = filesystem.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if filesystem.exists(path) or not filesystem.rename(temp_path, path):
        raise FileExistsError(f"{location} was published by another writer")
