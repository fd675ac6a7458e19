"""File and directory helpers for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects for a URI."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, jvm_path = resolve(spark, path)
    return file_system.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Check whether a path or glob matches at least one file or directory."""
    file_system, jvm_path = resolve(spark, pattern)
    return file_system.exists(jvm_path) or bool(file_system.globStatus(jvm_path))


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, jvm_path = resolve(spark, directory)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(jvm_path)
    )


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, jvm_path = resolve(spark, directory)
    file_system.mkdirs(jvm_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, jvm_path = resolve(spark, path)
    file_system.createNewFile(jvm_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, jvm_path = resolve(spark, path)
    with closing(file_system.create(jvm_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, jvm_path = resolve(spark, path)
    with closing(file_system.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes())


def get_file_count_and_size(spark: SparkSession, directory: str) -> tuple[int, int]:
    """Return the number of files under a directory and their total size in bytes."""
    file_system, jvm_path = resolve(spark, directory)
    summary = file_system.getContentSummary(jvm_path)
    return summary.getFileCount(), summary.getLength()


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted recursively when the application exits."""
    temp_dir = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    file_system, jvm_path = resolve(spark, temp_dir)
    file_system.mkdirs(jvm_path)
    file_system.deleteOnExit(jvm_path)
    return temp_dir
