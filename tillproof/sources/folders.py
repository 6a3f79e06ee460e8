"""File system operations that Spark's readers and writers don't provide.

They use the session's Hadoop configuration, so they work wherever Spark can write.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def list_children(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return a folder's direct children as a sorted name-to-path dict, empty if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return {}
    paths = sorted(entry.getPath().toString() for entry in fs.listStatus(hadoop_path))
    return {path.rsplit("/", 1)[1]: path for path in paths}


def list_file_sizes(spark: SparkSession, folder: str) -> list[int]:
    """Return the size in bytes of each file directly under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return [entry.getLen() for entry in fs.listStatus(hadoop_path) if entry.isFile()]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it doesn't already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move_folder(spark: SparkSession, folder: str, new_path: str) -> None:
    """Rename a folder so all its files appear at once. The target path must not exist."""
    (fs, source), (_, target) = _get_fs_and_path(spark, folder), _get_fs_and_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not move {folder} to {new_path}")


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = create_unique_folder(spark, parent, prefix)
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def folder_until_success(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new, uniquely named folder that is deleted only if the block succeeds."""
    folder = create_unique_folder(spark, parent, "work")
    yield folder
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def create_unique_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder and return its path."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")
    return folder


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
