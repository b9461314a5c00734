"""Hadoop FileSystem helpers for any storage Spark can read: HDFS, object stores or local disk."""

import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def _java_class(spark: SparkSession, name: str):
    """Look up a class by fully qualified name, using one JVM call instead of one per package."""
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified form of `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Cannot create the folder {path}")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary folder under `parent`, hidden from Spark readers and deleted on exit."""
    folder = f"{parent}/_staged-{uuid.uuid4().hex}"
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat `path` literally."""
    return re.sub(r"[][{}*?]", r"\\\g<0>", path)


def build_names_glob(names: Collection[str]) -> str:
    """Build a glob matching any of `names`. A single literal name needs no folder listing."""
    alternatives = ",".join(names)
    return alternatives if len(names) == 1 else f"{{{alternatives}}}"


def build_optional_path_glob(path: str) -> str:
    """Build a glob matching only `path`, so a stream can watch a folder that does not exist yet."""
    parent, _, name = literal(path).rpartition("/")
    return f"{parent}/{{{name}}}"


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under `folder` that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{literal(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file with `content`, creating parent folders as needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        if content:
            stream.write(content)


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Move a file or folder with a single rename. `target` must not already exist."""
    fs, destination = _get_fs_and_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(_get_fs_and_path(spark, staged)[1], destination):
        raise OSError(f"Cannot move {staged} to {target}")
