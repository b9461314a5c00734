"""Distributed listing and reading of many small files on a file system mounted on every node.

Spark's built-in reader keeps every file name on the driver and assumes an open cost of several
megabytes per file, so a million responses produce tens of thousands of tasks. Here the listing is
a regular DataFrame, and each task reads thousands of files.
"""

import math
import os
import stat
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, udf

from kerbflow.operators.checkpoints import materialize_with_metrics
from kerbflow.sources import storage

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOCAL_SCHEME = "file:"
# Spark's built-in reader is faster up to this file count.
_FEW_FILES = 1000
# Target bytes per task, where opening a file costs as much as reading one block.
_BYTES_PER_TASK = 64 * 1024 * 1024
_OPEN_COST_BYTES = 4096


def resolve_local_path(spark: SparkSession, path: str) -> str | None:
    """Resolve `path` to a local file system path, or return None if it uses another scheme."""
    uri = storage.qualify_path(spark, path)
    return uri.removeprefix(_LOCAL_SCHEME) if uri.startswith(_LOCAL_SCHEME) else None


@dataclass(frozen=True)
class FileTree:
    """The files under a mounted `folder`, excluding top-level entries whose names match `skips`.

    Hidden and empty files are ignored, as in Spark's readers. A missing directory has no files.
    """

    folder: str
    skips: Callable[[str], bool]

    def is_large(self) -> bool:
        """Return whether the file count exceeds `_FEW_FILES`, stopping as soon as it does."""
        files = (file for entry in self._wanted() for file in _walk_files(entry))
        return os.path.isdir(self.folder) and any(islice(files, _FEW_FILES, None))

    def listing(self, spark: SparkSession) -> DataFrame:
        """Return a lazily evaluated file listing with `path`, `modificationTime` and `length`."""
        sc = spark.sparkContext
        paths = sc.parallelize([self], 1).flatMap(FileTree._wanted)
        partitioned = (
            paths.map(lambda path: (path, None))
            .partitionBy(sc.defaultParallelism)
            .keys()
        )
        schema = "path string, changed long, length long"
        files = spark.createDataFrame(
            partitioned.flatMap(_walk_files), schema, verifySchema=False
        )
        return files.selectExpr(
            "path", "timestamp_millis(changed) AS modificationTime", "length"
        )

    def _wanted(self) -> Iterator[str]:
        return (
            entry.path
            for entry in _iter_visible_entries(self.folder)
            if not self.skips(entry.name)
        )


def read_listed_files(listing: DataFrame) -> DataFrame:
    """Materialize `listing` and read its files with the columns of Spark's `binaryFile` format."""
    files, metrics = materialize_with_metrics(
        listing, bytes=F.sum(col("length") + _OPEN_COST_BYTES)
    )
    return with_content(files, math.ceil((metrics["bytes"] or 0) / _BYTES_PER_TASK))


def with_content(listing: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Add `content` to a batch or streaming file listing, using at least one partition per core.

    No file is opened unless that column is used.
    """
    cores = listing.sparkSession.sparkContext.defaultParallelism
    # Disable Arrow: a batch would hold 10,000 files in memory regardless of their size.
    read_udf = udf(_read_file_bytes, "binary", useArrow=False)
    return listing.repartition(max(min_partitions, cores), "path").withColumn(
        "content", read_udf("path")
    )


def _read_file_bytes(path: str) -> bytes:
    with open(path.removeprefix(_LOCAL_SCHEME), "rb", buffering=0) as file:
        return file.read()


def _is_hidden(name: str) -> bool:
    return (
        name[0] == "."
        or (name[0] == "_" and "=" not in name)
        or name.endswith("._COPYING_")
    )


def _iter_visible_entries(directory: str) -> Iterator[os.DirEntry]:
    try:
        entries = os.scandir(directory)
    except FileNotFoundError:
        return
    with entries:
        yield from (entry for entry in entries if not _is_hidden(entry.name))


def _walk_files(path: str) -> Iterator[tuple[str, int, int]]:
    """Yield the URI, mtime (epoch millis) and size of each non-empty file at or under `path`."""
    try:
        file_stat = os.stat(path)
    except FileNotFoundError:
        return
    if stat.S_ISDIR(file_stat.st_mode):
        for entry in _iter_visible_entries(path):
            yield from _walk_files(entry.path)
    elif file_stat.st_size:
        yield _LOCAL_SCHEME + path, file_stat.st_mtime_ns // 1_000_000, file_stat.st_size
