"""Use concurrent output writers to avoid sorting rows before a partitioned write."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file buffers several megabytes. Past this limit, a task sorts its remaining rows.
_MAX_CONCURRENT_WRITERS = 64

_lock = threading.Lock()
_active_writes: Counter = Counter()


@contextmanager
def file_per_folder(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task keep one file open per output partition.

    By default, a task sorts its rows by partition, which takes about ten times their stored size
    in memory or on disk. The setting is session-wide, so it stays in effect until the last
    concurrent write finishes. A value already configured on the session is left unchanged.
    """
    session = spark._jsparkSession
    with _lock:
        owns_config = (
            session in _active_writes
            or spark.conf.get(MAX_WRITERS_CONFIG_KEY, None) is None
        )
        if owns_config:
            spark.conf.set(MAX_WRITERS_CONFIG_KEY, _MAX_CONCURRENT_WRITERS)
            _active_writes[session] += 1
    try:
        yield
    finally:
        if owns_config:
            with _lock:
                _active_writes[session] -= 1
                if not _active_writes[session]:
                    del _active_writes[session]
                    spark.conf.unset(MAX_WRITERS_CONFIG_KEY)
