"""Change streams that keep a job's table in sync with the lake, even when loads are overwritten."""

import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from kerbflow.schemas import BINARY_FILES
from kerbflow.sources import storage
from kerbflow.sources.tables import LoadTable
from kerbflow.sources.write_log import FINISHED
from kerbflow.streaming.runner import BatchJob, start

# Matches a file's date partition, falling back to its load partition and then its file name.
_PATH_SEGMENT_REGEX = (
    "(service_date=[^/]+(?=/load_id=)|load_id=[^/]+(?=/[^/]+$)|[^/]+$)"
)


def start_change_stream(
    tables: Sequence[LoadTable],
    job: BatchJob,
    checkpoint: str,
    every: str | None = None,
    max_files: int | None = None,
    combine: Callable[..., DataFrame] = lambda df: df,
    lookups: Sequence[LoadTable] = (),
    on_new_lookups: Callable[[], object] = lambda: None,
) -> StreamingQuery:
    """Rerun `job` on a date partition of the lake `tables` whenever it gains a file or a load.

    A partition always gets the same load ID, so the job overwrites its previous output. Tables
    without date partitions are processed by load or by file. `combine` merges rows from multiple
    tables. If any of the `lookups` has changed, `on_new_lookups` is called first.
    """

    def process_changes(batch: DataFrame, _: str) -> None:
        changes = sorted(batch.distinct().collect())
        if any(index >= len(tables) for index, _ in changes):
            on_new_lookups()
        for index, segment in changes:
            if index < len(tables) and tables[index].has_section(segment):
                dfs = [table.read_sections([]) for table in tables]
                dfs[index] = tables[index].read_sections([segment])
                job(
                    combine(*dfs),
                    f"table-{index}-{re.sub('[^A-Za-z0-9._-]', '_', segment)}",
                )

    sources = enumerate([*tables, *lookups])
    streams = (
        _read_change_stream(table, max_files).select(lit(index), "*")
        for index, table in sources
    )
    return start(
        reduce(lambda a, b: a.union(b), streams), process_changes, checkpoint, every
    )


def _read_change_stream(table: LoadTable, max_files: int | None) -> DataFrame:
    """Stream each new file's partition or file name, emitting it again when its load completes.

    Empty files are included, and data files are never opened.
    """
    rate_limit = {"maxFilesPerTrigger": max_files} if max_files else {}
    options = {"ignoreMissingFiles": True, **rate_limit}
    files = (
        table.spark.readStream.format("binaryFile")
        .schema(BINARY_FILES)
        .options(recursiveFileLookup=True, pathGlobFilter="*.parquet", **options)
        .load(storage.literal(table.path))
    )
    marker_glob = storage.build_optional_path_glob(f"{table.path}/{FINISHED}")
    completed = table.spark.readStream.options(**options).text(marker_glob)
    return completed.union(files.select(regexp_extract("path", _PATH_SEGMENT_REGEX, 1)))
