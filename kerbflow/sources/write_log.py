"""Write log that distinguishes committed loads from those interrupted mid-commit.

Spark stages all files of a write, but commits them one partition directory at a time. Each write
therefore first creates a pending marker with a digest of the load's existing file names, and
archives the marker on completion. A load with a pending marker is intact if its files still match
the digest, and partially written otherwise.
"""

import hashlib
import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from kerbflow.sources import storage

# Each marker in this table subdirectory lists a completed write's top-level partitions, one per line.
FINISHED = "_finished"

_UNFINISHED = "_unfinished"


@dataclass(frozen=True)
class WriteLog:
    """Write markers for the table at `path`, whose loads may be nested in date partitions."""

    spark: SparkSession
    path: str
    has_days: bool

    def torn_loads(self) -> set[str]:
        """Return the IDs of partially written loads."""
        markers = self._open_notes()
        return {
            load_id
            for load_id, files in self._files(markers).items()
            if _hash_file_names(files) != markers[load_id]
        }

    def open_loads(self) -> set[str]:
        """Return the IDs of loads whose last write is in progress or never completed."""
        return set(self._open_notes())

    @contextmanager
    def writing(self, load_ids: Collection[str]) -> Iterator[None]:
        """Track a write with pending markers. On failure, partially written loads stay pending."""
        markers = self._open_notes()
        for load_id, files in self._files(set(load_ids) - set(markers)).items():
            markers[load_id] = _hash_file_names(files)
            storage.write_file(self.spark, self._note(load_id, markers[load_id]), b"")
        succeeded = False
        try:
            yield
            succeeded = True
        finally:
            for load_id, files in self._files(load_ids).items():
                if succeeded or _hash_file_names(files) == markers[load_id]:
                    self._file_away(self._note(load_id, markers[load_id]), files)

    def _file_away(self, marker_path: str, files: list[str]) -> None:
        partition_dirs = sorted({file.partition("/")[0] for file in files})
        storage.write_file(self.spark, marker_path, "\n".join(partition_dirs).encode())
        storage.publish(
            self.spark, marker_path, f"{self.path}/{FINISHED}/{uuid.uuid4().hex}.txt"
        )

    def _note(self, load_id: str, digest: str) -> str:
        return f"{self.path}/{_UNFINISHED}/{load_id}@{digest}"

    def _open_notes(self) -> dict[str, str]:
        marker_paths = storage.glob_paths(self.spark, self.path, f"{_UNFINISHED}/*@*")
        return dict(path.rpartition("/")[2].split("@") for path in marker_paths)

    def _files(self, load_ids: Collection[str]) -> dict[str, list[str]]:
        """Return each load's file paths, relative to the table root."""
        if not load_ids:
            return {}
        pattern = (
            "service_date=*/" * self.has_days
            + f"load_id={storage.build_names_glob(load_ids)}/*.parquet"
        )
        files = {load_id: [] for load_id in load_ids}
        for path in storage.glob_paths(self.spark, self.path, pattern):
            relative_path = "/".join(path.split("/")[-1 - pattern.count("/") :])
            files[re.search("load_id=([^/]+)", relative_path)[1]].append(relative_path)
        return files


def _hash_file_names(files: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()[:32]
