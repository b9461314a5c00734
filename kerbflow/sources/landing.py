"""The landing area, where pollers store API responses as `doc_id`, `fetched_at` and `body`."""

import datetime as dt
import re
import uuid
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    regexp_extract,
    unix_date,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.types import StructType

from kerbflow import schemas
from kerbflow.functions.clock import epoch_to_timestamp, timestamp_literal
from kerbflow.sources import storage
from kerbflow.sources.file_trees import FileTree, resolve_local_path, read_listed_files
from kerbflow.sources.tables import SnapshotTable

# Maps each response table to its folders in a raw landing area.
RAW_FOLDERS = {
    "vehicle_feed": ("vehicles",),
    "station_feed": ("status", "information"),
    "provider_feed": ("providers",),
    "weather_feed": ("weather",),
}
RAW_FEEDS = tuple(feed for feeds in RAW_FOLDERS.values() for feed in feeds)

# Matches a date folder, which holds one UTC day of responses. Valid as both a glob and a regex.
_DATE_CHAR_PATTERNS = ["[-]" if char == "-" else "[0-9]" for char in "YYYY-MM-DD"]
_DATE_FOLDER_GLOB = "".join(_DATE_CHAR_PATTERNS)


@dataclass(frozen=True)
class Landing:
    """A landing area with one Parquet table of responses per feed, plus the zone boundaries.

    `fetched_from` (inclusive) and `fetched_before` (exclusive) define the fetch window in UTC,
    so that scheduled loads ingest each response once.
    """

    spark: SparkSession
    root: str
    fetched_from: dt.datetime | None = None
    fetched_before: dt.datetime | None = None

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    def identity(self) -> str:
        """Return a stable ID that a lake can use to track its read progress in this area."""
        return str(uuid.uuid5(uuid.NAMESPACE_URL, self.root))

    def with_earlier_replies(self) -> "Landing":
        """Return a copy with no lower time bound, as reference data is valid until superseded."""
        return replace(self, fetched_from=None)

    def vehicles(self) -> DataFrame:
        return self._replies("vehicle_feed", schemas.DOCUMENTS)

    def stations(self) -> DataFrame:
        """Return the responses of both station feeds, distinguished by the `feed` column."""
        return self._replies("station_feed", schemas.STATION_DOCUMENTS)

    def station_status(self) -> DataFrame:
        return self.stations().filter("feed = 'status'").drop("feed")

    def station_information(self) -> DataFrame:
        return self.stations().filter("feed = 'information'").drop("feed")

    def providers(self) -> DataFrame:
        return self._replies("provider_feed", schemas.DOCUMENTS)

    def weather(self) -> DataFrame:
        return self._replies("weather_feed", schemas.DOCUMENTS)

    def zone_features(self) -> DataFrame:
        """Return the latest imported boundaries, falling back to the `zone_features` table."""
        imported_zones = self._imported_zones()
        if imported_zones.is_written():
            return imported_zones.read()
        return self._read("zone_features", schemas.ZONE_FEATURES)

    def import_zones(self, features: DataFrame) -> None:
        """Replace the boundaries for all later jobs. On failure, the old ones remain in use."""
        self._imported_zones().replace(features)

    def in_fetch_window(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose `fetched_at` is within the fetch window."""
        if self.fetched_from:
            rows = rows.filter(
                col("fetched_at") >= timestamp_literal(self.fetched_from)
            )
        if self.fetched_before:
            rows = rows.filter(
                col("fetched_at") < timestamp_literal(self.fetched_before)
            )
        return rows

    def _imported_zones(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/zones", schemas.ZONE_FEATURES)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        path = storage.literal(self.path(table))
        return self.spark.read.schema(schema).parquet(path).select(schema.names)

    def _replies(self, table: str, schema: StructType) -> DataFrame:
        return self.in_fetch_window(self._read(table, schema))


@dataclass(frozen=True)
class RawLanding(Landing):
    """A landing area with one file per response, stored under the `RAW_FOLDERS`.

    Pollers may use date folders, such as `vehicles/2025-01-06/`. Those before `fetched_from` or
    `first_day` are pruned without listing their files. If set, `only` restricts the responses to
    its `feed` and `doc_id` pairs.
    """

    first_day: dt.date = dt.date.min
    only: DataFrame | None = None

    def with_earlier_replies(self) -> "RawLanding":
        return replace(self, fetched_from=None, first_day=dt.date.min)

    def station_status(self) -> DataFrame:
        return self._files("status").select(schemas.DOCUMENTS.names)

    def station_information(self) -> DataFrame:
        return self._files("information").select(schemas.DOCUMENTS.names)

    def files(self) -> DataFrame:
        """List each file's `feed`, `doc_id`, `fetched_at` and `size_bytes` without opening it."""
        return self._files(*RAW_FEEDS).drop("body")

    def _replies(self, table: str, schema: StructType) -> DataFrame:
        return self._files(*RAW_FOLDERS[table]).select(schema.names)

    def _files(self, *feeds: str) -> DataFrame:
        def read_feed(feed: str) -> DataFrame:
            folder = f"{self.root}/{feed}"
            only = None if self.only is None else self.only.filter(col("feed") == feed)
            files = read_response_files(
                self.spark, folder, self.fetched_from, self.first_day, only
            )
            return files.withColumn("feed", lit(feed))

        return self.in_fetch_window(
            reduce(lambda a, b: a.union(b), map(read_feed, feeds))
        )


def write_response_archive(documents: DataFrame, folder: str) -> None:
    """Append responses to a JSON Lines archive, one per line, with the body kept verbatim.

    Batching avoids the millions of small files that one file per response would create.
    """
    writer = documents.to(schemas.DOCUMENTS).write.mode("append")
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(folder)


def read_response_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive written by `write_response_archive`. A malformed line fails the job."""
    return spark.read.schema(schemas.DOCUMENTS).option("mode", "FAILFAST").json(folder)


def read_response_files(
    spark: SparkSession,
    folder: str,
    since: dt.datetime | None = None,
    first_day: dt.date = dt.date.min,
    only: DataFrame | None = None,
) -> DataFrame:
    """Read `folder` recursively via `files_to_responses`. A missing folder yields no rows.

    Files older than `since` (UTC) are not opened. Date folders before `since` or `first_day` are
    pruned without listing their files. If set, `only` restricts the result to its `doc_id` values.
    """

    def filter_files(files: DataFrame) -> DataFrame:
        if since:
            files = files.filter(
                col("modificationTime") >= since.replace(tzinfo=dt.UTC)
            )
        if only is None:
            return files
        return files.withColumn("doc_id", _doc_id(spark, folder)).join(
            only, "doc_id", "left_semi"
        )

    first_day = max(first_day, since.date()) if since else first_day
    tree = get_response_file_tree(spark, folder, first_day)
    if tree and tree.is_large():
        files = read_listed_files(filter_files(tree.listing(spark)))
    elif paths := _entries_from(spark, folder, first_day):
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        files = filter_files(reader.load(list(map(storage.literal, paths))))
    else:
        nulls = (
            lit(None).cast(field.dataType).alias(field.name)
            for field in schemas.BINARY_FILES
        )
        files = spark.range(0).select(*nulls)
    return files_to_responses(files, folder)


def get_response_file_tree(
    spark: SparkSession, folder: str, first_day: dt.date
) -> FileTree | None:
    """Return the file tree without date folders before `first_day`, or None if not mounted."""

    def is_earlier_day(name: str) -> bool:
        return name < cutoff and bool(date_regex.fullmatch(name))

    cutoff = first_day.isoformat()
    date_regex = re.compile(_DATE_FOLDER_GLOB)
    local_path = resolve_local_path(spark, folder)
    return FileTree(local_path, is_earlier_day) if local_path else None


def files_to_responses(files: DataFrame, folder: str) -> DataFrame:
    """Convert a batch or stream of binary files under `folder` to responses with `size_bytes`.

    `doc_id` is the number in a top-level file name such as `17.json`, or else a hash of the path.
    `fetched_at` is the modification time, capped at the end of the day for files in a date folder,
    so that pruning older folders cannot drop a response from a later fetch window.
    """
    prefix = _folder_prefix_regex(files.sparkSession, folder)
    folder_date = regexp_extract("path", f"{prefix}({_DATE_FOLDER_GLOB})/", 1).try_cast(
        "date"
    )
    day_end_epoch = (unix_date(folder_date).cast("long") + 1) * 86_400 - 1
    fetched_epoch = least(unix_seconds("modificationTime"), day_end_epoch)
    return files.select(
        _doc_id(files.sparkSession, folder).alias("doc_id"),
        epoch_to_timestamp(fetched_epoch).alias("fetched_at"),
        col("content").cast("string").alias("body"),
        col("length").alias("size_bytes"),
    )


def build_glob_from_date(folder: str, first_day: dt.date) -> str:
    """Build a glob for current and future entries, excluding date folders before `first_day`.

    Globs cannot negate a whole pattern, so this enumerates the allowed names: dates on or after
    `first_day`, names that break the date format, and names too short or too long to be a date.
    """
    if first_day == dt.date.min:
        return storage.build_optional_path_glob(folder)
    cutoff = first_day.isoformat()
    patterns = [cutoff, "[^0-9._]*", f"{_DATE_FOLDER_GLOB}?*"]
    for index, char_class in enumerate(_DATE_CHAR_PATTERNS):
        if cutoff[index] not in "-9":
            patterns.append(f"{cutoff[:index]}[{int(cutoff[index]) + 1}-9]*")
        if prefix := "".join(_DATE_CHAR_PATTERNS[:index]):
            patterns += [prefix, f"{prefix}[^{char_class[1:]}*"]
    return f"{storage.literal(folder)}/{storage.build_names_glob(patterns)}"


def _folder_prefix_regex(spark: SparkSession, folder: str) -> str:
    """Return a regex that matches the `folder` prefix of a file path."""
    return f"^(?:[^/]*/){{{storage.qualify_path(spark, folder).count('/') + 1}}}"


def _doc_id(spark: SparkSession, folder: str) -> Column:
    file_number = regexp_extract(
        "path", rf"{_folder_prefix_regex(spark, folder)}(0|-?[1-9]\d*)\.json$", 1
    )
    return coalesce(file_number.try_cast("long"), xxhash64("path"))


def _entries_from(spark: SparkSession, folder: str, first_day: dt.date) -> list[str]:
    """Return the paths to scan: `folder`, or its remaining entries if earlier days are pruned."""
    date_paths = (
        storage.glob_paths(spark, folder, _DATE_FOLDER_GLOB)
        if first_day > dt.date.min
        else ()
    )
    if pruned := {
        path for path in date_paths if path.rpartition("/")[2] < first_day.isoformat()
    }:
        return [
            path
            for path in storage.glob_paths(spark, folder, "[^._]*")
            if path not in pruned
        ]
    return [folder] if storage.exists(spark, folder) else []
