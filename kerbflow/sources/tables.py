"""Three Parquet table types with fault-tolerant, idempotent writes.

All of them store their schema, resolve columns by name, reject schema mismatches and raise if a
write fails. Each table assumes one writer at a time.
"""

import datetime as dt
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit, struct
from pyspark.sql.types import StructType

from kerbflow.functions.clock import service_date
from kerbflow.operators.filters import filter_service_days
from kerbflow.schemas import DATE, TEXT, columns
from kerbflow.sources import storage
from kerbflow.sources.open_files import file_per_folder
from kerbflow.sources.table_types import TableDefinition, conform_to_schema
from kerbflow.sources.write_log import WriteLog

# A service date filter; None selects all dates.
Days = Collection[dt.date] | None
# Identifies a partition by its values for the `Table.partitioning` columns.
PartitionKey = tuple


def new_load_id() -> str:
    """Generate a unique load ID."""
    return uuid.uuid4().hex


def resolve_load_id(load_id: str | None) -> str:
    """Validate `load_id` as a folder name and return it, or generate one if none is given."""
    if load_id and not re.fullmatch(r"[A-Za-z0-9._-]+", load_id):
        raise ValueError(
            f"A load id holds only letters, digits, '.', '_' and '-': {load_id!r}"
        )
    return load_id or new_load_id()


@dataclass(frozen=True)
class Table:
    """Base class for tables. Setting the `dated_by` timestamp column enables date partitioning."""

    spark: SparkSession
    path: str
    schema: StructType
    dated_by: str | None = None

    @property
    def partitioning(self) -> StructType:
        """The schema of the partition columns."""
        return columns(service_date=DATE) if self.dated_by else columns()

    def create(self) -> None:
        """Create an empty table if missing. Raise `SchemaClash` on a schema conflict."""
        definition = TableDefinition(self.schema, type(self).__name__, self.dated_by)
        definition.establish(self.spark, self.path)

    def is_same_as(self, other: "Table") -> bool:
        """Return whether both tables have the same fully qualified path."""
        return storage.qualify_path(self.spark, self.path) == storage.qualify_path(
            self.spark, other.path
        )

    def data_folder(self) -> str:
        """Return the path that external Parquet readers should use."""
        return self.path

    def folder_of(self, partition: PartitionKey) -> str:
        """Return a partition's path relative to the table root."""
        return "/".join(
            f"{name}={value}" for name, value in zip(self.partitioning.names, partition)
        )

    def parts(self) -> set[PartitionKey]:
        """Return the partitions visible to readers."""
        return {(day,) for day in self.days()}

    def days(self) -> set[dt.date]:
        """Return the service dates that have a partition."""
        return {day for (day,) in self._parts_like("service_date=*")}

    def _parts_like(self, pattern: str) -> set[PartitionKey]:
        def parse_value(segment: str) -> dt.date | str:
            name, _, value = segment.partition("=")
            return dt.date.fromisoformat(value) if name == "service_date" else value

        folders = storage.glob_paths(self.spark, self.path, pattern)
        depth = pattern.count("/") + 1
        return {
            tuple(map(parse_value, folder.split("/")[-depth:])) for folder in folders
        }

    def _scan(self, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            nulls = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*nulls)
        reader = self.spark.read.schema(schema)
        if paths != [self.path]:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(storage.literal, paths))

    def _day_folder(self, day: dt.date) -> str:
        return f"{self.path}/service_date={day}"

    def _day_folders(self, days: Collection[dt.date]) -> list[str]:
        return [self._day_folder(day) for day in sorted(self.days() & set(days))]

    def _typed(self, df: DataFrame) -> DataFrame:
        """Conform `df` to the storage schema, creating the table only if validation passes."""
        if self.dated_by in df.columns:
            df = df.withColumn("service_date", service_date(self.dated_by))
        conformed_df = conform_to_schema(
            df, columns(self.schema, self.partitioning), self.path
        )
        self.create()
        return conformed_df

    def _overwrite(
        self, df: DataFrame, stale_partitions: Collection[PartitionKey], rebalance: bool
    ) -> None:
        """Overwrite the partitions present in `df` and truncate the remaining `stale_partitions`.

        Spark stages the files and commits them only after every task succeeds. `rebalance`
        coalesces small partitions into few files and splits large ones across tasks.
        """
        partition_cols = self.partitioning.names
        observation = Observation()
        if rebalance:
            df = df.hint("rebalance", *partition_cols)
        if stale_partitions:
            df = df.observe(
                observation, collect_set(struct(*partition_cols)).alias("parts")
            )
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        with file_per_folder(df.sparkSession):
            writer.partitionBy(*partition_cols).parquet(self.path)
        for partition in (
            set(stale_partitions) - set(map(tuple, observation.get["parts"]))
            if stale_partitions
            else ()
        ):
            folder = f"{self.path}/{self.folder_of(partition)}"
            self._scan(self.schema, []).write.mode("overwrite").parquet(folder)


@dataclass(frozen=True)
class LoadTable(Table):
    """An append-only table partitioned by service date (if `dated_by` is set), then by load ID.

    Reusing a load ID replaces that load, so retries are idempotent. A partially committed load is
    hidden from readers until it is rewritten. An unpartitioned Parquet file or folder with the
    same columns can be read as a `LoadTable`, but not appended to.
    """

    @property
    def partitioning(self) -> StructType:
        return columns(super().partitioning, load_id=TEXT)

    @property
    def _log(self) -> WriteLog:
        return WriteLog(self.spark, self.path, has_days=bool(self.dated_by))

    def append(
        self,
        df: DataFrame,
        load_id: str | None = None,
        rebalance: bool = False,
        days: Days = None,
    ) -> str:
        """Append `df` and return the load ID.

        If `df` covers only `days`, the load's rows for other dates are left unchanged.

        Polls arrive roughly in time order and are written without a shuffle. Set `rebalance` for
        shuffled input, or every task would write a small file for every date.
        """
        load_id = resolve_load_id(load_id)
        load_df = df.withColumn("load_id", lit(load_id))
        self._write(load_df, [load_id], self._stored_parts(load_id, days), rebalance)
        return load_id

    def adopt(
        self, staging_table: "LoadTable", load_id: str, days: Days = None
    ) -> None:
        """Append a load from a staging table with the same definition and file system.

        Partitions are moved into place. Data is copied only when it replaces an existing load.
        """
        if self._stored_parts(load_id, days):
            self.append(staging_table.read_load(load_id), load_id, days=days)
            return
        self.require_folders()
        self.create()
        with self._log.writing([load_id]):
            for folder in map(
                self.folder_of, sorted(staging_table._stored_parts(load_id))
            ):
                storage.publish(
                    self.spark,
                    f"{staging_table.path}/{folder}",
                    f"{self.path}/{folder}",
                )

    def rewrite(
        self,
        df: DataFrame,
        partitions: Collection[PartitionKey],
        rebalance: bool = False,
    ) -> None:
        """Overwrite `partitions` with `df` in one job. `df` must include `load_id`."""
        if partitions:
            self._write(
                df, {partition[-1] for partition in partitions}, partitions, rebalance
            )

    def detach(self, day: dt.date, target: str) -> None:
        """Move a date partition out of the table and into `target` with a single rename."""
        storage.publish(
            self.spark, self._day_folder(day), f"{target}/service_date={day}"
        )

    def require_folders(self) -> None:
        """Raise if the table consists of unpartitioned files and is therefore read-only."""
        has_files = storage.glob_paths(self.spark, self.path, "*.parquet")
        if has_files or storage.is_file(self.spark, self.path):
            raise ValueError(f"Load folders would hide the plain files in {self.path}.")

    def read(self, days: Days = None) -> DataFrame:
        """Read the rows for `days` without listing files in other date partitions."""
        return self.read_loads(days).drop("load_id")

    def read_loads(self, days: Days = None) -> DataFrame:
        """Like `read`, but include the `load_id` column."""
        if days is None:
            return self._completed([self.path])
        if (folders := self._day_folders(days)) or self.days():
            return self._completed(folders)
        return filter_service_days(self.read_loads(), self.dated_by, days)

    def read_parts(self, partitions: Collection[PartitionKey]) -> DataFrame:
        """Read the given partitions, including the `load_id` column."""
        return self._completed(
            [
                f"{self.path}/{self.folder_of(partition)}"
                for partition in sorted(partitions)
            ]
        )

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows of a single load."""
        return self.read_parts(self._stored_parts(load_id)).drop("load_id")

    def read_sections(self, names: Collection[str]) -> DataFrame:
        """Read the named files or folders directly under the table root."""
        return self._completed([f"{self.path}/{name}" for name in names]).drop(
            "load_id"
        )

    def parts(self, days: Days = None) -> set[PartitionKey]:
        """Return the partitions for `days` that are visible to readers."""
        partial_loads = self._log.torn_loads()
        return {
            partition
            for partition in self._stored_parts("*", days)
            if partition[-1] not in partial_loads
        }

    def parts_holding(self, df: DataFrame) -> set[PartitionKey]:
        """Return the partitions containing the rows of `df`, which must include `load_id`."""
        date_cols = [service_date(self.dated_by)] if self.dated_by else []
        return set(map(tuple, df.select(*date_cols, "load_id").distinct().collect()))

    def has_section(self, name: str) -> bool:
        """Return whether the named file or folder exists directly under the table root."""
        return storage.exists(self.spark, f"{self.path}/{name}")

    def has_load(self, load_id: str) -> bool:
        """Return whether a load has any partitions, including truncated ones."""
        return bool(self._stored_parts(load_id))

    def days_of(self, load_id: str) -> set[dt.date]:
        """Return the service dates that a load wrote to."""
        return {day for day, _ in self._parts_like(f"service_date=*/load_id={load_id}")}

    def unfinished_loads(self, days: Days = None) -> set[str]:
        """Return the IDs of loads with partitions in `days` whose last write has not completed."""
        return {
            load_id
            for load_id in self._log.open_loads()
            if self._stored_parts(load_id, days)
        }

    def _stored_parts(self, load_glob: str, days: Days = None) -> set[PartitionKey]:
        if not self.dated_by:
            return self._parts_like(f"load_id={load_glob}")
        date_glob = (
            "*"
            if days is None
            else storage.build_names_glob([str(day) for day in days])
        )
        return self._parts_like(f"service_date={date_glob}/load_id={load_glob}")

    def _completed(self, paths: list[str]) -> DataFrame:
        schema = columns(self.schema, load_id=TEXT)
        df = self._scan(schema, paths).select(schema.names)
        partial_loads = self._log.torn_loads() if paths else ()
        return df.filter(~col("load_id").isin(*partial_loads)) if partial_loads else df

    def _write(
        self,
        df: DataFrame,
        load_ids: Collection[str],
        stale_partitions: Collection[PartitionKey],
        rebalance: bool,
    ) -> None:
        self.require_folders()
        conformed_df = self._typed(df)
        with self._log.writing(load_ids):
            self._overwrite(conformed_df, stale_partitions, rebalance)


@dataclass(frozen=True)
class DailyTable(Table):
    """A derived table whose service date partitions can be overwritten independently.

    Input rows must include the `dated_by` timestamp, which need not be a stored column.
    """

    dated_by: str = "nearest_hour"

    def replace(self, df: DataFrame, days: Days = None) -> None:
        """Overwrite the partitions for `days` with `df`, which must contain no other dates."""
        stale_partitions = {
            partition
            for partition in self.parts()
            if days is None or partition[0] in days
        }
        self._overwrite(self._typed(df), stale_partitions, rebalance=True)

    def read(self, days: Days = None) -> DataFrame:
        """Read the rows for `days` without listing files in other date partitions."""
        return self.read_dated(days).drop("service_date")

    def read_dated(self, days: Days = None) -> DataFrame:
        """Like `read`, but include the `service_date` column."""
        paths = [self.path] if days is None else self._day_folders(days)
        return self._scan(columns(self.schema, self.partitioning), paths)


@dataclass(frozen=True)
class SnapshotTable(Table):
    """A table whose entire contents are replaced atomically.

    It keeps two copies. A write overwrites the inactive copy, then activates it by adding a version
    marker. A failed write leaves the old copy active, and new rows can be derived from the old.
    """

    def _version(self) -> int:
        markers = storage.glob_paths(self.spark, self.path, "_versions/*")
        return max((int(marker.rpartition("/")[2]) for marker in markers), default=0)

    def _copy(self, version: int) -> str:
        return f"{self.path}/copy-{version % 2}"

    def create(self) -> None:
        super().create()
        storage.make_folder(self.spark, self._copy(0))

    def data_folder(self) -> str:
        return self._copy(self._version())

    def is_written(self) -> bool:
        """Return whether at least one write has succeeded."""
        return self._version() > 0

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, creating it if needed."""
        version = self._version() + 1
        self._typed(df).write.mode("overwrite").parquet(self._copy(version))
        storage.make_folder(self.spark, f"{self.path}/_versions/{version}")

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first write."""
        version = self._version()
        return self._scan(self.schema, [self._copy(version)] if version else [])


def open_table(spark: SparkSession, path: str) -> Table:
    """Open the table at `path` using its stored table type and schema."""
    definition = TableDefinition.stored_in(spark, path)
    if definition is None:
        raise FileNotFoundError(f"No table has been created at {path}.")
    table_classes = {
        cls.__name__: cls for cls in (LoadTable, DailyTable, SnapshotTable)
    }
    return table_classes[definition.kind](
        spark, path, definition.schema, definition.dated_by
    )


@dataclass(frozen=True)
class Bookmarks:
    """Timestamps that track a job's progress. Each is an empty folder, so adding one is atomic."""

    spark: SparkSession
    path: str

    def add(self, timestamp: dt.datetime) -> None:
        storage.make_folder(
            self.spark, f"{self.path}/{timestamp.isoformat().replace(':', '')}"
        )

    def latest(self, before: dt.datetime | None = None) -> dt.datetime | None:
        """Return the latest bookmark (earlier than `before`, if given), or None if none exists."""
        names = (
            path.rpartition("/")[2]
            for path in storage.glob_paths(self.spark, self.path, "*")
        )
        timestamps = map(dt.datetime.fromisoformat, names)
        return max(
            (ts for ts in timestamps if before is None or ts < before), default=None
        )
