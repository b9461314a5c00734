"""Hourly availability tables, updated incrementally as polls arrive."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbflow import schemas
from kerbflow.functions import clock
from kerbflow.operators.checkpoints import materialize_with_metrics, broadcast_if_small
from kerbflow.operators.filters import filter_bbox, filter_enabled
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.warehouse import star
from kerbflow.schemas import LONG, TEXT, TIMESTAMP_NTZ, columns
from kerbflow.session import run_concurrently
from kerbflow.settings import CITY_BBOX, LAKE_OFFSET_HOURS, Box
from kerbflow.sources import feeds
from kerbflow.sources.tables import (
    DailyTable,
    Days,
    LoadTable,
    PartitionKey,
    SnapshotTable,
)
from kerbflow.streaming import runner
from kerbflow.streaming.following import start_change_stream

_PROVIDER_HOUR_SCHEMA = columns(provider_id=TEXT, nearest_hour=TIMESTAMP_NTZ)
ZONE_HOUR_SCHEMA = columns(_PROVIDER_HOUR_SCHEMA, location_id=LONG)
_STATION_HOURS_SCHEMA = columns(
    station_id=TEXT,
    hour=LONG,
    reports=LONG,
    no_of_vehicles=LONG,
    nearest_hour=TIMESTAMP_NTZ,
)
_STATIONS_SCHEMA = columns(provider_id=TEXT, station_id=TEXT, qnr=LONG, weight=LONG)


class PartialSums:
    """Journal of per-batch partial sums, from which any day's totals can be rebuilt."""

    def __init__(
        self, spark: SparkSession, path: str, keys: StructType, measures: Sequence[str]
    ):
        self.keys = keys.names
        self.measures = measures
        self.schema = columns(keys, **dict.fromkeys(measures, LONG))
        self._journal = LoadTable(spark, path, self.schema, dated_by="nearest_hour")
        self._journal.create()

    def add(self, sums: DataFrame, load_id: str) -> Days:
        """Record a batch's sums by `hour` and return the affected days."""
        timestamped = sums.withColumn("nearest_hour", clock.hour_start("hour"))
        self._journal.append(timestamped, load_id)
        return self._journal.days_of(load_id)

    def correct(self, sums: DataFrame, partitions: Collection[PartitionKey]) -> Days:
        """Overwrite journal partitions with sums by `load_id` and `hour`, and return their days."""
        self._journal.rewrite(
            sums.withColumn("nearest_hour", clock.hour_start("hour")), partitions
        )
        return {day for day, _ in partitions}

    def days(self) -> Days:
        """Return the days written by any batch."""
        return self._journal.days()

    def totals(self, days: Days) -> DataFrame:
        """Return the totals for `days` across all batches so far."""
        agg_exprs = (F.sum(name).alias(name) for name in self.measures)
        return self._journal.read(days).groupBy(*self.keys).agg(*agg_exprs)


class _RunningTotals:
    """Maintains totals across all batches in `table`, which is derived, so a retry repairs it."""

    def __init__(
        self, spark: SparkSession, root: str, keys: StructType, *measures: str
    ):
        self._sums = PartialSums(spark, f"{root}/journal", keys, measures)
        self.table = DailyTable(spark, f"{root}/totals", self._sums.schema)
        self.table.create()

    def _add(self, sums: DataFrame, load_id: str) -> None:
        self._restate(self._sums.add(sums, load_id))

    def _restate(self, days: Days) -> None:
        if days:
            self.table.replace(self._sums.totals(days), days)


class RunningCounts:
    """Counts a stream's sightings of enabled vehicles per provider, hour and zone.

    Counts are kept in Spark's state store and each batch writes only those it updates, so its cost
    is independent of history. There is no watermark, so late sightings are always counted. State
    grows with hours and zones, but not with fleet size. Sightings cannot be retracted; use
    `HourlyAvailability` if batches can be replaced.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = columns(ZONE_HOUR_SCHEMA, no_of_vehicles=LONG)
        self.changes = LoadTable(spark, path, schema, "nearest_hour")
        self.changes.create()

    def start(
        self, sightings: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming aggregation, resuming from the state in `checkpoint`."""
        counts = star.count_free_floating(sightings)
        timestamped = counts.withColumn("nearest_hour", clock.hour_start("hour"))
        write_batch = partial(self.changes.append, rebalance=True)
        return runner.start(timestamped, write_batch, checkpoint, every, mode="update")

    def read(self, days: Days = None) -> DataFrame:
        """Return current counts for `days`. Counts only increase, so the maximum is the latest."""
        latest_count = F.max("no_of_vehicles").alias("no_of_vehicles")
        return self.changes.read(days).groupBy(ZONE_HOUR_SCHEMA.names).agg(latest_count)


class HourlyAvailability(_RunningTotals):
    """Job that counts sightings of enabled vehicles per provider, hour and zone.

    Reprocessing a load ID overwrites its previous counts, even if the rows differ.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, ZONE_HOUR_SCHEMA, "no_of_vehicles")

    def __call__(self, sightings: DataFrame, load_id: str) -> None:
        self._add(star.count_free_floating(sightings), load_id)


def _build_station_lookup(station_loc: DataFrame, providers: DataFrame) -> DataFrame:
    stations = star.dedup_stations(station_loc).withColumn("weight", lit(1))
    matched_stations = stations.join(
        star.dim_provider(providers), "provider_id", "left_semi"
    )
    return broadcast_if_small(matched_stations.to(_STATIONS_SCHEMA))


class StationAvailability(_RunningTotals):
    """Job that sums the reports and vehicles of renting stations per provider, hour and zone.

    Stations are deduplicated per provider and zone, ignoring differences in name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        station_loc: DataFrame,
        providers: DataFrame,
    ):
        super().__init__(spark, root, ZONE_HOUR_SCHEMA, "reports", "no_of_vehicles")
        self._stations = _build_station_lookup(station_loc, providers)

    def __call__(self, status: DataFrame, load_id: str) -> None:
        self._add(star.sum_zone_hours(status, self._stations), load_id)


class LiveStationAvailability(_RunningTotals):
    """Variant of `StationAvailability` for a lake whose stations and providers also change.

    Hourly sums are stored for every station, including those not yet in the lookup. When the
    lookups change, only the changed stations are joined to those sums, and the affected days are
    recomputed in a single job.
    """

    def __init__(self, lake: Lake, root: str):
        super().__init__(
            lake.spark, root, ZONE_HOUR_SCHEMA, "reports", "no_of_vehicles"
        )
        self.lake = lake
        self._hours = LoadTable(
            lake.spark, f"{root}/station_hours", _STATION_HOURS_SCHEMA, "nearest_hour"
        )
        self._counted = SnapshotTable(lake.spark, f"{root}/stations", _STATIONS_SCHEMA)
        self._hours.create()
        self.refresh_stations()

    def start(
        self, checkpoint: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Stream changes to the lake's status reports, stations and providers."""
        lookups = [self.lake.station_loc, self.lake.providers]
        lookup_kwargs = {"lookups": lookups, "on_new_lookups": self.refresh_stations}
        return start_change_stream(
            [self.lake.station_status],
            self,
            checkpoint,
            every,
            max_files,
            **lookup_kwargs,
        )

    def __call__(self, status: DataFrame, load_id: str) -> None:
        hourly_sums = star.sum_station_hours(status).withColumn(
            "nearest_hour", clock.hour_start("hour")
        )
        self._hours.append(hourly_sums, load_id, rebalance=True)
        self._add(
            star.sum_over_zones(self._hours.read_load(load_id), self._stations), load_id
        )

    def refresh_stations(self) -> None:
        """Recompute the sums for added, removed or moved stations. Safe to retry."""
        self._stations = _build_station_lookup(
            self.lake.station_loc.read(), self.lake.providers.read()
        )
        combined = self._stations.unionByName(self._counted.read())
        station_diff = (
            combined.groupBy(combined.columns)
            .count()
            .filter("count = 1")
            .select("station_id")
        )
        changed_stations, metrics = materialize_with_metrics(
            station_diff, stations=count("*")
        )
        if not metrics["stations"]:
            return
        affected_rows = self._hours.read_loads().join(
            broadcast_if_small(changed_stations), "station_id", "left_semi"
        )
        partitions = self._hours.parts_holding(affected_rows)
        sums = star.sum_over_zones(
            self._hours.read_parts(partitions), self._stations, "load_id"
        )
        self._restate(self._sums.correct(sums, partitions))
        self._counted.replace(self._stations)


class DailyCutoff(_RunningTotals):
    """Job that counts enabled vehicles per provider and hour, split into on-time and late.

    A document is late if it lands after the nightly load of its day, which runs at midnight UTC.
    Late documents are also stored in full in `late_documents` so their days can be backfilled.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        box: Box = CITY_BBOX,
        offset: clock.TimeZoneSpec = LAKE_OFFSET_HOURS,
    ):
        super().__init__(
            spark, root, _PROVIDER_HOUR_SCHEMA, "no_of_vehicles", "late_vehicles"
        )
        self.box = box
        self.offset = offset
        self.late_documents = LoadTable(
            spark, f"{root}/late_documents", schemas.DOCUMENTS
        )
        self.late_documents.create()

    def __call__(self, documents: DataFrame, load_id: str) -> None:
        run_concurrently(
            documents.sparkSession,
            lambda: self._add(self._count(documents), load_id),
            lambda: self.late_documents.append(self._late(documents), load_id),
        )

    @staticmethod
    def _missed_its_load(poll_time: Column | str) -> Column:
        return col("fetched_at").cast("date") > clock.service_date(poll_time)

    def _count(self, documents: DataFrame) -> DataFrame:
        sightings = filter_bbox(feeds.scan_sightings(documents, self.offset), self.box)
        is_late = self._missed_its_load("last_updated")
        return (
            filter_enabled(sightings)
            .filter("provider_id IS NOT NULL")
            .groupBy(
                "provider_id", clock.nearest_epoch_hour("last_updated").alias("hour")
            )
            .agg(
                count_if(~is_late).alias("no_of_vehicles"),
                count_if(is_late).alias("late_vehicles"),
            )
        )

    def _late(self, documents: DataFrame) -> DataFrame:
        poll_time = clock.to_local_time(clock.epoch_to_timestamp("polled"), self.offset)
        valid_documents = feeds.filter_valid_documents(
            feeds.parse_envelopes(documents, feeds.VEHICLES)
        )
        return valid_documents.filter(self._missed_its_load(poll_time))


class WeatherJoin:
    """Job that joins hourly vehicle counts to weather observations, regardless of arrival order.

    Sightings are aggregated before being buffered for the join, so state does not grow with fleet
    size. Expects the stream returned by `combine`.
    """

    def __init__(self, spark: SparkSession, root: str):
        weather_schema = columns(weather_id=LONG, nearest_hour=TIMESTAMP_NTZ)
        self._counts = PartialSums(
            spark, f"{root}/counts", ZONE_HOUR_SCHEMA, ["no_of_vehicles"]
        )
        self._observations = LoadTable(
            spark, f"{root}/observations", weather_schema, "nearest_hour"
        )
        self.table = DailyTable(spark, f"{root}/matched", schemas.FACT)
        self.table.create()

    @staticmethod
    def combine(vehicle_log: DataFrame, weather_log: DataFrame) -> DataFrame:
        """Union both streams so that a single checkpoint tracks them."""
        sightings = vehicle_log.filter("qnr IS NOT NULL").selectExpr(
            "false AS is_weather", "last_updated", "provider_id", "qnr", "is_disabled"
        )
        observations = weather_log.selectExpr(
            "true AS is_weather", "time_request", "id"
        )
        return sightings.unionByName(observations, allowMissingColumns=True)

    def __call__(self, batch: DataFrame, load_id: str) -> None:
        counts = star.count_free_floating(batch.filter("NOT is_weather"))
        observations = batch.filter("is_weather").select(
            col("id").alias("weather_id"),
            clock.nearest_hour("time_request").alias("nearest_hour"),
        )
        counted_days, _ = run_concurrently(
            batch.sparkSession,
            lambda: self._counts.add(counts, load_id),
            lambda: self._observations.append(observations, load_id),
        )
        if days := counted_days | self._observations.days_of(load_id):
            joined = self._counts.totals(days).join(
                self._observations.read(days), "nearest_hour"
            )
            self.table.replace(joined, days)
