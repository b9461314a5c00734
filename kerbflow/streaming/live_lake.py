"""Load polls using as-of joins against provider and station snapshots."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, struct, when
from pyspark.sql.types import StructType

from kerbflow import schemas
from kerbflow.functions.clock import service_date
from kerbflow.operators import filters
from kerbflow.operators.checkpoints import materialize_with_metrics
from kerbflow.operators.containment import ZoneIndex
from kerbflow.operators.skew import join_lookup
from kerbflow.plans.lake.jobs import load_documents
from kerbflow.plans.lake.transforms import DEFAULT_RULES, LoadRules
from kerbflow.schemas import TEXT, TIMESTAMP_NTZ, columns
from kerbflow.session import run_concurrently
from kerbflow.sources import feeds
from kerbflow.sources.tables import Days, LoadTable
from kerbflow.streaming.validity import ValidityIndex

_REFERENCE_FEEDS = {
    "providers": feeds.PROVIDERS,
    "information": feeds.STATION_INFORMATION,
}
_POLL_FEEDS = {"vehicles": feeds.VEHICLES, "status": feeds.STATION_STATUS}
# For each poll feed, the reference feeds it joins to and the columns holding their snapshot times.
_AS_OF_JOIN_COLUMNS = {
    "vehicles": {"providers": "providers_at"},
    "status": {"providers": "providers_at", "information": "stations_at"},
}


class LiveLake:
    """Job that updates `vehicle_log` and `station_status` from polls and reference snapshots.

    Each poll is joined to the latest snapshot at or before it, falling back to the earliest. The
    snapshot times are recorded in `providers_at` and `stations_at`. Parsed polls are retained so
    they can be reprocessed when a snapshot that applies to them arrives late. A batch reads only
    the date partitions of new and affected polls, and writes each table in a single job. Expects
    the stream returned by `combine`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        zones: ZoneIndex,
        rules: LoadRules = DEFAULT_RULES,
    ):
        def create_table(
            path: str, *base_schemas: StructType, **extra_columns
        ) -> LoadTable:
            schema = columns(*base_schemas, **extra_columns)
            table = LoadTable(spark, f"{root}/{path}.parquet", schema, "last_updated")
            table.create()
            return table

        self.spark = spark
        self.zones = zones
        self.rules = rules
        self.vehicle_log = create_table(
            "vehicle_log", schemas.VEHICLE_LOG, providers_at=TIMESTAMP_NTZ
        )
        self.station_status = create_table(
            "station_status",
            schemas.STATION_STATUS,
            providers_at=TIMESTAMP_NTZ,
            stations_at=TIMESTAMP_NTZ,
        )
        self._parsed = {
            "vehicles": create_table("parsed/vehicles", schemas.VEHICLE_LOG),
            "status": create_table(
                "parsed/status", schemas.STATION_STATUS, provider_id=TEXT
            ),
        }
        self._poll_times = {
            name: create_table(f"times/{name}", last_updated=TIMESTAMP_NTZ)
            for name in _POLL_FEEDS
        }
        self.lists_in_force = {}
        for name, feed in _REFERENCE_FEEDS.items():
            self._parsed[name] = create_table(
                f"parsed/{name}", feed.record, last_updated=TIMESTAMP_NTZ
            )
            self.lists_in_force[name] = ValidityIndex(
                self._parsed[name], f"{root}/{name}_in_force"
            )

    @staticmethod
    def combine(
        vehicles: DataFrame, stations: DataFrame, providers: DataFrame
    ) -> DataFrame:
        """Union the three feed tables into one stream, tagged by the `feed` column."""
        polls = stations.unionByName(vehicles.withColumn("feed", lit("vehicles")))
        return polls.unionByName(providers.withColumn("feed", lit("providers")))

    def __call__(self, documents: DataFrame, load_id: str) -> None:
        def run_per_feed(step, feed_names, *args) -> dict:
            jobs = (partial(step, name, load_id, *args) for name in feed_names)
            return dict(zip(feed_names, run_concurrently(self.spark, *jobs)))

        run_per_feed(self._store, self._parsed, documents)
        run_per_feed(
            self._load, _POLL_FEEDS, run_per_feed(self._index, _REFERENCE_FEEDS)
        )

    def _store(self, name: str, load_id: str, batch: DataFrame) -> None:
        """Store a feed's records and poll times. An empty snapshot is stored as a null row."""
        rules = self.rules
        table = self._parsed[name]
        is_reference = name in _REFERENCE_FEEDS
        feed = (
            _REFERENCE_FEEDS[name]
            if is_reference
            else rules.published(_POLL_FEEDS[name])
        )

        def extract_records(parsed: DataFrame) -> DataFrame:
            records = feeds.records_of(
                parsed, feed, rules.offset, keep_empty=is_reference
            )
            if name == "vehicles":
                filtered = filters.filter_providers(records, rules.providers)
                zoned = self.zones.assign(filters.filter_bbox(filtered, rules.box))
                return filters.drop_unzoned(zoned).withColumnRenamed(
                    "bike_id", "vehicle_id"
                )
            return records.withColumnRenamed(
                "num_bikes_available", "number_vehicles_available"
            )

        load_documents(
            table,
            batch.filter(col("feed") == name),
            feed,
            extract_records,
            rules,
            load_id,
        )
        if not is_reference:
            poll_times = table.read_load(load_id).select("last_updated").distinct()
            self._poll_times[name].append(poll_times, load_id)

    def _index(self, name: str, load_id: str) -> Days:
        poll_days = set().union(*(table.days() for table in self._poll_times.values()))
        return self.lists_in_force[name].update(load_id, poll_days)

    def _load(self, name: str, load_id: str, affected_days: dict[str, Days]) -> None:
        """Write this load's polls and rewrite the partitions affected by its snapshots."""
        poll_times = self._poll_times[name]
        as_of_columns = _AS_OF_JOIN_COLUMNS[name]
        days = poll_times.days() & poll_times.days_of(load_id).union(
            *(affected_days[feed] for feed in as_of_columns)
        )
        if not days:
            return
        polls, is_stale = poll_times.read_loads(days), col("load_id") == load_id
        for feed, column in as_of_columns.items():
            polls = self.lists_in_force[feed].look_up(polls, days, column, load_id)
            is_stale |= col(f"{column}_arrived")
        partition_key = struct(service_date("last_updated"), "load_id")
        polls, metrics = materialize_with_metrics(
            polls,
            stale=collect_set(when(is_stale, partition_key)),
            **{
                feed: collect_set(service_date(column))
                for feed, column in as_of_columns.items()
            },
        )
        if not (stale_partitions := set(map(tuple, metrics["stale"]))):
            return

        def read_snapshots(feed: str) -> DataFrame:
            stored = self._parsed[feed].read(metrics[feed])
            snapshots = stored.withColumnRenamed("last_updated", as_of_columns[feed])
            return snapshots.join(polls, as_of_columns[feed], "left_semi").distinct()

        snapshot_times = polls.select(
            "last_updated", *as_of_columns.values()
        ).distinct()
        providers = snapshot_times.join(
            read_snapshots("providers").drop("name", "operator"), "providers_at"
        )
        records = self._parsed[name].read_parts(stale_partitions)
        join_keys = ["last_updated", "provider_id"]
        if name == "vehicles":
            self.vehicle_log.rewrite(
                join_lookup(records, providers, join_keys, ["lat"]), stale_partitions
            )
            return
        providers = filters.filter_vehicle_types(providers, self.rules.status_types)
        reports = join_lookup(records, providers, join_keys, ["station_id"])
        join_keys = ["stations_at", "station_id"]
        stations = filters.filter_bbox(
            read_snapshots("information"), self.rules.box
        ).select(join_keys)
        self.station_status.rewrite(
            join_lookup(reports, stations, join_keys, ["last_updated"]),
            stale_partitions,
        )
