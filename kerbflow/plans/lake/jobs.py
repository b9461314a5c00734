"""Ingestion jobs that append feeds from the landing area to the lake."""

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct

from kerbflow.operators.checkpoints import materialize
from kerbflow.operators.containment import Grid, ZoneIndex
from kerbflow.operators.numbering import add_row_numbers
from kerbflow.operators.skew import LookupTable
from kerbflow.plans.lake import transforms
from kerbflow.plans.lake.store import Lake
from kerbflow.plans.lake.transforms import DEFAULT_RULES, LoadRules
from kerbflow.schemas import LONG, TIMESTAMP_NTZ, columns
from kerbflow.session import run_concurrently
from kerbflow.settings import CITY_BBOX, Box
from kerbflow.sources import feeds, weather
from kerbflow.sources.landing import Landing
from kerbflow.sources.tables import Bookmarks, LoadTable, new_load_id

log = logging.getLogger(__name__)


class Lookups:
    """The latest provider and station snapshots and the zone index, built lazily and cached.

    If a `lake` is given, each snapshot's fetch time is bookmarked there. Later loads resume from
    the bookmark, so they only read snapshots fetched since then.
    """

    def __init__(
        self, landing: Landing, box: Box = CITY_BBOX, lake: Lake | None = None
    ):
        self.landing = landing.with_earlier_replies()
        self.box = box
        self.lake = lake

    def refreshed(self) -> "Lookups":
        """Return new lookups that reload the snapshots and zone boundaries."""
        return Lookups(self.landing, self.box, self.lake)

    def with_newest_lists(self) -> "Lookups":
        """Return new lookups that reload the snapshots but reuse the zone index if it is cached."""
        lookups = self.refreshed()
        if "zones" in vars(self):
            lookups.zones = self.zones
        return lookups

    @cached_property
    def providers(self) -> DataFrame:
        return transforms.build_provider_lookup(
            self._newest(Landing.providers, feeds.PROVIDERS)
        )

    @cached_property
    def stations(self) -> LookupTable:
        stations_df = self._newest(
            Landing.station_information, feeds.STATION_INFORMATION
        )
        return transforms.build_station_lookup(stations_df)

    @cached_property
    def zones(self) -> ZoneIndex:
        return ZoneIndex.of_features(self.landing.zone_features(), Grid(self.box))

    def providers_and_zones(self) -> list:
        """Return the provider lookup and zone index, building them concurrently."""
        return run_concurrently(
            self.landing.spark, lambda: self.providers, lambda: self.zones
        )

    def providers_and_stations(self) -> list:
        """Return the provider and station lookups, building them concurrently."""
        return run_concurrently(
            self.landing.spark, lambda: self.providers, lambda: self.stations
        )

    def build_all(self) -> None:
        run_concurrently(
            self.landing.spark, self.providers_and_zones, lambda: self.stations
        )

    def _newest(
        self, read_documents: Callable[[Landing], DataFrame], feed: feeds.Feed
    ) -> DataFrame:
        if self.lake is None:
            return feeds.get_latest_poll_records(read_documents(self.landing), feed)
        landing_id = self.landing.identity()
        bookmarks = Bookmarks(
            self.lake.spark, f"{self.lake.root}/newest_lists/{landing_id}/{feed.array}"
        )
        since = bookmarks.latest(before=self.landing.fetched_before)
        documents_df = read_documents(replace(self.landing, fetched_from=since))
        if poll := feeds.newest_poll(documents_df, feed):
            bookmarks.add(poll.first_fetched)
        return feeds.poll_records(documents_df, feed, poll)


def get_unstorable_documents_table(table: LoadTable) -> LoadTable:
    """Return the quarantine table for valid documents whose timestamps `table` cannot store."""
    path = f"{table.path.removesuffix('.parquet')}_unstorable.parquet"
    return LoadTable(table.spark, path, columns(doc_id=LONG, fetched_at=TIMESTAMP_NTZ))


def load_documents(
    table: LoadTable,
    documents_df: DataFrame,
    feed: feeds.Feed | None,
    transform: Callable[[DataFrame], DataFrame],
    rules: LoadRules = DEFAULT_RULES,
    load_id: str | None = None,
) -> str:
    """Parse the documents, apply `transform`, append to `table` and log skipped document counts.

    If `feed` is None, the documents are parsed as weather responses and the rows are assigned ids.
    Each body is read once, unless some documents are skipped solely for an unstorable timestamp.
    Those are read again to record them in the quarantine table.
    """
    load_id = load_id or new_load_id()
    parse = partial(feeds.parse_records, feed=feed) if feed else weather.parse_weather
    append = LoadTable.append if feed else append_with_id
    skip_counter = feeds.SkippedDocumentCounter(
        parse(documents_df, strict=rules.strict)
    )
    append(table, transform(skip_counter.documents), load_id)

    skipped = skip_counter.counts()
    quarantine = get_unstorable_documents_table(table)
    if skipped is None:
        skipped = dict(parse(documents_df).groupBy("defect").count().dropna().collect())
    if skipped:
        log.info(
            "Load %s into %s skipped these documents: %s", load_id, table.path, skipped
        )
    if count := skipped.get(feeds.UNSTORABLE_TIME):
        log.warning(
            "%d document(s) have a time that cannot be stored; see %s",
            count,
            quarantine.path,
        )
    if count or quarantine.has_load(load_id):
        quarantine.append(
            parse(documents_df).filter(col("defect") == feeds.UNSTORABLE_TIME), load_id
        )
    return load_id


def append_with_id(
    table: LoadTable, observations: DataFrame, load_id: str | None = None
) -> str:
    """Append weather observations, assigning ids in time order after the maximum existing id.

    Fact tables reference these ids, so rerunning a load preserves its existing rows and only
    inserts the missing observations.
    """
    load_id = load_id or new_load_id()
    table.create()
    is_current_load = col("load_id") == load_id
    max_id, existing_count = (
        table.read_loads().select(F.max("id"), count_if(is_current_load)).first()
    )
    existing_df = table.read_load(load_id)
    if existing_count:
        existing_df = materialize(existing_df)
        values = struct(*(name for name in table.schema.names if name != "id"))

        def number_duplicates(df: DataFrame, order_col: str) -> DataFrame:
            row_number = F.row_number().over(
                Window.partitionBy(values).orderBy(order_col)
            )
            return df.withColumns({"values": values, "copy": row_number})

        incoming_df = number_duplicates(observations, "doc_id")
        observations = incoming_df.join(
            number_duplicates(existing_df, "id"), ["values", "copy"], "left_anti"
        )
    numbered_df = add_row_numbers(
        observations, ["time_request", "doc_id"], "id", after=max_id or 0
    )
    return table.append(existing_df.union(numbered_df.to(table.schema)), load_id)


def load_vehicles(
    table: LoadTable,
    lookups: Lookups,
    rules: LoadRules,
    documents_df: DataFrame,
    load_id: str | None,
) -> str:
    """Append sightings for the configured fleets, enriched with their zones."""

    def transform(polls_df: DataFrame) -> DataFrame:
        return transforms.build_vehicle_log(
            polls_df, *lookups.providers_and_zones(), rules
        )

    return load_documents(
        table, documents_df, rules.published(feeds.VEHICLES), transform, rules, load_id
    )


def load_station_status(
    table: LoadTable,
    lookups: Lookups,
    rules: LoadRules,
    documents_df: DataFrame,
    load_id: str | None,
) -> str:
    """Append status records for the bike stations within the bounding box."""

    def transform(polls_df: DataFrame) -> DataFrame:
        return transforms.build_station_status(
            polls_df, *lookups.providers_and_stations(), rules
        )

    feed = rules.published(feeds.STATION_STATUS)
    return load_documents(table, documents_df, feed, transform, rules, load_id)


def load_weather(
    table: LoadTable, rules: LoadRules, documents_df: DataFrame, load_id: str | None
) -> str:
    """Append one observation with a sequential id for each valid weather response."""
    transform = partial(weather.observations_of, offset=rules.offset)
    return load_documents(table, documents_df, None, transform, rules, load_id)


class LakeLoader:
    """Loads documents from a landing area into a lake.

    Each method appends one load to its table, creating the table if needed, and returns the load
    id. Rerunning with the same id replaces that load; without an id, each call appends a new load.
    """

    def __init__(
        self,
        landing: Landing,
        lake: Lake,
        rules: LoadRules = DEFAULT_RULES,
        lookups: Lookups | None = None,
    ):
        self.landing = landing
        self.lake = lake
        self.rules = rules
        self.lookups = lookups or Lookups(landing, rules.box, lake)

    def vehicles(self, load_id: str | None = None) -> str:
        """Load sightings for the configured fleets, enriched with their zones."""
        table = self.lake.vehicle_log
        documents_df = self.landing.vehicles()
        return load_vehicles(table, self.lookups, self.rules, documents_df, load_id)

    def unzoned_vehicles(self, load_id: str | None = None) -> str:
        """Load sightings for the configured fleets without zones, using the legacy time offset."""
        return self._unzoned(self.lake.legacy_log, transforms.unzoned_vehicles, load_id)

    def ebikes(self, load_id: str | None = None) -> str:
        """Load free-floating e-bikes from all providers, using the legacy time offset."""
        return self._unzoned(self.lake.ebike_log, transforms.ebikes, load_id)

    def station_status(self, load_id: str | None = None) -> str:
        """Load status records for the bike stations within the bounding box."""
        table = self.lake.station_status
        documents_df = self.landing.station_status()
        return load_station_status(
            table, self.lookups, self.rules, documents_df, load_id
        )

    def stations(self, load_id: str | None = None) -> str:
        """Load station locations, enriched with their zones."""
        feed = feeds.STATION_INFORMATION
        documents_df = self.landing.station_information()

        def transform(snapshots_df: DataFrame) -> DataFrame:
            records_df = feeds.records_of(snapshots_df, feed)
            providers_df, zone_index = self.lookups.providers_and_zones()
            return transforms.build_station_locations(
                records_df, providers_df, zone_index, self.rules
            )

        return load_documents(
            self.lake.station_loc, documents_df, feed, transform, self.rules, load_id
        )

    def providers(self, load_id: str | None = None) -> str:
        """Load the records from all provider snapshots."""
        feed = feeds.PROVIDERS
        documents_df = self.landing.providers()
        transform = partial(feeds.records_of, feed=feed)
        return load_documents(
            self.lake.providers, documents_df, feed, transform, self.rules, load_id
        )

    def weather(self, load_id: str | None = None) -> str:
        """Load one observation with a sequential id for each valid weather response."""
        return load_weather(
            self.lake.weather_log, self.rules, self.landing.weather(), load_id
        )

    def weather_conditions(self, load_id: str | None = None) -> str:
        """Load the description of the first condition in each weather response."""
        conditions_df = transforms.extract_primary_conditions(self.landing.weather())
        return self.lake.weather_info.append(conditions_df, load_id)

    def polls(self, load_id: str | None = None) -> str:
        """Load vehicles and station status concurrently."""
        return self._together(load_id, self.vehicles, self.station_status)

    def everything(self, load_id: str | None = None) -> str:
        """Load all six tables that the warehouse reads."""
        return self._together(
            load_id,
            self.vehicles,
            self.station_status,
            self.stations,
            self.providers,
            self.weather,
            self.weather_conditions,
        )

    def _unzoned(
        self, table: LoadTable, transform: Callable, load_id: str | None
    ) -> str:
        bound_transform = partial(
            transform, providers=self.lookups.providers, rules=self.rules
        )
        feed = self.rules.published(feeds.VEHICLES)
        return load_documents(
            table, self.landing.vehicles(), feed, bound_transform, self.rules, load_id
        )

    def _together(self, load_id: str | None, *loads) -> str:
        load_id = load_id or new_load_id()
        self.lookups.build_all()
        run_concurrently(self.lake.spark, *(partial(load, load_id) for load in loads))
        return load_id
