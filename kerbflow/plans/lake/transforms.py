"""Transforms from parsed documents to lake rows, shared by batch and streaming loads.

Polls are processed without a shuffle as long as the lookups are small enough to broadcast.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from kerbflow import schemas, settings
from kerbflow.functions.clock import TimeZoneSpec
from kerbflow.operators.checkpoints import broadcast_if_small
from kerbflow.operators.containment import ZoneIndex
from kerbflow.operators.filters import (
    drop_unzoned,
    filter_bbox,
    filter_providers,
    filter_vehicle_types,
)
from kerbflow.operators.skew import LookupTable
from kerbflow.sources import feeds, weather


@dataclass(frozen=True)
class LoadRules:
    """Filter and time zone settings for a load.

    `arrival` restricts vehicle and status polls to on-time or late-arriving data, and `json_keys`
    maps their default JSON keys to the publisher's keys. With `strict`, an invalid document
    fails the load instead of being skipped.
    """

    box: settings.Box = settings.CITY_BBOX
    providers: tuple[str, ...] = settings.SCOOTER_PROVIDERS
    station_types: tuple[str, ...] = settings.LIGHT_VEHICLE_TYPES
    status_types: tuple[str, ...] = settings.BIKE_TYPES
    ebike_types: tuple[str, ...] = settings.EBIKE_TYPES
    offset: TimeZoneSpec = settings.LAKE_OFFSET_HOURS
    legacy_offset: TimeZoneSpec = settings.LEGACY_OFFSET_HOURS
    arrival: Literal["any", "punctual", "late"] = "any"
    strict: bool = False
    json_keys: Mapping[str, str] = field(default_factory=dict)

    def published(self, feed: feeds.Feed) -> feeds.Feed:
        """Return the vehicle or status feed with the publisher's JSON keys applied."""
        return feed.with_keys(self.json_keys)

    def poll_records(
        self, polls: DataFrame, feed: feeds.Feed, offset: TimeZoneSpec
    ) -> DataFrame:
        """Extract records from the parsed vehicle or status documents that match `arrival`."""
        if self.arrival != "any":
            arrival_filter = {"late": feeds.is_late(), "punctual": ~feeds.is_late()}[
                self.arrival
            ]
            polls = polls.filter(arrival_filter)
        return feeds.records_of(polls, self.published(feed), offset)


DEFAULT_RULES = LoadRules()


def build_provider_lookup(providers_df: DataFrame) -> DataFrame:
    """Build a lookup of id and vehicle type from the distinct rows of one provider list.

    An id listed under two names yields two rows, which duplicates the records joined to it.
    """
    return broadcast_if_small(
        providers_df.distinct().select("provider_id", "vehicle_type")
    )


def build_station_lookup(stations_df: DataFrame) -> LookupTable:
    """Build a lookup of id and coordinates from the distinct rows of one station list."""
    return LookupTable(stations_df.distinct().select("station_id", "lat", "lon"))


def _select_lake_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in `schema`, plus `doc_id` if present."""
    return df.select(*schema.names, *({"doc_id"} & set(df.columns)))


def join_feed_providers(records: DataFrame, providers: DataFrame) -> DataFrame:
    """Add the provider's vehicle type to each record, dropping records of unknown providers."""
    return records.join(providers, "provider_id")


def join_status_stations(
    status_df: DataFrame, providers: DataFrame, stations: LookupTable
) -> DataFrame:
    """Add vehicle type and station coordinates, using each status record's own `provider_id`."""
    enriched_df = join_feed_providers(status_df, providers)
    return stations.join(enriched_df, ["station_id"], spread=["doc_id", "record_idx"])


def _get_city_sightings(
    polls: DataFrame, providers: DataFrame, rules: LoadRules, offset: TimeZoneSpec
) -> DataFrame:
    records = rules.poll_records(polls, feeds.VEHICLES, offset)
    sightings = records.withColumnRenamed("bike_id", "vehicle_id")
    return join_feed_providers(filter_bbox(sightings, rules.box), providers)


def build_vehicle_log(
    polls: DataFrame,
    providers: DataFrame,
    zone_index: ZoneIndex,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the configured providers' sightings that fall within a named zone."""
    sightings = _get_city_sightings(polls, providers, rules, rules.offset)
    zoned_df = zone_index.assign(filter_providers(sightings, rules.providers))
    return _select_lake_columns(drop_unzoned(zoned_df), schemas.VEHICLE_LOG)


def unzoned_vehicles(
    polls: DataFrame, providers: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the configured providers' sightings in the bounding box, using the legacy time offset."""
    sightings = _get_city_sightings(polls, providers, rules, rules.legacy_offset)
    return _select_lake_columns(
        filter_providers(sightings, rules.providers), schemas.LEGACY_LOG
    )


def ebikes(
    polls: DataFrame, providers: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return all providers' e-bike sightings in the bounding box, using the legacy time offset."""
    sightings = _get_city_sightings(polls, providers, rules, rules.legacy_offset)
    ebikes_df = filter_vehicle_types(sightings, rules.ebike_types)
    return _select_lake_columns(
        ebikes_df.withColumnRenamed("vehicle_id", "id"), schemas.EBIKE_LOG
    )


def build_station_status(
    polls: DataFrame,
    providers: DataFrame,
    stations: LookupTable,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Return station status filtered by bounding box and vehicle type, regardless of zone."""
    records = rules.poll_records(polls, feeds.STATION_STATUS, rules.offset)
    status_df = records.withColumnRenamed(
        "num_bikes_available", "number_vehicles_available"
    )
    in_bbox_df = filter_bbox(
        join_status_stations(status_df, providers, stations), rules.box
    )
    return _select_lake_columns(
        filter_vehicle_types(in_bbox_df, rules.status_types), schemas.STATION_STATUS
    )


def build_station_locations(
    records: DataFrame,
    providers: DataFrame,
    zone_index: ZoneIndex,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Return station list records of the configured vehicle types that fall within a named zone."""
    stations_df = join_feed_providers(filter_bbox(records, rules.box), providers)
    zoned_df = zone_index.assign(filter_vehicle_types(stations_df, rules.station_types))
    return _select_lake_columns(drop_unzoned(zoned_df), schemas.STATION_LOC)


def extract_primary_conditions(documents: DataFrame) -> DataFrame:
    """Extract the code and description of the first condition in each weather response."""
    descriptions_df = weather.scan_condition_descriptions(documents)
    return _select_lake_columns(
        descriptions_df.filter("condition_idx = 0"), schemas.WEATHER_INFO
    )
