"""Row filters shared by the loads and reports. All support predicate pushdown."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from kerbflow.functions.clock import service_date, service_day_start, timestamp_literal
from kerbflow.settings import Box


def in_box(bbox: Box) -> Column:
    """Return a predicate that is true when `lat` and `lon` are strictly inside `bbox`."""
    south, north, west, east = (f"{float(bound)!r}D" for bound in bbox)
    return expr(f"lat > {south} AND lat < {north} AND lon > {west} AND lon < {east}")


def filter_bbox(df: DataFrame, bbox: Box) -> DataFrame:
    """Keep rows strictly inside `bbox`. Rows with null coordinates are dropped."""
    return df.filter(in_box(bbox))


def filter_providers(df: DataFrame, provider_ids: Collection[str]) -> DataFrame:
    """Keep rows from the given providers."""
    return df.filter(col("provider_id").isin(list(provider_ids)))


def filter_vehicle_types(df: DataFrame, vehicle_types: Collection[str]) -> DataFrame:
    """Keep rows whose `vehicle_type` exactly matches one of `vehicle_types`."""
    return df.filter(col("vehicle_type").isin(list(vehicle_types)))


def drop_unzoned(df: DataFrame) -> DataFrame:
    """Drop rows that are not in a named zone."""
    return df.filter("qname IS NOT NULL")


def filter_enabled(sightings: DataFrame) -> DataFrame:
    """Keep sightings where `is_disabled` is false (not null), including reserved vehicles."""
    return sightings.filter("NOT is_disabled")


def filter_renting(station_status: DataFrame) -> DataFrame:
    """Keep station status reports where `is_renting` is true."""
    return station_status.filter("is_renting")


def filter_service_days(
    df: DataFrame, time_col: str, days: Collection[dt.date] | None
) -> DataFrame:
    """Keep rows whose `time_col` falls on one of the service `days`, or all rows if `days` is None.

    A predicate on the rounded hour could not use Parquet statistics or database indexes, so the
    days are expressed as a range over the raw timestamp.
    """
    if days is None:
        return df
    if not days:
        return df.filter("false")
    start_day = min(days)
    end_day = max(days) + dt.timedelta(days=1)
    start_ts, end_ts = (
        timestamp_literal(service_day_start(day)) for day in (start_day, end_day)
    )
    filtered = df.filter((col(time_col) >= start_ts) & (col(time_col) < end_ts))
    if len(set(days)) == (end_day - start_day).days:
        return filtered
    return filtered.filter(service_date(time_col).isin(list(days)))
