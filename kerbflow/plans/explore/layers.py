"""Transformations for map layers and data previews."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count_distinct, explode, expr, lit

from kerbflow.functions.clock import service_date
from kerbflow.functions.distance import tile_x, tile_y
from kerbflow.operators.filters import filter_bbox, filter_enabled, filter_vehicle_types
from kerbflow.operators.sampling import sample_distinct
from kerbflow.settings import CITY_BBOX, LIGHT_VEHICLE_TYPES, Box


def build_map_points(
    records_df: DataFrame,
    box: Box = CITY_BBOX,
    vehicle_types: Collection[str] = LIGHT_VEHICLE_TYPES,
) -> DataFrame:
    """Build map points, one frame per poll, from records with a position and a vehicle type."""
    filtered_df = filter_vehicle_types(filter_bbox(records_df, box), vehicle_types)
    return filtered_df.select(
        "last_updated", "lat", "lon", "provider_id", "vehicle_type"
    )


def preview(
    df: DataFrame, first_by: Sequence[str] = (), num_rows: int = 5
) -> DataFrame:
    """Return the first rows by `first_by`, breaking ties on all other columns for determinism."""
    sort_cols = [*first_by, *(name for name in df.columns if name not in first_by)]
    return df.orderBy(*map(asc_nulls_last, sort_cols)).limit(num_rows)


def build_heat_grid(
    vehicle_log_df: DataFrame, zooms: Sequence[int] = (13, 15, 17)
) -> DataFrame:
    """Count sightings and distinct vehicles per provider and web map tile at each zoom level.

    The log is aggregated at the highest zoom first, since a parent tile's coordinates are a bit
    prefix of its children's.
    """
    max_zoom = max(zooms)
    per_vehicle_df = (
        filter_enabled(vehicle_log_df)
        .groupBy(
            tile_x("lon", max_zoom).alias("x"),
            tile_y("lat", max_zoom).alias("y"),
            "provider_id",
            "vehicle_id",
        )
        .count()
    )
    return (
        per_vehicle_df.withColumn("zoom", explode(lit(list(zooms))))
        .groupBy(
            "zoom",
            expr(f"shiftright(x, {max_zoom} - zoom) AS tile_x"),
            expr(f"shiftright(y, {max_zoom} - zoom) AS tile_y"),
            "provider_id",
        )
        .agg(
            F.sum("count").alias("sightings"),
            count_distinct("vehicle_id").alias("vehicles"),
        )
    )


def stratified_sample(
    vehicle_log_df: DataFrame, size: int = 50, seed: int = 1
) -> DataFrame:
    """Sample `size` distinct sightings per provider and day, deterministically for a given seed."""
    sightings_df = vehicle_log_df.select(
        "provider_id",
        service_date("last_updated").alias("service_date"),
        "vehicle_id",
        "last_updated",
        "lat",
        "lon",
    )
    return sample_distinct(sightings_df, ["provider_id", "service_date"], size, seed)
