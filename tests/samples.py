"""Builders for small test inputs. All generated data is synthetic."""

import datetime as dt
import json
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow import schemas

TABLES = {
    "vehicle_feed": schemas.DOCUMENTS,
    "station_feed": schemas.STATION_DOCUMENTS,
    "provider_feed": schemas.DOCUMENTS,
    "weather_feed": schemas.DOCUMENTS,
    "zone_features": schemas.ZONE_FEATURES,
    "vehicle_log": schemas.VEHICLE_LOG,
    "legacy_log": schemas.LEGACY_LOG,
    "station_status": schemas.STATION_STATUS,
    "station_loc": schemas.STATION_LOC,
    "providers": schemas.PROVIDERS,
    "weather_log": schemas.WEATHER_LOG,
    "weather_info": schemas.WEATHER_INFO,
}

START = dt.datetime(2024, 12, 9)
at = dt.datetime.fromisoformat


def hour(count: float) -> dt.datetime:
    """Return the timestamp `count` hours after `START` (a Monday at 00:00)."""
    return START + dt.timedelta(hours=count)


def to_epoch_seconds(timestamp: dt.datetime) -> int:
    return int(timestamp.replace(tzinfo=dt.UTC).timestamp())


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r)) for r in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def with_row_counter(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator incremented each time a row is computed."""
    row_counter = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), row_counter


def write_parquet(path: Path, schema: StructType, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_tables(data_dir: Path, **rows: list[tuple]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", schema, rows.get(name, []))
    return str(data_dir)


def documents(spark: SparkSession, *bodies: str | None) -> DataFrame:
    return make_df(
        spark, schemas.DOCUMENTS, [(i, START, body) for i, body in enumerate(bodies)]
    )


def poll(array_key: str, records: list, time: dt.datetime = START) -> str:
    return json.dumps(
        {"last_updated": to_epoch_seconds(time), "data": {array_key: records}}
    )


def weather_response(time: dt.datetime = START, code: int = 800, **overrides) -> str:
    response = {
        "dt": to_epoch_seconds(time),
        "coord": {"lat": 47.38, "lon": 8.54},
        "main": {"temp": 4.5, "feels_like": 2},
        "weather": [{"id": code, "main": "Clear", "description": "open sky"}],
    }
    return json.dumps(response | overrides)


def sighting(
    vehicle_id, time, lat=47.37, lon=8.53, qnr=1, provider="glyvo", disabled=False
) -> tuple:
    return (vehicle_id, provider, lat, lon, disabled, False, time, f"Zone {qnr}", qnr)


def station_report(station_id, time, num_bikes_available, renting=True) -> tuple:
    return (station_id, True, renting, True, num_bikes_available, time)


def ring(west: float, south: float, east: float, north: float) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def feature(index: int, *polygons: list, epsg: int = 4326) -> tuple:
    geometry = json.dumps({"type": "MultiPolygon", "coordinates": polygons})
    return (index, f"Zone {index}", index, "District", 1, epsg, geometry)


def metres(lat_a: float, lon_a: float, lat_b: float, lon_b: float) -> float:
    cos_lat_product = math.cos(math.radians(lat_a)) * math.cos(math.radians(lat_b))
    sin_half_dlat, sin_half_dlon = (
        math.sin(math.radians(delta) / 2) for delta in (lat_b - lat_a, lon_b - lon_a)
    )
    return (
        2
        * 6_371_000
        * math.asin(math.sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2))
    )
