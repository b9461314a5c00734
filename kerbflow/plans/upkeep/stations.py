"""Station registry and change history, built from successive station lists."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number

from kerbflow import schemas
from kerbflow.functions.values import struct_field_paths, nulls_last_key
from kerbflow.operators.asof import join_asof
from kerbflow.schemas import DOUBLE, INT, TEXT, TIMESTAMP_NTZ, columns
from kerbflow.sources.tables import SnapshotTable

REGISTRY_SCHEMA = columns(schemas.STATION_LOC, action=TEXT)
HISTORY_SCHEMA = columns(
    station_id=TEXT,
    version=INT,
    name=TEXT,
    provider_id=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
)

_REGISTRY_COLUMNS = ("name", "provider_id", "lat", "lon", "qname", "qnr")
_LISTING_COLUMNS = ("name", "provider_id", "lat", "lon")


def _deduplicate_station_states(
    df: DataFrame, value_cols: tuple[str, ...], *extra_keys: str
) -> DataFrame:
    """Keep the minimum `value_cols` struct (nulls last) as `state` per station and `extra_keys`."""
    valid_rows = df.filter("station_id IS NOT NULL")
    return valid_rows.groupBy("station_id", *extra_keys).agg(
        F.min(nulls_last_key(*value_cols)).alias("state")
    )


class StationRegistry:
    """A stored table with one row per station, including the action taken by the last merge."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = SnapshotTable(spark, path, REGISTRY_SCHEMA)

    def merge(self, stations: DataFrame) -> None:
        """Upsert `stations`, retaining existing stations that are absent from the input."""
        existing = self.table.read().select(
            "station_id", nulls_last_key(*_REGISTRY_COLUMNS).alias("stored")
        )
        joined = _deduplicate_station_states(stations, _REGISTRY_COLUMNS).join(
            existing, "station_id", "full"
        )
        merged = joined.selectExpr(
            "station_id",
            "coalesce(state, stored) AS state",
            """CASE
                WHEN stored IS NULL THEN 'inserted'
                WHEN state IS NULL THEN 'absent'
                WHEN state = stored THEN 'unchanged'
                ELSE 'updated'
            END AS action""",
        )
        self.table.replace(merged.select("station_id", "state.*", "action"))


def build_change_history(listings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name, provider and position.

    A station's absence from a list does not close its validity period. Each station's window
    partition holds one row per list.
    """
    station_window = Window.partitionBy("station_id").orderBy("last_updated")
    changes = (
        _deduplicate_station_states(listings, _LISTING_COLUMNS, "last_updated")
        .withColumn("before", lag("state").over(station_window))
        .filter("NOT state <=> before")
    )
    return changes.select(
        "station_id",
        row_number().over(station_window).alias("version"),
        *struct_field_paths("state", *_LISTING_COLUMNS),
        col("last_updated").alias("valid_from"),
        lead("last_updated").over(station_window).alias("valid_to"),
    )


def join_listings_asof(status: DataFrame, listings: DataFrame) -> DataFrame:
    """Join each status record to its station's listed name and position as of the poll time."""
    value_cols = ("name", "lat", "lon")
    versions = _deduplicate_station_states(listings, value_cols, "last_updated").select(
        "station_id",
        col("last_updated").alias("listed_at"),
        *struct_field_paths("state", *value_cols),
    )
    return join_asof(status, versions, "station_id", "last_updated", "listed_at")
