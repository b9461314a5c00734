"""Data lake tables holding the append-only history of all polled data."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import StructType

from kerbflow import schemas
from kerbflow.operators.filters import filter_service_days
from kerbflow.sources.tables import Days, LoadTable


@dataclass(frozen=True)
class LakeInputs:
    """The six input DataFrames of the warehouse, independent of their source."""

    vehicle_log: DataFrame
    station_status: DataFrame
    station_loc: DataFrame
    providers: DataFrame
    weather_log: DataFrame
    weather_info: DataFrame


class Lake:
    """Lake tables under one root directory. Tables that grow with fleet size are partitioned by day.

    If `traced` is set, each row also stores the `doc_id` of its source response for lineage.
    """

    def __init__(self, spark: SparkSession, root: str, traced: bool = False):
        def make_table(
            name: str, schema: StructType, date_col: str | None = None
        ) -> LoadTable:
            table_schema = (
                schemas.columns(schema, doc_id=schemas.LONG) if traced else schema
            )
            return LoadTable(spark, f"{root}/{name}.parquet", table_schema, date_col)

        self.spark = spark
        self.root = root
        self.vehicle_log = make_table(
            "vehicle_log", schemas.VEHICLE_LOG, "last_updated"
        )
        self.legacy_log = make_table("legacy_log", schemas.LEGACY_LOG, "last_updated")
        self.ebike_log = make_table("ebike_log", schemas.EBIKE_LOG, "last_updated")
        self.station_status = make_table(
            "station_status", schemas.STATION_STATUS, "last_updated"
        )
        self.station_loc = make_table("station_loc", schemas.STATION_LOC)
        self.providers = make_table("providers", schemas.PROVIDERS)
        self.weather_log = make_table("weather_log", schemas.WEATHER_LOG)
        self.weather_info = make_table("weather_info", schemas.WEATHER_INFO)
        self.vehicle_hours = LoadTable(
            spark,
            f"{root}/vehicle_hours.parquet",
            schemas.VEHICLE_HOURS,
            "nearest_hour",
        )

    def tables(self) -> dict[str, LoadTable]:
        """Return the warehouse's six source tables, keyed by name."""
        return {field.name: getattr(self, field.name) for field in fields(LakeInputs)}

    def create(self) -> None:
        """Create each of the six source tables if it does not exist."""
        for table in self.tables().values():
            table.create()

    def summaries(self, days: Days = None) -> DataFrame:
        """Return aggregates per provider, hour and zone for the expired sightings in `days`."""
        summary_days = {
            day for day in self.vehicle_hours.days() if days is None or day in days
        }
        if not summary_days:
            return self.vehicle_hours.read_sections([])
        retained_keys = [
            f"{day}/{load_id}" for day, load_id in self.vehicle_log.parts(summary_days)
        ]
        partition_key = concat_ws("/", col("nearest_hour").cast("date"), "load_id")
        expired_df = self.vehicle_hours.read_loads(summary_days).filter(
            ~partition_key.isin(retained_keys)
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("sightings", "enabled"))
        return expired_df.groupBy("provider_id", "nearest_hour", "qnr").agg(*sum_exprs)

    def rows(self, days: Days = None) -> LakeInputs:
        """Read the observations for `days` and the full lookup tables."""
        input_dfs = {
            name: table.read(days if table.dated_by else None).drop("doc_id")
            for name, table in self.tables().items()
        }
        input_dfs["weather_log"] = filter_service_days(
            input_dfs["weather_log"], "time_request", days
        )
        return LakeInputs(**input_dfs)
