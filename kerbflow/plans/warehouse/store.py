"""Parquet storage for the warehouse tables."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.functions import collect_set, explode, lit

from kerbflow import schemas
from kerbflow.sources.tables import DailyTable, LoadTable, SnapshotTable, Table


class Warehouse:
    """The star schema tables under one root directory, and a control table of fully loaded days."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.fact = DailyTable(spark, f"{root}/fact", schemas.FACT)
        self.weather = DailyTable(spark, f"{root}/weather", schemas.DIM_WEATHER)
        self.time = DailyTable(spark, f"{root}/time", schemas.DIM_TIME)
        self.location = SnapshotTable(spark, f"{root}/location", schemas.DIM_LOCATION)
        self.provider = SnapshotTable(spark, f"{root}/provider", schemas.DIM_PROVIDER)
        self._ledger = LoadTable(
            spark, f"{root}/loaded_days", schemas.columns(day=schemas.DATE)
        )

    def tables(self) -> dict[str, Table]:
        """Return the fact table and its four dimensions, keyed by name."""
        names = ("fact", "weather", "time", "location", "provider")
        return {name: getattr(self, name) for name in names}

    def create(self) -> None:
        """Create any tables that do not exist."""
        for table in (*self.tables().values(), self._ledger):
            table.create()

    def mark_loaded(self, days: Collection[dt.date]) -> None:
        """Mark `days` as fully loaded into the fact, weather and time tables."""
        day_col = explode(lit(sorted(days))).alias("day")
        self._ledger.append(self.spark.range(1, numPartitions=1).select(day_col))

    def loaded_days(self) -> set[dt.date]:
        """Return the days marked as fully loaded."""
        return set(self._ledger.read().select(collect_set("day")).first()[0])

    def register_views(self) -> None:
        """Register the current data as temp views: fact, weather, time, location, provider."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)
