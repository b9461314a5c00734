"""Reassign stored sightings and stations to zones using new neighbourhood boundaries."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from kerbflow.operators.containment import ZoneIndex
from kerbflow.plans.lake.store import Lake
from kerbflow.schemas import LONG, TEXT, columns
from kerbflow.session import run_concurrently
from kerbflow.sources.routing import append_routed
from kerbflow.sources.tables import Days, LoadTable

_ZONED_TABLES = ("vehicle_log", "station_loc")


class Rezoning:
    """Rezoned copies of lake tables under `root`, with prior zones in `old_qname` and `old_qnr`.

    Rows that match no named zone are routed to tables of the same names under `root/outside`.
    """

    def __init__(self, spark: SparkSession, root: str):
        def build_tables(path: str) -> dict[str, LoadTable]:
            base_tables = {
                name: getattr(Lake(spark, path), name) for name in _ZONED_TABLES
            }
            return {
                name: replace(
                    table, schema=columns(table.schema, old_qname=TEXT, old_qnr=LONG)
                )
                for name, table in base_tables.items()
            }

        self.inside = build_tables(root)
        self.outside = build_tables(f"{root}/outside")

    def restate(self, lake: Lake, zones: ZoneIndex, days: Days = None) -> None:
        """Rezone all stations and the sightings for `days`, overwriting their copies.

        `lake` is not modified. Each row is read and assigned a zone only once.
        """
        write_tasks = []
        for name in _ZONED_TABLES:
            source = getattr(lake, name)
            if source.is_same_as(self.inside[name]):
                raise ValueError("Restating needs a target other than its source.")
            existing = source.read(days if source.dated_by else None)
            unzoned = existing.withColumnsRenamed(
                {"qname": "old_qname", "qnr": "old_qnr"}
            )
            zoned = zones.assign(unzoned)
            is_inside = col("qname").isNotNull()
            targets = {True: self.inside[name], False: self.outside[name]}
            write_tasks.append(
                partial(append_routed, zoned, is_inside, targets, "restated", days)
            )
        run_concurrently(lake.spark, *write_tasks)

    def movements(self) -> DataFrame:
        """Count rows by `source` table, old and new zone, and outcome (kept, changed, outside)."""
        is_unchanged = "qname <=> old_qname AND qnr <=> old_qnr"

        def read_outcomes(name: str) -> DataFrame:
            inside = (
                self.inside[name]
                .read()
                .selectExpr(
                    "old_qnr",
                    "qnr AS new_qnr",
                    f"if({is_unchanged}, 'kept', 'changed') AS outcome",
                )
            )
            outside = (
                self.outside[name].read().selectExpr("old_qnr", "NULL", "'outside'")
            )
            return inside.union(outside).select(lit(name).alias("source"), "*")

        sightings, stations = map(read_outcomes, _ZONED_TABLES)
        combined = sightings.union(stations)
        return combined.groupBy(combined.columns).agg(count("*").alias("row_count"))
