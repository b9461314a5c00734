"""Append-only hourly counts, emitted once for consumers that cannot handle updates."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from kerbflow.functions.clock import timestamp_literal
from kerbflow.plans.warehouse import star
from kerbflow.sources.tables import Bookmarks, DailyTable, LoadTable
from kerbflow.streaming.availability import ZONE_HOUR_SCHEMA, PartialSums

# Polls have been seen to reach the lake up to two days late.
DEFAULT_WAIT_HOURS = 72


class ClosedHours:
    """Job that appends counts of enabled vehicles to `published` as their hourly windows close.

    An hour closes once `wait_hours` distinct later hours have sightings. Unlike with a watermark,
    a bad timestamp advances the cutoff by only one hour, however large the clock skew. No data is
    dropped: arrivals for a closed hour are counted in `late`, where retractions count negatively.
    """

    def __init__(
        self, spark: SparkSession, root: str, wait_hours: int = DEFAULT_WAIT_HOURS
    ):
        self.wait_hours = wait_hours
        self._sums = PartialSums(
            spark, f"{root}/journal", ZONE_HOUR_SCHEMA, ["no_of_vehicles"]
        )
        self._limits = Bookmarks(spark, f"{root}/closed_before")
        self.published = LoadTable(
            spark, f"{root}/published", self._sums.schema, "nearest_hour"
        )
        self.late = DailyTable(spark, f"{root}/late", self._sums.schema)
        self.published.create()
        self.late.create()

    def __call__(self, sightings: DataFrame, load_id: str) -> None:
        affected_days = self._sums.add(star.count_free_floating(sightings), load_id)
        cutoff = self._first_open_hour()
        if closed_days := {day for day in affected_days if day <= cutoff.date()}:
            self.late.replace(self._unpublished(closed_days, cutoff), closed_days)

        open_counts = self.open_hours()
        hours = sorted(open_counts.select(collect_set("nearest_hour")).first()[0])
        if len(hours) > self.wait_hours:
            new_cutoff = hours[-self.wait_hours]
            final_counts = open_counts.filter(
                col("nearest_hour") < timestamp_literal(new_cutoff)
            )
            self.published.append(
                final_counts, f"from-{cutoff.date()}T{cutoff.hour:02}", rebalance=True
            )
            self._limits.add(new_cutoff)

    def open_hours(self) -> DataFrame:
        """Return the running counts for hours that have not closed yet."""
        cutoff = self._first_open_hour()
        totals = self._sums.totals(
            {day for day in self._sums.days() if day >= cutoff.date()}
        )
        return totals.filter(col("nearest_hour") >= timestamp_literal(cutoff))

    def all_counts(self) -> DataFrame:
        """Return counts of all enabled sightings so far by `state`: published, late or open."""
        published = self.published.read().withColumn("state", lit("published"))
        late = self.late.read().withColumn("state", lit("late"))
        return published.union(late).union(
            self.open_hours().withColumn("state", lit("open"))
        )

    def _first_open_hour(self) -> dt.datetime:
        return self._limits.latest() or dt.datetime.min

    def _unpublished(self, days: set[dt.date], cutoff: dt.datetime) -> DataFrame:
        totals = self._sums.totals(days).filter(
            col("nearest_hour") < timestamp_literal(cutoff)
        )
        negated_published = self.published.read(days).withColumn(
            "no_of_vehicles", -col("no_of_vehicles")
        )
        net_count = F.sum("no_of_vehicles").alias("no_of_vehicles")
        deltas = (
            totals.union(negated_published)
            .groupBy(*ZONE_HOUR_SCHEMA.names)
            .agg(net_count)
        )
        return deltas.filter("no_of_vehicles != 0")
