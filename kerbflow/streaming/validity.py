"""Validity intervals for point-in-time lookups of periodically published snapshots."""

import datetime as dt
from bisect import bisect_left
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    explode,
    expr,
    lag,
    lead,
    struct,
    when,
)

from kerbflow.functions.clock import service_date
from kerbflow.schemas import TEXT, TIMESTAMP_NTZ, columns
from kerbflow.sources.tables import DailyTable, Days, LoadTable

INTERVALS_SCHEMA = columns(
    listed_at=TIMESTAMP_NTZ,
    valid_from=TIMESTAMP_NTZ,
    valid_before=TIMESTAMP_NTZ,
    delivered_by=TEXT,
)


class ValidityIndex:
    """Daily index of validity intervals for the snapshots stored in `self.lists`.

    A snapshot consists of all rows with the same `last_updated`. It is valid until the next one,
    and the earliest snapshot also applies to all earlier times. Each day's intervals cover the whole
    day, with null for an unbounded end, so a lookup reads no other day. An interval has one row per
    load that contributed pages to its snapshot.
    """

    def __init__(self, snapshots: LoadTable, path: str):
        self.lists = snapshots
        self.table = DailyTable(snapshots.spark, path, INTERVALS_SCHEMA, "midnight")
        self.table.create()

    def update(self, load_id: str, required_days: Collection[dt.date]) -> set[dt.date]:
        """Index a load's snapshots and any missing `required_days`; return the days the load affects.

        An indexed or required day is affected if the load has snapshots on that day or on the day
        it carries a snapshot forward from. Other days already in the index are left unchanged.
        """
        if not (snapshot_days := sorted(self.lists.days())):
            return set()
        load_days = self.lists.days_of(load_id)
        indexed_days = self.table.days()
        source_by_day = {
            day: snapshot_days[max(bisect_left(snapshot_days, day) - 1, 0)]
            for day in {*indexed_days, *required_days}
        }
        affected_days = {
            day for day, source in source_by_day.items() if {day, source} & load_days
        }
        if stale_days := affected_days | (set(required_days) - indexed_days):
            self.table.replace(
                self._intervals({day: source_by_day[day] for day in stale_days}),
                stale_days,
            )
        return affected_days

    def look_up(
        self, polls_df: DataFrame, days: Days, output_col: str, load_id: str
    ) -> DataFrame:
        """Add `output_col`, the timestamp of the snapshot valid as of each row's `last_updated`.

        Rows must fall on `days`. The `<output_col>_arrived` flag indicates whether the given load
        contributed pages to that snapshot. Each row is joined to every interval of its day, so pass
        one row per poll rather than per record.
        """
        index_df = self.table.read_dated(days)
        arrived_flag = bool_or(col("delivered_by") == load_id).alias(
            f"{output_col}_arrived"
        )
        intervals_df = index_df.groupBy(index_df.drop("delivered_by").columns).agg(
            arrived_flag
        )
        outside_interval = expr(
            "last_updated < valid_from OR last_updated >= valid_before"
        )
        return (
            polls_df.withColumn("service_date", service_date("last_updated"))
            .join(intervals_df, "service_date")
            .filter(~outside_interval.eqNullSafe(True))
            .select(
                *polls_df.columns,
                col("listed_at").alias(output_col),
                f"{output_col}_arrived",
            )
        )

    def _intervals(self, source_by_day: dict[dt.date, dt.date]) -> DataFrame:
        """Build each day's validity intervals, given the source day of its initial snapshot."""
        day_pairs = pa.table(
            {"day": list(source_by_day), "source": list(source_by_day.values())}
        )
        days_df = self.lists.spark.createDataFrame(day_pairs)
        records_df = self.lists.read_loads({*source_by_day, *source_by_day.values()})
        snapshots_df = records_df.groupBy(
            service_date("last_updated").alias("source"),
            col("last_updated").alias("listed_at"),
        ).agg(collect_set("load_id").alias("loads"))

        snapshot = struct("listed_at", "loads")
        daily_bounds_df = snapshots_df.groupBy("source").agg(
            F.min(snapshot).alias("first"), F.max(snapshot).alias("last")
        )
        initial_df = days_df.join(daily_bounds_df, "source").selectExpr(
            "day", "inline(array(if(source < day, last, first)))"
        )
        same_day_df = snapshots_df.filter(col("source").isin(list(source_by_day)))
        day_window = Window.partitionBy("day").orderBy("listed_at")
        has_previous = lag("listed_at").over(day_window).isNotNull()
        return (
            initial_df.filter(service_date("listed_at") != col("day"))
            .union(same_day_df)
            .withColumn("valid_from", when(has_previous, col("listed_at")))
            .withColumn("valid_before", lead("listed_at").over(day_window))
            .withColumn("delivered_by", explode("loads"))
            .withColumn("midnight", col("day").cast("timestamp_ntz"))
        )
