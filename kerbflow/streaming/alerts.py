"""Alerts for renting stations that stay empty."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from kerbflow.functions.clock import hour_date, nearest_epoch_hour, hour_start
from kerbflow.operators.checkpoints import materialize, broadcast_if_small
from kerbflow.operators.runs import find_consecutive_runs, run_columns
from kerbflow.plans.reports.series import station_stock
from kerbflow.schemas import INT, LONG, TEXT, TIMESTAMP_NTZ, columns
from kerbflow.session import run_concurrently
from kerbflow.sources.tables import DailyTable, Days, LoadTable

ALERTS_SCHEMA = columns(
    station_id=TEXT, first_hour=TIMESTAMP_NTZ, last_hour=TIMESTAMP_NTZ, hours=LONG
)
_STOCK_SCHEMA = columns(station_id=TEXT, nearest_hour=TIMESTAMP_NTZ, stock=INT)
_OPEN_STREAKS_SCHEMA = columns(station_id=TEXT, hour=LONG, since=LONG)

_ONE_DAY = dt.timedelta(days=1)


class EmptyStationAlerts:
    """Job that records in `table` every streak of at least `min_hours` consecutive empty hours.

    A late report can extend, merge, split or retract streaks, but only for its own station and
    from its own date onward. Each batch therefore recomputes its stations from its earliest date,
    seeded with the streaks open at the previous midnight, and continues past its last date only
    while the streaks open at midnight differ from the stored ones. Alerts are partitioned by the
    date of the hour after they end, when they become final. Only changed partitions are rewritten.
    """

    def __init__(self, spark: SparkSession, root: str, min_hours: int = 3):
        self.min_hours = min_hours
        self._stocks = LoadTable(
            spark, f"{root}/stocks", _STOCK_SCHEMA, dated_by="nearest_hour"
        )
        self._open_at_midnight = DailyTable(
            spark, f"{root}/open_spells", _OPEN_STREAKS_SCHEMA, "midnight"
        )
        self.table = DailyTable(spark, f"{root}/alerts", ALERTS_SCHEMA, "midnight")
        self.table.create()

    def __call__(self, status: DataFrame, load_id: str) -> None:
        stocks = station_stock(status).withColumn("nearest_hour", hour_start("hour"))
        previous_stations = self._stocks.read_load(load_id).select("station_id")
        stations = broadcast_if_small(
            status.select("station_id").union(previous_stations).distinct()
        )
        self._stocks.append(stocks, load_id, rebalance=True)
        if affected_days := self._stocks.days_of(load_id):
            self._recompute(stations, min(affected_days), max(affected_days))

    def _recompute(
        self, stations: DataFrame, first_day: dt.date, last_day: dt.date
    ) -> None:
        candidate_days = sorted(day for day in self._stocks.days() if day >= first_day)
        days = candidate_days[: candidate_days.index(last_day) + 1]
        while True:
            streaks = self._spells(stations, days)
            open_streaks = (
                streaks.selectExpr(
                    "station_id", "explode(sequence(first, last)) AS hour", "since"
                )
                .filter("pmod(hour, 24) = 23")
                .withColumn("service_date", hour_date("hour"))
            )
            alerts = (
                streaks.withColumn("first", col("since"))
                .withColumn("service_date", hour_date(col("last") + 1))
                .select("station_id", *run_columns(), "service_date")
                .filter(col("hours") >= self.min_hours)
            )
            finalized_days = {
                *days,
                *(
                    day + _ONE_DAY
                    for day in (days if days == candidate_days else days[:-1])
                ),
            }
            changed_alert_days, changed_streak_days = run_concurrently(
                stations.sparkSession,
                partial(
                    _find_changed_days, self.table, stations, alerts, finalized_days
                ),
                partial(
                    _find_changed_days,
                    self._open_at_midnight,
                    stations,
                    open_streaks,
                    days,
                ),
            )
            if days == candidate_days or days[-1] not in changed_streak_days:
                break
            days = candidate_days[: 2 * len(days)]

        # Write the open streaks last, since a retry uses them to decide how far to recompute.
        _replace_station_rows(self.table, stations, alerts, changed_alert_days)
        _replace_station_rows(
            self._open_at_midnight, stations, open_streaks, changed_streak_days
        )

    def _spells(self, stations: DataFrame, days: list[dt.date]) -> DataFrame:
        """Return the stations' streaks of empty hours on `days`, with the start hour in `since`."""
        empty_hours = (
            self._stocks.read(days)
            .join(stations, "station_id", "left_semi")
            .groupBy("station_id", nearest_epoch_hour("nearest_hour").alias("hour"))
            .agg(F.max("stock").alias("stock"))
            .filter("stock = 0")
            .selectExpr("station_id", "hour", "hour AS since")
        )
        prior_streaks = self._open_at_midnight.read([days[0] - _ONE_DAY])
        hours = empty_hours.unionByName(
            prior_streaks.join(stations, "station_id", "left_semi")
        )
        return materialize(
            find_consecutive_runs(hours, ["station_id"], F.min("since").alias("since"))
        )


def _find_changed_days(
    table: DailyTable, stations: DataFrame, rows: DataFrame, days: Days
) -> list[dt.date]:
    """Return the `days` on which `rows` differ from the rows stored in `table` for `stations`."""
    stored = table.read_dated(days).join(stations, "station_id", "left_semi")
    combined = stored.unionByName(rows.filter(col("service_date").isin(*days)))
    unmatched = combined.groupBy(combined.columns).count().filter("count = 1")
    return unmatched.select(collect_set("service_date")).first()[0]


def _replace_station_rows(
    table: DailyTable, stations: DataFrame, rows: DataFrame, days: Days
) -> None:
    """Replace the rows in `table` for `stations` on `days` with `rows`."""
    if days:
        retained = table.read_dated(days).join(stations, "station_id", "left_anti")
        merged = retained.unionByName(rows.filter(col("service_date").isin(*days)))
        midnight = col("service_date").cast("timestamp_ntz")
        table.replace(merged.withColumn("midnight", midnight), days)
