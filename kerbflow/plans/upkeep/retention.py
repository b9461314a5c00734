"""Vehicle history retention: replace expired sightings with hourly summaries.

The summaries omit vehicle ids and positions but contain everything the fact table needs.
"""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from kerbflow.functions.clock import nearest_epoch_hour, hour_start, service_date
from kerbflow.plans.lake.store import Lake
from kerbflow.sources.tables import new_load_id

log = logging.getLogger(__name__)


def expire_sightings(lake: Lake, cutoff_date: dt.date) -> list[dt.date]:
    """Summarise and archive sightings dated before `cutoff_date`, and return the expired dates.

    Summaries are written per day and load, and take effect only once their sightings are removed.
    Interrupted runs, reruns and late-arriving polls for an expired day therefore cause no data loss
    or double counting. Later days and earlier summaries are not modified.

    Nothing is deleted: partitions move to the lake's `expired` directory, which no job reads.
    """
    sightings = lake.vehicle_log
    sightings.require_folders()
    days = sorted(day for day in sightings.days() if day < cutoff_date)
    if not days:
        return days
    if unfinished := sightings.unfinished_loads(days):
        raise RuntimeError(
            f"Repeat the unfinished loads first: {', '.join(sorted(unfinished))}"
        )
    summaries = summarise_sightings(sightings.read_loads(days))
    lake.vehicle_hours.rewrite(summaries, sightings.parts(days), rebalance=True)
    archive_path = f"{lake.root}/expired/{new_load_id()}"
    for day in days:
        sightings.detach(day, archive_path)
    log.info(
        "Summarised %d day(s); their sightings now lie in %s", len(days), archive_path
    )
    return days


def summarise_sightings(sightings: DataFrame) -> DataFrame:
    """Count all `sightings` and those of `enabled` vehicles per load, provider, hour and zone."""
    return (
        sightings.groupBy(
            "load_id",
            "provider_id",
            nearest_epoch_hour("last_updated").alias("hour"),
            "qnr",
        )
        .agg(
            count("*").alias("sightings"),
            count_if(~col("is_disabled")).alias("enabled"),
        )
        .withColumn("nearest_hour", hour_start("hour"))
    )


def count_retained_rows(lake: Lake, facts: DataFrame) -> DataFrame:
    """Count retained and expired sightings, summary rows, fact rows and vehicles per day."""
    retained_rows = lake.vehicle_log.read().selectExpr(
        "last_updated AS time", "1 AS kept_rows"
    )
    summary_rows = lake.summaries().selectExpr(
        "nearest_hour AS time", "1 AS summary_rows", "sightings AS expired_rows"
    )
    fact_rows = facts.selectExpr(
        "nearest_hour AS time", "1 AS fact_rows", "no_of_vehicles AS vehicles"
    )
    combined = (
        retained_rows.unionByName(summary_rows, True)
        .unionByName(fact_rows, True)
        .fillna(0)
    )
    sums = (F.sum(name).alias(name) for name in combined.columns[1:])
    return combined.groupBy(service_date("time").alias("service_date")).agg(*sums)
