"""As-of join: match each event to the version of its key that was valid at the event time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    floor,
    lead,
    sequence,
    struct,
)

from kerbflow.functions.clock import epoch_seconds
from kerbflow.operators.checkpoints import materialize
from kerbflow.operators.skew import join_lookup

_SECONDS_PER_DAY = 86_400


def join_asof(
    events: DataFrame, versions: DataFrame, key: str, event_time: str, version_time: str
) -> DataFrame:
    """Left-join each event to the latest version at or before its event time.

    `versions` must have at most one row per key and time. Versions are converted to validity
    intervals, and closed intervals are bucketed by each day they overlap, so an event is compared
    only with that day's versions and the key's latest version. Events are never grouped by key,
    and those with a hot key are split across tasks.
    """
    value_cols = [name for name in versions.columns if name != key]
    valid_to = lead(version_time).over(Window.partitionBy(key).orderBy(version_time))
    intervals = versions.filter(col(key).isNotNull()).withColumn("until", valid_to)
    days = sequence(_epoch_day(version_time), _epoch_day("until"))
    intervals = materialize(
        intervals.select(key, "until", struct(*value_cols).alias("version"))
    )
    days = explode(
        sequence(_epoch_day(f"version.`{version_time}`"), _epoch_day("until"))
    )
    closed_by_day = intervals.withColumn("day", days).groupBy(key, "day")
    closed_by_day = closed_by_day.agg(
        collect_list(struct("until", "version")).alias("periods")
    )
    latest_versions = intervals.filter("until IS NULL").select(key, "version")

    events_with_day = events.withColumn("day", _epoch_day(event_time))
    with_closed = join_lookup(
        events_with_day, closed_by_day, [key, "day"], events.columns, "left"
    )
    joined = join_lookup(with_closed, latest_versions, [key], events.columns, "left")
    has_started = f"version.`{version_time}` <= `{event_time}`"
    valid_version = f"""if({has_started}, version,
        get(filter(periods, p -> p.{has_started} AND `{event_time}` < p.until), 0).version)"""
    return joined.withColumn("in_force", expr(valid_version)).select(
        *events.columns, "in_force.*"
    )


def _epoch_day(time_col: str):
    return floor(epoch_seconds(time_col) / _SECONDS_PER_DAY)
