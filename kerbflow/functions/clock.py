"""Time keys for timestamps without a time zone (TIMESTAMP_NTZ).

`date_trunc` and casts convert TIMESTAMP_NTZ values through the session time zone, which shifts
times that fall in a daylight-saving gap. These functions use epoch offsets instead, so results
do not depend on the session. Jobs group by the integer `nearest_epoch_hour` and convert it back
to a timestamp after aggregating, which avoids per-row calendar arithmetic.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_format,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    month,
    pmod,
    timestamp_add,
    unix_timestamp,
    weekday,
    weekofyear,
    year,
)

from kerbflow.functions import ColumnOrName, as_column

# A fixed UTC offset in hours, or a time zone name such as "Europe/Zurich".
TimeZoneSpec = int | str

# Epoch seconds of the first and last days that stay within years 1 to 9999 in every time zone.
EARLIEST_EPOCH = -62135510400
LATEST_EPOCH = 253402214399

_HALF_HOUR = dt.timedelta(minutes=30)


def timestamp_literal(moment: dt.datetime) -> Column:
    """Return `moment` as a TIMESTAMP_NTZ literal; `lit` would apply the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'")


def _add_to_epoch(unit: str, amount: ColumnOrName) -> Column:
    return timestamp_add(unit, amount, timestamp_literal(dt.datetime(1970, 1, 1)))


def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ in UTC."""
    return _add_to_epoch("SECOND", seconds)


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to whole epoch seconds without time zone adjustment."""
    return unix_timestamp(timestamp)


def interval_since_epoch(timestamp: ColumnOrName) -> Column:
    """Return the exact interval from 1970-01-01 00:00 to a TIMESTAMP_NTZ."""
    return as_column(timestamp) - timestamp_literal(dt.datetime(1970, 1, 1))


def add_hours(timestamp: ColumnOrName, hours: int) -> Column:
    """Add a fixed number of hours to a TIMESTAMP_NTZ."""
    return timestamp_add("HOUR", lit(hours), timestamp)


def to_local_time(utc_timestamp: ColumnOrName, timezone: TimeZoneSpec) -> Column:
    """Convert a TIMESTAMP_NTZ from UTC to local time in `timezone`."""
    if isinstance(timezone, str):
        return convert_timezone(lit("UTC"), lit(timezone), utc_timestamp)
    return add_hours(utc_timestamp, timezone) if timezone else as_column(utc_timestamp)


def nearest_epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return the hours since the epoch, rounded to the nearest hour; half past rounds up."""
    return floor((epoch_seconds(timestamp) + 1800) / 3600)


def hour_start(epoch_hour: ColumnOrName) -> Column:
    """Convert an epoch hour to a timestamp."""
    return _add_to_epoch("HOUR", epoch_hour)


def hour_date(epoch_hour: ColumnOrName) -> Column:
    """Convert an epoch hour to a date."""
    return date_from_unix_date(floor(as_column(epoch_hour) / 24).cast("int"))


def hour_of_day(epoch_hour: ColumnOrName) -> Column:
    """Return the hour of day (0 to 23) for an epoch hour."""
    return pmod(epoch_hour, 24).cast("int")


def is_weekend(epoch_hour: ColumnOrName) -> Column:
    """Return whether an epoch hour falls on a Saturday or Sunday."""
    return weekday(hour_date(epoch_hour)) >= 5


def nearest_hour(timestamp: ColumnOrName) -> Column:
    """Round a timestamp to the nearest hour: 07:30:00 through 08:29:59 round to 08:00."""
    return hour_start(nearest_epoch_hour(timestamp))


def service_date(timestamp: ColumnOrName) -> Column:
    """Return the service date, which is the date after rounding to the nearest hour."""
    return hour_date(nearest_epoch_hour(timestamp))


def service_day_start(day: dt.date) -> dt.datetime:
    """Return the earliest unrounded time in service day `day`: 23:30 on the previous day."""
    return dt.datetime.combine(day, dt.time()) - _HALF_HOUR


def weekday_name(date: ColumnOrName) -> Column:
    """Return the full English weekday name, regardless of locale."""
    return date_format(date, "EEEE")


def calendar_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the calendar columns of the time dimension.

    `week` is the ISO week, but `year` is the calendar year's last two digits, so 2024-12-30 is in
    week 1 of year 24.
    """
    date = as_column(timestamp).cast("date")
    return {
        "weekday": weekday_name(date),
        "week": weekofyear(date),
        "hour": hour(timestamp),
        "day": dayofmonth(date),
        "month": month(date),
        "year": year(date) % 100,
    }
