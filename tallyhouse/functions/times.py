"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 24 * 60 * 60

# yyyy-MM-dd'T'HH:mm:ss.SSS'Z'. Rejects 0000, which is not a valid calendar year.
UTC_MILLIS_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"

# Preserve microseconds in Spark's CSV and JSON writers, which default to millisecond precision.
EXACT_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def event_day(events: DataFrame) -> Column:
    """Return the ``event_date`` column if present, otherwise the date of ``event_time``.

    Spark does not push TIMESTAMP_NTZ filters down to Parquet. To scan a single day, a job needs
    partition pruning: the log must be partitioned by ``event_date`` and filtered on that column.
    """
    return (
        F.col("event_date")
        if "event_date" in events.columns
        else F.to_date("event_time")
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a TIMESTAMP."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def shift_timestamp(instant: Column, offset: timedelta) -> Column:
    """Shift a TIMESTAMP by a fixed duration, regardless of daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(offset))


def floor_timestamp(instant: Column, interval: timedelta) -> Column:
    """Round ``instant`` down to a multiple of ``interval`` since the epoch."""
    epoch_micros = F.unix_micros(instant)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, to_micros(interval)))


def parse_utc_millis(text: Column) -> Column:
    """Read a time such as ``2023-03-30T12:00:35.101Z``.

    Any other spelling, and any impossible date or time, gives null.
    """
    return F.when(text.rlike(UTC_MILLIS_PATTERN), text.try_cast("timestamp"))
