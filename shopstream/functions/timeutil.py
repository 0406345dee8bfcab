"""Time arithmetic that does not depend on the session time zone.

A TIMESTAMP_NTZ is a wall-clock reading; Spark's interval functions cast it
to an instant through the session time zone, which shifts differences across
daylight-saving changes.  These helpers work from the calendar fields, which
are zone-free for TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86_400


def naive_utc(ts: Column) -> Column:
    """A TIMESTAMP (instant) as the naive UTC wall-clock TIMESTAMP_NTZ, whatever the session time zone."""
    seconds = F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def ntz_hour(ts: Column) -> Column:
    """The start of the hour of a TIMESTAMP_NTZ."""
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.extract(F.lit("SECOND"), ts))


def floor_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00, rounded down, of a TIMESTAMP_NTZ."""
    days = F.unix_date(F.to_date(ts)).cast("bigint")
    return (days * F.lit(_DAY) + F.hour(ts) * F.lit(3600) + F.minute(ts) * F.lit(60)
            + F.second(ts)).cast("bigint")


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a TIMESTAMP_NTZ, read as UTC."""
    fraction = (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint") - F.second(ts) * F.lit(1_000_000)
    return floor_seconds(ts) * F.lit(1_000_000) + fraction


def seconds_crossed(start: Column, end: Column) -> Column:
    """Whole-second boundaries crossed from start to end: 00.9 to 03.1 is 3."""
    return floor_seconds(end) - floor_seconds(start)
