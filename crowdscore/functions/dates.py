"""Date expressions: the tweet date parser and the tumbling time bucket.

Bucket arithmetic runs on epoch seconds, so keys and starts are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdscore.functions.patterns import BUCKET_MINUTES, CREATED_AT_FORM

SECONDS_PER_DAY = 86400


def parse_created_at(created_at: Column) -> Column:
    """Parse 'Thu Jul 03 05:17:20 +0000 2031' into a UTC instant; null when it does not parse.

    The weekday must be a valid English abbreviation but is not checked against
    the date. Impossible dates and zone names give null.
    """
    return F.when(
        created_at.rlike(CREATED_AT_FORM),
        F.try_to_timestamp(F.substring(created_at, 5, 64), F.lit("MMM dd HH:mm:ss Z yyyy")),
    )


def check_bucket_minutes(minutes: int) -> int:
    if minutes <= 0 or 60 % minutes != 0:
        raise ValueError(f"bucket minutes must divide 60, got {minutes}")
    return minutes


def bucket_start(ts: Column, minutes: int = BUCKET_MINUTES) -> Column:
    """ts rounded down to a multiple of the bucket width, in UTC."""
    width = check_bucket_minutes(minutes) * 60
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(width)))


def bucket_key(ts: Column, minutes: int = BUCKET_MINUTES) -> Column:
    """UTC 'yyyyMMddHH' of the bucket plus its unpadded slot in the hour (minute div width)."""
    check_bucket_minutes(minutes)
    secs = F.unix_seconds(ts)
    day = F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))
    in_day = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    hour = F.floor(in_day / 3600).cast("int")
    slot = F.floor(F.pmod(in_day, F.lit(3600)) / (60 * minutes)).cast("int")
    return F.concat(
        F.date_format(day, "yyyyMMdd"),
        F.lpad(hour.cast("string"), 2, "0"),
        slot.cast("string"),
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
