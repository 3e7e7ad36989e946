"""Version-1 (time-based) UUID decoding, per the public UUID layout (RFC 4122).

A version-1 UUID carries a 60-bit count of 100 ns intervals since 1582-10-15 00:00 UTC: the
last three hex digits of the third group, then the second group, then the first group. The
decode is pure integer arithmetic on the text, so it stays in generated code and never goes
through a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 100 ns intervals between 1582-10-15 (Gregorian reform, UUID epoch) and 1970-01-01
UUID_EPOCH_OFFSET_TICKS = 122192928000000000

CANONICAL_V1 = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def is_time_uuid(text: Column) -> Column:
    """True only for canonical 8-4-4-4-12 hex text (either case) whose version digit is 1."""
    return F.coalesce(text.rlike(CANONICAL_V1), F.lit(False))


def time_uuid_micros(text: Column) -> Column:
    """Unix microseconds (UTC) of a version-1 UUID, NULL for anything else.

    ``conv`` yields the unsigned decimal of the 15 hex digits, which always fits a BIGINT.
    Floor division keeps times before 1970 exact.
    """
    hex_ticks = F.concat(F.substring(text, 16, 3), F.substring(text, 10, 4), F.substring(text, 1, 8))
    ticks = F.conv(hex_ticks, 16, 10).cast("bigint")
    since_unix = ticks - F.lit(UUID_EPOCH_OFFSET_TICKS)
    return F.when(is_time_uuid(text), floor_div(since_unix, 10))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer floor division of a BIGINT (decimal arithmetic, never a double)."""
    return F.floor(value.cast("decimal(20,0)") / F.lit(divisor)).cast("bigint")


def time_uuid_timestamp(text: Column) -> Column:
    """The UUID's time as a TIMESTAMP instant, NULL unless canonical version 1."""
    return F.timestamp_micros(time_uuid_micros(text))


def utc_date_from_micros(micros: Column) -> Column:
    """UTC calendar date of unix microseconds, independent of the session time zone."""
    return F.date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))


def utc_hour_from_micros(micros: Column) -> Column:
    """UTC hour of day (0-23) of unix microseconds."""
    return F.pmod(floor_div(micros, MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_text(ts: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render a TIMESTAMP instant as UTC wall-clock text, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), fmt)


def utc_hour_start(ts: Column) -> Column:
    """Truncate a TIMESTAMP instant to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
