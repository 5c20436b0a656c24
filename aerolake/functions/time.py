"""Event-time parsing and UTC calendar helpers.

All helpers are built from native Spark expressions, so they stay inside
whole-stage code generation, and none depends on the session time zone: text
without a zone is read as UTC, and hours and days are taken from epoch
microseconds rather than from ``hour()`` or ``to_date()``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text, after trimming: a full yyyy-MM-dd date, optionally
# 'T' or one space and HH:mm, HH:mm:ss or HH:mm:ss.fraction, and after such a
# time optionally 'Z' or a +HH:mm / -HH:mm offset.  Groups: date, HH:mm,
# :ss[.fraction], zone.
# Hours run 00-23 and minutes and seconds 00-59; day validity is left to the
# timestamp cast, which rejects dates such as February 30.
EVENT_TIME_PATTERN = (
    r"^\s*(\d{4}-\d{2}-\d{2})(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d+)?)?"
    r"(Z|[+-]\d{2}:\d{2})?)?\s*$"
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around event-time text: the characters of regex ``\s``.
_TRIMMED = " \t\n\r\f\u000b"


def parse_event_time(text: Column | str) -> Column:
    """Parse device time text to a UTC timestamp; anything not accepted gives NULL.

    The text is trimmed and must match :data:`EVENT_TIME_PATTERN` in full (one
    regular-expression test).  Once it matches, its parts sit at known places,
    so the canonical ``yyyy-MM-ddTHH:mm:ss[.f]<zone>`` text is assembled with
    plain string functions: missing time parts default to midnight and zero
    seconds, a missing zone to UTC.  Impossible dates (February 30) give NULL
    through the cast, so the result never depends on ANSI mode or on the
    session time zone.
    """
    t = F.btrim(_col(text), F.lit(_TRIMMED))
    date = F.substring(t, 1, 10)
    rest = F.substring(t, 11, 1 << 20)
    n = F.length(rest)
    zoned_offset = (n >= 6) & F.substring(rest, -6, 1).isin("+", "-")
    zone = (F.when(rest.endswith("Z"), F.lit("Z"))
            .when(zoned_offset, F.substring(rest, -6, 6))
            .otherwise(F.lit("Z")))
    zone_len = F.when(rest.endswith("Z"), 1).when(zoned_offset, 6).otherwise(0)
    clock = F.when(n - zone_len <= 0, F.lit("00:00:00")).otherwise(
        F.substring(rest, F.lit(2), n - zone_len - 1))
    clock = F.when(F.length(clock) == 5, F.concat(clock, F.lit(":00"))).otherwise(clock)
    canonical = F.concat(date, F.lit("T"), clock, zone)
    return F.when(t.rlike(EVENT_TIME_PATTERN), canonical.try_cast("timestamp"))


def epoch_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def utc_hour(ts: Column | str) -> Column:
    """Hour of the UTC day, 0-23, as INT; NULL for a NULL timestamp."""
    return F.pmod(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to the whole UTC hour."""
    us = epoch_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))
