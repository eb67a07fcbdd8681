"""Column expressions for parsing, codes, durations and geography.

Everything here is a composition of ``pyspark.sql.functions`` so it stays in
the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A type designator: one upper-case letter, then one to three upper-case
# letters or digits.
TYPECODE_PATTERN = r"^[A-Z][A-Z0-9]{1,3}\z"

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

EARTH_RADIUS_KM = 6371.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upper_code(c: str | Column) -> Column:
    """Upper-case an airport code; no trimming, NULL stays NULL."""
    return F.upper(_col(c))


def standard_model(c: str | Column) -> Column:
    """Standard spelling of an aircraft model.

    Runs of white space become one space, the ends are trimmed, letters are
    upper-cased and an empty result becomes NULL.
    """
    squeezed = F.trim(F.regexp_replace(_col(c), r"\s+", " "))
    return F.nullif(F.upper(squeezed), F.lit(""))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp.

    Built from the calendar fields, which do not depend on the session time
    zone (``timestamp_diff`` on ``timestamp_ntz`` does: a span across a
    daylight-saving gap would lose an hour).
    """
    t = _col(ts)
    return (F.unix_date(F.to_date(t)).cast("bigint") * 86_400_000_000
            + (F.hour(t) * 3600 + F.minute(t) * 60).cast("bigint") * 1_000_000
            + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint"))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return truncated_div(epoch_micros(end) - epoch_micros(start), 1_000_000)


def truncated_div(c: str | Column, divisor: int) -> Column:
    """Integer division truncated toward zero (-90 div 60 is -1)."""
    return F.call_function("div", _col(c), F.lit(divisor))


def date_key(ts: str | Column) -> Column:
    """yyyymmdd of a timestamp or date as an int."""
    t = _col(ts)
    return (F.year(t) * 10000 + F.month(t) * 100 + F.dayofmonth(t)).cast("int")


def is_plain_decimal(c: str | Column) -> Column:
    return _col(c).rlike(PLAIN_DECIMAL_PATTERN)


def typecode_is_valid(c: str | Column) -> Column:
    return _col(c).rlike(TYPECODE_PATTERN)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance on a sphere of radius 6371 km; angles in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(h))
