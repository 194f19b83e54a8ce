"""Built-in column expressions used across the operators.

All of them compile to JVM expressions, so they stay inside whole-stage
code generation.  Dates, hours and weekdays assume a UTC session time zone
(see ``spotframe.session.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with an explicit UTC offset or Z, as the price service writes it.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"

_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_instant(c: Column | str) -> Column:
    """True when the text is an ISO-8601 instant with an offset or Z."""
    return F.coalesce(_col(c).rlike(ISO_INSTANT_PATTERN), F.lit(False))


def parse_instant(c: Column | str) -> Column:
    """Parse ISO-8601 text with an offset to a UTC instant; NULL when malformed.

    Text without an offset is rejected rather than read in some local zone.
    Timestamp input passes through unchanged, so cleaning is idempotent.
    """
    return F.when(is_iso_instant(c), F.try_to_timestamp(_col(c)))


def nan_to_null(c: Column | str) -> Column:
    """Map NaN to NULL so that missing values have one representation."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def utc_date(c: Column | str = "time_start") -> Column:
    return F.to_date(_col(c))


def weekday_name(c: Column | str = "time_start") -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(_col(c), "EEEE")


def month_of(c: Column | str = "time_start") -> Column:
    """The yyyy-MM month of a timestamp: the stored table's partition value."""
    return F.date_format(_col(c), "yyyy-MM")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end`` (floor), as a long."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / F.lit(_MICROS_PER_HOUR)).cast("long")


def add_hours(ts: Column | str, hours: Column | str | int) -> Column:
    """``ts`` plus a whole number of hours, exact to the microsecond."""
    h = F.lit(hours) if isinstance(hours, int) else _col(hours)
    return F.timestamp_micros(F.unix_micros(_col(ts)) + h.cast("long") * F.lit(_MICROS_PER_HOUR))


def decimal_text(c: Column | str, places: int = 4) -> Column:
    """A number as plain decimal text with a fixed number of places; NULL stays NULL.

    Rounds the exact binary value half to even, as C and Python formatting
    do (``format_string`` would round the shortest decimal text instead, so
    0.00735, stored just below the half, would become 0.0074).  The grouping
    commas ``format_number`` inserts are removed.
    """
    c = _col(c)
    return F.regexp_replace(F.format_number(c, places), ",", "")


def request_url(base: str, day: Column | str, zone: Column | str) -> Column:
    """``{base}/{YYYY}/{MM-DD}_{ZONE}.json``: the price service URL of one day and zone."""
    return F.concat(
        F.lit(base.rstrip("/") + "/"),
        F.date_format(_col(day), "yyyy"),
        F.lit("/"),
        F.date_format(_col(day), "MM-dd"),
        F.lit("_"),
        _col(zone),
        F.lit(".json"),
    )


def json_array(body: Column, element: str) -> Column:
    """The elements of a text that is one JSON array and nothing else; NULL for any other text.

    The text is parsed as the only element of an outer array, so anything
    before or after it makes the whole unreadable.  ``element`` is a type name.
    """
    outer = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<array<{element}>>", {"allowSingleQuotes": "false"})
    return F.when(F.size(outer) == 1, outer[0])
