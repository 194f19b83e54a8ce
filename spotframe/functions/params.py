"""Validation of the small parameters jobs take: zone lists and dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable


def normalize_zones(zones: str | Iterable[str] | None) -> list[str]:
    """Trim and upper-case zone codes, drop blanks and repeats, keep order.

    A comma-separated string is split first.  None or an empty list gives an
    empty list, which callers treat as "all zones".
    """
    if zones is None:
        return []
    if isinstance(zones, str):
        zones = zones.split(",")
    out: list[str] = []
    for z in zones:
        if z is None:
            continue
        code = str(z).strip().upper()
        if code and code not in out:
            out.append(code)
    return out


def as_date(value: str | dt.date | None) -> dt.date | None:
    """Parse ``YYYY-MM-DD`` text; dates pass through and None stays None."""
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value).strip())
    except ValueError as exc:
        raise ValueError(f"Invalid date {value!r}; expected YYYY-MM-DD") from exc


def check_date_range(start, end) -> tuple[dt.date | None, dt.date | None]:
    """Parse both bounds and reject an end before the start."""
    s, e = as_date(start), as_date(end)
    if s is not None and e is not None and e < s:
        raise ValueError(f"end date {e} is before start date {s}")
    return s, e
