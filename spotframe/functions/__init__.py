"""Column expressions and small parameter helpers shared by the operators."""

from spotframe.functions.columns import (
    ISO_INSTANT_PATTERN,
    add_hours,
    decimal_text,
    hours_between,
    is_iso_instant,
    month_of,
    nan_to_null,
    parse_instant,
    request_url,
    utc_date,
    weekday_name,
)
from spotframe.functions.params import as_date, check_date_range, normalize_zones
from spotframe.functions.reduce import keep_latest

__all__ = [
    "ISO_INSTANT_PATTERN",
    "add_hours",
    "as_date",
    "check_date_range",
    "decimal_text",
    "hours_between",
    "is_iso_instant",
    "keep_latest",
    "month_of",
    "nan_to_null",
    "normalize_zones",
    "parse_instant",
    "request_url",
    "utc_date",
    "weekday_name",
]
