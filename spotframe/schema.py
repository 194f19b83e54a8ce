"""Column names and schemas of the price data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Fields of one price record as delivered by the price service.
RAW_FIELDS = ("NOK_per_kWh", "EUR_per_kWh", "EXR", "time_start", "time_end")

# Key of the stored price table.
KEY = ("zone", "time_start")

# Columns a reader of the stored table sees.
PUBLIC_COLUMNS = ("zone", "time_start", "time_end", "nok_per_kwh", "eur_per_kwh", "exr", "source")

STORE_SCHEMA = StructType(
    [
        StructField("zone", StringType()),
        StructField("time_start", TimestampType()),
        StructField("time_end", TimestampType()),
        StructField("nok_per_kwh", DoubleType()),
        StructField("eur_per_kwh", DoubleType()),
        StructField("exr", DoubleType()),
        StructField("source", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)
STORE_COLUMNS = tuple(f.name for f in STORE_SCHEMA.fields)

# Partition column of the stored table: the UTC month of time_start as yyyy-MM.
MONTH = "month"

PUBLIC_SCHEMA = StructType([STORE_SCHEMA[c] for c in PUBLIC_COLUMNS])

RAW_PAYLOAD_RECORD = StructType(
    [
        StructField("NOK_per_kWh", DoubleType()),
        StructField("EUR_per_kWh", DoubleType()),
        StructField("EXR", DoubleType()),
        StructField("time_start", StringType()),
        StructField("time_end", StringType()),
    ]
)

FETCH_RESULT_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("zone", StringType()),
        StructField("day", DateType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("error", StringType()),
        StructField("body", StringType()),
    ]
)

# Codes of the five Norwegian bidding zones, the default selection.
DEFAULT_ZONES = ("NO1", "NO2", "NO3", "NO4", "NO5")


def require_columns(df: DataFrame, required: Iterable[str], what: str = "Missing required columns") -> DataFrame:
    """Fail with the sorted names of any required column the frame lacks.

    Names compare exactly; the check reads only the schema and starts no job.
    """
    present = set(df.columns)
    missing = sorted(set(required) - present)
    if missing:
        raise ValueError(f"{what}: {missing}")
    return df


def find_column(df: DataFrame, name: str) -> str | None:
    """The frame's column whose name equals ``name`` ignoring case, if any."""
    for c in df.columns:
        if c.lower() == name.lower():
            return c
    return None
