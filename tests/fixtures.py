"""Small price frames built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)

STORED_DDL = (
    "zone string, time_start timestamp, time_end timestamp, nok_per_kwh double, eur_per_kwh double, "
    "exr double, source string, ingested_at timestamp"
)
RAW_DDL = (
    "batch_id bigint, seq int, zone string, day date, received_at timestamp, time_start string, "
    "time_end string, NOK_per_kWh double, EUR_per_kWh double, EXR double"
)


def hour(h: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=h)


def at(h: float) -> dt.datetime:
    """``hour(h)`` as the naive UTC datetime a UTC session returns."""
    return hour(h).replace(tzinfo=None)


def iso(t: dt.datetime, offset_hours: int = 0) -> str:
    tz = dt.timezone(dt.timedelta(hours=offset_hours))
    return t.astimezone(tz).isoformat()


def stored(spark: SparkSession, values: dict[str, list[tuple[float, float | None]]]) -> DataFrame:
    """Stored rows: per zone a list of (hour offset from T0, NOK price)."""
    rows = []
    for zone, pts in values.items():
        for h, v in pts:
            v = None if v is None else float(v)
            rows.append((zone, hour(h), hour(h + 1), v, None if v is None else v / 11.5, 11.5, "spot_api", None))
    return spark.createDataFrame(rows, STORED_DDL)


def series(spark: SparkSession, prices: list[float | None], zone: str = "NO1", start: float = 0) -> DataFrame:
    return stored(spark, {zone: [(start + i, p) for i, p in enumerate(prices)]})


def sample_prices(n: int = 240) -> list[float]:
    """The standard 10-day series: a daily ramp from 0.80."""
    return [0.80 + 0.1 * (h % 24) / 24 for h in range(n)]


def raw(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Raw records; missing keys get defaults of one delivery."""
    rows = []
    for i, r in enumerate(records):
        h = r.get("h", i)
        rows.append(
            (
                r.get("batch_id", 1),
                r.get("seq", i),
                r.get("zone", "NO1"),
                dt.date(2025, 1, 1),
                r.get("received_at", T0),
                r.get("time_start", iso(hour(h), 1)),
                r.get("time_end", iso(hour(h + 1), 1)),
                r.get("nok", 1.0),
                r.get("eur", 0.1),
                r.get("exr", 11.5),
            )
        )
    return spark.createDataFrame(rows, RAW_DDL)
