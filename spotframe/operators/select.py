"""Selecting stored prices by zone and UTC date, and decorating them for display."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotframe.functions import check_date_range, decimal_text, normalize_zones, utc_date, weekday_name
from spotframe.functions.joins import salted_join
from spotframe.schema import MONTH, PUBLIC_COLUMNS


def _utc_midnight(d: dt.date):
    # A literal instant with an explicit offset, independent of the session zone;
    # Catalyst folds the cast so the bound reaches the Parquet reader.
    return F.lit(f"{d.isoformat()}T00:00:00Z").cast("timestamp")


def filter_zones(df: DataFrame, zones) -> DataFrame:
    """Keep rows whose zone is in the normalised list; an empty list keeps all."""
    codes = normalize_zones(zones)
    return df.where(F.col("zone").isin(codes)) if codes else df


def filter_dates(df: DataFrame, start=None, end=None, column: str = "time_start") -> DataFrame:
    """Keep rows whose UTC date of ``column`` lies in ``[start, end]``; bounds optional.

    Written as a half-open timestamp range so the Parquet scan can skip row
    groups; on a month-partitioned store the month bounds prune partitions.
    """
    s, e = check_date_range(start, end)
    if s is not None:
        df = df.where(F.col(column) >= _utc_midnight(s))
        if MONTH in df.columns:
            df = df.where(F.col(MONTH) >= s.strftime("%Y-%m"))
    if e is not None:
        df = df.where(F.col(column) < _utc_midnight(e + dt.timedelta(days=1)))
        if MONTH in df.columns:
            df = df.where(F.col(MONTH) <= e.strftime("%Y-%m"))
    return df


def select_prices(df: DataFrame, zones=None, start=None, end=None) -> DataFrame:
    """Rows of the given zones and inclusive UTC dates, unordered."""
    check_date_range(start, end)
    return filter_dates(filter_zones(df, zones), start, end)


def query_prices(df: DataFrame, zones=None, start=None, end=None) -> DataFrame:
    """The seven public columns of the selection, ordered by zone then time."""
    return select_prices(df, zones, start, end).select(*PUBLIC_COLUMNS).orderBy("zone", "time_start")


def preview_prices(df: DataFrame, zones=None, start=None, end=None, limit: int = 48) -> DataFrame:
    """The first ``limit`` rows of a price query as display text, with the match count.

    ``limit <= 0`` means all rows.  The count is a scalar subquery, and the
    head is a top-k (``TakeOrderedAndProject``), so no step sorts or gathers
    the whole selection in one task.
    """
    sel = select_prices(df, zones, start, end)
    total = sel.agg(F.count(F.lit(1))).scalar()
    rows = sel.orderBy("zone", "time_start")
    if limit and limit > 0:
        rows = rows.limit(int(limit))
    return rows.select(
        "zone",
        F.date_format("time_start", "yyyy-MM-dd HH:mm").alias("time_start"),
        decimal_text("nok_per_kwh", 4).alias("nok_per_kwh"),
        decimal_text("eur_per_kwh", 4).alias("eur_per_kwh"),
        total.alias("total_rows"),
    )


def add_calendar(df: DataFrame, column: str = "time_start") -> DataFrame:
    """Add UTC ``hour`` (0-23), ``day_of_week`` ('Monday'...) and ``date``."""
    return df.withColumns(
        {
            "hour": F.hour(column).cast("int"),
            "day_of_week": weekday_name(column),
            "date": utc_date(column),
        }
    )


def add_zone_label(df: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Add ``zone_label`` from the zones dimension, exactly as stored.

    A zone absent from the dimension gets NULL.  The dimension has one row per
    zone and is joined with a salt, so rows of one large zone never meet in
    one task.
    """
    labels = zones_dim.select("zone", F.col("label").alias("zone_label"))
    return salted_join(df, labels, ["zone"], "left")


def dashboard_prices(df: DataFrame, zones_dim: DataFrame, zones=None, start=None, end=None) -> DataFrame:
    """A price selection with UTC calendar columns and zone labels on every row."""
    sel = select_prices(df, zones, start, end).select(*PUBLIC_COLUMNS)
    out = add_zone_label(add_calendar(sel), zones_dim)
    return out.select(*PUBLIC_COLUMNS, "hour", "day_of_week", "date", "zone_label")


# Display names of the raw price view, in column order.
RAW_VIEW_NAMES = {
    "zone": "Zone",
    "time_start": "Time (UTC)",
    "nok_per_kwh": "NOK/kWh",
    "eur_per_kwh": "EUR/kWh",
    "exr": "EXR",
    "source": "Source",
}


def raw_price_view(df: DataFrame) -> DataFrame:
    """Six columns under display names, newest first, then by zone."""
    view = df.select(*[F.col(c).alias(n) for c, n in RAW_VIEW_NAMES.items()])
    return view.orderBy(F.col("Time (UTC)").desc(), F.col("Zone"))
