"""Runnable jobs over a folder of price tables.

Each function takes a Spark session and the folder holding ``zones``,
``spot_prices``, ``imported_prices``, ``raw_prices`` and ``fetch_log`` as
Parquet, runs one analysis with its default parameters over the whole tables, and returns
the result as a DataFrame.  Jobs that write (exports, merges, archives)
write below the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotframe.operators import (
    analytics, audit, backtest, clean, day_ahead, grid, merge, month_sketches, payloads, regimes, requests, rolling,
    select, zone_groups,
)
from spotframe.plans import gold, ingest
from spotframe.session import scratch_dir, use_utc
from spotframe.sources import bronze, daily_means, export, store
from spotframe.sources.tables import read_table, scan_prices, spread_input, table_path
from spotframe.streaming import bronze as stream_bronze
from spotframe.streaming import deliveries
from spotframe.streaming import prices as stream_prices
from spotframe.streaming.sources import table_stream


def _prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return scan_prices(spark, table_path(tables_dir, "spot_prices"))


# Tables whose rows carry heavy per-row work (parsing text and JSON), with
# the columns that identify a row, used to spread them over the cores.
_SPREAD = {"raw_prices": ("batch_id", "seq"), "fetch_log": ("request_id",)}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    df = read_table(spark, tables_dir, name)
    return spread_input(df, _SPREAD[name]) if name in _SPREAD else df


def _seeded_store(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A fresh month-partitioned copy of the stored table to merge into."""
    path = scratch_dir(spark, name)
    store.write_store(_table(spark, tables_dir, "spot_prices"), path)
    return path


# Reading and selecting stored prices.

def scan_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table's public columns."""
    return _prices(spark, tables_dir)


def query_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored prices ordered by zone and time."""
    return select.query_prices(_prices(spark, tables_dir))


def preview_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 48 rows of all prices as display text, with the total count."""
    return select.preview_prices(_prices(spark, tables_dir))


def dashboard_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All prices with UTC calendar columns and zone labels."""
    return select.dashboard_prices(_prices(spark, tables_dir), _table(spark, tables_dir, "zones"))


def raw_price_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All prices under their display names, newest first."""
    return select.raw_price_view(_prices(spark, tables_dir))


def default_window_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's opening selection: NO1-NO5 over the default window."""
    prices = _prices(spark, tables_dir)
    zones = list(analytics.DEFAULT_ZONES)
    window = analytics.coverage_window(prices, zones).first()
    if window["default_end"] is None:
        return select.dashboard_prices(prices.limit(0), _table(spark, tables_dir, "zones"))
    return select.dashboard_prices(
        prices, _table(spark, tables_dir, "zones"), zones, window["default_start"], window["default_end"]
    )


def export_csv_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export all prices as CSV under the default name and read the export back."""
    out = export.export_prices(
        select.query_prices(_prices(spark, tables_dir)), "csv", base_dir=scratch_dir(spark, "export")
    )
    return export.read_export(spark, out, "csv")


def export_parquet_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export all prices as Parquet under the default name and read the export back."""
    out = export.export_prices(
        select.query_prices(_prices(spark, tables_dir)), "PARQUET", base_dir=scratch_dir(spark, "export")
    )
    return export.read_export(spark, out, "parquet")


# Summaries and distributions.

def zone_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.zone_summary(_prices(spark, tables_dir))


def coverage_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.coverage_window(_prices(spark, tables_dir))


def latest_and_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.latest_and_average(_prices(spark, tables_dir))


def daily_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_average(_prices(spark, tables_dir), _table(spark, tables_dir, "zones"))


def daily_zone_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_zone_matrix(_prices(spark, tables_dir))


def zone_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.zone_spread(_prices(spark, tables_dir))


def local_day_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price per zone and local day of the zone's time zone."""
    return analytics.local_day_average(_prices(spark, tables_dir), _table(spark, tables_dir, "zones"))


def hourly_from_quarter_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One mean price per zone and UTC hour, folding quarter-hour rows into their hour."""
    return analytics.hourly_prices(_prices(spark, tables_dir))


def hourly_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.hourly_profile(_prices(spark, tables_dir), _table(spark, tables_dir, "zones"))


def weekly_heatmap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.weekly_heatmap(_prices(spark, tables_dir))


def describe_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.describe_prices(_prices(spark, tables_dir))


def describe_prices_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.describe_prices(_prices(spark, tables_dir), approx=True)


def price_box_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.price_box_stats(_prices(spark, tables_dir))


def price_box_stats_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.price_box_stats(_prices(spark, tables_dir), approx=True)


def month_range_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price quartiles for every range of months, from one stored sketch per zone and month."""
    path = scratch_dir(spark, "month-sketches")
    month_sketches.store_month_sketches(_prices(spark, tables_dir), path)
    return month_sketches.month_range_quantiles(month_sketches.read_month_sketches(spark, path))


def price_regimes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of steady price level over each zone's whole history."""
    return regimes.price_regimes(_prices(spark, tables_dir))


def zone_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three groups of zones by the shape of their price day."""
    return zone_groups.zone_groups(_prices(spark, tables_dir))


# Rolling statistics and anomalies.

def rolling_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = rolling.rolling_stats(_prices(spark, tables_dir).select("zone", "time_start", "nok_per_kwh"))
    return out.select("zone", "time_start", "nok_per_kwh", "n_valid", "rolling_mean", "rolling_std")


def flag_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = rolling.flag_anomalies(_prices(spark, tables_dir).select("zone", "time_start", "nok_per_kwh"))
    return out.select("zone", "time_start", "nok_per_kwh", "z", "is_anomaly")


# Hourly grid and backtests.

def hourly_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.hourly_grid(_prices(spark, tables_dir))


def coverage_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.coverage_gaps(_prices(spark, tables_dir))


def _backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.backtest_rows(_prices(spark, tables_dir))


def walk_forward_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.walk_forward(_prices(spark, tables_dir))


def backtest_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.backtest_summary(_prices(spark, tables_dir))


def backtest_hourly_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backtest report on hourly mean prices, so quarter-hour zones are scored on all their prices."""
    return backtest.backtest_summary(analytics.hourly_prices(_prices(spark, tables_dir)))


def forecast_residuals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.forecast_residuals(_backtest(spark, tables_dir))


def residual_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = backtest.scored_pairs(_prices(spark, tables_dir))
    return backtest.residual_histogram(backtest.residuals_from_pairs(pairs))


def recent_forecasts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = backtest.backtest_rows(_prices(spark, tables_dir), last_hours=336)
    return backtest.recent_forecasts(rows, 336)


def backtest_fold_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.backtest_fold_summary(_prices(spark, tables_dir))


def backtest_hourly_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.backtest_hour_summary(_prices(spark, tables_dir))


def backtest_lag_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backtest.lag_comparison(_prices(spark, tables_dir))


def forecast_bands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every backtest forecast with the range that nine in ten prices should fall in."""
    return backtest.forecast_bands(backtest.walk_forward(_prices(spark, tables_dir)))


def point_in_time_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The backtest over delivered prices, each forecast with only what was known when it was made."""
    return backtest.point_in_time_backtest(_table(spark, tables_dir, "raw_prices"))


def day_ahead_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the day-ahead model, test it on the last seven days and forecast the next."""
    return day_ahead.day_ahead_forecasts(spark, _prices(spark, tables_dir), scratch_dir(spark, "day-ahead-model"))


def build_gold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every table behind the dashboard and report what was written."""
    zones = _table(spark, tables_dir, "zones")
    return gold.build_gold(spark, _prices(spark, tables_dir), zones, scratch_dir(spark, "gold"))


# Cleaning and merging raw records.

def clean_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = clean.clean_prices(_table(spark, tables_dir, "raw_prices"))
    return out.select(
        "zone", "time_start", "time_end", "NOK_per_kWh", "EUR_per_kWh", "EXR", "batch_id", "seq"
    ).orderBy("time_start", "zone")


def price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each delivered price and when it was the latest known."""
    return clean.price_history(_table(spark, tables_dir, "raw_prices"))


def cleaning_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.cleaning_rejects(_table(spark, tables_dir, "raw_prices"))


def upsert_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge cleaned raw records into a copy of the stored table; return the table."""
    path = _seeded_store(spark, tables_dir, "upsert")
    store.upsert_prices(spark, path, clean.clean_prices(_table(spark, tables_dir, "raw_prices")))
    return store.read_store(spark, path)


def upsert_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch = store.conform_prices(clean.clean_prices(_table(spark, tables_dir, "raw_prices")))
    return merge.merge_changes(_table(spark, tables_dir, "spot_prices"), batch)


def refresh_daily_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge cleaned raw records into copies of the price table and its daily means; list the changed days."""
    path, means = _seeded_store(spark, tables_dir, "daily-prices"), scratch_dir(spark, "daily-means")
    daily_means.write_means(store.read_store(spark, path), means)
    batch = clean.clean_prices(_table(spark, tables_dir, "raw_prices"))
    return daily_means.upsert_with_means(spark, path, means, batch)


def misfiled_imports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imported days whose prices belong to another zone or hour, judged by the merged price table."""
    stored = _table(spark, tables_dir, "spot_prices")
    batch = store.conform_prices(clean.clean_prices(_table(spark, tables_dir, "raw_prices")))
    known = merge.append_rows(merge.unmatched_rows(stored, batch), batch)
    return audit.misfiled_days(_table(spark, tables_dir, "imported_prices"), known)


def reconcile_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals whose stored, imported, delivered and archived prices disagree."""
    conform = store.conform_prices
    return audit.disagreeing_prices({
        "stored": _table(spark, tables_dir, "spot_prices"),
        "imported": _table(spark, tables_dir, "imported_prices"),
        "delivered": conform(clean.clean_prices(_table(spark, tables_dir, "raw_prices"))),
        "archived": conform(ingest.cleaned_fetch_records(_table(spark, tables_dir, "fetch_log"))),
    })


# Fetch log: payloads, ingest and requests.

def parse_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.parse_payloads(_table(spark, tables_dir, "fetch_log"))


def ingest_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.ingest_report(_table(spark, tables_dir, "fetch_log"))


def ingest_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _table(spark, tables_dir, "fetch_log")
    return payloads.ingest_totals(log, ingest.cleaned_keys(log))


def ingest_from_bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the fetch log into a copy of the stored table; return the table."""
    path = _seeded_store(spark, tables_dir, "ingest")
    ingest.ingest_from_log(spark, _table(spark, tables_dir, "fetch_log"), path)
    return store.read_store(spark, path)


def rebuild_store_from_bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the table from the fetch log alone; return it."""
    path = scratch_dir(spark, "rebuild")
    ingest.rebuild_from_log(spark, _table(spark, tables_dir, "fetch_log"), path)
    return store.read_store(spark, path)


def write_bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the latest good payload per day and zone; return the archive read back."""
    path = scratch_dir(spark, "bronze")
    bronze.write_bronze(_table(spark, tables_dir, "fetch_log"), path)
    return bronze.read_bronze(spark, path)


def _log_day_range(log: DataFrame):
    r = log.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    return r["lo"], r["hi"]


def request_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests for every zone over the days the fetch log covers."""
    lo, hi = _log_day_range(_table(spark, tables_dir, "fetch_log"))
    if lo is None:
        return requests.request_manifest(_table(spark, tables_dir, "zones"), "2000-01-01", "2000-01-01").limit(0)
    return requests.request_manifest(_table(spark, tables_dir, "zones"), lo, hi)


def pending_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests over the fetch log's days that have not succeeded yet."""
    log = _table(spark, tables_dir, "fetch_log")
    lo, hi = _log_day_range(log)
    zones = _table(spark, tables_dir, "zones")
    if lo is None:
        return requests.pending_requests(zones, log, "2000-01-01", "2000-01-01").limit(0)
    return requests.pending_requests(zones, log, lo, hi)


def zone_activity_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and imported prices of unlisted zones or outside their zone's active days."""
    stored = [
        _table(spark, tables_dir, name).select(F.lit(name).alias("stored_in"), "zone", "time_start", "source")
        for name in ("spot_prices", "imported_prices")
    ]
    found = audit.inactive_prices(stored[0].unionByName(stored[1]), _table(spark, tables_dir, "zones"))
    return found.select("stored_in", "zone", "time_start", "local_day", "source", "reason")


def backfill_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local days with missing hours, from the first stored day to the last fetched one."""
    prices, log = _prices(spark, tables_dir), _table(spark, tables_dir, "fetch_log")
    first = prices.agg(F.min(F.to_date("time_start"))).first()[0]
    last = _log_day_range(log)[1]
    zones = _table(spark, tables_dir, "zones")
    if first is None or last is None or first > last:
        return audit.backfill_plan(prices, zones, log, "2000-01-01", "2000-01-01").limit(0)
    return audit.backfill_plan(prices, zones, log, first, last)


# Continuous jobs, run here until every present row has arrived.

def _stream_dirs(spark: SparkSession, name: str) -> dict[str, str]:
    root = scratch_dir(spark, name)
    return {k: os.path.join(root, k) for k in ("table", "checkpoint", "side")}


def stream_upsert_raw_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw records into a copy of the stored table; return the table."""
    d = _stream_dirs(spark, "stream-upsert")
    store.seed_ranked_store(_table(spark, tables_dir, "spot_prices"), d["table"])
    raw = table_stream(spark, tables_dir, "raw_prices")
    stream_prices.start_upsert_stream(spark, raw, d["table"], d["checkpoint"], d["side"]).awaitTermination()
    return store.read_store(spark, d["table"])


def stream_latest_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw records and keep the latest price per zone; return it."""
    d = _stream_dirs(spark, "stream-latest")
    raw = table_stream(spark, tables_dir, "raw_prices")
    stream_prices.start_latest_price_stream(raw, d["table"], d["checkpoint"]).awaitTermination()
    return spark.read.parquet(d["table"])


def late_delivery_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw records and keep an alert for every day that began without its prices; return the alerts."""
    d = _stream_dirs(spark, "stream-deliveries")
    raw, zones = table_stream(spark, tables_dir, "raw_prices"), _table(spark, tables_dir, "zones")
    deliveries.start_late_delivery_stream(raw, zones, d["table"], d["checkpoint"]).awaitTermination()
    return spark.read.parquet(d["table"])


def stream_anomaly_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream raw records and keep anomaly flags of the cleaned series; return the flags."""
    d = _stream_dirs(spark, "stream-anomaly")
    raw = table_stream(spark, tables_dir, "raw_prices")
    stream_prices.start_anomaly_stream(spark, raw, d["table"], d["side"], d["checkpoint"]).awaitTermination()
    return stream_prices.read_flags(spark, d["side"]).select("zone", "time_start", "NOK_per_kWh", "z", "is_anomaly")


def stream_ingest_bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the fetch log into a copy of the stored table; return the table."""
    d = _stream_dirs(spark, "stream-bronze")
    store.seed_ranked_store(_table(spark, tables_dir, "spot_prices"), d["table"])
    log = table_stream(spark, tables_dir, "fetch_log")
    stream_bronze.start_bronze_ingest_stream(spark, log, d["table"], d["side"], d["checkpoint"]).awaitTermination()
    return store.read_store(spark, d["table"])
