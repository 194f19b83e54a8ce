"""Physical plans: pushed-down filters, pruned partitions, no unkeyed windows."""

import re

import pytest

from spotframe.operators import analytics, select
from spotframe.plans import jobs
from spotframe.sources import store
from spotframe.sources.tables import read_table, scan_prices
from tests.fixtures import series


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    """Show whole filter lists and read schemas in plan text."""
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_parquet_reader(spark, small_tables_dir):
    prices = scan_prices(spark, f"{small_tables_dir}/spot_prices.parquet")
    plan = _plan(select.query_prices(prices, ["NO1"], "2025-01-01", "2025-01-31"))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    assert "In(zone" in pushed or "EqualTo(zone" in pushed
    assert "GreaterThanOrEqual(time_start" in pushed and "LessThan(time_start" in pushed
    assert "ingested_at" not in re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)


def test_month_partitions_are_pruned(spark, tmp_path):
    path = str(tmp_path / "store")
    store.write_store(store.conform_prices(series(spark, [1.0] * (24 * 70))), path)
    stored = store.read_store(spark, path, with_month=True)
    plan = _plan(select.filter_dates(stored, "2025-02-01", "2025-02-03"))
    assert re.search(r"PartitionFilters: \[[^\]]*month", plan)


ANALYSES = [
    "zone_summary", "coverage_window", "latest_and_average", "daily_average", "daily_zone_matrix",
    "zone_spread", "hourly_profile", "weekly_heatmap", "describe_prices", "price_box_stats",
    "rolling_stats", "flag_anomalies", "hourly_grid", "coverage_gaps", "walk_forward",
    "backtest_report", "residual_histogram", "recent_forecasts", "backtest_fold_errors",
    "backtest_hourly_errors", "backtest_lag_grid", "clean_prices", "cleaning_rejects", "upsert_changes",
    "parse_payloads", "ingest_report", "pending_requests", "local_day_average", "hourly_from_quarter_hours",
]


@pytest.mark.parametrize("name", ANALYSES)
def test_no_window_without_partition_key(spark, small_tables_dir, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, small_tables_dir))
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert m.group(1).strip(), f"unkeyed window in {name}"


def test_raw_scan_reads_only_needed_columns(spark, small_tables_dir):
    raw = read_table(spark, small_tables_dir, "raw_prices")
    from spotframe.operators.clean import cleaning_rejects

    plan = _plan(cleaning_rejects(raw))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", plan).group(1)
    assert "received_at" not in schema


def test_dated_scans_open_only_their_months(spark, tmp_path, small_tables_dir):
    path = str(tmp_path / "dated")
    store.write_store(read_table(spark, small_tables_dir, "spot_prices"), path)
    dated = scan_prices(spark, path, start="2025-12-10", end="2025-12-12")
    assert "month" not in dated.columns
    assert re.search(r"PartitionFilters: \[[^\]]*month", _plan(dated))


def test_exact_quartiles_never_gather_a_zone(spark, small_tables_dir):
    prices = read_table(spark, small_tables_dir, "spot_prices")
    for stats in (analytics.describe_prices(prices), analytics.price_box_stats(prices)):
        assert "percentile" not in _plan(stats)
