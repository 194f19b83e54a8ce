"""The day-ahead model: its quality, what it may look at, and its saved form."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from spotframe.operators import day_ahead
from spotframe.sources.tables import read_table
from tests.fixtures import STORED_DDL, stored


def _forecasts(spark, prices, path):
    return {(r["zone"], r["time_start"]): r for r in day_ahead.day_ahead_forecasts(spark, prices, str(path)).collect()}


def test_beats_the_seasonal_naive_forecast(spark, tables_dir, tmp_path):
    rows = _forecasts(spark, read_table(spark, tables_dir, "spot_prices"), tmp_path / "model").values()
    scored = [r for r in rows if r["y"] is not None and r["naive"] is not None]
    assert sum(abs(r["y"] - r["yhat"]) for r in scored) < 0.9 * sum(abs(r["y"] - r["naive"]) for r in scored)
    assert len(rows) % 192 == 0 and all(math.isfinite(r["yhat"]) for r in rows)


def test_later_prices_change_no_forecast(spark, small_tables_dir, tmp_path):
    prices = read_table(spark, small_tables_dir, "spot_prices")
    last = prices.agg(F.max(F.to_date("time_start"))).first()[0]
    changed = F.when(F.to_date("time_start") >= last - dt.timedelta(days=3), 9.0).otherwise(F.col("nok_per_kwh"))
    before = _forecasts(spark, prices, tmp_path / "a")
    after = _forecasts(spark, prices.withColumn("nok_per_kwh", changed), tmp_path / "b")
    early = [k for k in before if k[1].date() <= last - dt.timedelta(days=3)]
    assert len(early) > 90 and all(math.isclose(before[k]["yhat"], after[k]["yhat"]) for k in early)
    assert any(before[k]["yhat"] != after[k]["yhat"] for k in before)


def test_a_saved_model_forecasts_again(spark, small_tables_dir, tmp_path):
    prices = read_table(spark, small_tables_dir, "spot_prices")
    first = _forecasts(spark, prices, tmp_path / "model")
    series, last = day_ahead.hourly_series(prices), day_ahead.last_day(prices)
    weights = day_ahead.load_model(spark, str(tmp_path / "model"))
    again = day_ahead.forecast_days(series, weights, last + 1, last + 1).collect()
    assert again and all(math.isclose(r["yhat"], first[r["zone"], r["time_start"]]["yhat"]) for r in again)


def test_gaps_nan_and_short_histories(spark, tmp_path):
    """A zone with one price a week ago still gets every forecast; one without a recent price gets none."""
    prices = stored(spark, {"A": [(0, 2.0), (1, float("nan")), (24 * 8, None)], "B": [(24 * 8, 1.0)]})
    rows = _forecasts(spark, prices, tmp_path / "model").values()
    assert {r["zone"] for r in rows} == {"A"} and len(rows) == 192
    assert all(r["yhat"] == pytest.approx(2.0) for r in rows if r["naive"] is None)
    assert _forecasts(spark, spark.createDataFrame([], STORED_DDL), tmp_path / "none") == {}
