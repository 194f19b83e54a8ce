"""Rolling statistics and anomaly flags."""

import pytest
from pyspark.sql import functions as F

from spotframe.operators import rolling
from tests.fixtures import at, sample_prices, series, stored


def _flags(df):
    return {r["time_start"]: r for r in df.collect()}


def test_flat_series_is_never_flagged(spark):
    out = rolling.flag_anomalies(series(spark, [1.0] * 240))
    assert "is_anomaly" in out.columns
    assert out.where("is_anomaly").count() == 0
    assert out.where(F.col("z").isNotNull()).count() == 0


def test_spike_is_flagged_once(spark):
    prices = sample_prices()
    prices[200] = 1000.0
    out = rolling.flag_anomalies(series(spark, prices))
    flagged = out.where("is_anomaly").collect()
    assert len(flagged) == 1
    assert flagged[0]["nok_per_kwh"] == 1000.0 and flagged[0]["z"] == pytest.approx(12.884, abs=1e-3)


@pytest.mark.parametrize("at,flagged,z", [(22, False, None), (23, True, 4.695)])
def test_warm_up_needs_24_values(spark, at, flagged, z):
    prices = sample_prices()
    prices[at] = 1000.0
    out = rolling.flag_anomalies(series(spark, prices)).orderBy("time_start").collect()
    assert out[at]["is_anomaly"] is flagged
    if z is not None:
        assert out[at]["z"] == pytest.approx(z, abs=1e-3)
    else:
        assert out[at]["z"] is None


def test_zones_do_not_mix(spark):
    a = series(spark, sample_prices(), "NO1")
    b = series(spark, [100 * p for p in sample_prices()], "NO2")
    assert rolling.flag_anomalies(a.unionByName(b)).where("is_anomaly").count() == 0


def test_empty_and_missing_column(spark):
    empty = series(spark, [])
    assert rolling.flag_anomalies(empty).count() == 0
    no_price = series(spark, [1.0] * 30).drop("nok_per_kwh")
    out = rolling.flag_anomalies(no_price)
    assert out.where("is_anomaly").count() == 0 and out.where(F.col("z").isNotNull()).count() == 0
    upper = series(spark, [1.0] * 30).withColumnRenamed("nok_per_kwh", "NOK_per_kWh")
    assert "z" in rolling.flag_anomalies(upper).columns


@pytest.mark.parametrize("engine", ["pandas", "window"])
def test_blocks_give_the_same_frames_as_one_window(spark, engine):
    """Small blocks force halos across many block borders; compare with brute force."""
    pts = {
        "NO1": [(h, None if h % 37 == 0 else float((h * 7919) % 101)) for h in range(0, 900) if h % 13 != 5],
        "NO2": [(h * 0.25, float(h % 11)) for h in range(500)],
    }
    prices = stored(spark, pts)
    blocked = rolling.rolling_aggregates(prices, "nok_per_kwh", 168, block_rows=200, engine=engine).collect()
    got = {(r["zone"], r["time_start"]): r for r in blocked}
    assert len(got) == prices.count()
    for zone, rows in pts.items():
        ordered = sorted(rows)
        for i, (h, _) in enumerate(ordered):
            frame = [v for _, v in ordered[max(0, i - 167): i + 1] if v is not None]
            r = got[(zone, at(h))]
            assert r["n_valid"] == len(frame)
            if frame:
                assert r["rolling_mean"] == pytest.approx(sum(frame) / len(frame))
            else:
                assert r["rolling_mean"] is None
            if len(frame) > 1:
                m = sum(frame) / len(frame)
                var = sum((v - m) ** 2 for v in frame) / (len(frame) - 1)
                assert r["rolling_std"] == pytest.approx(var**0.5, rel=1e-9, abs=1e-12)
            else:
                assert r["rolling_std"] is None


def test_far_future_times_pass_through(spark):
    """Times beyond the range of nanosecond datetimes keep their values."""
    far = stored(spark, {"NO1": [(24 * 365 * 300 + h, float(h % 5)) for h in range(40)]})
    out = rolling.rolling_stats(far).orderBy("time_start").collect()
    assert out[0]["time_start"].year == 2324 and out[-1]["n_valid"] == 40
