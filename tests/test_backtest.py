"""Walk-forward backtests, their scores and the hourly grid."""

import math

import pytest
from pyspark.sql import functions as F

from spotframe.operators import backtest, grid
from tests.fixtures import at, hour, raw, series, stored


def _rows(df):
    return sorted(df.collect(), key=lambda r: (r["zone"], r["time_start"]))


@pytest.mark.parametrize(
    "hours,lag,expected",
    [(240, 168, 72), (0, 168, 0), (168, 168, 0), (193, 168, 24), (240, 48, 192), (191, 168, 0), (192, 168, 24)],
)
def test_fold_counts(spark, hours, lag, expected):
    wf = backtest.walk_forward(series(spark, [2.5] * hours), lag)
    assert wf.count() == expected
    assert wf.where(F.col("y") != F.col("yhat")).count() == 0


def test_ramp_errors_equal_the_lag(spark):
    rows = backtest.backtest_rows(series(spark, list(range(240))))
    rep = backtest.backtest_report(rows).first()
    assert (rep["n_days"], rep["n_hours"], rep["n_scored"]) == (3, 72, 72)
    assert rep["mae"] == pytest.approx(168) and rep["rmse"] == pytest.approx(168)
    assert str(rep["first_date"]) == "2025-01-08"


def test_gaps_stay_as_nulls(spark):
    pts = [(h, float(h)) for h in range(240) if h not in (10, 200)]
    rows = backtest.backtest_rows(stored(spark, {"NO1": pts}))
    assert rows.count() == 72
    by_k = {r["k"]: r for r in rows.collect()}
    assert by_k[178]["yhat"] is None and by_k[178]["y"] == 178
    assert by_k[200]["y"] is None and by_k[200]["yhat"] == 32
    rep = backtest.backtest_report(rows).first()
    assert rep["n_scored"] == 70 and rep["mae"] == pytest.approx(168)


def test_folds_start_at_first_observation(spark):
    wf = _rows(backtest.walk_forward(series(spark, list(range(240)), start=5)))
    assert wf[0]["time_start"].hour == 5 and wf[0]["fold"] == 0
    assert wf[24]["time_start"].hour == 5 and wf[24]["fold"] == 1


def test_short_lag(spark):
    rows = backtest.backtest_rows(series(spark, list(range(240))), [24])
    rep = backtest.backtest_report(rows).first()
    assert rep["n_hours"] == 216 and rep["mae"] == pytest.approx(24)
    with pytest.raises(ValueError):
        backtest.walk_forward(series(spark, list(range(240))), 23)


@pytest.mark.parametrize(
    "y,yhat,mae,rmse",
    [([1, 2, 3], [1, 2, 3], 0, 0), ([1, 3], [0, 0], 2, math.sqrt(5)), ([1, 2, 3, 10], [1, 2, 3, 0], 2.5, 5)],
)
def test_forecast_errors(spark, y, yhat, mae, rmse):
    df = spark.createDataFrame([("Z", float(a), float(b)) for a, b in zip(y, yhat)], "zone string, y double, yhat double")
    r = backtest.forecast_errors(df, "zone").first()
    assert r["mae"] == pytest.approx(mae) and r["rmse"] == pytest.approx(rmse)
    assert r["rmse"] >= r["mae"]


def test_zones_are_independent_and_partitioning_does_not_matter(spark):
    a = series(spark, [float(h % 24) for h in range(400)], "NO1")
    b = series(spark, [float(h * h % 17) for h in range(300)], "NO2", start=7)
    both = a.unionByName(b)
    one = sorted(backtest.walk_forward(a).collect())
    mixed = sorted(backtest.walk_forward(both.repartition(7)).where(F.col("zone") == "NO1").collect())
    assert one == mixed
    assert backtest.walk_forward(both).where(F.col("zone") == "NO2").count() == 24 * ((300 - 168) // 24)


def test_future_prices_never_change_earlier_forecasts(spark):
    base = [float(h % 24) for h in range(300)]
    changed = base[:250] + [99.0] * 50
    a = {r["time_start"]: r["yhat"] for r in backtest.walk_forward(series(spark, base)).collect()}
    b = {r["time_start"]: r["yhat"] for r in backtest.walk_forward(series(spark, changed)).collect()}
    for t, v in a.items():
        if t < at(250):
            assert b[t] == v


def test_recent_forecasts_keep_the_last_two_weeks(spark):
    rows = backtest.backtest_rows(series(spark, [1.0] * (168 + 24 * 20)))
    recent = backtest.recent_forecasts(rows).collect()
    assert len(recent) == 336
    assert max(r["Time"] for r in recent) == at(168 + 24 * 20 - 1)


def test_residual_histogram(spark):
    res = spark.createDataFrame(
        [("A", float(v)) for v in [0, 1, 2, 3, 60]] + [("B", 5.0), ("B", 5.0), ("C", None)],
        "zone string, residual double",
    )
    hist = backtest.residual_histogram(res).collect()
    a = sorted([r for r in hist if r["zone"] == "A"], key=lambda r: r["bin"])
    assert len(a) == 60 and sum(r["n"] for r in a) == 5
    assert a[59]["n"] == 1 and a[0]["n"] == 1 and a[0]["hi"] == pytest.approx(1.0)
    b = [r for r in hist if r["zone"] == "B"]
    assert len(b) == 1 and b[0]["n"] == 2 and b[0]["lo"] == b[0]["hi"] == 5.0
    assert not [r for r in hist if r["zone"] == "C"]


def test_hourly_grid_and_gaps_agree(spark):
    pts = [(h, None if h == 70 else float(h)) for h in range(100) if h not in (3, 4, 5, 50)] + [(60.25, 1.0)]
    prices = stored(spark, {"NO1": pts, "NO2": [(0, 1.0), (1, 2.0)]})
    g = grid.hourly_grid(prices).collect()
    assert sorted(r["k"] for r in g if r["zone"] == "NO1") == list(range(100))
    gaps = sorted(grid.coverage_gaps(prices).collect(), key=lambda r: r["gap_start"])
    assert [(r["gap_start"], r["gap_end"], r["n_hours"]) for r in gaps] == [
        (at(3), at(5), 3),
        (at(50), at(50), 1),
    ]
    present = {r["k"] for r in grid.on_grid(prices, grid.series_bounds(prices)).where("zone = 'NO1'").collect()}
    assert sum(r["n_hours"] for r in gaps) == 100 - len(present)


def test_pair_reports_equal_grid_reports(spark):
    pts = [(h, None if h % 31 == 0 else float((h * 13) % 17)) for h in range(700) if h % 97 not in (5, 6, 7)]
    prices = stored(spark, {"A": pts, "B": [(h, float(h % 24)) for h in range(3, 250)], "C": [(0, 1.0)]})
    rows = backtest.backtest_rows(prices)
    plan, pairs = backtest.fold_plan(prices), backtest.scored_pairs(prices)

    def same(a, b):
        ka = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in a.collect())
        kb = sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in b.collect())
        assert ka == kb

    same(backtest.report_from_pairs(plan, pairs), backtest.backtest_report(rows))
    same(backtest.fold_errors_from_pairs(plan, pairs), backtest.fold_errors(rows))
    same(backtest.hourly_errors_from_pairs(plan, pairs), backtest.hourly_errors(rows))
    same(backtest.backtest_summary(prices), backtest.backtest_report(rows))
    same(backtest.backtest_fold_summary(prices), backtest.fold_errors(rows))
    same(backtest.backtest_hour_summary(prices), backtest.hourly_errors(rows))
    grid_res = backtest.forecast_residuals(rows).where(F.col("residual").isNotNull())
    same(backtest.residuals_from_pairs(pairs), grid_res)
    tail = backtest.recent_forecasts(backtest.backtest_rows(prices, last_hours=100), 100)
    same(tail, backtest.recent_forecasts(rows, 100))


@pytest.mark.parametrize("block_hours", [168, 200, backtest.LAG_BLOCK_HOURS])
def test_lag_sums_equal_pairs(spark, block_hours):
    """Small blocks put many block borders inside the lags; compare with the joined pairs."""
    pts = [(h, None if h % 29 == 0 else float((h * 7) % 19)) for h in range(900) if h % 101 not in (3, 4)]
    prices = stored(spark, {"A": pts, "B": [(h, float(h % 24)) for h in range(2, 400)]})
    lags = [24, 48, 168]
    sums = {
        (r["zone"], r["lag"]): r for r in backtest.lag_error_sums(prices, lags, block_hours=block_hours).collect()
    }
    e = F.col("y") - F.col("yhat")
    pairs = backtest.scored_pairs(prices, lags).groupBy("zone", "lag").agg(
        F.count(e).alias("n"), F.sum(F.abs(e)).alias("a"), F.sum(e * e).alias("q")
    )
    for r in pairs.collect():
        got = sums[(r["zone"], r["lag"])]
        assert got["n_scored"] == r["n"]
        assert got["sum_abs"] == pytest.approx(r["a"] or 0.0) and got["sum_sq"] == pytest.approx(r["q"] or 0.0)


def test_hindsight_report_scores_both_forecasts(spark):
    """A price delivered at first as 1 and revised to 3 after its forecast was made."""
    first = [{"h": h, "seq": h, "nok": 1.0, "received_at": hour(h - 24)} for h in range(192)]
    revised = [{"h": h, "seq": h, "nok": 3.0, "batch_id": 2, "received_at": hour(400)} for h in range(24)]
    rows = backtest.point_in_time_backtest(raw(spark, first + revised))
    assert {(r["y"], r["yhat"], r["yhat_hindsight"]) for r in rows.collect()} == {(1.0, 1.0, 3.0)}
    report = backtest.hindsight_report(rows).first()
    assert (report["n_scored"], report["mae"], report["mae_hindsight"], report["rmse_hindsight"]) == (24, 0, 2, 2)
