"""Seasonal-naive walk-forward backtests for every zone at once.

For a zone with first time ``t0`` and ``N`` grid hours up to its last time,
``price[k]`` is the price at ``t0 + k`` hours (NULL when absent).  With lag
``L`` there are ``F = floor((N - L) / 24)`` complete 24-hour folds (none when
``N < L + 24``), and the backtest rows are ``L <= k < L + 24F`` with
``y = price[k]`` and ``yhat = price[k - L]``.

Instead of a per-zone ``lag()`` window (one task per zone), each on-grid price
is emitted twice, as the actual at ``k`` and as the forecast at ``k + L``, and
a grouped aggregate on ``(zone, lag, k)`` lines them up.  The grid rows come
from the per-zone bounds, so hours missing on both sides still appear.  All
steps are hash-partitioned on keys that include ``k``, so a long or hot zone
spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotframe.functions import add_hours, hours_between, nan_to_null, utc_date
from spotframe.functions.joins import salted_join
from spotframe.operators.clean import valid_records, winner_order
from spotframe.operators.grid import explode_range, on_grid, series_bounds

DEFAULT_LAG = 168
LAG_GRID = (24, 48, 72, 96, 120, 144, 168)


def _check_lags(lags: Sequence[int]) -> list[int]:
    out = [int(x) for x in lags]
    if not out:
        raise ValueError("at least one lag is required")
    for lag in out:
        if lag < 24:
            raise ValueError(f"season lag {lag} is shorter than a 24-hour fold")
    return out


def _n_folds() -> Column:
    """Complete 24-hour folds for lag ``lag`` over ``n_hours`` grid hours."""
    return (
        F.when(F.col("n_hours") >= F.col("lag") + 24, F.floor((F.col("n_hours") - F.col("lag")) / 24))
        .otherwise(0)
        .cast("long")
    )


def fold_plan(prices: DataFrame, lags: Sequence[int] = (DEFAULT_LAG,)) -> DataFrame:
    """Per zone and lag: ``t0``, ``n_hours`` and ``n_folds``; one small row each."""
    lag_arr = F.array(*[F.lit(x) for x in _check_lags(lags)])
    bounds = series_bounds(prices)
    return bounds.select("zone", "t0", "n_hours", F.explode(lag_arr).alias("lag")).withColumn("n_folds", _n_folds())


def backtest_rows(
    prices: DataFrame,
    lags: Sequence[int] = (DEFAULT_LAG,),
    value: str = "nok_per_kwh",
    last_hours: int | None = None,
) -> DataFrame:
    """Backtest rows for one or more lags.

    Columns: ``zone, lag, k, fold, time_start, y, yhat, n_folds, t0``.  With
    ``last_hours`` only each zone's last that many backtest hours are built.
    """
    lags = _check_lags(lags)
    lag_arr = F.array(*[F.lit(x) for x in lags])
    bounds = series_bounds(prices)
    pts = on_grid(prices, bounds, value).select("zone", "k", "n_hours", F.col(value).alias("_p"))

    per_lag = bounds.select("zone", "t0", "n_hours", F.explode(lag_arr).alias("lag")).withColumn(
        "n_folds", _n_folds()
    )
    end = F.col("lag") + F.col("n_folds") * 24
    first = F.col("lag") if last_hours is None else F.greatest(F.col("lag"), end - last_hours)
    grid = explode_range(per_lag.withColumn("_first", first), F.col("_first"), end - F.col("_first"), ["zone", "lag"])
    grid = grid.drop("_first")

    with_lag = pts.select("zone", "k", "n_hours", "_p", F.explode(lag_arr).alias("lag"))
    if last_hours is not None:
        lag_end = F.col("lag") + _n_folds() * 24
        # Actuals needed from the tail's first hour, forecasts from one lag before it.
        with_lag = with_lag.where(F.col("k") + F.col("lag") >= lag_end - last_hours)
    contrib = with_lag.select(
        "zone", "lag", "k", F.col("_p").alias("y"), F.lit(None).cast("double").alias("yhat")
    ).unionByName(
        with_lag.select(
            "zone", "lag", (F.col("k") + F.col("lag")).alias("k"), F.lit(None).cast("double").alias("y"),
            F.col("_p").alias("yhat"),
        )
    )
    vals = contrib.groupBy("zone", "lag", "k").agg(F.max("y").alias("y"), F.max("yhat").alias("yhat"))
    rows = grid.join(vals, ["zone", "lag", "k"], "left")
    return rows.select(
        "zone",
        F.col("lag").cast("int").alias("lag"),
        "k",
        F.floor((F.col("k") - F.col("lag")) / 24).cast("int").alias("fold"),
        add_hours("t0", "k").alias("time_start"),
        "y",
        "yhat",
        "n_folds",
        "t0",
    )


def walk_forward(prices: DataFrame, lag: int = DEFAULT_LAG, value: str = "nok_per_kwh") -> DataFrame:
    """Backtest rows ``zone, time_start, fold, y, yhat`` for one lag."""
    return backtest_rows(prices, [lag], value).select("zone", "time_start", "fold", "y", "yhat")


def _error() -> F.Column:
    return F.col("y") - F.col("yhat")


def forecast_errors(rows: DataFrame, *group: str) -> DataFrame:
    """Mean absolute and root mean squared error over rows with both values.

    ``n_hours`` counts all rows of the group; ``n_scored`` those that were
    scored.  Errors are NULL when nothing was scored.
    """
    e = _error()
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.count(e).alias("n_scored"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def backtest_report(rows: DataFrame) -> DataFrame:
    """Per zone: forecast days, hours evaluated and scored, MAE, RMSE, first and last date."""
    e = _error()
    return rows.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.count(e).alias("n_scored"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.min(utc_date("time_start")).alias("first_date"),
        F.max(utc_date("time_start")).alias("last_date"),
    ).select(
        "zone",
        F.floor(F.col("n_hours") / 24).cast("long").alias("n_days"),
        "n_hours",
        "n_scored",
        "mae",
        "rmse",
        "first_date",
        "last_date",
    )


def forecast_residuals(rows: DataFrame) -> DataFrame:
    """Backtest rows with ``residual = y - yhat`` (NULL when either is NULL)."""
    return rows.select("zone", "time_start", "y", "yhat", _error().alias("residual"))


def residual_histogram(residuals: DataFrame, bins: int = 60) -> DataFrame:
    """Per zone, counts of non-NULL residuals in ``bins`` equal-width bins.

    Bins span the zone's smallest to largest residual; the largest falls in
    the last bin.  Empty bins are listed.  When all residuals are equal there
    is one bin holding them all.
    """
    e = residuals.where(F.col("residual").isNotNull()).select("zone", "residual")
    rng = e.groupBy("zone").agg(F.min("residual").alias("lo0"), F.max("residual").alias("hi0"))
    rng = rng.withColumn("_w", (F.col("hi0") - F.col("lo0")) / bins)
    flat = F.col("hi0") == F.col("lo0")
    idx = F.least(F.floor((F.col("residual") - F.col("lo0")) / F.col("_w")), F.lit(bins - 1))
    counts = (
        salted_join(e, rng, ["zone"])
        .withColumn("bin", F.when(flat, F.lit(0)).otherwise(idx).cast("int"))
        .groupBy("zone", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    all_bins = rng.withColumn(
        "bin", F.explode(F.when(flat, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(bins - 1))))
    )
    out = all_bins.join(counts, ["zone", "bin"], "left")
    return out.select(
        "zone",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo0") + F.col("bin") * F.col("_w")).alias("lo"),
        F.when(flat, F.col("hi0")).otherwise(F.col("lo0") + (F.col("bin") + 1) * F.col("_w")).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def recent_forecasts(rows: DataFrame, hours: int = 336) -> DataFrame:
    """The last ``hours`` backtest rows per zone, oldest first.

    Backtest rows of a zone are consecutive grid hours, so the last ones are
    found by position (``k``) with a filter, without a ranking window.  Pass
    rows built with ``backtest_rows(..., last_hours=hours)`` to build only
    the tail.
    """
    last_k = F.col("lag") + F.col("n_folds") * 24
    return (
        rows.where(F.col("k") >= last_k - hours)
        .select("zone", F.col("time_start").alias("Time"), F.col("y").alias("Actual"), F.col("yhat").alias("Forecast"))
        .orderBy("zone", "Time")
    )


def fold_errors(rows: DataFrame) -> DataFrame:
    """Error per zone and fold, with the fold's first hour."""
    e = _error()
    return rows.groupBy("zone", "fold").agg(
        F.min("time_start").alias("fold_start"),
        F.count(e).alias("n_scored"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def hourly_errors(rows: DataFrame) -> DataFrame:
    """Error per zone and UTC hour of day of the forecast hour."""
    e = _error()
    return rows.groupBy("zone", F.hour("time_start").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.count(e).alias("n_scored"),
        F.avg(F.abs(e)).alias("mae"),
    )


# Grid hours per block when scoring many lags at once (about a year).
LAG_BLOCK_HOURS = 24 * 7 * 52

_LAG_SUMS_SCHEMA = "zone string, lag int, part int, n_scored long, sum_abs double, sum_sq double"


def lag_error_sums(
    prices: DataFrame,
    lags: Sequence[int] = LAG_GRID,
    value: str = "nok_per_kwh",
    block_hours: int = LAG_BLOCK_HOURS,
    by: str = "zone",
) -> DataFrame:
    """Per zone and lag: scored hours and the sums of |e| and e^2, for many lags in one pass.

    ``by`` splits the sums further: ``"zone"`` (one row per zone and lag),
    ``"fold"`` (per forecast day) or ``"hour"`` (per UTC hour of day), in
    column ``part``.

    Each zone's grid is cut into blocks of ``block_hours`` hours; a block also
    receives the ``max(lags)`` hours before it, so every forecast it needs is
    at hand.  One shuffle brings each block's prices together, and a
    vectorised pass scores every lag by index arithmetic, returning partial
    sums that a grouped aggregate adds up.  Shuffled data is about one copy
    of the prices, whatever the number of lags.
    """
    lags = _check_lags(lags)
    reach = max(lags)
    if block_hours < reach:
        raise ValueError("block_hours must be at least the largest lag")
    if by not in ("zone", "fold", "hour"):
        raise ValueError(f"unknown split {by!r}")
    pts = on_grid(prices, series_bounds(prices), value).select(
        "zone", "k", "n_hours", F.hour("t0").alias("h0"), F.col(value).alias("p")
    )
    block = F.floor(F.col("k") / block_hours)
    carried = (F.col("k") % block_hours) >= block_hours - reach
    spread = pts.withColumn(
        "_blk", F.explode(F.when(carried, F.array(block, block + 1)).otherwise(F.array(block)))
    )

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        zone = pdf["zone"].iat[0]
        blk = int(pdf["_blk"].iat[0])
        n_hours = int(pdf["n_hours"].iat[0])
        h0 = int(pdf["h0"].iat[0])
        lo = blk * block_hours - reach
        size = block_hours + reach
        idx = pdf["k"].to_numpy(dtype=np.int64) - lo
        present = np.zeros(size, dtype=bool)
        price = np.full(size, np.nan)
        present[idx] = True
        price[idx] = pd.to_numeric(pdf["p"], errors="coerce").to_numpy(dtype=float)
        home = np.arange(reach, size)
        k = home + lo
        frames = []
        for lag in lags:
            folds = (n_hours - lag) // 24 if n_hours >= lag + 24 else 0
            in_range = (k >= lag) & (k < lag + 24 * folds)
            both = in_range & present[home] & present[home - lag]
            e = price[home][both] - price[home - lag][both]
            kk = k[both]
            keep = ~np.isnan(e)
            e, kk = e[keep], kk[keep]
            if by == "zone":
                part = np.full(e.size, -1, dtype=np.int64)
            elif by == "fold":
                part = (kk - lag) // 24
            else:
                part = (h0 + kk) % 24
            frames.append(
                pd.DataFrame({"part": part, "n_scored": 1, "sum_abs": np.abs(e), "sum_sq": e * e})
                .groupby("part", as_index=False)
                .sum()
                .assign(zone=zone, lag=lag)
            )
        out = pd.concat(frames, ignore_index=True)[["zone", "lag", "part", "n_scored", "sum_abs", "sum_sq"]]
        return out.astype({"lag": "int32", "part": "int32", "n_scored": "int64"})

    sums = spread.groupBy("zone", "_blk").applyInPandas(score, _LAG_SUMS_SCHEMA)
    return sums.groupBy("zone", "lag", "part").agg(
        F.sum("n_scored").alias("n_scored"), F.sum("sum_abs").alias("sum_abs"), F.sum("sum_sq").alias("sum_sq")
    )


def lag_comparison(prices: DataFrame, lags: Sequence[int] = LAG_GRID, value: str = "nok_per_kwh") -> DataFrame:
    """Backtest errors per zone and lag, marking the lag with the lowest MAE.

    Ties go to the smaller lag; a zone whose errors are all NULL has no best
    lag.  Built from per-block error sums and the fold plan, so no hourly
    grid is generated for any lag.
    """
    plan = fold_plan(prices, lags).where(F.col("n_folds") >= 1)
    sums = lag_error_sums(prices, lags, value).drop("part")
    n = F.col("n_scored")
    errors = plan.withColumn("lag", F.col("lag").cast("int")).join(sums, ["zone", "lag"], "left").select(
        "zone",
        "lag",
        (F.col("n_folds") * 24).cast("long").alias("n_hours"),
        F.coalesce(n, F.lit(0)).cast("long").alias("n_scored"),
        F.when(n > 0, F.col("sum_abs") / n).alias("mae"),
        F.when(n > 0, F.sqrt(F.col("sum_sq") / n)).alias("rmse"),
    )
    best = Window.partitionBy("zone").orderBy(F.col("mae").asc_nulls_last(), F.col("lag").asc())
    return errors.withColumn(
        "is_best", (F.row_number().over(best) == 1) & F.col("mae").isNotNull()
    ).select("zone", "lag", "n_hours", "n_scored", "mae", "rmse", "is_best")


def scored_pairs(prices: DataFrame, lags: Sequence[int] = (DEFAULT_LAG,), value: str = "nok_per_kwh") -> DataFrame:
    """Backtest hours whose actual and forecast rows both exist, for each lag.

    Each on-grid price is emitted once per lag as the forecast of hour
    ``k + lag`` and joined to the actual at ``(zone, k)``; no grid is built.
    Either value may still be NULL (a stored NULL price).  Columns:
    ``zone, lag, k, fold, y, yhat, t0``.
    """
    lags = _check_lags(lags)
    lag_arr = F.array(*[F.lit(x) for x in lags])
    pts = on_grid(prices, series_bounds(prices), value)
    actual = pts.select("zone", "k", F.col(value).alias("y"))
    forecast = pts.select(
        "zone", "t0", "n_hours", F.explode(lag_arr).alias("lag"), "k", F.col(value).alias("yhat")
    ).withColumn("k", F.col("k") + F.col("lag"))
    forecast = forecast.where(F.col("k") < F.col("lag") + _n_folds() * 24)
    pairs = forecast.join(actual, ["zone", "k"])
    return pairs.select(
        "zone",
        F.col("lag").cast("int").alias("lag"),
        "k",
        F.floor((F.col("k") - F.col("lag")) / 24).cast("int").alias("fold"),
        "y",
        "yhat",
        "t0",
    )


def _pair_errors(pairs: DataFrame, *group: str) -> DataFrame:
    e = _error()
    return pairs.groupBy(*group).agg(
        F.count(e).alias("n_scored"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
    )


def _errors_from_sums(sums: DataFrame, *group: str) -> DataFrame:
    n = F.col("n_scored")
    return sums.select(
        *group,
        "n_scored",
        F.when(n > 0, F.col("sum_abs") / n).alias("mae"),
        F.when(n > 0, F.sqrt(F.col("sum_sq") / n)).alias("rmse"),
    )


def backtest_summary(prices: DataFrame, lag: int = DEFAULT_LAG, value: str = "nok_per_kwh") -> DataFrame:
    """``backtest_report`` from block error sums and the fold plan; no grid, no pair join."""
    plan = fold_plan(prices, [lag])
    errors = _errors_from_sums(lag_error_sums(prices, [lag], value), "zone")
    return report_from_pairs(plan, errors, scored=True)


def backtest_fold_summary(prices: DataFrame, lag: int = DEFAULT_LAG, value: str = "nok_per_kwh") -> DataFrame:
    """``fold_errors`` from block error sums and the fold plan."""
    sums = lag_error_sums(prices, [lag], value, by="fold").withColumnRenamed("part", "fold")
    return fold_errors_from_pairs(fold_plan(prices, [lag]), _errors_from_sums(sums, "zone", "fold"), scored=True)


def backtest_hour_summary(prices: DataFrame, lag: int = DEFAULT_LAG, value: str = "nok_per_kwh") -> DataFrame:
    """``hourly_errors`` from block error sums and the fold plan."""
    sums = lag_error_sums(prices, [lag], value, by="hour").withColumnRenamed("part", "hour")
    plan = fold_plan(prices, [lag])
    hours = plan.where(F.col("n_folds") >= 1).select(
        "zone", "n_folds", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    errors = _errors_from_sums(sums, "zone", "hour")
    return hours.join(errors, ["zone", "hour"], "left").select(
        "zone",
        F.col("hour").cast("int").alias("hour"),
        F.col("n_folds").cast("long").alias("n_hours"),
        F.coalesce(F.col("n_scored"), F.lit(0)).cast("long").alias("n_scored"),
        "mae",
    )


def report_from_pairs(plan: DataFrame, pairs: DataFrame, scored: bool = False) -> DataFrame:
    """``backtest_report`` from the fold plan and scored pairs, without a grid.

    With ``scored`` the second frame already holds per-zone errors.
    """
    zones = plan.where(F.col("n_folds") >= 1)
    errors = pairs if scored else _pair_errors(pairs, "zone")
    first = add_hours("t0", F.col("lag"))
    last = add_hours("t0", F.col("lag") + F.col("n_folds") * 24 - 1)
    return zones.join(errors, "zone", "left").select(
        "zone",
        F.col("n_folds").cast("long").alias("n_days"),
        (F.col("n_folds") * 24).cast("long").alias("n_hours"),
        F.coalesce(F.col("n_scored"), F.lit(0)).cast("long").alias("n_scored"),
        "mae",
        "rmse",
        utc_date(first).alias("first_date"),
        utc_date(last).alias("last_date"),
    )


def fold_errors_from_pairs(plan: DataFrame, pairs: DataFrame, scored: bool = False) -> DataFrame:
    """``fold_errors`` with one row per zone and fold, folds without scores included.

    With ``scored`` the second frame already holds per-fold errors.
    """
    folds = plan.where(F.col("n_folds") >= 1).select(
        "zone", "t0", "lag", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_folds") - 1)).alias("fold")
    )
    errors = pairs if scored else _pair_errors(pairs, "zone", "fold")
    return folds.withColumn("fold", F.col("fold").cast("int")).join(errors, ["zone", "fold"], "left").select(
        "zone",
        "fold",
        add_hours("t0", F.col("lag") + F.col("fold") * 24).alias("fold_start"),
        F.coalesce(F.col("n_scored"), F.lit(0)).cast("long").alias("n_scored"),
        "mae",
        "rmse",
    )


def hourly_errors_from_pairs(plan: DataFrame, pairs: DataFrame) -> DataFrame:
    """``hourly_errors``: each fold holds every UTC hour of day once, so ``n_hours`` is the fold count."""
    hours = plan.where(F.col("n_folds") >= 1).select(
        "zone", "n_folds", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    stamped = pairs.withColumn("hour", F.hour(add_hours("t0", "k")).cast("int"))
    e = _error()
    errors = stamped.groupBy("zone", "hour").agg(F.count(e).alias("n_scored"), F.avg(F.abs(e)).alias("mae"))
    return hours.join(errors, ["zone", "hour"], "left").select(
        "zone",
        F.col("hour").cast("int").alias("hour"),
        F.col("n_folds").cast("long").alias("n_hours"),
        F.coalesce(F.col("n_scored"), F.lit(0)).cast("long").alias("n_scored"),
        "mae",
    )


def residuals_from_pairs(pairs: DataFrame) -> DataFrame:
    """Non-NULL residuals ``y - yhat`` with their zone and time."""
    return pairs.where(_error().isNotNull()).select(
        "zone", add_hours("t0", "k").alias("time_start"), "y", "yhat", _error().alias("residual")
    )


def point_in_time_backtest(raw: DataFrame, lag: int = DEFAULT_LAG) -> DataFrame:
    """Backtest of raw deliveries in which a forecast sees only what had been delivered when it was made.

    The rows are those of ``walk_forward`` over the cleaned prices.  ``forecast_at``
    is the start of a row's fold.  ``yhat`` is the price one lag earlier as it
    was known then, NULL if nothing had been delivered; ``yhat_hindsight`` is
    its final version.  Returns ``zone, time_start, forecast_at, y, yhat,
    yhat_hindsight``.

    A price is needed by one fold only.  So the version known at that fold's
    start and the final one both come from one grouped pass over the records.
    """
    _check_lags([lag])
    valid = valid_records(raw)
    bounds = series_bounds(valid)
    needed = F.floor(hours_between("t0", "time_start") / 24) * 24 + lag
    records = salted_join(
        valid.select("zone", "time_start", "received_at", "batch_id", "seq", F.col("NOK_per_kWh").alias("price")),
        bounds.select("zone", "t0"), ["zone"],
    ).withColumn("forecast_at", add_hours("t0", needed))
    order = F.struct(*winner_order(valid))
    known = F.when(F.col("received_at") <= F.col("forecast_at"), order)
    versions = records.groupBy("zone", "time_start").agg(
        F.max_by("price", order).alias("final"), F.max_by("price", known).alias("known")
    )
    points = on_grid(versions.withColumn("both", F.struct("final", "known")), bounds, "both")
    none = F.lit(None).cast("double")
    values = points.select("zone", "k", F.col("both.final").alias("y"), none.alias("yhat"), none.alias("yhat_hindsight")).unionByName(
        points.select("zone", F.col("k") + lag, none, F.col("both.known"), F.col("both.final")).toDF(
            "zone", "k", "y", "yhat", "yhat_hindsight"
        )
    ).groupBy("zone", "k").agg(*[F.max(name).alias(name) for name in ("y", "yhat", "yhat_hindsight")])
    plan = bounds.select("zone", "t0", "n_hours", F.lit(lag).alias("lag")).withColumn("n_folds", _n_folds())
    grid = explode_range(plan, F.col("lag"), F.col("n_folds") * 24, ["zone"])
    return grid.join(values, ["zone", "k"], "left").select(
        "zone", add_hours("t0", "k").alias("time_start"),
        add_hours("t0", F.col("k") - (F.col("k") - lag) % 24).alias("forecast_at"), "y", "yhat", "yhat_hindsight",
    )


def hindsight_report(rows: DataFrame) -> DataFrame:
    """Errors per zone of ``point_in_time_backtest``, with and without hindsight."""
    with_hindsight = rows.select("zone", "y", F.col("yhat_hindsight").alias("yhat"))
    errors = [
        forecast_errors(frame, "zone").select("zone", *[F.col(c).alias(f"{c}{end}") for c in ("n_scored", "mae", "rmse")])
        for frame, end in ((rows, ""), (with_hindsight, "_hindsight"))
    ]
    return errors[0].join(errors[1], "zone")


def forecast_bands(rows: DataFrame, low: float = 0.05, high: float = 0.95) -> DataFrame:
    """Put the range between two quantiles of a zone's earlier errors around each forecast.

    ``rows`` are those of ``walk_forward``.  Adds ``n_errors``, the number of
    errors in earlier folds, and ``lower`` and ``upper``, NULL without a
    forecast or an earlier error.  One task takes a zone's series, which has
    one row per hour, and keeps its errors sorted from fold to fold.
    """

    def band(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("time_start", ignore_index=True)
        errors, folds = (series["y"] - series["yhat"]).to_numpy(), series["fold"].to_numpy()
        starts = np.flatnonzero(np.diff(folds, prepend=-1))
        known, counts, edges = np.empty(0), [], []
        for start, end in zip(starts, [*starts[1:], len(folds)]):
            counts.append(len(known))
            place = np.array([low, high]) * max(len(known) - 1, 0)
            edges.append(np.interp(place, np.arange(len(known)), known) if len(known) else [np.nan, np.nan])
            new = np.sort(errors[start:end][~np.isnan(errors[start:end])])
            known = np.insert(known, np.searchsorted(known, new), new)
        fold = np.cumsum(np.diff(folds, prepend=-1) > 0) - 1
        series["n_errors"] = np.array(counts)[fold]
        series["lower"], series["upper"] = (series["yhat"] + edge for edge in np.array(edges)[fold].T)
        return series

    values = [nan_to_null(name).alias(name) for name in ("y", "yhat")]
    found = rows.select("zone", "time_start", "fold", *values).groupBy("zone").applyInPandas(
        band, "zone string, time_start timestamp, fold int, y double, yhat double, n_errors long, lower double, upper double"
    )
    return found.select("zone", "time_start", "fold", *map(nan_to_null, ("y", "yhat")), "n_errors", *map(nan_to_null, ("lower", "upper"))).toDF(*found.columns)


def band_coverage(bands: DataFrame) -> DataFrame:
    """Per zone, how many prices had a band and the share of them inside it."""
    inside = F.col("y").between(F.col("lower"), F.col("upper"))
    return bands.groupBy("zone").agg(F.count(inside).alias("n_prices"), F.avg(inside.cast("double")).alias("inside"))
