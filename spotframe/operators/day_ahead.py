"""A trained day-ahead price model for all zones.

Every forecast is a weighted sum of prices of the same UTC hour on earlier
days.  One set of weights serves all zones.  Days are numbers since
1970-01-01, and a forecast for a day uses only prices before it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spotframe.functions import nan_to_null

#: Each feature is the mean price of the hour over these earlier days, with the weight it has before any training.
FEATURES = {
    "day_1": ((1, 1), 0.4), "day_2": ((2, 2), 0.0), "day_7": ((7, 7), 0.3), "day_14": ((14, 14), 0.0),
    "week": ((1, 7), 0.3), "fortnight": ((1, 14), 0.0),
}
MODEL_SCHEMA = "feature string, weight double"
#: Days tested, and days before a forecast in which a zone needs a price.
TEST_DAYS = 7
NEEDED_DAYS = 7
REACH = 14


def hourly_series(prices: DataFrame) -> DataFrame:
    """``zone, day, hour, price``: the mean of an hour's prices; hours without one are left out."""
    price = nan_to_null("nok_per_kwh")
    return prices.where(price.isNotNull()).groupBy(
        "zone", F.unix_date(F.to_date("time_start")).alias("day"), F.hour("time_start").alias("hour")
    ).agg(F.avg(price).alias("price"))


def add_features(series: DataFrame) -> DataFrame:
    """Add ``FEATURES`` to rows of ``zone, day, hour, price``; NULL where the earlier days hold no price."""
    earlier = Window.partitionBy("zone", "hour").orderBy("day")
    return series.select(
        "*", *[F.avg("price").over(earlier.rangeBetween(-last, -first)).alias(name) for name, ((first, last), _) in FEATURES.items()]
    )


def fit_day_ahead(series: DataFrame, before_day: int, rounds: int = 5, smallest: float = 0.01) -> dict[str, float]:
    """Weights with the least absolute error on all hours before ``before_day``.

    Least squares is repeated with every row weighted by one over its last
    error (at least ``smallest``), which nears the least absolute error and
    keeps price spikes from ruling the fit.  Only sums reach the driver.  Hours
    without all features are left out.  With few rows the weights stay near
    those of ``FEATURES``.
    """
    names = list(FEATURES)
    start = np.array([weight for _, weight in FEATURES.values()])
    rows = add_features(series.where(F.col("day") < before_day)).dropna(subset=[*names, "price"]).persist()
    try:
        weights = start
        for _ in range(rounds):
            error = F.col("price") - sum(F.col(name) * float(w) for name, w in zip(names, weights))
            share = 1 / F.greatest(F.abs(error), F.lit(smallest))
            products = [(a, b) for i, a in enumerate(names) for b in [*names[i:], "price"]]
            sums = rows.agg(*[F.sum(share * F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in products]).first()
            squares, targets = np.eye(len(names)), start.copy()
            for a, b in products:
                i, total = names.index(a), sums[f"{a}*{b}"] or 0.0
                if b == "price":
                    targets[i] += total
                else:
                    j = names.index(b)
                    squares[i, j] += total
                    squares[j, i] = squares[i, j]
            weights = np.linalg.solve(squares, targets)
    finally:
        rows.unpersist()
    return dict(zip(names, weights.tolist()))


def save_model(spark: SparkSession, weights: dict[str, float], path: str) -> None:
    spark.createDataFrame(list(weights.items()), MODEL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> dict[str, float]:
    return {row["feature"]: row["weight"] for row in spark.read.schema(MODEL_SCHEMA).parquet(path).collect()}


def forecast_days(series: DataFrame, weights: dict[str, float], first_day: int, last_day: int) -> DataFrame:
    """Forecast every hour of the days ``first_day`` to ``last_day``, for each zone with a recent price.

    A zone needs a price in the ``NEEDED_DAYS`` days before ``first_day``.
    Returns ``zone, time_start, y, yhat, naive``: the price, its forecast and
    the price a week before.  An hour that lacks a feature takes the mean of the
    zone's last ``REACH`` days in its place, so there is always a forecast.
    """
    recent = series.where(F.col("day").between(first_day - REACH, last_day))
    zones = recent.where(F.col("day").between(first_day - NEEDED_DAYS, first_day - 1)).select("zone").distinct()
    days = F.explode(F.sequence(F.lit(first_day - REACH), F.lit(last_day)))
    grid = zones.select("zone", days.alias("day")).select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    hours = add_features(grid.join(recent, ["zone", "day", "hour"], "left"))

    per_day = grid.select("zone", "day").distinct().join(
        recent.groupBy("zone", "day").agg(F.sum("price").alias("total"), F.count("price").alias("n")), ["zone", "day"], "left"
    )
    before = Window.partitionBy("zone").orderBy("day").rangeBetween(-REACH, -1)
    level = per_day.select("zone", "day", (F.sum("total").over(before) / F.sum("n").over(before)).alias("level"))

    forecast = sum(F.coalesce(name, "level") * weights[name] for name in FEATURES)
    return hours.where(F.col("day") >= first_day).join(level, ["zone", "day"]).select(
        "zone",
        F.timestamp_seconds(F.col("day").cast("long") * 86_400 + F.col("hour") * 3600).alias("time_start"),
        F.col("price").alias("y"), forecast.alias("yhat"), F.col("day_7").alias("naive"),
    )


def last_day(prices: DataFrame) -> int | None:
    """The number of the latest UTC date in the table; None for an empty one."""
    return prices.agg(F.unix_date(F.to_date(F.max("time_start")))).first()[0]


def day_ahead_forecasts(spark: SparkSession, prices: DataFrame, model_path: str) -> DataFrame:
    """Train on all but the last ``TEST_DAYS`` dates, save the model, and forecast these dates and the next.

    The forecasts come from the saved model as it is read back.
    """
    series, last = hourly_series(prices), last_day(prices)
    if last is None:
        return forecast_days(series, dict.fromkeys(FEATURES, 0.0), 0, 0)
    save_model(spark, fit_day_ahead(series, last - TEST_DAYS + 1), model_path)
    return forecast_days(series, load_model(spark, model_path), last - TEST_DAYS + 1, last + 1)
