"""Periods of steady price level, divided where the level shifts."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotframe.functions import nan_to_null
from spotframe.operators.analytics import daily_means

SHORTEST = 7


def divide_series(values: np.ndarray, shortest: int = SHORTEST) -> list[int]:
    """Where the regimes of a series begin, in the division of the lowest cost.

    The cost adds the squared differences from each regime's mean and, for each
    regime, the series' variance times the logarithm of its length.  Regimes
    have at least ``shortest`` values.  Among equal costs the fewest regimes count.
    """
    n, spread = len(values), values.std()
    if n < 2 * shortest or spread <= 1e-12 * np.abs(values).max():
        return [0]
    # In units of the deviation, the price of a regime is log(n) and costs do not depend on the currency.
    scaled = (values - values.mean()) / spread
    sums, squares = np.append(0, scaled.cumsum()), np.append(0, (scaled**2).cumsum())
    cost, regimes, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[0] = 0.0
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        within = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = cost[starts] + np.maximum(within, 0) + np.log(n)
        equal = np.flatnonzero(total <= total.min() + 1e-9)
        best = equal[regimes[equal].argmin()]
        cost[end], regimes[end], start[end] = total[best], regimes[best] + 1, best
    found, end = [], n
    while end:
        end = int(start[end])
        found.append(end)
    return found[::-1]


def price_regimes(prices: DataFrame) -> DataFrame:
    """Per zone, its regimes: ``zone, first_date, last_date, n_days, avg_price``.

    A zone's series holds its daily mean prices; dates without a price are left
    out.  One task divides a zone, which holds one value per day.
    """

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("date", ignore_index=True)
        values = days["avg_nok_per_kwh"].to_numpy()
        starts = divide_series(values)
        ends = [*starts[1:], len(values)]
        return pd.DataFrame({
            "zone": days["zone"].iat[0],
            "first_date": [days["date"].iat[i] for i in starts],
            "last_date": [days["date"].iat[i - 1] for i in ends],
            "n_days": [end - start for start, end in zip(starts, ends)],
            "avg_price": [values[start:end].mean() for start, end in zip(starts, ends)],
        })

    known = prices.withColumn("nok_per_kwh", nan_to_null("nok_per_kwh"))
    days = daily_means(known).where(F.col("avg_nok_per_kwh").isNotNull())
    return days.groupBy("zone").applyInPandas(
        divide, "zone string, first_date date, last_date date, n_days long, avg_price double"
    )
