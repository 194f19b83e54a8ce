"""Regimes, stored quantile sketches and stored daily means against plain calculations."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spotframe.functions import month_of
from spotframe.operators import month_sketches, regimes
from spotframe.operators.clean import clean_prices
from spotframe.sources import daily_means, store
from spotframe.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.fixtures import STORED_DDL, stored


def _cost(values, cuts):
    parts = np.split(values, cuts)
    return sum(((p - p.mean()) ** 2).sum() for p in parts) + values.var() * math.log(len(values)) * len(parts)


def test_divisions_have_the_lowest_cost_of_all():
    rng = np.random.default_rng(4)
    for n, shortest in [(13, 3), (16, 4), (9, 2)] * 6:
        values = rng.normal(0, 1, n) + 2 * (np.arange(n) > rng.integers(2, n)) + 5
        options = [
            cuts for k in range(n // shortest) for cuts in itertools.combinations(range(1, n), k)
            if min(np.diff([0, *cuts, n])) >= shortest
        ]
        best = min(options, key=lambda cuts: _cost(values, list(cuts)))
        assert regimes.divide_series(values, shortest) == [0, *best]
        assert regimes.divide_series(values * 1000, shortest) == [0, *best]


def test_planted_shifts_are_found(spark):
    level = lambda day: 1.0 if day < 30 else 4.0 if day < 50 else 2.0
    prices = stored(spark, {
        "A": [(24 * day + h, level(day) + 0.1 * ((day * 7 + h) % 5)) for day in range(80) for h in (0, 12) if day != 10],
        "flat": [(24 * day, 0.1) for day in range(40)], "short": [(0, 1.0), (24, 9.0)], "empty": [(0, None), (1, float("nan"))],
    })
    found = regimes.price_regimes(prices).orderBy("zone", "first_date").collect()
    assert [(r["zone"], str(r["first_date"]), r["n_days"]) for r in found] == [
        ("A", "2025-01-01", 29), ("A", "2025-01-31", 20), ("A", "2025-02-20", 30), ("flat", "2025-01-01", 40), ("short", "2025-01-01", 2),
    ]


def test_month_ranges_keep_the_rank_error(spark, tables_dir, tmp_path):
    prices = read_table(spark, tables_dir, "spot_prices")
    path = str(tmp_path / "sketches")
    month_sketches.store_month_sketches(prices, path)
    # Storing one month again replaces that month only.
    last = prices.agg(F.max(month_of("time_start"))).first()[0]
    month_sketches.store_month_sketches(prices.where(month_of("time_start") == last), path)
    rows = month_sketches.month_range_quantiles(month_sketches.read_month_sketches(spark, path)).collect()
    known = prices.where("nok_per_kwh is not null and not isnan(nok_per_kwh)").select("zone", F.trunc(F.to_date("time_start"), "month").alias("m"), "nok_per_kwh").toPandas()
    months = known.groupby("zone")["m"].nunique()
    assert len(rows) == (months * (months + 1) // 2).sum()
    for row in rows:
        own = known[(known.zone == row["zone"]) & known.m.between(row["first_month"], row["last_month"])]
        values = np.sort(own.nok_per_kwh.to_numpy())
        assert row["n_prices"] == len(values)
        for name, q in month_sketches.QUARTILES.items():
            low, high = np.searchsorted(values, row[name], "left"), np.searchsorted(values, row[name], "right") - 1
            reach, wanted = math.ceil(0.01 * len(values)), q * (len(values) - 1)
            assert low <= high and low - reach <= wanted <= high + reach


@pytest.mark.parametrize("folder", ["small_tables_dir", "odd_tables_dir"])
def test_stored_means_stay_equal_to_a_full_calculation(spark, request, folder, tmp_path):
    tables = request.getfixturevalue(folder)
    prices, means = str(tmp_path / "prices"), str(tmp_path / "means")
    store.write_store(read_table(spark, tables, "spot_prices"), prices)
    daily_means.write_means(store.read_store(spark, prices), means)
    batch = clean_prices(read_table(spark, tables, "raw_prices"))
    assert daily_means.upsert_with_means(spark, prices, means, batch).count() > 0
    columns = ["zone", "time_start", "n", "avg_price"]
    expected = daily_means.means_by_day(store.read_store(spark, prices)).toPandas()
    assert_same_rows(daily_means.read_means(spark, means).select(*columns), expected[columns])
    assert daily_means.upsert_with_means(spark, prices, means, batch).count() == 0


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], STORED_DDL)
    assert regimes.price_regimes(none).count() == 0
    month_sketches.store_month_sketches(none, str(tmp_path / "s"))
    assert month_sketches.month_range_quantiles(month_sketches.read_month_sketches(spark, str(tmp_path / "s"))).count() == 0
