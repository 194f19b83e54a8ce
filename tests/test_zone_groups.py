"""Zone groups against the best of all divisions, and misfiled imports planted in real prices."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spotframe.operators import audit, backtest, zone_groups
from spotframe.sources.tables import read_table
from tests.fixtures import series, stored


def test_groups_are_nearly_the_best_division(spark):
    rng = np.random.default_rng(9)
    shapes = [np.sin(np.arange(24) / 24 * 2 * math.pi * (1 + kind)) for kind in range(3)]
    zones = {f"Z{i}": 5 + i + (2 + i / 5) * shapes[i % 3] + rng.normal(0, 0.6, 24) for i in range(8)}
    prices = {zone: list(enumerate(values)) for zone, values in zones.items()}
    odd = {"gap": [(h, 1.0) for h in range(23)], "negative": [(h, -1.0) for h in range(24)], "null": [(0, None), (1, float("nan"))]}
    found = {r["zone"]: r for r in zone_groups.zone_groups(stored(spark, prices | odd)).collect()}
    assert all(found[zone]["group_id"] is None and found[zone]["distance"] is None for zone in odd)
    profiles = np.array([values / values.mean() for values in zones.values()])

    def cost(groups):
        parts = [profiles[np.array(groups) == g] for g in set(groups)]
        return sum(((part - part.mean(axis=0)) ** 2).sum() for part in parts)

    best = min(map(cost, itertools.product(range(3), repeat=len(zones))))
    own = [found[zone]["group_id"] for zone in zones]
    assert set(own) == {1, 2, 3} and cost(own) <= 1.05 * best
    assert sum(found[zone]["distance"] ** 2 for zone in zones) == pytest.approx(cost(own))


def test_few_profiles_are_a_group_each(spark):
    ramp = [(h, 1.0 + h) for h in range(24)]
    prices = {"A": ramp, "B": ramp, "C": [(h, 1.0) for h in range(24)]}
    found = {r["zone"]: (r["group_id"], r["distance"]) for r in zone_groups.zone_groups(stored(spark, prices)).collect()}
    assert found["A"] == found["B"] != found["C"] and {g for g, _ in found.values()} == {1, 2}
    assert all(distance == 0 for _, distance in found.values())
    assert zone_groups.zone_groups(stored(spark, prices).limit(0)).count() == 0


def test_planted_days_are_found_where_they_belong(spark, tables_dir):
    """Made-up imports: one zone's day filed as it is, under another zone, and an hour late."""
    known = read_table(spark, tables_dir, "spot_prices").persist()
    day = known.where("zone = 'NO2' and date(time_start) = '2025-10-10'")
    assert day.count() >= 20
    late = day.withColumn("time_start", F.timestamp_seconds(F.unix_seconds("time_start") + 3600)).where("date(time_start) = '2025-10-10'")
    wrong = day.withColumn("zone", F.lit("QX"))
    other = day.withColumns({"zone": F.lit("QY"), "nok_per_kwh": F.col("nok_per_kwh") + 0.001})
    verdicts = lambda rows: [tuple(r)[2:] for r in audit.misfiled_days(rows, known).collect()]
    assert verdicts(day) == [("right", "NO2", 0)]
    assert verdicts(wrong) == [("misfiled", "NO2", 0)]
    assert verdicts(late) == [("misfiled", "NO2", -1)]
    assert verdicts(other) == [("unknown", None, None)]


def test_bands_use_earlier_errors_only(spark):
    rows = backtest.walk_forward(series(spark, [float(h % 168) + h // 168 for h in range(24 * 21)]))
    bands = backtest.forecast_bands(rows)
    assert bands.where("fold = 0 and (lower is not null or n_errors <> 0)").count() == 0
    assert {tuple(r) for r in bands.where("fold > 0").select(F.round(F.col("upper") - F.col("yhat"), 9)).distinct().collect()} == {(1.0,)}
    coverage = backtest.band_coverage(bands).first()
    assert (coverage["n_prices"], coverage["inside"]) == (13 * 24, 1.0)
