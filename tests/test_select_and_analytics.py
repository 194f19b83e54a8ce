"""Selections, exports, requests and per-zone analytics."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from spotframe.operators import analytics, select
from spotframe.sources import export
from tests.compare import assert_same_rows
from tests.fixtures import at, sample_prices, series, stored


@pytest.fixture()
def two_zones(spark):
    a = series(spark, sample_prices(), "NO1")
    return a.unionByName(a.withColumn("zone", F.lit("NO2")))


def test_zone_and_date_filters(spark, two_zones):
    assert select.query_prices(two_zones, zones=" no1 ,").select("zone").distinct().collect()[0][0] == "NO1"
    assert select.query_prices(two_zones, "NO1", "2025-01-02", "2025-01-02").count() == 24
    assert select.query_prices(two_zones, ["NO5"]).count() == 0
    assert select.query_prices(two_zones, []).count() == 480
    with pytest.raises(ValueError):
        select.query_prices(two_zones, None, "2025-01-03", "2025-01-02")


def test_query_order_and_preview_text(spark, two_zones):
    rows = select.query_prices(two_zones).collect()
    assert [(r["zone"], r["time_start"]) for r in rows] == sorted((r["zone"], r["time_start"]) for r in rows)
    odd = stored(spark, {"NO1": [(0, -0.00735), (1, None), (2, 1234.56789)]})
    prev = select.preview_prices(odd, limit=2).collect()
    assert [r["nok_per_kwh"] for r in prev] == ["-0.0073", None]
    assert prev[0]["time_start"] == "2025-01-01 00:00" and prev[0]["total_rows"] == 3
    assert select.preview_prices(odd, limit=0).collect()[2]["nok_per_kwh"] == "1234.5679"


def test_zone_summary_matches_known_means(spark):
    r = analytics.zone_summary(series(spark, sample_prices())).first()
    assert (r["zone"], r["rows"], str(r["first_obs"]), str(r["last_obs"])) == ("NO1", 240, "2025-01-01", "2025-01-10")
    assert r["avg_nok_per_kwh"] == 0.8479 and r["avg_eur_per_kwh"] == pytest.approx(0.0737, abs=1e-4)


def test_quartiles_and_box(spark):
    df = stored(spark, {"Z": [(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0])] + [(9, None)]})
    d = analytics.describe_prices(df).first()
    assert (d["Count"], d["P25"], d["Median"], d["P75"]) == (4, 1.75, 2.5, 4.75)
    b = analytics.price_box_stats(df).first()
    # Fences: 1.75 - 4.5 and 4.75 + 4.5, so 10 is an outlier.
    assert (b["q1"], b["median"], b["q3"]) == (1.75, 2.5, 4.75)
    assert (b["lower_whisker"], b["upper_whisker"], b["n_outliers"]) == (1.0, 3.0, 1)
    one = analytics.describe_prices(stored(spark, {"Y": [(0, 2.0)]})).first()
    assert one["Std"] is None and one["Count"] == 1


def test_approx_quartiles_are_data_values_within_rank_error(spark):
    vals = [float((i * 7919) % 1000) for i in range(3000)]
    df = stored(spark, {"Z": list(enumerate(vals))})
    d = analytics.describe_prices(df, approx=True).first()
    s = sorted(vals)
    n = len(s)
    for q, name in ((0.25, "P25"), (0.5, "Median"), (0.75, "P75")):
        target = q * (n - 1)
        assert any(abs(i - target) <= -(-n // 100) for i, v in enumerate(s) if v == d[name])
    assert d["P25"] <= d["Median"] <= d["P75"]


def test_spread_and_lone_zone(spark):
    df = stored(spark, {"A": [(0, 1.0), (1, 3.0), (24, 5.0)], "B": [(0, 10.0)]})
    got = {str(r["date"]): (r["spread"], r["n_zones"]) for r in analytics.zone_spread(df).collect()}
    assert got == {"2025-01-01": (8.0, 2), "2025-01-02": (0.0, 1)}
    assert analytics.zone_spread(df, ["A"]).count() == 0


def test_latest_and_average_lists_absent_zones(spark):
    df = stored(spark, {"A": [(0, 1.0), (1, None)]})
    got = {r["zone"]: r for r in analytics.latest_and_average(df, ["A", "B"]).collect()}
    assert got["A"]["latest_time"] == at(1) and got["A"]["latest_nok_per_kwh"] is None
    assert got["A"]["avg_nok_per_kwh"] == 1.0 and got["A"]["n_rows"] == 2
    assert got["B"]["n_rows"] == 0 and got["B"]["latest_time"] is None


def test_coverage_window_caps_at_91_days(spark):
    df = stored(spark, {"A": [(24 * d, 1.0) for d in range(200)], "B": [(24 * d, 1.0) for d in range(150)]})
    w = analytics.coverage_window(df, ["A", "B"]).first()
    assert w["default_end"] == dt.date(2025, 5, 30) and w["default_start"] == dt.date(2025, 3, 1)
    none = analytics.coverage_window(df, ["C"]).first()
    assert none["default_end"] == dt.date(2025, 7, 19)


def test_heatmap_has_24_hours_and_matrix_fixed_columns(spark, two_zones):
    heat = analytics.weekly_heatmap(two_zones)
    assert heat.columns == ["zone", "day_of_week"] + [str(h) for h in range(24)]
    assert heat.where("zone = 'NO1'").first()["day_of_week"] == "Monday"
    m = analytics.daily_zone_matrix(two_zones, ["NO1", "NO9"])
    assert m.columns == ["date", "NO1", "NO9"]
    assert m.where(F.col("NO9").isNotNull()).count() == 0


def test_export_round_trip(spark, tmp_path, two_zones):
    odd = two_zones.withColumn("exr", F.when(F.col("zone") == "NO2", None).otherwise(F.col("exr")))
    expected = select.query_prices(odd, ["NO2"]).toPandas()
    for fmt in ("csv", "PARQUET"):
        base = str(tmp_path / fmt)
        out = export.export_prices(select.query_prices(odd, ["NO2"]), fmt, base_dir=base, zones=["NO2"])
        assert out.endswith("spot_prices_NO2_all_all")
        assert_same_rows(export.read_export(spark, out, fmt), expected)
    with pytest.raises(ValueError):
        export.export_prices(odd, "json", base_dir=str(tmp_path))
    base = str(tmp_path / "csv")
    with pytest.raises(Exception, match="already exists"):
        export.export_prices(select.query_prices(odd, ["NO2"]), "csv", base_dir=base, zones=["NO2"])
    again = export.export_prices(select.query_prices(odd, ["NO2"]), "csv", base_dir=base, zones=["NO2"], overwrite=True)
    assert export.read_export(spark, again, "csv").count() == len(expected)
    empty = export.export_prices(select.query_prices(odd, ["NO7"]), "csv", out=str(tmp_path / "empty"))
    assert export.read_export(spark, empty, "csv").count() == 0
    texts = [open(os.path.join(empty, f)).read() for f in os.listdir(empty) if f.endswith(".csv")]
    assert texts == ["zone,time_start,time_end,nok_per_kwh,eur_per_kwh,exr,source\n"]


def test_local_day_follows_the_zone_time_zone(spark):
    df = stored(spark, {"NO1": [(22, 1.0), (23, 3.0)], "XX": [(23, 5.0)]})
    dim = spark.createDataFrame([("NO1", "Europe/Oslo")], "zone string, tz string").withColumn("label", F.lit(None))
    got = {(r["zone"], str(r["local_date"])): r for r in analytics.local_day_average(df, dim).collect()}
    assert got[("NO1", "2025-01-01")]["avg_nok_per_kwh"] == 1.0
    assert got[("NO1", "2025-01-02")]["avg_nok_per_kwh"] == 3.0
    assert got[("XX", "2025-01-01")]["tz"] == "UTC"


def test_hourly_prices_fold_quarter_hours(spark):
    df = stored(spark, {"Q": [(0, 1.0), (0.25, 2.0), (0.5, None), (0.75, 6.0), (1, 5.0)]})
    got = {r["time_start"]: r for r in analytics.hourly_prices(df).collect()}
    assert got[at(0)]["n_rows"] == 4 and got[at(0)]["nok_per_kwh"] == 3.0
    assert got[at(1)]["n_rows"] == 1 and got[at(1)]["nok_per_kwh"] == 5.0
