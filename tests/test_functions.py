"""Shared column helpers and joins."""

import pytest
from pyspark.sql import functions as F

from spotframe.functions import normalize_zones, parse_instant
from spotframe.functions.joins import salted_join


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    big = spark.range(5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("HOT")).when(F.col("id") % 10 < 9, F.lit("B")).otherwise(F.lit(None)).alias("zone"),
        F.col("id"),
    )
    small = spark.createDataFrame([("HOT", 1.0), ("B", 2.0), ("UNUSED", 3.0)], "zone string, v double")
    def key(r):
        return (r["id"], r["zone"] or "", r["v"] or 0.0)

    got = sorted(salted_join(big, small, ["zone"], how, buckets=7).collect(), key=key)
    want = sorted(big.join(small, ["zone"], how).collect(), key=key)
    assert got == want


def test_normalize_zones():
    assert normalize_zones(" no1, NO2 ,,no1") == ["NO1", "NO2"]
    assert normalize_zones(None) == [] and normalize_zones([]) == []


def test_parse_instant(spark):
    rows = spark.createDataFrame(
        [("2025-03-30T03:00:00+02:00",), ("2025-03-30T01:00:00Z",), ("2025-03-30T01:00:00",), ("n/a",), ("",), (None,)],
        "s string",
    )
    out = [r[0] for r in rows.select(parse_instant("s")).collect()]
    assert out[0] == out[1] and out[0].hour == 1
    assert out[2:] == [None, None, None, None]
