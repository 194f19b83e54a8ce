"""Cleaning raw records, payload parsing, and merging into the stored table."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from spotframe.operators import clean, payloads, select
from spotframe.sources import store
from spotframe.sources.tables import scan_prices
from tests.fixtures import T0, at, hour, iso, raw, sample_prices, series


def test_clean_keeps_valid_rows_and_drops_invalid(spark):
    recs = [{"h": h, "nok": p} for h, p in enumerate(sample_prices())]
    assert clean.clean_prices(raw(spark, recs)).count() == 240
    recs[0]["nok"] = None
    assert clean.clean_prices(raw(spark, recs)).count() == 239
    recs[0]["nok"] = float("nan")
    assert clean.clean_prices(raw(spark, recs)).count() == 239
    recs[0] = {"h": 0, "time_end": iso(hour(0), 1)}
    assert clean.clean_prices(raw(spark, recs)).count() == 239


def test_clean_removes_repeats_and_output_is_stable(spark):
    recs = [{"h": h, "seq": h} for h in range(240)]
    doubled = raw(spark, recs + recs)
    once = clean.clean_prices(doubled)
    assert once.count() == 240
    again = clean.clean_prices(once)
    assert sorted(again.collect()) == sorted(once.collect())


def test_conflicting_duplicates_keep_the_first_valid_record(spark):
    recs = [{"h": 0, "seq": 0, "nok": None}, {"h": 0, "seq": 1, "nok": 1.0}, {"h": 0, "seq": 2, "nok": 2.0}]
    out = clean.clean_prices(raw(spark, recs)).collect()
    assert len(out) == 1 and out[0]["NOK_per_kWh"] == 1.0


def test_later_delivery_wins(spark):
    late = T0.replace(day=2)
    recs = [{"h": 0, "nok": 1.0, "batch_id": 9}, {"h": 0, "nok": 5.0, "batch_id": 3, "received_at": late}]
    assert clean.clean_prices(raw(spark, recs)).first()["NOK_per_kWh"] == 5.0


def test_repeated_local_hour_is_two_keys(spark):
    recs = [
        {"time_start": "2024-10-27T02:00:00+02:00", "time_end": "2024-10-27T02:00:00+01:00", "seq": 0},
        {"time_start": "2024-10-27T02:00:00+01:00", "time_end": "2024-10-27T03:00:00+01:00", "seq": 1},
    ]
    out = sorted(r["time_start"] for r in clean.clean_prices(raw(spark, recs)).collect())
    assert [t.hour for t in out] == [0, 1]


def test_oddities_are_kept_and_bad_times_rejected(spark):
    recs = [
        {"h": 0, "nok": -0.5},
        {"h": 1, "exr": None},
        {"h": 2, "exr": float("nan")},
        {"h": 3, "time_start": "n/a"},
        {"h": 4, "time_start": ""},
        {"h": 5, "time_start": "2025-01-01T05:00:00"},
        {"h": 6, "time_start": None},
    ]
    out = {r["time_start"].hour: r for r in clean.clean_prices(raw(spark, recs)).collect()}
    assert sorted(out) == [0, 1, 2]
    assert out[0]["NOK_per_kWh"] == -0.5 and out[1]["EXR"] is None and out[2]["EXR"] is None
    rejects = {r["seq"]: r["reason"] for r in clean.cleaning_rejects(raw(spark, recs)).collect()}
    assert rejects == {3: "bad_time", 4: "bad_time", 5: "bad_time", 6: "bad_time"}


def test_reject_reasons_in_order(spark):
    recs = [
        {"h": 0, "seq": 0, "nok": None, "time_start": "junk"},
        {"h": 1, "seq": 1, "time_start": "junk"},
        {"h": 2, "seq": 2, "time_end": iso(hour(2), 1)},
    ]
    rejects = {r["seq"]: r["reason"] for r in clean.cleaning_rejects(raw(spark, recs + recs)).collect()}
    assert rejects == {0: "missing_price", 1: "bad_time", 2: "bad_interval"}


def test_missing_raw_field_fails_with_sorted_names(spark):
    df = raw(spark, [{"h": 0}]).drop("NOK_per_kWh", "EXR")
    with pytest.raises(ValueError, match=r"Missing required columns: \['EXR', 'NOK_per_kWh'\]"):
        clean.clean_prices(df)
    empty = raw(spark, []).select("NOK_per_kWh", "EUR_per_kWh", "EXR", "time_start", "time_end")
    assert clean.clean_prices(empty).count() == 0


def _log(spark, bodies):
    # Responses made up for the test.
    rows = [(i, "NO1", at(0).date(), "u", at(i), 200 if b is not None else 503, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows,
        "request_id bigint, zone string, day date, url string, fetched_at timestamp, http_status int, "
        "error string, body string",
    )


def test_payload_shapes(spark):
    rec = '{"NOK_per_kWh": 1.5, "EUR_per_kWh": null, "EXR": 11, "time_start": "a", "time_end": "b"}'
    bodies = ["[]", rec, "<html></html>", f"[{rec}, {rec}]", "[" + rec[:30], '[{"NOK_per_kWh": 1}]', f"[{rec}, 3]", None]
    log = _log(spark, bodies)
    parsed = payloads.parse_payloads(log).collect()
    assert sorted((r["request_id"], r["seq"]) for r in parsed) == [(3, 0), (3, 1)]
    assert parsed[0]["NOK_per_kWh"] == 1.5 and parsed[0]["EUR_per_kWh"] is None and parsed[0]["EXR"] == 11.0
    report = {r["request_id"]: r["kind"] for r in payloads.ingest_report(log).collect()}
    assert report == {1: "payload", 2: "payload", 4: "payload", 5: "payload", 6: "payload", 7: "request"}
    totals = payloads.ingest_totals(log, log.limit(0).select("zone")).first()
    assert (totals["n_requests"], totals["n_failed"], totals["n_empty"]) == (8, 6, 1)


def test_upsert_is_idempotent_and_replaces_whole_rows(spark, tmp_path):
    path = str(tmp_path / "store")
    batch = series(spark, sample_prices())
    assert store.upsert_prices(spark, path, batch) == 240
    assert store.upsert_prices(spark, path, batch) == 240
    assert scan_prices(spark, path).count() == 240
    store.upsert_prices(spark, path, batch.withColumn("nok_per_kwh", F.lit(9.99)))
    assert {r[0] for r in scan_prices(spark, path).select("nok_per_kwh").collect()} == {9.99}
    with pytest.raises(ValueError, match="Missing columns"):
        store.upsert_prices(spark, path, batch.select("zone", "time_start"))


def test_bad_batch_leaves_the_table_unchanged(spark, tmp_path):
    path = str(tmp_path / "store")
    store.upsert_prices(spark, path, series(spark, [1.0] * 48))
    before = sorted(scan_prices(spark, path).collect())
    dup = series(spark, [2.0, 3.0]).unionByName(series(spark, [4.0]))
    with pytest.raises(ValueError, match="repeats"):
        store.upsert_prices(spark, path, dup)
    nulls = series(spark, [2.0]).withColumn("time_end", F.lit(None).cast("timestamp"))
    with pytest.raises(ValueError, match="NULL"):
        store.upsert_prices(spark, path, nulls)
    assert sorted(scan_prices(spark, path).collect()) == before


def test_upsert_rewrites_only_touched_months(spark, tmp_path):
    path = str(tmp_path / "store")
    store.upsert_prices(spark, path, series(spark, [1.0] * (24 * 40)))

    def files(month):
        return sorted(os.listdir(os.path.join(path, f"month={month}")))

    feb_before = files("2025-02")
    change = series(spark, [7.0, 8.0], start=24)
    assert store.upsert_prices(spark, path, change) == 2
    assert files("2025-02") == feb_before
    rows = scan_prices(spark, path)
    assert rows.count() == 24 * 40
    assert sorted(r[0] for r in rows.where("nok_per_kwh > 1").select("time_start").collect()) == [at(24), at(25)]


def test_next_merge_finishes_one_that_was_stopped(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "store")
    store.upsert_prices(spark, path, series(spark, [1.0] * (24 * 40)))
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "finish_merge", lambda *_: None)
        store.upsert_prices(spark, path, series(spark, [7.0, 8.0], start=24))
    # The stop came after the old month was removed and before the new one was in place.
    shutil.rmtree(os.path.join(path, "month=2025-01"))
    assert scan_prices(spark, path).count() < 24 * 40
    store.upsert_prices(spark, path, series(spark, [9.0], start=24 * 35))
    rows = scan_prices(spark, path)
    assert rows.count() == 24 * 40
    assert sorted(r[0] for r in rows.where("nok_per_kwh > 1").select("nok_per_kwh").collect()) == [7.0, 8.0, 9.0]


def test_fresh_store_reads_empty(spark, tmp_path):
    df = scan_prices(spark, str(tmp_path / "never"))
    assert df.count() == 0 and df.columns == list(select.PUBLIC_COLUMNS)
