"""Continuous jobs equal their batch counterparts, also across a stop and restart."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spotframe.operators.clean import clean_prices
from spotframe.operators.rolling import flag_anomalies
from spotframe.plans import ingest, jobs
from spotframe.sources import store
from spotframe.sources.tables import read_table
from spotframe.streaming import bronze as stream_bronze
from spotframe.streaming import deliveries
from spotframe.streaming import prices as stream_prices
from spotframe.streaming.sources import table_stream
from tests.compare import assert_same_rows

TABLE_COLS = ["zone", "time_start", "time_end", "nok_per_kwh", "eur_per_kwh", "exr", "source"]


def _split_arrivals(df, folder, name, order_col, parts=4):
    """Write a table as ``parts`` files, newest rows first, so older deliveries arrive late."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(order_col).desc())))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(spark, paths, landing):
    """Link prepared files into the folder the stream watches."""
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{os.path.basename(p)}-{f}"))


@pytest.fixture()
def work(tmp_path):
    return tmp_path


def test_upsert_stream_survives_restart_and_late_deliveries(spark, small_tables_dir, work):
    raw = read_table(spark, small_tables_dir, "raw_prices")
    stored = read_table(spark, small_tables_dir, "spot_prices")
    parts = _split_arrivals(raw, str(work / "prep"), "raw", "received_at")
    landing = work / "raw_prices"
    landing.mkdir()
    table, ckpt, quarantine = str(work / "table"), str(work / "ckpt"), str(work / "quarantine")
    store.seed_ranked_store(stored, table)
    for batch in (parts[:2], parts[2:]):
        _arrive(spark, batch, str(landing))
        src = table_stream(spark, str(work), "raw_prices", max_files_per_trigger=1)
        stream_prices.start_upsert_stream(spark, src, table, ckpt, quarantine).awaitTermination()

    expected_path = str(work / "batch")
    store.write_store(stored, expected_path)
    store.upsert_prices(spark, expected_path, clean_prices(raw))
    expected = store.read_store(spark, expected_path).select(*TABLE_COLS).toPandas()
    assert_same_rows(store.read_store(spark, table).select(*TABLE_COLS), expected)


def test_latest_price_stream_matches_batch(spark, small_tables_dir, work):
    raw = read_table(spark, small_tables_dir, "raw_prices")
    parts = _split_arrivals(raw, str(work / "prep"), "raw", "received_at")
    landing = work / "raw_prices"
    landing.mkdir()
    out, ckpt = str(work / "latest"), str(work / "ckpt")
    for batch in (parts[:1], parts[1:]):
        _arrive(spark, batch, str(landing))
        src = table_stream(spark, str(work), "raw_prices", max_files_per_trigger=2)
        stream_prices.start_latest_price_stream(src, out, ckpt).awaitTermination()
    cleaned = clean_prices(raw)
    last = cleaned.groupBy("zone").agg(F.max("time_start").alias("time_start"))
    expected = cleaned.join(last, ["zone", "time_start"]).select(
        "zone", "time_start", "NOK_per_kWh", "EUR_per_kWh", "received_at"
    )
    assert_same_rows(spark.read.parquet(out), expected.toPandas())


def test_anomaly_stream_matches_batch(spark, small_tables_dir, work):
    raw = read_table(spark, small_tables_dir, "raw_prices")
    parts = _split_arrivals(raw, str(work / "prep"), "raw", "received_at")
    landing = work / "raw_prices"
    landing.mkdir()
    series, flags, ckpt = str(work / "series"), str(work / "flags"), str(work / "ckpt")
    for batch in (parts[:2], parts[2:]):
        _arrive(spark, batch, str(landing))
        src = table_stream(spark, str(work), "raw_prices", max_files_per_trigger=1)
        stream_prices.start_anomaly_stream(spark, src, series, flags, ckpt).awaitTermination()
    expected = flag_anomalies(clean_prices(raw), "NOK_per_kWh").select(
        "zone", "time_start", "NOK_per_kWh", "z", "is_anomaly"
    )
    got = spark.read.parquet(flags).select("zone", "time_start", "NOK_per_kWh", "z", "is_anomaly")
    assert_same_rows(got, expected.toPandas())


def test_anomaly_stream_of_an_empty_table_has_no_flags(spark, small_tables_dir, work):
    read_table(spark, small_tables_dir, "raw_prices").limit(0).write.parquet(str(work / "raw_prices.parquet"))
    assert jobs.stream_anomaly_flags_job(spark, str(work)).count() == 0


def test_bronze_stream_matches_batch_ingest(spark, small_tables_dir, work):
    log = read_table(spark, small_tables_dir, "fetch_log")
    stored = read_table(spark, small_tables_dir, "spot_prices")
    parts = _split_arrivals(log, str(work / "prep"), "log", "fetched_at")
    landing = work / "fetch_log"
    landing.mkdir()
    table, ckpt, errors = str(work / "table"), str(work / "ckpt"), str(work / "errors")
    store.seed_ranked_store(stored, table)
    for batch in (parts[:2], parts[2:]):
        _arrive(spark, batch, str(landing))
        src = table_stream(spark, str(work), "fetch_log", max_files_per_trigger=1)
        stream_bronze.start_bronze_ingest_stream(spark, src, table, errors, ckpt).awaitTermination()
    expected_path = str(work / "batch")
    store.write_store(stored, expected_path)
    ingest.ingest_from_log(spark, log, expected_path)
    expected = store.read_store(spark, expected_path).select(*TABLE_COLS).toPandas()
    assert_same_rows(store.read_store(spark, table).select(*TABLE_COLS), expected)


def test_flag_refresh_reaches_back_for_context(spark, work):
    """A sparse zone's frame context lies years back, and months out of a change's reach stay as they are."""
    from spotframe.sources.store import RANK, RANK_TYPE, merge_ranked
    from tests.fixtures import stored

    dense = [(h, float((h * 37) % 23)) for h in range(1500)]
    sparse = [(240 * i, float((i * 11) % 7)) for i in range(250)]
    base = stored(spark, {"A": dense, "B": sparse})
    rank0 = F.struct(F.col("time_start").alias("r1"), F.lit(1).cast("long").alias("r2"), F.lit(0).alias("r3"))
    series, flags = str(work / "series"), str(work / "flags")
    merge_ranked(spark, series, base.withColumn(RANK, rank0.cast(RANK_TYPE)))
    stream_prices.refresh_flags(spark, series, flags, base.select("zone", "time_start"))

    def files():
        return {(os.path.basename(d), f) for d, _, names in os.walk(flags) for f in names if "month=" in d}

    before = files()
    late = stored(spark, {"A": [(1400, 500.0)], "B": [(240 * 249, 900.0)]})
    rank1 = F.struct(F.col("time_start").alias("r1"), F.lit(2).cast("long").alias("r2"), F.lit(0).alias("r3"))
    merge_ranked(spark, series, late.withColumn(RANK, rank1.cast(RANK_TYPE)))
    stream_prices.refresh_flags(spark, series, flags, late.select("zone", "time_start"))

    changed = {month for month, _ in before ^ files()}
    assert len(changed) <= 3 < len({month for month, _ in before})
    full = base.join(late.select("zone", "time_start"), ["zone", "time_start"], "left_anti").unionByName(late)
    expected = flag_anomalies(full.withColumnRenamed("nok_per_kwh", "NOK_per_kWh"), "NOK_per_kWh").select(
        "zone", "time_start", "NOK_per_kWh", "z", "is_anomaly"
    )
    got = spark.read.schema(stream_prices.FLAGS_SCHEMA).parquet(flags).drop("month")
    assert_same_rows(got, expected.toPandas())
    assert got.where("is_anomaly").count() >= 2


def test_late_delivery_alerts_survive_restart_and_are_taken_back(spark, small_tables_dir, work):
    raw, zones = (read_table(spark, small_tables_dir, name) for name in ("raw_prices", "zones"))
    parts = _split_arrivals(raw, str(work / "prep"), "raw", "received_at")
    landing = work / "raw_prices"
    landing.mkdir()
    out, checkpoint = str(work / "alerts"), str(work / "chk")
    counts = []
    for arrived in (parts[:2], parts[2:], []):
        _arrive(spark, arrived, str(landing))
        stream = spark.readStream.schema(raw.schema).parquet(str(landing))
        deliveries.start_late_delivery_stream(stream, zones, out, checkpoint).awaitTermination()
        counts.append(spark.read.parquet(out).count())
    expected = deliveries.late_deliveries(deliveries.first_deliveries(raw), zones)
    assert_same_rows(spark.read.parquet(out), expected.toPandas())
    # The oldest records come last in the stream and show that their days were in time.
    assert counts[0] != counts[1] == counts[2] > 0
