"""Loading price payloads into the stored table.

The fetch log (the bronze archive of every request) is parsed, cleaned and
merged into the month-partitioned table in one run.  Records of one key
compete across the whole run: the latest response wins, then the larger
request id, then the earlier position in the payload.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spotframe.operators.clean import FETCH_ORDER, RUN_ORDER, clean_prices
from spotframe.operators.payloads import ingest_report, parse_payloads
from spotframe.operators.requests import DEFAULT_BASE_URL, request_manifest
from spotframe.sources.bronze import write_bronze
from spotframe.sources.fetch import Transport, fetch_payloads
from spotframe.sources.store import replace_store, upsert_prices


@dataclass
class IngestResult:
    """Rows written to the table and one row per failed request."""

    rows_written: int
    failures: DataFrame


def cleaned_fetch_records(log: DataFrame, order=FETCH_ORDER) -> DataFrame:
    """Valid records of all usable bodies, one per ``(zone, time_start)``.

    Repeated log rows need no separate pass: their records are identical and
    collapse in the keyed reduction.
    """
    records = parse_payloads(log, dedupe=False)
    return clean_prices(records, order=order)


def ingest_from_log(spark: SparkSession, log: DataFrame, store_path: str) -> IngestResult:
    """Merge every usable payload of the log into the table at ``store_path``."""
    n = upsert_prices(spark, store_path, cleaned_fetch_records(log))
    return IngestResult(n, ingest_report(log))


def rebuild_from_log(spark: SparkSession, log: DataFrame, store_path: str) -> IngestResult:
    """Replace the whole table with what the log alone yields."""
    n = replace_store(spark, store_path, cleaned_fetch_records(log))
    return IngestResult(n, ingest_report(log))


def cleaned_keys(log: DataFrame) -> DataFrame:
    """Distinct ``(zone, time_start)`` keys a load of the log writes."""
    return cleaned_fetch_records(log).select("zone", "time_start").where(F.col("zone").isNotNull())


def ingest_prices(
    spark: SparkSession,
    zones_dim: DataFrame,
    start,
    end,
    store_path: str,
    log_path: str,
    zones=None,
    bronze_path: str | None = None,
    transport: Transport | None = None,
    base_url: str = DEFAULT_BASE_URL,
    max_parallel: int = 16,
) -> IngestResult:
    """The whole load of a day range: fetch, log, archive, parse, clean, upsert, report.

    Every request is fetched once on the executors and appended to the fetch
    log at ``log_path``; everything after reads this run's rows back from the
    log, so nothing fetches twice.  With ``bronze_path`` the good payloads are
    archived per day and zone.  Within the run a key repeated in two days'
    payloads takes the later day's record.  Failed requests are reported, not
    raised.
    """
    manifest = request_manifest(zones_dim, start, end, zones, base_url)
    tag = uuid.uuid4().hex
    fetched = fetch_payloads(manifest, transport, max_parallel=max_parallel).select(
        F.xxhash64("url", "fetched_at", F.lit(tag)).alias("request_id"),
        "zone",
        "day",
        "url",
        "fetched_at",
        "http_status",
        "error",
        "body",
        F.lit(tag).alias("run_id"),
    )
    fetched.write.mode("append").parquet(log_path)
    run_log = spark.read.parquet(log_path).where(F.col("run_id") == tag).drop("run_id")
    if bronze_path:
        write_bronze(run_log, bronze_path)
    n = upsert_prices(spark, store_path, cleaned_fetch_records(run_log, RUN_ORDER))
    return IngestResult(n, ingest_report(run_log))
