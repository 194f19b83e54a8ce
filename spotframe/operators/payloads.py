"""Turning fetched response bodies into price records, and auditing the fetches.

A body is usable when it is a JSON array whose elements are all objects
holding the five record fields (names compared case-sensitively; values may
be null).  An empty array is usable and yields no records.  Parsing uses
Spark's JSON functions inside the JVM; each body is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotframe.functions.columns import json_array
from spotframe.schema import RAW_FIELDS

_AS_MAP = "map<string,string>"


def _has_fields(m: Column) -> Column:
    keys = F.map_keys(m)
    checks = [F.array_contains(keys, F.lit(f)) for f in RAW_FIELDS]
    out = m.isNotNull()
    for c in checks:
        out = out & c
    return out


def with_body_check(log: DataFrame) -> DataFrame:
    """Add ``_records`` (parsed array of maps), ``_usable`` and ``_body_problem``.

    ``_usable`` is true for a status-200 body that is a usable array;
    ``_body_problem`` explains an unusable status-200 body.
    """
    ok = F.col("http_status") == 200
    body = F.col("body")
    records = F.when(ok, json_array(body, _AS_MAP))
    all_objects = F.forall(F.col("_records"), _has_fields)
    problem = (
        F.when(~F.coalesce(ok, F.lit(False)), F.lit(None))
        .when(body.isNull(), F.lit("empty response body"))
        .when(all_objects, F.lit(None))
        .when(F.col("_records").isNotNull(), F.lit("record lacks a required field"))
        .when(json_array(body, "string").isNull(), F.lit("body is not a JSON array"))
        .otherwise(F.lit("array element is not a JSON object"))
    )
    return (
        log.withColumn("_records", records)
        .withColumn("_body_problem", problem)
        .withColumn("_usable", F.coalesce(ok, F.lit(False)) & F.col("_body_problem").isNull())
        .withColumn("_n_records", F.when(F.col("_usable"), F.size("_records")))
    )


def parse_payloads(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per record of every usable body, tagged with its request.

    Prices and EXR become doubles (JSON null gives NULL); times stay as the
    original text.  ``seq`` is the record's position from 0.  With ``dedupe``
    rows logged twice (same ``request_id``) count once; the duplicates are
    removed after the cheap status filter, before parsing.
    """
    src = log.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    if dedupe:
        src = src.dropDuplicates(["request_id"])
    usable = with_body_check(src).where(F.col("_usable"))
    rec = usable.select(
        "request_id", "zone", "day", "fetched_at", F.posexplode("_records").alias("seq", "_m")
    )
    return rec.select(
        "request_id",
        F.col("seq").cast("int").alias("seq"),
        "zone",
        "day",
        "fetched_at",
        F.col("_m")["NOK_per_kWh"].try_cast("double").alias("NOK_per_kWh"),
        F.col("_m")["EUR_per_kWh"].try_cast("double").alias("EUR_per_kWh"),
        F.col("_m")["EXR"].try_cast("double").alias("EXR"),
        F.col("_m")["time_start"].alias("time_start"),
        F.col("_m")["time_end"].alias("time_end"),
    )


def failure_kind(log: DataFrame) -> DataFrame:
    """Add ``kind`` ('request', 'payload' or NULL) and the failure ``message``."""
    checked = with_body_check(log)
    transport_failed = F.col("error").isNotNull() | ~F.coalesce(F.col("http_status") == 200, F.lit(False))
    status_text = F.when(
        F.col("http_status").isNotNull(), F.concat(F.lit("HTTP "), F.col("http_status").cast("string"))
    ).otherwise(F.lit("no response"))
    return checked.withColumns(
        {
            "kind": F.when(transport_failed, F.lit("request")).when(
                F.col("_body_problem").isNotNull(), F.lit("payload")
            ),
            "message": F.when(transport_failed, F.coalesce(F.col("error"), status_text)).otherwise(
                F.col("_body_problem")
            ),
        }
    )


def ingest_report(log: DataFrame) -> DataFrame:
    """Every failed request once: transport or HTTP failures, and unusable bodies.

    A failed attempt stays listed even if a later retry succeeded.
    """
    failed = failure_kind(log).where(F.col("kind").isNotNull())
    return failed.select(
        "request_id", "zone", "day", "kind", F.col("message").alias("error")
    ).dropDuplicates(["request_id"])


def ingest_totals(log: DataFrame, cleaned_keys: DataFrame) -> DataFrame:
    """One row: distinct requests, failed requests, empty arrays, price rows written.

    ``cleaned_keys`` holds the distinct ``(zone, time_start)`` keys the run
    writes.  Both figures are one-row aggregates, so the result has exactly
    one row even for an empty log.
    """
    per_request = (
        failure_kind(log)
        .select("request_id", "kind", (F.col("_usable") & (F.col("_n_records") == 0)).alias("_empty"))
        .dropDuplicates(["request_id"])
    )
    rows_written = cleaned_keys.agg(F.count(F.lit(1))).scalar()
    return per_request.agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("kind").isNotNull()).alias("n_failed"),
        F.count_if(F.coalesce(F.col("_empty"), F.lit(False))).alias("n_empty"),
    ).select(
        F.col("n_requests").cast("long"),
        F.col("n_failed").cast("long"),
        F.col("n_empty").cast("long"),
        rows_written.cast("long").alias("rows_written"),
    )
