"""Fetching price payloads from the price service on the executors.

Each manifest row is one GET with a timeout and no retry.  Failures become
rows with an error message instead of failing the job.  The result is a
side effect of the network, so callers write it once (for example to the
fetch log) before using it more than once.
"""

from __future__ import annotations

import datetime as dt
import socket
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType, TimestampType

# A transport takes a URL and a timeout in seconds and returns (status, body);
# it raises on transport failures such as timeouts and resets.
Transport = Callable[[str, float], tuple[int, str]]

# Requests whose responses a task holds before it hands them on.
RESPONSES_HELD = 100

FETCH_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("zone", StringType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("error", StringType()),
        StructField("body", StringType()),
    ]
)


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    """GET with the standard library; ``file:`` URLs read a local mirror of the service."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = resp.getcode() or 200
            return status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as exc:
        return exc.code, ""
    except urllib.error.URLError as exc:
        if isinstance(exc.reason, FileNotFoundError):
            return 404, ""
        raise


def _fetch_rows(rows: pd.DataFrame, transport: Transport, timeout: float) -> pd.DataFrame:
    out = []
    for day, zone, url in zip(rows["day"], rows["zone"], rows["url"]):
        status, error, body = None, None, None
        try:
            status, text = transport(url, timeout)
            if status == 200:
                body = text
            else:
                error = f"HTTP {status}"
        except (socket.timeout, TimeoutError):
            error = f"timeout after {timeout:g} s"
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
        out.append((day, zone, url, dt.datetime.now(dt.timezone.utc), status, error, body))
    return pd.DataFrame(out, columns=[f.name for f in FETCH_SCHEMA.fields])


def fetch_payloads(
    manifest: DataFrame,
    transport: Transport | None = None,
    timeout_s: float = 20.0,
    max_parallel: int = 16,
) -> DataFrame:
    """Fetch every ``(day, zone, url)`` request; one result row per request.

    ``max_parallel`` caps the concurrent tasks, and with them the load on
    the public service.  Requests run one at a time inside a task, with
    Arrow batches carrying rows between the JVM and Python.  Responses leave a
    task in small batches, so its memory does not grow with its requests.
    """
    send = transport or urllib_transport

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), RESPONSES_HELD):
                yield _fetch_rows(rows.iloc[at : at + RESPONSES_HELD], send, timeout_s)

    requests = manifest.select(F.col("day").cast("date"), "zone", "url").repartition(max_parallel)
    return requests.mapInPandas(run, FETCH_SCHEMA)
