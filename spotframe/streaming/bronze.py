"""Continuous ingest of the fetch log into the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spotframe.operators.clean import FETCH_ORDER, clean_prices
from spotframe.operators.payloads import ingest_report, parse_payloads
from spotframe.sources.store import RANK, RANK_TYPE, conform_prices, merge_ranked
from spotframe.sources.tables import spread_input
from spotframe.streaming.prices import start, write_epoch


def fetch_rank() -> F.Column:
    """Rank of a fetched record: latest response, then larger request id, then earlier position."""
    return F.struct(
        F.col("fetched_at").alias("r1"),
        F.col("request_id").cast("long").alias("r2"),
        (-F.col("seq")).cast("int").alias("r3"),
    ).cast(RANK_TYPE)


def start_bronze_ingest_stream(
    spark: SparkSession,
    log: DataFrame,
    store_path: str,
    errors_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse, clean and merge each arrival of fetch-log rows into the stored table.

    Failed requests and unusable bodies of each micro-batch are written to
    ``errors_path``.  Records compete by rank across batches, so the final
    table does not depend on arrival order or on restarts.  The table must be
    seeded with ``seed_ranked_store`` first.
    """

    def merge(batch: DataFrame, epoch_id: int) -> None:
        batch = spread_input(batch, ("request_id",)).persist()
        try:
            write_epoch(ingest_report(batch), errors_path, epoch_id)
            winners = clean_prices(parse_payloads(batch, dedupe=False), order=FETCH_ORDER)
            merge_ranked(spark, store_path, conform_prices(winners.withColumn(RANK, fetch_rank()), keep=(RANK,)))
        finally:
            batch.unpersist()

    return start(log, merge, checkpoint, available_now, "ingest_bronze")
